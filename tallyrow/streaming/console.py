"""Streaming echo console: each session's lines before its first exact stop command.

Lines are only appended (``streaming.prefixes``). A stop line that arrives late
takes back the lines after it, and gaps in ``line_no`` hold nothing up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.plans.console import ECHO_CONSOLE_BATCH_SQL, ECHO_PREFIX, ORDER, SESSION, is_stop
from tallyrow.session import run_folder
from tallyrow.sources.tables import read_stream
from tallyrow.streaming.prefixes import run_prefixes


def echo_console_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Run the echo console over the line files present; return the echoed lines."""
    base = base or run_folder(spark, "echo_console_stream")
    lines = read_stream(spark, root, "console_lines").select(SESSION, ORDER, "line_id", "text")
    stop = is_stop(F.col("text"))
    upto_stop = run_prefixes(spark, lines, SESSION, ORDER, stop, base)
    return upto_stop.where(~F.coalesce(stop, F.lit(False)))


def take_until_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Same stream, columns in log order: line_id, session_id, line_no, text."""
    base = base or run_folder(spark, "take_until_stream")
    lines = echo_console_stream(spark, root, base)
    return lines.select("line_id", "session_id", "line_no", "text")


# DuckDB statements of the final tables, for the tests.
TAKE_UNTIL_STREAM_SQL = ECHO_CONSOLE_BATCH_SQL.replace(
    "SELECT l.session_id, l.line_no, l.line_id, '" + ECHO_PREFIX + "' || l.text AS echo",
    "SELECT l.line_id, l.session_id, l.line_no, l.text")
ECHO_CONSOLE_STREAM_SQL = ECHO_CONSOLE_BATCH_SQL.replace(
    "'" + ECHO_PREFIX + "' || l.text AS echo", "l.text")
