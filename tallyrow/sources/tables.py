"""Declared schemas of the input tables and readers for batch and stream.

Every job reads with a declared schema, so a changed file layout fails
loudly instead of being silently inferred, and streams need one anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MASK = T.ArrayType(T.ArrayType(T.IntegerType()))

SCHEMAS: dict[str, T.StructType] = {
    "play_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("lines_cleared", T.IntegerType()),
        T.StructField("piece", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]),
    "pass_attempts": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("attempt_no", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]),
    "console_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("host", T.StringType()),
    ]),
    "board_cells": T.StructType([
        T.StructField("board_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("color", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]),
    "piece_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("board_id", T.LongType()),
        T.StructField("piece", T.StringType()),
        T.StructField("mask", MASK),
        T.StructField("anchor_row", T.IntegerType()),
        T.StructField("anchor_col", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "cell_writes": T.StructType([
        T.StructField("write_id", T.LongType()),
        T.StructField("board_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("color", T.StringType()),
        T.StructField("write_seq", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "game_locks": T.StructType([
        T.StructField("lock_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("move_no", T.LongType()),
        T.StructField("locked_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("piece", T.StringType()),
        T.StructField("lines_cleared", T.IntegerType()),
        T.StructField("stack_height", T.IntegerType()),
        T.StructField("holes", T.IntegerType()),
    ]),
    "console_visits": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("visit_id", T.LongType()),
        T.StructField("entry_no", T.LongType()),
        T.StructField("typed_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("terminal", T.StringType()),
    ]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]),
    "footprints": T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("mask", MASK),
        T.StructField("color", T.StringType()),
    ]),
}


# Session setting that caps the files each micro-batch of a table stream reads.
MAX_FILES_CONF = "tallyrow.stream.maxFilesPerTrigger"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` found under ``root``.

    A table may be one file, a folder ``<name>.parquet`` of part files, or many
    files ``<name>*.parquet`` landing over time. The files per micro-batch can
    be capped with ``max_files_per_trigger`` or the session setting
    ``tallyrow.stream.maxFilesPerTrigger``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    max_files_per_trigger = max_files_per_trigger or spark.conf.get(MAX_FILES_CONF, None)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
