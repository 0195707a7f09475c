"""Jobs over the echo console log (``console_lines``).

A console session echoes each typed line until the exact stop command
``!quit``; case, spaces, line breaks and look-alike characters all matter,
so ``!QUIT`` or ``!quit `` are ordinary lines. Lines are ordered by
``line_no`` within ``session_id``; repeated deliveries share a ``line_id``
and are exact copies.

Every public function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.functions.text import nfkc_fold
from tallyrow.functions.time import utc_date
from tallyrow.operators.events import take_until as take_until_op
from tallyrow.operators.ordered import DEFAULT_BLOCK_WIDTH, cluster_blocks, running_sums
from tallyrow.plans.common import written
from tallyrow.session import run_folder
from tallyrow.sources.tables import read_table

SESSION = "session_id"
ORDER = "line_no"
# The stop command, matched exactly.
STOP_COMMAND = "!quit"
# Prefix put before every echoed line.
ECHO_PREFIX = "출력된 문장: "
# Rule printed after every echoed line: 30 hyphens.
RULE = "-" * 30
# White space of any kind, as the inside of a regex class.
BLANKS = r"\p{Z}\s\x1c-\x1f\x85"


def is_stop(text: Column) -> Column:
    """Exact stop command; a null text is not a stop (never null)."""
    return F.coalesce(text == F.lit(STOP_COMMAND), F.lit(False))


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "console_lines")


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines(spark, root).distinct()


def take_until(spark: SparkSession, root: str) -> DataFrame:
    """Each session's rows before its first stop command; copies stay copies."""
    raw = lines(spark, root).select("line_id", SESSION, ORDER, "text")
    return take_until_op(raw, [SESSION], ORDER, is_stop(F.col("text")))


TAKE_UNTIL_SQL = f"""
SELECT l.line_id, l.session_id, l.line_no, l.text FROM console_lines l
LEFT JOIN (SELECT session_id, min(line_no) AS s FROM console_lines WHERE text = '{STOP_COMMAND}' GROUP BY 1) f
USING (session_id) WHERE f.s IS NULL OR l.line_no < f.s
"""


def scanned_lines(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Distinct lines with ``stop`` and ``stops_so_far`` (stops at or before the line).

    The stop test runs before the shuffle, so the text (up to tens of KB) is
    not carried along.
    """
    cols = ["line_id", SESSION, ORDER, "received_at", is_stop(F.col("text")).alias("stop")]
    log = lines(spark, root).select(*cols)
    log = cluster_blocks(log, [SESSION], ORDER, block_width, drop_copies=True)
    return running_sums(log, [SESSION], ORDER, {"stops_so_far": F.col("stop")}, block_width=block_width)


def _before_stop() -> Column:
    return F.col("stops_so_far") == 0


def console_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: lines, lines echoed before the stop, where it stopped, lines ignored."""
    s = scanned_lines(spark, root)
    after = (F.col("stops_so_far") - F.col("stop").cast("long")) >= 1
    return s.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_before_stop()).alias("kept"),
        F.min(F.when(F.col("stop"), F.col(ORDER))).alias("stop_line_no"),
        F.count_if(after).alias("ignored"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


_SESSIONS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM console_lines),
f AS (SELECT session_id, min(CASE WHEN text = '{STOP_COMMAND}' THEN line_no END) AS s FROM l GROUP BY 1)
SELECT session_id, count(*) AS lines, count_if(s IS NULL OR line_no < s) AS kept,
  s AS stop_line_no, count_if(coalesce(line_no > s, false)) AS ignored,
  min(received_at) AS first_at, max(received_at) AS last_at,
  max(CASE WHEN line_no = s THEN received_at END) AS stop_at
FROM l JOIN f USING (session_id) GROUP BY session_id, s
"""

CONSOLE_SESSION_SUMMARY_SQL = f"""
SELECT session_id, lines, kept, stop_line_no, ignored, first_at, last_at FROM ({_SESSIONS_SQL})
"""


def daily_quit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the first stop: sessions stopping then and lines they echoed."""
    s = scanned_lines(spark, root)
    per = s.groupBy(SESSION).agg(
        F.min(F.when(F.col("stop"), F.struct(F.col(ORDER).alias("n"), F.col("received_at").alias("t")))).alias("_s"),
        F.count_if(_before_stop()).alias("kept"),
    ).where(F.col("_s").isNotNull())
    return per.groupBy(utc_date(F.col("_s.t")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("kept").alias("echoed_lines")
    )


DAILY_QUIT_SESSIONS_SQL = f"""
SELECT CAST(timezone('UTC', stop_at) AS DATE) AS day, count(*) AS sessions, sum(kept) AS echoed_lines
FROM ({_SESSIONS_SQL}) WHERE stop_line_no IS NOT NULL GROUP BY 1
"""


def echo_console_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Echo lines before each session's first stop, as formatted transcript lines.

    Also writes under ``out``: ``transcript`` (each echo followed by the
    30-hyphen rule, ordered by ``line_no`` then ``part``) and ``sessions``
    (whether each session ended with the stop command).
    """
    base = out or run_folder(spark, "echo_console_batch")
    stop = is_stop(F.col("text"))
    # copies are dropped last, when the lines after a stop are gone
    before = take_until_op(lines(spark, root).select(SESSION, ORDER, "line_id", "text"), [SESSION], ORDER, stop).distinct()
    kept = before.select(SESSION, ORDER, "line_id", F.concat(F.lit(ECHO_PREFIX), F.col("text")).alias("echo"))
    echoed = written(spark, kept, f"{base}/echo")
    transcript = echoed.select(
        SESSION, ORDER, F.explode(F.array(
            F.struct(F.lit(0).alias("part"), F.col("echo").alias("line")),
            F.struct(F.lit(1).alias("part"), F.lit(RULE).alias("line")),
        )).alias("_t")
    ).select(SESSION, ORDER, "_t.part", "_t.line")
    written(spark, transcript, f"{base}/transcript")
    sessions = lines(spark, root).groupBy(SESSION).agg(F.bool_or(stop).alias("stopped"))
    written(spark, sessions, f"{base}/sessions")
    return echoed


ECHO_CONSOLE_BATCH_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM console_lines),
f AS (SELECT session_id, min(line_no) AS s FROM l WHERE text = '{STOP_COMMAND}' GROUP BY 1)
SELECT l.session_id, l.line_no, l.line_id, '{ECHO_PREFIX}' || l.text AS echo
FROM l LEFT JOIN f USING (session_id) WHERE f.s IS NULL OR l.line_no < f.s
"""


def stop_marker_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Texts that fold to the stop command (NFKC, trimmed, lower-cased) but are not it.

    The Unicode folding runs once per distinct text in an Arrow-batched
    pandas UDF, since Spark has no NFKC function; counting stays in Spark.
    Folding never shortens a text but for the blanks around it, so longer lines
    are dropped before anything is shuffled.
    """
    short = F.col("text").rlike(rf"\A[{BLANKS}]*[^{BLANKS}]{{1,{len(STOP_COMMAND)}}}[{BLANKS}]*\z")
    d = lines(spark, root).where(short).distinct()
    texts = d.select("text").distinct().where(F.col("text") != F.lit(STOP_COMMAND))
    misses = texts.where(nfkc_fold(F.col("text")) == F.lit(STOP_COMMAND))
    last_stop = d.groupBy(SESSION).agg(F.max(F.when(is_stop(F.col("text")), F.col(ORDER))).alias("_last_stop"))
    hits = d.join(misses, "text").join(last_stop, SESSION, "left")
    return hits.groupBy("text").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(SESSION).alias("sessions"),
        F.count_distinct(F.when(F.col("_last_stop") > F.col(ORDER), F.col(SESSION))).alias("stopped_later"),
    )


def host_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal and UTC day: lines, sessions, stop commands, empty and null lines."""
    text = F.col("text")
    d = lines(spark, root).select(
        "line_id", SESSION, ORDER, "received_at", "host", is_stop(text).alias("stop"), (F.coalesce(F.length(text), F.lit(1)) == 0).alias("empty"),
        text.isNull().alias("null"), F.xxhash64(text).alias("text"),  # the hash tells copies apart
    ).distinct()
    return d.groupBy("host", utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(SESSION).alias("sessions"),
        F.count_if("stop").alias("stops"),
        F.count_if("empty").alias("empty_lines"),
        F.count_if("null").alias("null_lines"),
    )


HOST_ACTIVITY_DAILY_SQL = f"""
SELECT host, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS lines,
  count(DISTINCT session_id) AS sessions, count_if(coalesce(text = '{STOP_COMMAND}', false)) AS stops,
  count_if(coalesce(text = '', false)) AS empty_lines, count_if(text IS NULL) AS null_lines
FROM (SELECT DISTINCT * FROM console_lines) GROUP BY 1, 2
"""


def approx_distinct_lines_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct exact texts per terminal (HyperLogLog++, 1% target error)."""
    return lines(spark, root).groupBy("host").agg(
        F.approx_count_distinct("text", rsd=0.01).alias("distinct_texts")
    )


def console_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the console log with one row per line_id and return it."""
    path = out or f"{run_folder(spark, 'console_dedup')}/lines"
    return written(spark, distinct_lines(spark, root), path)


CONSOLE_DEDUP_SQL = "SELECT DISTINCT * FROM console_lines"
