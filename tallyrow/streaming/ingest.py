"""Streaming validation of password attempts at ingest.

* ``validate_text_stream``: stateless flags per arriving row, routed to a
  clean and a quarantine sink.
* ``credential_ingest``: the same after dropping repeated deliveries, however
  late they come, without the candidate text in the output.
* ``violation_summary_stream``: running per-channel audit counts kept in
  the state store and rewritten to a table after each micro-batch.

Each job takes ``(spark, root)`` where ``root`` holds the attempt files, runs
until the files present are consumed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.functions.policy import FLAGS
from tallyrow.plans.attempts import VALIDATE_TEXT_SQL, VIOLATION_SUMMARY_SQL
from tallyrow.operators.text import validate_text
from tallyrow.operators.text import violation_summary
from tallyrow.functions.time import utc_date
from tallyrow.session import exists, run_folder
from tallyrow.sources.tables import read_stream
from tallyrow.streaming.runner import read_batches, run_available

FLAG_COLUMNS = ["is_valid", *FLAGS]


def _routed(spark: SparkSession, flagged: DataFrame, base: str, keep: list[str]) -> DataFrame:
    """Write valid rows to ``clean`` and the rest to ``quarantine``; return both."""
    clean, quarantine = f"{base}/clean", f"{base}/quarantine"

    def route(df: DataFrame, batch_id: int) -> None:
        df = df.select(*keep).persist()
        df.where(F.col("is_valid")).write.mode("overwrite").parquet(f"{clean}/batch={batch_id}")
        df.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        df.unpersist()

    run_available(flagged.writeStream.foreachBatch(route), f"{base}/checkpoint")
    schema = flagged.select(*keep).schema
    return read_batches(spark, clean, schema).unionByName(read_batches(spark, quarantine, schema))


def validate_text_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Flags for every arriving attempt row; valid rows to a clean sink, others to quarantine."""
    base = base or run_folder(spark, "validate_text_stream")
    flagged = validate_text(read_stream(spark, root, "pass_attempts"), "candidate")
    return _routed(spark, flagged, base, ["attempt_id", *FLAG_COLUMNS])


def credential_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Distinct attempts with their verdict and flags, routed to clean and quarantine tables."""
    base = base or run_folder(spark, "credential_ingest")
    table = f"{base}/attempts"
    keep = ["attempt_id", "account_id", "attempt_no", "submitted_at", "channel", *FLAG_COLUMNS]
    day = F.coalesce(utc_date(F.col("submitted_at")).cast("string"), F.lit("none"))
    judged = validate_text(read_stream(spark, root, "pass_attempts"), "candidate").select(*keep, day.alias("day"))

    def store(df: DataFrame, batch_id: int) -> None:
        new = df.dropDuplicates(["attempt_id", "submitted_at"])
        if exists(spark, table):
            # copies share submitted_at, so only the same days can hold them
            days = [r["day"] for r in df.select("day").distinct().collect()]
            known = spark.read.schema(stored).parquet(table).where(F.col("day").isin(days) & (F.col("batch") < batch_id)).select(
                "day", F.col("attempt_id").alias("_id"), F.col("submitted_at").alias("_at"))
            same = (new["day"] == known["day"]) & new["attempt_id"].eqNullSafe(known["_id"]) & new["submitted_at"].eqNullSafe(known["_at"])
            new = new.join(known, same, "left_anti")
        route = F.when(F.col("is_valid"), "clean").otherwise("quarantine")
        new.withColumn("route", route).write.mode("overwrite").partitionBy("route", "day").parquet(f"{table}/batch={batch_id}")

    stored = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in judged.schema)}, route string, batch long"
    run_available(judged.writeStream.foreachBatch(store), f"{base}/checkpoint")
    return read_batches(spark, table, spark.createDataFrame([], stored).schema).select(*keep)


def violation_summary_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Running per-channel audit; the table is rewritten from the state after each batch."""
    base = base or run_folder(spark, "violation_summary_stream")
    table = f"{base}/summary"
    counts = violation_summary(read_stream(spark, root, "pass_attempts"), "candidate", by=["channel"])

    def store(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(table)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(store), f"{base}/checkpoint")
    return read_batches(spark, table, counts.schema)


# DuckDB statements of the final tables, for the tests.

VALIDATE_TEXT_STREAM_SQL = VALIDATE_TEXT_SQL
VIOLATION_SUMMARY_STREAM_SQL = VIOLATION_SUMMARY_SQL
CREDENTIAL_INGEST_SQL = f"""
SELECT attempt_id, account_id, attempt_no, submitted_at, channel, is_valid, null_value, too_short, no_lower,
  no_upper, no_digit, no_special, bad_char
FROM ({VALIDATE_TEXT_SQL.replace("SELECT attempt_id,", "SELECT attempt_id, account_id, attempt_no, submitted_at, channel,")
       .replace("FROM pass_attempts", "FROM (SELECT DISTINCT * FROM pass_attempts)")})
"""
