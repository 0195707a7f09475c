"""Running a streaming job to completion over the files present, and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_available(writer, checkpoint: str, timeout_s: int | None = None) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger and wait until it has drained the input.

    The checkpoint makes a rerun resume where the last one stopped.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def batch_folder_sink(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    A batch replayed after a failure overwrites its own folder, so output is
    neither lost nor doubled.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        out = prepare(df) if prepare else df
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return sink


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batch folders written by ``batch_folder_sink`` (empty if none yet)."""
    try:
        return spark.read.schema(schema).parquet(path).drop("batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
