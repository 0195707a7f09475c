"""Streams that keep each key's rows up to its first marker (a stop, a success).

A micro-batch only appends: its rows, and per key the earliest marker among
them. Rows behind a marker that is known by then can never count again and are
not stored. Old rows are never read by a micro-batch, only the markers, of
which a key has at most one per batch. The earliest marker per key is applied
when the table is read, so the result is right whatever the order of arrival.

A batch repeated after a crash writes its own folders again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.operators.events import first_marker
from tallyrow.streaming.runner import read_batches, run_available

MARKER = "_marker"


def _upto_marker(rows: DataFrame, markers: DataFrame, key: str, order: str) -> DataFrame:
    """``rows`` not behind their key's earliest marker."""
    earliest = markers.groupBy(key).agg(F.min(MARKER).alias(MARKER))
    joined = rows.join(earliest, key, "left")
    return joined.where(F.col(MARKER).isNull() | (F.col(order) <= F.col(MARKER))).select(*rows.columns)


def run_prefixes(spark: SparkSession, stream: DataFrame, key: str, order: str, marker: Column, base: str) -> DataFrame:
    """Run ``stream`` to the end of its input; return each key's distinct rows up to and with its first marker."""
    rows_path, markers_path = f"{base}/rows", f"{base}/markers"
    marker_schema = stream.select(key, F.col(order).alias(MARKER)).schema

    def store(df: DataFrame, batch_id: int) -> None:
        df = df.persist()  # read for its markers and for its rows
        found = first_marker(df, [key], order, marker, MARKER).where(F.col(MARKER).isNotNull())
        found.write.mode("overwrite").parquet(f"{markers_path}/batch={batch_id}")
        known = read_batches(spark, markers_path, marker_schema).join(df.select(key).distinct(), key, "left_semi")
        _upto_marker(df, known, key, order).write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
        df.unpersist()

    run_available(stream.writeStream.foreachBatch(store), f"{base}/checkpoint")
    rows = read_batches(spark, rows_path, stream.schema)
    return _upto_marker(rows, read_batches(spark, markers_path, marker_schema), key, order).distinct()
