"""Streaming upsert of the cell write log into a board snapshot.

The snapshot starts as the distinct cells of ``board_cells``. Each micro-batch
appends its writes, one per cell, in a folder of its own; the cells are the
start with the highest ``write_seq`` per cell applied on reading. Nothing that
is stored is ever replaced by another batch, so a crash loses no cell, and an
older write that arrives late never hides a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.operators.boards import apply_updates
from tallyrow.plans.boards import BOARD_SNAPSHOT_MERGE_SQL, CELL, snapshot
from tallyrow.session import run_folder
from tallyrow.sources.tables import read_stream
from tallyrow.streaming.runner import batch_folder_sink, read_batches, run_available


def latest_writes(writes: DataFrame) -> DataFrame:
    """The write with the highest ``write_seq`` per cell on the board."""
    last = F.max(F.struct("write_seq", "color")).alias("last")
    return writes.where(F.col("row_no") >= 0).groupBy(*CELL).agg(last).select(*CELL, "last.write_seq", "last.color")


def writes_stream_merge(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Apply the write stream to the boards; return their cells."""
    base = base or run_folder(spark, "writes_stream_merge")
    stream = read_stream(spark, root, "cell_writes")
    schema = stream.select(*CELL, "write_seq", "color").schema
    run_available(stream.writeStream.foreachBatch(batch_folder_sink(f"{base}/writes", latest_writes)), f"{base}/checkpoint")
    writes = read_batches(spark, f"{base}/writes", schema)
    return apply_updates(snapshot(spark, root), writes, CELL, "write_seq", "color").select(*CELL, "color")


# DuckDB statement of the final table, for the tests.
WRITES_STREAM_MERGE_SQL = BOARD_SNAPSHOT_MERGE_SQL
