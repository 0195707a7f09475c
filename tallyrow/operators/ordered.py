"""Running sums over ordered per-key logs that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key
to one task. When one key holds a large share of all rows (a bot player, a
scripted account) that task holds that share of the table. Here each key's
rows are cut into blocks of ``block_width`` consecutive order values:

1. ``cluster_blocks`` hash-partitions rows by ``(key, block)``, the only
   shuffle of the full table (after dropping copies, if asked). Since the
   order is unique within a key, a block holds at most ``block_width``
   rows, whatever the key's size.
2. ``running_sums`` computes in-block running sums with a window on
   ``(key, block)``, totals per block with an aggregate that needs no
   shuffle, carries totals across blocks with a window over the small
   per-block table, and joins that carry back on exactly ``(key, block)``,
   so the large side keeps its partitioning.

Sums may restart at segment boundaries (``segment`` columns, such as a game
number), provided the segment value never decreases along the order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
# Consecutive order values per block. A block is sorted and buffered in one task,
# so it has to be small beside the rows that a task gets anyway.
DEFAULT_BLOCK_WIDTH = 1 << 14
# Rows that a task of a blocked scan should get, whatever the size of the log. A task
# holds them several times (copies dropped, sorted, summed), each time in about one memory page.
ROWS_PER_TASK = 1 << 17


def tasks_for(rows: DataFrame) -> int:
    """How many tasks a scan of ``rows`` needs; counts them, so they should be cheap to read."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def block_of(order: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> Column:
    """The block that a row belongs to, named as ``cluster_blocks`` names it."""
    return F.floor(F.col(order) / F.lit(block_width)).cast("long").alias(BLOCK)


def cluster_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block_width: int = DEFAULT_BLOCK_WIDTH,
    drop_copies: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Hash-partition ``df`` by ``(keys, block of order)`` and add ``_block``.

    Rows with a null key or order are dropped: they belong to no ordered log.
    With ``drop_copies`` exact duplicate rows are removed first, by an
    aggregate whose partial step runs before its shuffle. Each task then
    ships one copy of a row, so even a group of copies holding a large share
    of the table never piles up in one task. The cost is one exchange of the
    deduplicated rows before the ``(key, block)`` exchange. With more ``tasks``
    than the session runs at once, that aggregate would hold ever more rows, so
    the rows are dealt to ``tasks`` first, the copies of each input split apart.

    ``tasks`` (see ``tasks_for``) keeps the rows per task bounded as the log
    grows; without it the session's number of shuffle partitions holds.
    """
    present = F.col(order).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    d = df.where(present)
    if drop_copies and tasks and tasks > df.sparkSession.sparkContext.defaultParallelism:
        d = d.withColumn("_split", F.spark_partition_id()).repartition(tasks, *keys, order, "_split").distinct().drop("_split")
    elif drop_copies:
        d = d.distinct()
    d = d.withColumn(BLOCK, block_of(order, block_width))
    d = d.repartition(*([tasks] if tasks else []), *keys, BLOCK)
    if drop_copies:
        # Needs no exchange (the rows are already partitioned by a subset of
        # its keys) and keeps every consumer on the same set of columns, so
        # all of them share the one (key, block) exchange.
        d = d.distinct()
    return d


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Mapping[str, Column],
    segment: Sequence[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``keys`` (and ``segment``).

    ``order`` must be an integral column, unique within ``keys``. Nulls in
    ``values`` count as 0. Output columns are named like the keys of
    ``values``, as BIGINT. Call ``cluster_blocks`` first to share one shuffle
    between several scans; otherwise the block column is added here.
    """
    names = list(values)
    seg = list(segment)
    d = df if BLOCK in df.columns else cluster_blocks(df, keys, order, block_width)
    tmp = {n: f"_v_{n}" for n in names}
    d = d.select("*", *[F.coalesce(values[n].cast("long"), F.lit(0)).alias(tmp[n]) for n in names])

    # In-block running sums, partitioned like the data: no exchange.
    w_local = (
        Window.partitionBy(*keys, BLOCK, *seg).orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = d.select("*", *[F.sum(tmp[n]).over(w_local).alias(f"_l_{n}") for n in names])

    # Per-block totals; grouping keys contain the partitioning: no exchange.
    # Then one small exchange by key serves every later step on this table.
    totals = d.groupBy(*keys, BLOCK, *seg).agg(*[F.sum(tmp[n]).alias(f"_g_{n}") for n in names])
    totals = totals.repartition(*keys)
    # Small table from here on: one row per (key, segment, block).
    w_seg = (
        Window.partitionBy(*keys, *seg).orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = totals.select(
        *keys, BLOCK, *seg, *[F.sum(f"_g_{n}").over(w_seg).alias(f"_c_{n}") for n in names]
    )
    payload = F.struct(*[F.col(c) for c in seg], *[F.col(f"_c_{n}") for n in names])
    if seg:
        # The segment still open at the end of a block is its greatest one.
        last = cum.groupBy(*keys, BLOCK).agg(F.max_by(payload, F.struct(*seg)).alias("_last"))
    else:
        last = cum.select(*keys, BLOCK, payload.alias("_last"))
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    carry = last.select(*keys, BLOCK, F.lag("_last").over(w_blocks).alias("_carry")).where(
        F.col("_carry").isNotNull()
    )

    joined = local.join(carry, [*keys, BLOCK], "left")
    same_segment = F.lit(True)
    for c in seg:
        same_segment = same_segment & (F.col(c) == F.col(f"_carry.{c}"))
    out = joined.select(
        *[F.col(c) for c in df.columns if c not in names],
        *([] if BLOCK in df.columns else [F.col(BLOCK)]),
        *[
            (
                F.col(f"_l_{n}")
                + F.coalesce(F.when(same_segment, F.col(f"_carry._c_{n}")), F.lit(0))
            ).alias(n)
            for n in names
        ],
    )
    return out


def next_values(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    name: str,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Add ``name``: ``value`` of the key's next row in order, null on its last row.

    ``value`` must not be null; a struct can hold several columns and nulls.
    The last row of a block takes the first value of the key's next block,
    from a table with one row per block.
    """
    d = df if BLOCK in df.columns else cluster_blocks(df, keys, order, block_width)
    d = d.withColumn("_value", value)
    local = d.withColumn("_next", F.lead("_value").over(Window.partitionBy(*keys, BLOCK).orderBy(order)))
    heads = d.groupBy(*keys, BLOCK).agg(F.min_by("_value", order).alias("_head")).repartition(*keys)
    after = heads.select(*keys, BLOCK, F.lead("_head").over(Window.partitionBy(*keys).orderBy(BLOCK)).alias("_after"))
    joined = local.join(after, [*keys, BLOCK], "left")
    return joined.select(*df.columns, *([] if BLOCK in df.columns else [BLOCK]), F.coalesce("_next", "_after").alias(name))


def plain_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Mapping[str, Column],
    segment: Sequence[str] = (),
) -> DataFrame:
    """The same sums with one window per key: the direct formulation.

    Kept as the direct formulation that tests compare ``running_sums`` with; it puts each key in
    one task, so it is not used by the jobs.
    """
    w = (
        Window.partitionBy(*keys, *segment).orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    names = list(values)
    return df.select(
        *[c for c in df.columns if c not in names],
        *[F.sum(F.coalesce(values[n].cast("long"), F.lit(0))).over(w).alias(n) for n in names],
    )
