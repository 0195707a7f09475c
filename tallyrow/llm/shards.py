"""Pack documents into shards of near-equal size without splitting groups.

Copies of one text form a group that must stay together. Large groups are
packed one by one. Small groups are first bundled by a hash of their text, so
that the number of items to pack depends on the number of shards and not on
the number of documents. Items enter in order of size, each into the fullest
shard that still has room (best fit decreasing).
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrow.llm.tables import read, written

#: Small groups are bundled into this many items per shard; larger groups than a bundle's mean size are items of their own.
BUNDLES_PER_SHARD = 256
#: Rows of a shard are numbered in this many slices, so no task numbers a whole shard.
SLICES = 256


class RoomTree:
    """Free room of the open shards, in a balanced two-level search tree."""

    BLOCK = 64

    def __init__(self) -> None:
        self.blocks: list[list[tuple[int, int]]] = []

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        at = min(bisect_left(self.blocks, entry, key=lambda b: b[-1]), len(self.blocks) - 1)
        if at < 0:
            self.blocks.append([entry])
            return
        block = self.blocks[at]
        insort(block, entry)
        if len(block) > self.BLOCK:
            half = len(block) // 2
            self.blocks[at : at + 1] = [block[:half], block[half:]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least room that is at least ``size``."""
        at = bisect_left(self.blocks, (size, -1), key=lambda b: b[-1])
        if at == len(self.blocks):
            return None
        block = self.blocks[at]
        found = block.pop(bisect_left(block, (size, -1)))
        if not block:
            del self.blocks[at]
        return found


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Shard of each item (given in order of falling size); opens as few as it can."""
    tree, shards, opened = RoomTree(), [], 0
    for size in sizes:
        room, shard = tree.take_tightest(size) or (max(capacity, size), opened)
        opened += shard == opened
        tree.add(room - size, shard)
        shards.append(shard)
    return shards


def pack(sizes: list[int], n_shards: int) -> list[int]:
    """Shards 0 to ``n_shards - 1`` for items in order of falling size.

    An item larger than an even share of what is left gets a shard of its own.
    The rest is packed with the least capacity that needs no further shard.
    """
    total, alone = sum(sizes), 0
    while alone < min(len(sizes), n_shards - 1) and sizes[alone] * (n_shards - alone) >= total:
        total -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], n_shards - alone
    low = max(-(-total // free), rest[0] if rest else 0)
    high = low + (rest[0] if rest else 0)
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(rest, middle), default=0) < free:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + s for s in best_fit(rest, high))]


def assign(docs: DataFrame, n_shards: int, bundles_per_shard: int = BUNDLES_PER_SHARD) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    A row's size is the number of UTF-8 bytes of its text plus 1. Equal texts
    share a shard; null texts form one group, apart from the empty ones.
    ``slot`` numbers a shard's rows from 0. Repeated rows each get a slot.
    """
    text = F.col("text").cast("binary")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.coalesce(F.unhex(F.md5(text)), F.lit(b"null")).alias("_group"),
    )
    rows = written(rows, "shard-rows")
    n_bundles = n_shards * bundles_per_shard
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("_group"), F.lit(n_bundles))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"))
    large = F.col("size") * n_bundles > total  # fewer than n_bundles groups can be
    items = groups.groupBy(
        F.when(large, F.col("_group")).alias("_group"), F.when(~large, bundle).alias("_bundle")
    ).agg(F.sum("size").alias("size"))
    sized = sorted(items.collect(), key=lambda r: (-r["size"], r["_bundle"] if r["_bundle"] is not None else -1, bytes(r["_group"] or b"")))
    places = [(r["_group"], r["_bundle"], s) for r, s in zip(sized, pack([r["size"] for r in sized], n_shards), strict=True)]
    spark = docs.sparkSession
    key = T.StructType([T.StructField("_group", T.BinaryType()), T.StructField("_bundle", T.LongType()), T.StructField("shard", T.IntegerType())])
    placed = spark.createDataFrame(places, key)
    own = placed.where("_group IS NOT NULL").select("_group", F.col("shard").alias("_own"))
    shared = placed.where("_group IS NULL").select("_bundle", F.col("shard").alias("_shared"))
    # both tables have at most two rows per bundle
    sharded = (
        rows.withColumn("_bundle", bundle)
        .join(F.broadcast(own), "_group", "left").join(F.broadcast(shared), "_bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    )
    return number_rows(sharded)


def number_rows(sharded: DataFrame, slices: int = SLICES) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard.

    Rows are numbered within hashed slices of a shard; the counts of the
    slices before give each slice's first number.
    """
    rows = sharded.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slices)))
    counts = rows.groupBy("shard", "_slice").count()
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    place = Window.partitionBy("shard", "_slice").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("_row", F.row_number().over(place))
    return numbered.join(first, ["shard", "_slice"]).select(*sharded.columns, (F.col("_first") + F.col("_row") - 1).alias("slot"))


def shard_documents(spark: SparkSession, root: str, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document; shards hold near-equal numbers of bytes."""
    placed = assign(read(spark, root, "documents"), n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
