"""Link documents whose sets of word shingles are similar, by PartEnum signatures.

Sets of at least the wanted Jaccard similarity and of a known size differ in
at most k shingles. Shingles are dealt by hash into parts, more than k / 2 of
them, so two such sets differ by one shingle at most in some part. Each part
is dealt again into three, and every choice of two of the three is hashed to a
signature: one of them avoids the difference and is equal for both sets.
Sizes fall into bands; a set signs for its own band and the one below, so that
every possible pair meets in a band and none is lost.

Sets that share a signature are candidates, which are verified on their exact
shingles. In large groups (many near copies of one text) members are compared
with one other first; only members that are still in different components are
compared further, block by block in separate tasks. Links are never all listed, and no component is missed.

Equal sets are one node, known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.llm.components import components, merged
from tallyrow.llm.tables import read, written
from tallyrow.llm.words import BLANKS, LOWER, flat_bytes, mix, signed, span_hashes, text_chunks, word_spans

#: Groups up to this size have all their pairs compared at once.
SMALL_GROUP = 4
#: Bytes of text whose signatures travel together; they take about 40 times as much memory.
SIGNED_BYTES = 1 << 20
#: Bits of a sketch, and pairs of sketches compared at once.
SKETCH_BITS = 1024
COMPARED = 1 << 19
#: Members of a large group that one task compares with as many others, about.
BLOCK = 2048


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and where each row's begin.

    Words are lower-cased for A-Z. A row with fewer words than ``size`` has all
    of them as its one shingle; a row without words has none.
    """
    data, starts = flat_bytes(texts)
    data = LOWER[data]
    first, end, row = word_spans(data, starts, BLANKS)
    words = span_hashes(data, first, end)
    counts = np.bincount(row, minlength=len(texts))
    total, n = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for shift in range(min(size, max(len(words), 1))):
        inside = np.zeros(len(words), bool)
        inside[: len(words) - shift] = row[: len(words) - shift] == row[shift:]
        at = np.flatnonzero(inside)
        total[at] = mix(total[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + shift])
        n[at] += np.uint64(1)
    place = np.arange(len(words)) - (np.cumsum(counts) - counts)[row]
    keep = (n == size) | ((place == 0) & (counts[row] < size))
    shingles, owner = total[keep], row[keep]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_ids(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1:])
    return signed(mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)))


def bands(longest: int, percent: int) -> np.ndarray:
    """Lower edge of each size band, up to past ``longest``."""
    edges = [1]
    while edges[-1] <= longest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def signatures(shingles: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of the sets, and the set that each belongs to."""
    sizes = np.diff(starts)
    if not len(shingles):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    edges = bands(int(sizes.max()), percent)
    own_band = np.searchsorted(edges, sizes, side="right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = mix(shingles + np.uint64(7))
    third = (spread >> np.uint64(40)) % np.uint64(3)
    pieces = [((shingles >> np.uint64(s)) & np.uint64((1 << 22) - 1)).astype(np.float64) for s in (0, 21, 42)]
    found, owners = [], []
    for below in (0, 1):
        band = own_band - below
        signs = (band >= 0) & (sizes > 0)
        top = edges[np.maximum(band, 0) + 1] - 1
        differ = top * (100 - percent) // percent  # the most shingles that a pair of this band differs in
        base = differ // 2 + 1
        spare = np.where(base >= 8, 2 + base // 8, 0)  # more good parts than a set has empty ones
        parts = np.where(signs, np.where(differ == 0, 1, base + spare), 0)
        offset = np.cumsum(parts) - parts
        cells = int(parts.sum())
        used = signs[owner]
        who = owner[used]
        part = offset[who] + ((spread[used] & np.uint64(0xFFFFFFFF)) % parts[who].astype(np.uint64)).astype(np.int64)
        cell = part * 3 + third[used].astype(np.int64)
        counts = np.bincount(cell, minlength=cells * 3).reshape(-1, 3)
        # sums of three pieces of each hash stay exact as floats
        sums = np.zeros((cells, 3), np.uint64)
        for i, piece in enumerate(pieces):
            sums += np.bincount(cell, weights=piece[used], minlength=cells * 3).reshape(-1, 3).astype(np.uint64) * np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)[i])
        set_of = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(cells) - offset[set_of]
        label = mix((band[set_of] * (1 << 32) + number * 4).astype(np.uint64))
        left_counts = counts.sum(axis=1, keepdims=True) - counts
        left = mix(mix(sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums + left_counts.astype(np.uint64)) + label[:, None] + np.arange(3, dtype=np.uint64))
        empty = left_counts == 0
        n_sparse = np.bincount(set_of, weights=empty.any(axis=1), minlength=len(sizes))
        keep = ~empty | (n_sparse >= spare)[set_of][:, None]
        keep[(differ == 0)[set_of]] = False  # only equal sets are similar there, and those are one node
        found.append(left[keep])
        owners.append(np.broadcast_to(set_of[:, None], keep.shape)[keep])
    return np.concatenate(found), np.concatenate(owners)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node`` (the set's id; null without shingles) per row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, starts = shingle_sets(chunk.column("text"), size)
            n = np.diff(starts)
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(n), pa.array(set_ids(shingles, starts), mask=n == 0)], ["doc_id", "n_shingles", "node"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, n_shingles long, node long")


def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Nodes that share a signature: pairs ``a``, ``b``; for large groups ``sign``, ``a`` per member."""
    n_buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=SIGNED_BYTES):
            shingles, starts = shingle_sets(chunk.column("text"), size)
            nodes, one = np.unique(set_ids(shingles, starts), return_index=True)
            node_of_row = np.full(len(starts) - 1, -1)
            node_of_row[one] = np.arange(len(nodes))
            signs, rows = signatures(shingles, starts, percent)
            owner = node_of_row[rows]
            signs, owner = signs[owner >= 0], owner[owner >= 0]
            bucket = (signs % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            signs, owner, bucket = signs[order] >> np.uint64(16), owner[order], bucket[order]
            filled, at = np.unique(bucket, return_index=True)
            out = []
            for b, x, y in zip(filled.tolist(), at.tolist(), [*at[1:].tolist(), len(bucket)], strict=True):
                present, local = np.unique(owner[x:y], return_inverse=True)
                out.append((b, nodes[present].tobytes(), signs[x:y].astype("<u4").tobytes(), (signs[x:y] >> np.uint64(32)).astype("<u2").tobytes(), local.astype("<u4" if len(present) > 65535 else "<u2").tobytes()))
            if out:
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["bucket", "nodes", "low", "high", "owner"])

    def groups_in(rows: list[dict]) -> pa.RecordBatch:
        signs, nodes = [], []
        for r in rows:
            low, high = np.frombuffer(r["low"], "<u4").astype(np.uint64), np.frombuffer(r["high"], "<u2").astype(np.uint64)
            own = np.frombuffer(r["owner"], "<u2" if len(r["owner"]) == 2 * len(low) else "<u4")
            signs.append(low | (high << np.uint64(32)))
            nodes.append(np.frombuffer(r["nodes"], np.int64)[own])
        sign, node = np.concatenate(signs), np.concatenate(nodes)
        order = np.lexsort((node, sign))
        sign, node = sign[order], node[order]
        new = np.append(True, (sign[1:] != sign[:-1]) | (node[1:] != node[:-1]))
        sign, node = sign[new], node[new]
        heads = np.flatnonzero(np.append(True, sign[1:] != sign[:-1]))
        sizes = np.diff(np.append(heads, len(sign)))
        n, head = np.repeat(sizes, sizes), np.repeat(heads, sizes)
        a, b, s = [], [], []
        for shift in range(1, SMALL_GROUP):
            at = np.arange(len(sign) - shift)
            at = at[(head[at] == head[at + shift]) & (n[at] <= SMALL_GROUP)]
            a.append(node[at])
            b.append(node[at + shift])
            s.append(np.zeros(len(at), np.int64))
        large = np.flatnonzero(n > SMALL_GROUP)
        a, b = np.concatenate([*a, node[large]]), np.concatenate([*b, node[head[large]]])
        s = np.concatenate([*s, signed(mix(sign[large] + np.uint64(rows[0]["bucket"] << 48)))])
        pairs = np.unique(np.stack((a, b, s), axis=1), axis=0) if len(a) else np.zeros((0, 3), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2], mask=pairs[:, 2] == 0)], ["a", "b", "sign"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                if held and held[0]["bucket"] != row["bucket"]:
                    yield groups_in(held)
                    held = []
                held.append(row)
        if held:
            yield groups_in(held)

    packed = docs.select("text").mapInArrow(sign, "bucket int, nodes binary, low binary, high binary, owner binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(group, "a long, b long, sign long")


def _shingles_of(docs: DataFrame, sets: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node``, its size, a sketch and its sorted shingle hashes, for the given nodes only.

    Bit i of the sketch tells whether an odd number of shingles falls on i.
    """
    one_doc = sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(one_doc, "doc_id", "left_semi")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=1 << 19):
            shingles, starts = shingle_sets(chunk.column("text"), size)
            n = np.diff(starts)
            packed = [shingles[x:y].tobytes() for x, y in zip(starts[:-1], starts[1:], strict=True)]
            bit = np.repeat(np.arange(len(n)), n) * SKETCH_BITS + (shingles % np.uint64(SKETCH_BITS)).astype(np.int64)
            odd = np.bincount(bit, minlength=len(n) * SKETCH_BITS).reshape(-1, SKETCH_BITS) % 2 == 1
            sketches = [x.tobytes() for x in np.packbits(odd, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(shingles, starts)), pa.array(n), pa.array(sketches, pa.binary()), pa.array(packed, pa.binary())], ["node", "n", "sketch", "shingles"])

    return texts.mapInArrow(find, "node long, n long, sketch binary, shingles binary").dropDuplicates(["node"])


def _verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    possible = 100 * F.least(F.octet_length("x"), F.octet_length("y")) >= percent * F.greatest(F.octet_length("x"), F.octet_length("y"))
    return both.where(possible).mapInArrow(test, "a long, b long")


def similar_components(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of all nodes that have a similar other node."""
    found = written(_groups(docs, size, percent), "signature-groups", tidy=True)
    pairs = found.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    members = found.where("sign IS NOT NULL").select("sign", F.col("a").alias("node"))
    nodes = found.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    shingles = written(_shingles_of(docs, sets, nodes, size), "shingles", tidy=True)
    roots = components(_verified(pairs, shingles, percent))
    for closest in (True, False):
        placed = members.join(roots, "node", "left").select("sign", "node", F.coalesce("root", "node").alias("root"))
        apart = _cells(placed, shingles.select("node", "sketch", "n"))
        roots = merged(roots, _verified(_still_apart(apart, percent, closest).distinct(), shingles, percent))
    return roots


def _cells(placed: DataFrame, sketches: DataFrame, block: int = BLOCK) -> DataFrame:
    """Groups of several components, dealt into cells (``sign``, ``i``, ``j``) of about two blocks at most.

    Every pair across components has a member outside the group's largest one.
    Blocks of these members (``asks``) meet all blocks of the group, each in a
    cell of its own.
    """
    parts = placed.groupBy("sign", "root").agg(F.count("*").alias("size"))
    groups = parts.groupBy("sign").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("members"), F.count("*").alias("parts")).where("parts > 1")
    dealt = groups.select("sign", F.col("main.root").alias("main"), F.ceil(F.col("members") / block).alias("blocks"), F.ceil((F.col("members") - F.col("main.size")) / block).alias("asking"))
    members = placed.join(dealt, "sign").join(sketches, "node")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count))
    kept = ("sign", "node", "root", "n", "sketch")
    rest = members.select(*kept, every("asking").alias("i"), own("blocks", 1).alias("j"), F.lit(False).alias("asks"))
    asking = members.where("root != main").select(*kept, own("asking", 2).alias("i"), every("blocks").alias("j"), F.lit(True).alias("asks"))
    return rest.union(asking)


def _still_apart(cells: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs in one group but in different components that may be similar.

    Sketches tell most other pairs apart: two sketches never differ in more
    bits than their sets differ in shingles. With ``closest``, each member gets
    only its nearest partner.
    """

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        sign, node, root, n, asks = (table.column(c).to_numpy() for c in ("sign", "node", "root", "n", "asks"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
        asking, rest = np.flatnonzero(asks), np.flatnonzero(~asks)
        step = max(1, COMPARED // max(len(rest), 1))
        for at in range(0, len(asking) if len(rest) else 0, step):
            rows = asking[at : at + step]
            differ = sum(np.bitwise_count(sketch[rows, i][:, None] ^ sketch[None, rest, i]).astype(np.int64) for i in range(sketch.shape[1]))
            small, large = np.minimum(n[rows][:, None], n[rest]), np.maximum(n[rows][:, None], n[rest])
            possible = (root[rows][:, None] != root[rest]) & ((100 + percent) * differ <= (100 - percent) * (small + large)) & (100 * small >= percent * large)
            if closest:
                y = np.where(possible, differ, 1 << 40).argmin(axis=1)
                x = np.flatnonzero(possible[np.arange(len(rows)), y])
                y = y[x]
            else:
                x, y = np.nonzero(possible)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (sign[rows[x]], node[rows[x]], node[rest[y]], differ[x, y])], ["sign", "a", "b", "differ"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = np.stack([held.column(c).to_numpy() for c in ("sign", "i", "j")])
            heads = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if held.num_rows else []
            for x, y in zip(heads[:-1], heads[1:], strict=True):
                yield from compare(held.slice(x, y - x))
            held = held.slice(heads[-1]) if len(heads) else None
        if held is not None:
            yield from compare(held)

    found = cells.repartition("sign", "i", "j").sortWithinPartitions("sign", "i", "j").mapInArrow(run, "sign long, a long, b long, differ long")
    if closest:  # of all blocks
        found = found.groupBy("sign", "a").agg(F.min(F.struct("differ", "b")).alias("nearest")).select("a", "nearest.b")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def link_similar(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Rows link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent``; the component is named by the smallest
    ``doc_id`` in it. Null texts and texts without words link with nothing.
    Repeated rows are returned as often as they occur. A text that only rows
    without an id have links with equal texts alone. Other columns are left out.
    """
    sets = written(_sets(docs, size), "shingle-sets")
    roots = similar_components(docs, sets, size, percent)
    rooted = sets.where("node IS NOT NULL").join(roots, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    # written, so that the join below only reads and Spark can split a very large component over tasks
    smallest = written(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "smallest-ids")
    linked = rooted.join(smallest, "root").select("doc_id", "n_shingles", "component_id")
    return linked.union(sets.where("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of each component stays.

    Rows that repeat an id count as one document. Rows without an id all stay.
    """
    copies = link_similar(docs, size, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return link_similar(read(spark, root, "documents"))
