"""Link vectors of one label that point the same way, with an inverted multi-index.

1. Equal vectors become one node with a count, so copies are compared once.
2. Each half of a vector has its own codebook, learned from a bounded sample.
   A pair of code words is a cell of a grid; every node lies in one cell.
3. Each node asks the cells around it, nearest first by the summed distance of
   both halves (a multi-sequence traversal). How far it goes is measured: as
   far as needed to meet the wanted share of sample vectors turned by exactly
   the widest angle that still links.
4. Nodes in the cells asked are compared exactly, in double precision.

A row of the grid (one code word of the first half) is the unit of exchange, so
a vector travels once per row, not once per cell; rows are few and cells many.
Long rows are cut into blocks of bounded size. Of two cells only the first asks
the second, so a pair meets once and both sides count it, without a list of
pairs. Connected nodes are handed on as links to one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrow.llm.components import components
from tallyrow.llm.tables import read, written

COSINE = 0.98
#: Share of the partners at the widest angle that a node has to meet.
RECALL = 0.999
#: Vectors that the codebooks are fitted on, about.
SAMPLE = 20_000
#: Nodes of one label that a cell should hold, about.
CELL_NODES = 16
#: Rows of the grid, at least.
GRID_ROWS = 8
#: Bytes of vectors in a block of a grid row, which a task holds at once.
BLOCK_BYTES = 32 << 20
#: Nodes that ask at once.
ASKING = 1024

KEY = ("label", "h1", "h2")


@dataclass
class Grid:
    """Code words of both halves, and how much farther than its own cell a node asks."""

    words: tuple[np.ndarray, np.ndarray]
    reach: float

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half to its code words, less that of the nearest."""
        found = []
        for half, words in zip(np.split(vectors, [vectors.shape[1] // 2], axis=1), self.words, strict=True):
            far = (words**2).sum(axis=1) - 2 * half @ words.T
            found.append(far - far.min(axis=1, keepdims=True))
        return found


def _code_words(points: np.ndarray, count: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Means of ``count`` groups of near points."""
    words = points[random.choice(len(points), count, replace=False)]
    for _ in range(rounds):
        own = ((words**2).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)
        order = np.argsort(own, kind="stable")
        filled, first = np.unique(own[order], return_index=True)
        words = words.copy()
        words[filled] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(points)))[:, None]
    return words


def fit_grid(sample: np.ndarray, rows: int, columns: int, cosine: float = COSINE, recall: float = RECALL) -> Grid:
    """A grid of about ``rows`` by ``columns`` cells for unit vectors like those of ``sample``."""
    random = np.random.default_rng(0)
    counts = [min(n, max(1, len(sample) // 8)) for n in (rows, columns)]
    halves = np.split(sample, [sample.shape[1] // 2], axis=1)
    grid = Grid(tuple(_code_words(half, n, random) for half, n in zip(halves, counts, strict=True)), 0.0)
    turn = random.standard_normal(sample.shape)
    turn -= (turn * sample).sum(axis=1, keepdims=True) * sample
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    partners = cosine * sample + (1 - cosine**2) ** 0.5 * turn
    excess = sum(own[np.arange(len(sample)), near.argmin(axis=1)] for own, near in zip(grid.distances(sample), grid.distances(partners), strict=True))
    grid.reach = float(np.quantile(excess, recall)) + 1e-9
    return grid


def _unit(column: pa.Array, width: int, dtype: str) -> np.ndarray:
    """Packed vectors as unit vectors in double precision; short ones end in zeros."""
    found = np.zeros((len(column), width))
    for row, value in zip(found, column, strict=True):
        values = np.frombuffer(value.as_buffer(), dtype)
        row[: len(values)] = values
    found /= np.abs(found).max(axis=1, keepdims=True)  # no square may overflow
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _packed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the vector as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            pieces = np.split(lists.flatten().to_numpy(), lists.value_lengths().to_numpy().cumsum()[:-1]) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "label", "copies")), pa.array([p.tobytes() for p in pieces], pa.binary())], ["node", "label", "copies", "vector"])

    return nodes.select("node", "label", "copies", "vector").mapInArrow(pack, "node long, label string, copies long, vector binary")


def _asked(nodes: DataFrame, grid: Grid, width: int, dtype: str) -> DataFrame:
    """Each node once at ``home``, its own cell; then once per grid row that it asks, with the ``cells`` in it."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ASKING):
                part = batch.slice(start, ASKING)
                first, second = grid.distances(_unit(part.column("vector"), width, dtype))
                own_row, own_cell = first.argmin(axis=1), second.argmin(axis=1)
                node, row = np.nonzero((first <= grid.reach) & (np.arange(first.shape[1]) >= own_row[:, None]))
                # in every row, cells are asked in order of distance while both halves stay within reach
                order = np.argsort(second, axis=1)
                near = np.take_along_axis(second, order, axis=1)[node] <= (grid.reach - first[node, row])[:, None]
                near &= (row > own_row[node])[:, None] | (order[node] >= own_cell[node][:, None])
                owner = np.concatenate((np.arange(len(first)), node))
                asks = np.arange(len(owner)) >= len(first)
                place = np.concatenate((own_row, row))
                sizes = np.concatenate((np.zeros(len(first), np.int64), near.sum(axis=1)))
                cells = pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()), pa.int32()), pa.array(order[node][near], pa.int32()))
                home = np.where(place == own_row[owner], own_cell[owner], -1)
                rows = part.take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(place, pa.int32()), pa.array(asks), pa.array(home, pa.int32()), cells],
                    [*rows.schema.names, "row", "asks", "home", "cells"])

    return nodes.mapInArrow(route, "node long, label string, copies long, vector binary, row int, asks boolean, home int, cells array<int>")


def _joined(near: np.ndarray) -> np.ndarray:
    """For a table of links between rows and columns: per row, then per column, one column connected to it."""
    n_rows, n_columns = near.shape
    label = np.arange(n_columns)
    while True:
        rows = np.where(near, label, n_columns).min(axis=1, initial=n_columns)
        columns = np.minimum(label, np.where(near, rows[:, None], n_columns).min(axis=0, initial=n_columns))
        if (columns == label).all():
            return np.concatenate((rows, columns))
        label = columns


def _compared(asking: pa.Table, held: pa.Table, width: int, dtype: str, cosine: float) -> Iterator[pa.RecordBatch]:
    """Partners in ``held`` of the nodes in ``asking``: how many, and a node that each is connected to."""
    own, home = held.column("home").to_numpy(), asking.column("home").to_numpy()
    lists = asking.column("cells").combine_chunks()
    owner, wanted = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    q, b = (_unit(t.column("vector").combine_chunks(), width, dtype) for t in (asking, held))
    q_node, b_node = asking.column("node").to_numpy(), held.column("node").to_numpy()
    q_copies, b_copies = asking.column("copies").to_numpy(), held.column("copies").to_numpy()
    order, b_order = np.argsort(wanted, kind="stable"), np.argsort(own, kind="stable")
    nodes, counts, roots = [], [], []
    for cell in np.unique(own):
        who = owner[order[slice(*np.searchsorted(wanted[order], (cell, cell + 1)))]]
        base = b_order[slice(*np.searchsorted(own[b_order], (cell, cell + 1)))]
        for at in range(0, len(who), ASKING):
            some = who[at : at + ASKING]
            near = (q[some] @ b[base].T >= cosine) & (q_node[some][:, None] != b_node[base])
            x, y = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if len(x):
                nodes += [q_node[some[x]], b_node[base[y]]]
                # within one cell both nodes ask, so each counts for itself
                asked_back = np.where(home[some] == cell, 0, q_copies[some])
                counts += [near[x] @ b_copies[base], asked_back @ near[:, y]]
                roots.append(b_node[base[y]][_joined(near[np.ix_(x, y)])])
    if nodes:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (nodes, counts, roots)], ["node", "n", "root"])


def _partners(asked: DataFrame, width: int, dtype: str, cosine: float) -> DataFrame:
    """``node``, ``n`` partners found in one block of the grid, and ``root``, a node connected to it."""
    place = ("label", "row", "block")
    sizes = asked.where("NOT asks").groupBy("label", "row").agg(F.ceil(F.count("*") * (8 * width) / BLOCK_BYTES).alias("blocks"))
    dealt = asked.join(sizes, ["label", "row"])
    block = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks")))
    dealt = dealt.select("label", "row", F.explode(block).alias("block"), "asks", "home", "cells", "node", "copies", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        key = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = list(zip(*(table.column(c).to_pylist() for c in (*place, "asks")), strict=True))
            heads = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            for x, y in zip(heads, [*heads[1:], len(keys)], strict=True):
                if keys[x][:3] != key:
                    held, key = [], keys[x][:3]
                if keys[x][3] and held:
                    yield from _compared(table.slice(x, y - x), pa.concat_tables(held), width, dtype, cosine)
                elif not keys[x][3]:
                    held.append(table.slice(x, y - x))

    ordered = dealt.repartition(*place).sortWithinPartitions(*place, "asks")
    return ordered.mapInArrow(compare, "node long, n long, root long")


def link_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors link if their labels are equal and their cosine is at least
    ``cosine``. Rows without a label, and vectors that are null, empty, zero or
    have a component that is null or not finite, link with nothing. Vectors of
    different lengths are compared as if the shorter one ended in zeros.
    Repeated rows link with each other like different ones. Other columns are
    left out.
    """
    single = vectors.schema["embedding"].dataType.elementType == T.FloatType()
    dtype, kind = ("<f4", "float") if single else ("<f8", "double")
    vector = F.col("embedding").cast(f"array<{kind}>")
    usable = F.col("label").isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.when(usable, vector).alias("vector"))
    ids = rows.select("vec_id", "label", F.xxhash64(F.lit(1), "vector").alias("h1"), F.xxhash64(F.lit(2), "vector").alias("h2"), F.col("vector").isNotNull().alias("usable"))
    nodes = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    known = written(nodes.withColumns({"h1": F.xxhash64(F.lit(1), "vector"), "h2": F.xxhash64(F.lit(2), "vector"), "node": F.coalesce("node", F.lit(-1))}), "vector-nodes")
    total, largest, width = known.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).agg(F.sum("n"), F.max("n"), F.max("width")).first()
    alone = ids.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not total:
        return alone.withColumn("kept", F.lit(True))
    share = min(1.0, SAMPLE / total)
    picked = _packed(known.where(F.pmod(F.xxhash64("h1", "h2"), F.lit(1 << 30)) <= int(share * (1 << 30)))).toArrow()
    sample = _unit(picked.column("vector").combine_chunks(), width, dtype) if picked.num_rows else np.eye(1, width)
    grid_rows = max(GRID_ROWS, 2 * largest * 8 * width // BLOCK_BYTES)
    grid = fit_grid(sample, grid_rows, -(-largest // (grid_rows * CELL_NODES)), cosine, recall)
    found = written(_partners(_asked(_packed(known), grid, width, dtype), width, dtype, cosine), "vector-partners")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = known.select(*KEY, "node", "copies").join(counts, "node", "left").join(roots, "node", "left")
    linked = linked.select(*KEY, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    both = ids.where("usable").join(linked, list(KEY)).select("vec_id", "n_links", "component_id").union(alone)
    return both.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.98."""
    return link_vectors(read(spark, root, "embeddings"))
