"""Find benchmark phrases in training documents with an FM-index per shard.

A phrase is a window of consecutive words of a benchmark item. Every task cuts
its documents into shards of a few megabytes. A shard keeps the stretches in
which all neighbouring words are also neighbours in some phrase, sorts their
suffixes and holds the last column of that order in a wavelet tree. All
phrases are searched backwards at once, word by word, and their places come
from sampled suffix positions.

Phrases are sent to the tasks in blocks of bounded size. After a few blocks the
result so far is written and they are dropped, so memory does not grow with the
benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.llm.repeats import runs_of
from tallyrow.llm.suffixes import sort_by_doubling
from tallyrow.llm.tables import read, written
from tallyrow.llm.words import LOWER, PUNCTUATION, flat_bytes, span_hashes, text_chunks, word_spans

WINDOW = 10
#: Benchmark text that one block of phrases comes from.
BLOCK_BYTES = 8 << 20
#: Blocks that a task searches one after the other before the result is written.
BLOCKS_AT_ONCE = 4
#: Every so many suffix positions are kept for locating.
SAMPLE = 8


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every lower-cased word, and where each row's words begin."""
    data, starts = flat_bytes(texts)
    data = LOWER[data]
    first, end, row = word_spans(data, starts, PUNCTUATION)
    return span_hashes(data, first, end), first, end, np.searchsorted(row, np.arange(len(texts) + 1))


@dataclass
class Phrases:
    """Different phrases of one length: their words, and the items each is in."""

    words: np.ndarray
    items: list[list[str]]


def phrases(items: list[tuple[str, str | None]], window: int) -> list[Phrases]:
    """The windows of all items, by length; a short item is one phrase."""
    words, _, _, starts = hashed_words(pa.array([t for _, t in items], pa.string()))
    by_length: dict[int, dict[tuple[int, ...], set[str]]] = {}
    for (item, _), a, b in zip(items, starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        size = min(window, b - a)
        for at in range(a, b - size + 1 if size else a):
            by_length.setdefault(size, {}).setdefault(tuple(words[at : at + size].tolist()), set()).add(item)
    return [Phrases(np.array(list(found), np.uint64), [sorted(i) for i in found.values()]) for found in by_length.values()]


class WaveletTree:
    """Ranks of symbols in a text, over its bits from the highest down."""

    def __init__(self, text: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (text >> shift) & 1 == 1
            self.levels.append((shift, int((~ones).sum()), np.concatenate(([0], np.cumsum(ones)))))
            text = np.concatenate((text[~ones], text[ones]))
        self.sorted = text

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start = np.zeros(len(at), np.int64)
        for shift, zeros, ones in self.levels:
            up = (symbol >> shift) & 1 == 1
            at, start = (np.where(up, zeros + ones[x], x - ones[x]) for x in (at, start))
        return at - start


class Index:
    """FM-index of a text of symbols from 1 up."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        text = np.append(text, 0)
        order = sort_by_doubling(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(n_symbols).bit_length()))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))))
        self.sampled = order % SAMPLE == 0
        self.positions = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def search(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and position of every occurrence; ``wanted`` has a phrase per row."""
        live = np.arange(len(wanted))
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(self.last))
        for column in range(wanted.shape[1] - 1, -1, -1):
            symbol = wanted[live, column]
            low = self.before[symbol] + self.tree.rank(symbol, low)
            high = self.before[symbol] + self.tree.rank(symbol, high)
            some = low < high
            live, low, high = live[some], low[some], high[some]
        sizes = high - low
        phrase = np.repeat(live, sizes)
        row = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        steps, open_rows = np.zeros(len(row), np.int64), np.flatnonzero(~self.sampled[row])
        while len(open_rows):  # walk back to a sampled suffix
            symbol = self.last[row[open_rows]]
            row[open_rows] = self.before[symbol] + self.tree.rank(symbol, row[open_rows])
            steps[open_rows] += 1
            open_rows = open_rows[~self.sampled[row[open_rows]]]
        return phrase, self.positions[self.sample_rank[row]] + steps


class Searcher:
    """Finds the phrases of one block in batches of hashed words."""

    def __init__(self, blocks: list[Phrases]):
        self.blocks = blocks
        self.vocabulary = np.unique(np.concatenate([b.words.ravel() for b in blocks]))
        self.symbols = [np.searchsorted(self.vocabulary, b.words) + 1 for b in blocks]
        size = len(self.vocabulary) + 1
        pairs = [s[:, :-1].ravel() * size + s[:, 1:].ravel() for s in self.symbols]
        self.neighbours = np.unique(np.concatenate(pairs))
        self.shortest = min(b.words.shape[1] for b in blocks)

    def find(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Phrases]]:
        """Phrase and first word of all occurrences, per phrase length."""
        if not len(words):
            return
        size = len(self.vocabulary)
        at = np.minimum(np.searchsorted(self.vocabulary, words), size - 1)
        symbol = np.where(self.vocabulary[at] == words, at + 1, 0)
        pair = symbol[:-1] * (size + 1) + symbol[1:]
        near = np.minimum(np.searchsorted(self.neighbours, pair), max(len(self.neighbours) - 1, 0))
        joined = (self.neighbours[near] == pair) if len(self.neighbours) else np.zeros(len(pair), bool)
        edges = starts[(starts > 0) & (starts < len(words))]
        joined[edges - 1] = False
        # stretches of words in which every neighbouring pair is known
        cuts = np.flatnonzero(~joined) + 1
        first, end = np.concatenate(([0], cuts)), np.append(cuts, len(words))
        useful = (end - first >= self.shortest) & (symbol[first] > 0)
        first, end = first[useful], end[useful]
        if not len(first):
            return
        sizes = end - first + 1  # with a gap after each stretch
        offsets = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(offsets, sizes) + np.repeat(first, sizes)
        gap = np.zeros(len(place), bool)
        gap[offsets + sizes - 1] = True
        text = np.where(gap, size + 1, symbol[np.minimum(place, len(words) - 1)])
        index = Index(text, size + 1)
        present = np.zeros(size + 2, bool)
        present[text] = True
        for block, symbols in zip(self.blocks, self.symbols, strict=True):
            possible = np.flatnonzero(present[symbols].all(axis=1))
            phrase, position = index.search(symbols[possible])
            yield possible[phrase], place[position], block


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, cut: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items`` for every row.

    ``hits`` holds the stretches of words (first, end) that lie in a phrase,
    merged where they touch; ``items`` the ids of the items found, as sorted
    strings. Null texts have no words. Items without words have no phrases, and
    items without an id are named by an empty string. Columns of ``docs`` with
    these names are replaced; repeated rows are each searched. With ``cut``, the
    result is that of ``without_hits`` on these rows.

    A task searches its blocks, and cuts, in one Python worker: each worker takes
    memory of its own, and keeps some while it waits for the next task.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    found = docs.drop("n_words", "hits", "items").withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<array<long>>"), "items": F.array().cast("array<string>")})
    schema = found.schema
    sent = []
    for block in range(n_blocks):
        if len(sent) == BLOCKS_AT_ONCE:  # no task holds more blocks than these
            found = written(found.mapInArrow(_in_turn([_search_with(s) for s in sent]), schema), "benchmark-hits")
            for old in sent:
                old.unpersist()
            sent = []
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        listed = phrases([(r["item"], r["text"]) for r in rows], window)
        sent.append(spark.sparkContext.broadcast(Searcher(listed) if listed else None))
    steps = [_search_with(s) for s in sent]
    if cut:
        return found.mapInArrow(_in_turn([*steps, _cut]), found.drop("n_words", "hits", "items").schema)
    return found.mapInArrow(_in_turn(steps), schema)


def _in_turn(steps):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def _search_with(sent):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, _, _, starts = hashed_words(chunk.column("text"))
            row_of = np.repeat(np.arange(chunk.num_rows), np.diff(starts))
            steps = np.zeros(len(words) + 1, np.int64)
            items = {i: set(x) for i, x in enumerate(chunk.column("items").to_pylist()) if x}
            for phrase, first, block in sent.value.find(words, starts) if sent.value else ():
                size = block.words.shape[1]
                np.add.at(steps, first, 1)
                np.add.at(steps, first + size, -1)
                for row, p in np.unique(np.stack((row_of[first], phrase), axis=1), axis=0).tolist():
                    items.setdefault(row, set()).update(block.items[p])
            hit = np.cumsum(steps)[:-1] > 0
            hits: list[list[list[int]]] = [[] for _ in range(chunk.num_rows)]
            earlier = chunk.column("hits").to_pylist()
            for row in items:
                own = hit[starts[row] : starts[row + 1]].copy()
                for a, b in earlier[row]:
                    own[a:b] = True
                hits[row] = np.stack(runs_of(own), axis=1).tolist()
            new = {
                "n_words": pa.array(np.diff(starts)),
                "hits": pa.array(hits, pa.list_(pa.list_(pa.int64()))),
                "items": pa.array([sorted(items.get(i, ())) for i in range(chunk.num_rows)], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([new.get(c, chunk.column(c)) if c in new else chunk.column(c) for c in chunk.schema.names], chunk.schema.names)

    return search


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        texts, hits = chunk.column("text"), chunk.column("hits").to_pylist()
        dirty = [i for i, h in enumerate(hits) if h]
        if dirty:
            out = texts.to_pylist()
            _, first, end, starts = hashed_words(texts)
            data, rows = flat_bytes(texts)
            for i in dirty:
                at, kept = int(rows[i]), []
                for a, b in hits[i]:
                    kept.append(data[at : first[starts[i] + a]].tobytes())
                    at = int(end[starts[i] + b - 1])
                out[i] = b"".join([*kept, data[at : rows[i + 1]].tobytes()]).decode()
            texts = pa.array(out, texts.type)
        names = [c for c in chunk.schema.names if c not in ("n_words", "hits", "items")]
        yield pa.RecordBatch.from_arrays([texts if c == "text" else chunk.column(c) for c in names], names)


def without_hits(found: DataFrame) -> DataFrame:
    """Rows of ``contaminated`` with the hit words cut from ``text``, its new columns dropped."""
    return found.mapInArrow(_cut, found.drop("n_words", "hits", "items").schema)


def cleaned(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words of benchmark phrases cut from ``text``; all columns stay, whatever their names."""
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    found = contaminated(docs.select("text", rest), benchmark, cut=True)
    return found.select(*("text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))


def check_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in a benchmark item, and in which."""
    found = contaminated(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h[1] - h[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
