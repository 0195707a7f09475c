"""Remove long word sequences that repeat an earlier one, by De Bruijn compaction.

Every window of ``length`` words is an edge of a De Bruijn graph. Windows that
follow each other and share an anchor (see ``repeats``) are joined into one
path, known by its anchor and a hash of its words:

1. a path whose anchor occurs once in all texts repeats nothing and is left;
2. where an anchor always comes with the same words, its path does not branch.
   It is compared as a whole: all occurrences but the first are removed;
3. where an anchor comes with different words, the path branches. The first
   occurrence of each variant is taken apart into single edges, which are
   compared by grouping; other occurrences of the variant are removed whole.

The source coordinates kept with every path and edge say which one is first.
Removed are all words inside a sequence that also starts earlier, judged on
the texts as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.llm.repeats import KEY, KEY_SCHEMA, anchor_runs, attach, covered, spread, variants, with_part
from tallyrow.llm.tables import read
from tallyrow.llm.words import BLANKS, flat_bytes, sequence_hashes, signed, span_hashes, text_chunks, word_spans

LENGTH = 20
#: Words of an anchor; a power of two, well below the length of the sequences.
ANCHOR_WORDS = 8


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and where each row's words begin."""
    data, starts = flat_bytes(texts)
    first, end, row = word_spans(data, starts, BLANKS)
    return span_hashes(data, first, end), np.searchsorted(row, np.arange(len(texts) + 1))


def _paths(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, starts = _hashed_words(chunk.column("text"))
            runs = anchor_runs(words, starts, length, ANCHOR_WORDS)
            content = sequence_hashes(words, runs.first, runs.last + length, 1)
            rows, base = pa.array(runs.row), starts[runs.row]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id").take(rows), chunk.column("part").take(rows), pa.array(runs.anchor), pa.array(signed(content)), pa.array(runs.first - base), pa.array(runs.last - base), *map(pa.array, spread(runs.anchor))],
                ["doc_id", "part", "anchor", "content", "first", "last", "before", "many"])

    return docs.mapInArrow(find, f"{KEY_SCHEMA}, anchor long, content long, first long, last long, before int, many boolean")


def _edges(docs: DataFrame, length: int) -> DataFrame:
    """Each window in the ``runs`` column, as 128 bits of hash and its place."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, starts = _hashed_words(chunk.column("text"))
            lists = chunk.column("runs")
            runs = lists.flatten()
            first, last = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            row = np.repeat(np.arange(chunk.num_rows), np.diff(lists.offsets.to_numpy()))
            sizes = last - first + 1
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
            row = np.repeat(row, sizes)
            begin = place + starts[row]
            low, high = (signed(sequence_hashes(words, begin, begin + length, seed)) for seed in (1, 2))
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id").take(rows), chunk.column("part").take(rows), pa.array(low), pa.array(high), pa.array(place)],
                ["doc_id", "part", "low", "high", "place"])

    return docs.mapInArrow(explode, f"{KEY_SCHEMA}, low long, high long, place long")


def repeated_sequences(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of window starts (``first`` to ``last``) whose words also start earlier."""
    paths = variants(_paths(docs, length))
    whole = paths.where("copy").select(*KEY, "first", "last")
    open_paths = paths.where("NOT copy").select(*KEY, "first", "last")
    edges = _edges(attach(docs, open_paths, "runs", "inner"), length)
    start = F.struct("doc_id", "part", "place")
    sources = edges.groupBy("low", "high").agg(F.min(start).alias("source"), F.max(start).alias("latest")).where("NOT source <=> latest")
    single = edges.join(sources, ["low", "high"]).where(~start.eqNullSafe(F.col("source")))
    return whole.union(single.select(*KEY, F.col("place").alias("first"), F.col("place").alias("last")))


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` text.

    The kept words are joined by single spaces. Null texts have no words. Rows
    that repeat both id and text keep the same words: neither is earlier than
    the other. Other columns are left out.
    """
    docs = with_part(docs.select("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            out = []
            for text, found in zip(chunk.column("text").to_pylist(), chunk.column("found"), strict=True):
                words = (text or "").encode().split()
                n = len(words)
                if found.is_valid:
                    first, last = (found.values.field(i).to_numpy() for i in range(2))
                    words = [words[i] for i in np.flatnonzero(~covered(first, last, length, n)).tolist()]
                out.append((n, n - len(words), b" ".join(words).decode()))
            n, removed, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    found = attach(docs, repeated_sequences(docs, length), "found", "left")
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 20-word sequences seen earlier."""
    return cut_repeats(read(spark, root, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
