"""Remove byte strings that repeat an earlier one, found with suffix arrays.

1. Anchors (see ``repeats``) tell which stretches of text may repeat. Stretches
   that repeat an earlier one whole are known by a hash; only those that
   share an anchor but differ are exchanged, grouped by anchor.
2. Each task sorts the suffixes of its stretches by induction and computes
   their common prefixes. Suffixes that share enough bytes are equal strings;
   all but the first source are removed.
3. An anchor in very many different stretches would overload one task. Its strings are
   compared one by one through a grouping by hash, which spreads them.

Removed are all bytes inside a string of ``length`` bytes that also starts
earlier, judged on the texts as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.llm.repeats import KEY, KEY_SCHEMA, anchor_runs, attach, covered, runs_of, spread, variants, with_part
from tallyrow.llm.suffixes import common_prefixes, suffix_array
from tallyrow.llm.tables import read
from tallyrow.llm.words import byte_values, flat_bytes, sequence_hashes, signed, text_chunks

LENGTH = 100
#: Bytes of an anchor; a power of two, well below the length of the strings.
ANCHOR_BYTES = 32
#: Anchors in more different stretches than this have their strings compared one by one.
HOT_STRETCHES = 10_000
#: Text that one suffix array holds.
ARRAY_BYTES = 3 << 19
#: Stands between stretches; no UTF-8 text has this byte.
GAP = 0xFF

SPAN = f"{KEY_SCHEMA}, first long, last long"


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, starts = flat_bytes(chunk.column("text"))
            items = byte_values(data)
            runs = anchor_runs(items, starts, length, ANCHOR_BYTES)
            content = signed(sequence_hashes(items, runs.first, runs.last + length, 1))
            rows = pa.array(runs.row)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id").take(rows), chunk.column("part").take(rows), pa.array(runs.anchor), pa.array(content), pa.array(runs.first - starts[runs.row]), pa.array(runs.last - starts[runs.row]), *map(pa.array, spread(runs.anchor))],
                ["doc_id", "part", "anchor", "content", "first", "last", "before", "many"])

    return docs.mapInArrow(find, f"{KEY_SCHEMA}, anchor long, content long, first long, last long, before int, many boolean")


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of every run of windows in the ``runs`` column."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, starts = flat_bytes(chunk.column("text"))
            lists = chunk.column("runs")
            runs = lists.flatten()
            anchor, first, last = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            row = np.repeat(np.arange(chunk.num_rows), np.diff(lists.offsets.to_numpy()))
            text, base = data.tobytes(), starts[row]
            for at in range(0, len(row), 20_000):
                part = slice(at, at + 20_000)
                pieces = [text[a:b] for a, b in zip((base + first)[part].tolist(), (base + last + length)[part].tolist(), strict=True)]
                rows = pa.array(row[part])
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id").take(rows), chunk.column("part").take(rows), pa.array(anchor[part]), pa.array(first[part]), pa.array(pieces, pa.binary())],
                    ["doc_id", "part", "anchor", "first", "bytes"])

    return docs.mapInArrow(cut, f"{KEY_SCHEMA}, anchor long, first long, bytes binary")


def _different_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The different stretches of each document in ``runs``, with all places that have them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            for row, runs in enumerate(chunk.column("runs")):
                text = chunk.column("text")[row].as_py().encode()
                _, first, last = (runs.values.field(i).to_pylist() for i in range(3))
                places: dict[bytes, list[int]] = {}
                for a, b in sorted(set(zip(first, last, strict=True))):
                    places.setdefault(text[a : b + length], []).append(a)
                key = pa.array(np.full(len(places), row))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id").take(key), chunk.column("part").take(key), pa.array(places.values(), pa.list_(pa.int64())), pa.array(places.keys(), pa.binary())],
                    ["doc_id", "part", "places", "bytes"])

    return docs.mapInArrow(cut, f"{KEY_SCHEMA}, places array<long>, bytes binary")


def _later_copies(batch: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of windows in a table of stretches that also start earlier in it."""
    order = np.lexsort([batch.column(c).to_numpy() for c in ("first", "part", "doc_id")] + [~batch.column("doc_id").is_null().to_numpy()])
    batch = batch.take(pa.array(order))
    pieces = batch.column("bytes").combine_chunks()
    codes = pieces.dictionary_encode()
    kind = codes.indices.to_numpy()
    _, original = np.unique(kind, return_index=True)  # the first source of each different stretch
    data, starts = flat_bytes(codes.dictionary)
    text = np.insert(data, starts[1:], GAP)
    begins = starts[:-1] + np.arange(len(starts) - 1)
    owner = np.repeat(np.arange(len(begins)), np.diff(starts) + 1)
    suffixes = suffix_array(text)
    same = common_prefixes(text, suffixes) >= length
    offset = np.arange(len(text)) - begins[owner]
    whole = offset + length <= np.diff(starts)[owner]
    suffixes = suffixes[whole[suffixes]]
    group = np.cumsum(~same[suffixes])
    source = original[owner[suffixes]]
    at = batch.column("first").to_numpy()[source] + offset[suffixes]
    # strings are earlier by document, then by place; stretches of one document may overlap
    doc = np.cumsum(np.concatenate(([0], _changes(batch))))[source]
    ranked = np.lexsort((at, doc, group))
    heads = np.concatenate(([True], group[ranked][1:] != group[ranked][:-1]))
    lead = ranked[np.maximum.accumulate(np.where(heads, np.arange(len(ranked)), 0))]
    later = np.zeros(len(text), bool)
    later[suffixes[ranked]] = (doc[ranked] != doc[lead]) | (at[ranked] != at[lead])
    first, last = runs_of(later)
    row = original[owner[first]]
    # all further copies of a whole stretch go, unless they are the same place of a repeated row
    copy = np.flatnonzero(np.arange(len(kind)) != original[kind])
    places = batch.column("first").to_numpy()
    docs = np.cumsum(np.concatenate(([0], _changes(batch))))
    copy = copy[(docs[copy] != docs[original[kind[copy]]]) | (places[copy] != places[original[kind[copy]]])]
    rows = pa.array(np.concatenate((row, copy)))
    sizes = np.diff(starts)[kind[copy]]
    begin = np.concatenate((places[row] + offset[first], places[copy]))
    end = np.concatenate((places[row] + offset[last - 1], places[copy] + sizes - length))
    found = batch.select(["doc_id", "part"]).take(rows).combine_chunks()
    return pa.RecordBatch.from_arrays([*(found.column(c).combine_chunks() for c in ("doc_id", "part")), pa.array(begin), pa.array(end)], ["doc_id", "part", "first", "last"])


def _changes(batch: pa.Table) -> np.ndarray:
    """Whether each row but the first is of another document than the row before."""
    ids, parts = batch.column("doc_id"), batch.column("part").to_numpy()
    known, values = ids.is_valid().to_numpy(), ids.fill_null(0).to_numpy()
    return (values[1:] != values[:-1]) | (known[1:] != known[:-1]) | (parts[1:] != parts[:-1])


def _suffix_matches(stretches: DataFrame, length: int) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size < ARRAY_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut:
                yield _later_copies(table.slice(0, cut), length)
                table = table.slice(cut)
            held, size = table.to_batches(), sum(b.column("bytes").nbytes for b in table.to_batches()) if cut else size
        if held:
            yield _later_copies(pa.Table.from_batches(held), length)

    grouped = stretches.repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(match, SPAN)


def _single_matches(stretches: DataFrame, length: int) -> DataFrame:
    """Later copies among single strings, by grouping instead of sorting."""
    # equal stretches first: only the earliest of them is taken apart
    place = F.struct("doc_id", "part", F.col("places")[0].alias("at"))
    stretches = stretches.withColumn("whole", F.sha2("bytes", 256))
    sources = stretches.groupBy("whole").agg(F.min(place).alias("source"))
    sourced = stretches.join(sources, "whole").withColumn("is_source", place.eqNullSafe(F.col("source")))
    later = F.when(F.col("is_source"), F.expr("slice(places, 2, size(places))")).otherwise(F.col("places"))
    copies = sourced.select(*KEY, later.alias("first"), F.transform(later, lambda at: at + F.octet_length("bytes") - length).alias("last")).where("size(first) > 0")
    strings = sourced.where("is_source").select(*KEY, F.col("places")[0].alias("first"), F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("i"), "bytes")
    strings = strings.select(F.sha2(F.expr(f"substring(bytes, i + 1, {length})"), 256).alias("string"), F.struct("doc_id", "part", (F.col("first") + F.col("i")).alias("at")).alias("place"))
    sources = strings.groupBy("string").agg(F.min("place").alias("source"), F.max("place").alias("latest")).where("NOT source <=> latest")
    found = strings.join(sources, "string").where("NOT place <=> source")
    return copies.union(found.select("place.doc_id", "place.part", F.array("place.at").alias("first"), F.array("place.at").alias("last")))


def repeated_strings(docs: DataFrame, length: int = LENGTH, hot_stretches: int = HOT_STRETCHES) -> DataFrame:
    """Runs of window starts whose strings also start earlier.

    A row has the starts of one or more runs in ``first`` and their ends in ``last``.
    """
    docs = docs.select(*KEY, "text")
    found = variants(_anchors(docs, length))
    copies = found.where("copy").select(*KEY, F.array("first").alias("first"), F.array("last").alias("last"))
    different = found.where("NOT copy").withColumn("hot", F.col("variants") > hot_stretches)
    runs = lambda which: attach(docs, different.where(which).select(*KEY, "anchor", "first", "last"), "runs", "inner")
    sorted_out = _suffix_matches(_stretches(runs("NOT hot"), length), length).select(*KEY, F.array("first").alias("first"), F.array("last").alias("last"))
    return copies.union(sorted_out).union(_single_matches(_different_stretches(runs("hot"), length), length))


def cut_repeats(docs: DataFrame, length: int = LENGTH, hot_stretches: int = HOT_STRETCHES, characters: bool = False) -> DataFrame:
    """Every row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    Null texts count as empty. Rows that repeat both id and text keep the same
    bytes: neither is earlier than the other. Other columns are returned in the
    struct ``rest``, if there are any. With ``characters``, a character of
    which only some bytes would stay is dropped whole.
    """
    docs = with_part(docs)
    others = [c for c in docs.columns if c == "rest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            out = []
            for text, found in zip(chunk.column("text").to_pylist(), chunk.column("found"), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                if not found.is_valid:
                    out.append((len(data), [], data.tobytes()))
                    continue
                first, last = (found.values.field(i).flatten().to_numpy() for i in range(2))
                gone = covered(first, last, length, len(data))
                if characters:
                    head = np.flatnonzero(data & 0xC0 != 0x80)  # first bytes of characters
                    gone = np.repeat(np.logical_or.reduceat(gone, head), np.diff(np.append(head, len(data))))
                out.append((len(data), np.stack(runs_of(gone), axis=1).tolist(), data[~gone].tobytes()))
            sizes, spans, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary()), *map(chunk.column, others)],
                ["doc_id", "n_bytes", "spans", "kept", *others])

    found = attach(docs, repeated_strings(docs, length, hot_stretches), "found", "left")
    rest = "".join(f", rest {docs.schema[c].dataType.simpleString()}" for c in others)
    return found.mapInArrow(cut, f"doc_id long, n_bytes long, spans array<array<long>>, kept binary{rest}")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``, in the same columns.

    Texts that only repeat others become empty.
    """
    cut = cut_repeats(docs, length, characters=True)
    text = F.col("kept").cast("string")
    return cut.select(*(F.col("doc_id").cast(docs.schema[c].dataType).alias(c) if c == "doc_id" else text.alias(c) if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen earlier."""
    return cut_repeats(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
