"""Find the parts of texts that may repeat, without comparing texts.

Every window of consecutive items (words or bytes) picks an anchor: the short
run of items with the smallest hash inside it. Equal windows pick equal
anchors, so a window can only repeat if its anchor does. Neighbouring windows
mostly share one, so there are far fewer anchors than windows. Exact
comparison then happens among the windows of one anchor.

A document is known by ``doc_id`` and ``part``, a hash of its text that tells
rows apart when an id repeats. Of equal windows the one with the smallest
(doc_id, part, position) is the source; null ids come first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrow.llm.tables import passing, written
from tallyrow.llm.words import gram_hashes

KEY = ("doc_id", "part")
KEY_SCHEMA = "doc_id long, part int"

_PLACE_BITS = 21
_BLOCK = 1 << (_PLACE_BITS - 1)


@dataclass
class Runs:
    """Neighbouring windows with one anchor: row, first and last window, anchor and its hash."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def anchor_places(grams: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` neighbouring hashes (the first of equals)."""
    found = []
    for start in range(0, len(grams) - width + 1, _BLOCK):
        block = grams[start : start + _BLOCK + width - 1]
        low = (block >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(block), dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < width:
            low = np.minimum(low[: span - width], low[width - span :])
        found.append((low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64) + start)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def anchor_runs(items: np.ndarray, starts: np.ndarray, window: int, gram: int) -> Runs:
    """The anchor runs of a batch of rows; ``starts`` has where each row's items begin."""
    grams = gram_hashes(items, gram)
    places = anchor_places(grams, window - gram + 1)
    if not len(places):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = row[: len(places)] == row[window - 1 :]
    at = np.flatnonzero(inside)
    if not len(at):
        return Runs(at, at, at, at)
    new = np.concatenate(([True], (places[at[1:]] != places[at[:-1]]) | (row[at[1:]] != row[at[:-1]])))
    first = at[new]
    last = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
    return Runs(row[first], first, last, grams[places[first]].view(np.int64))


def spread(anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each anchor of a batch stood before in it, and whether it stands there more than once."""
    order = np.argsort(anchor, kind="stable")
    ordered = anchor[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(anchor) else order
    sizes = np.diff(np.append(heads, len(anchor)))
    before, many = np.empty(len(anchor), np.int32), np.empty(len(anchor), bool)
    before[order] = np.arange(len(anchor)) - np.repeat(heads, sizes)
    many[order] = np.repeat(sizes > 1, sizes)
    return before, many


def with_repeated_anchor(runs: DataFrame) -> DataFrame:
    """The rows of ``runs`` whose ``anchor`` occurs in another row, too.

    ``before`` and ``many`` come from ``spread``. Only the first row of an anchor
    in each batch has to meet those of other batches; the others are known to
    repeat and are dealt elsewhere, so a very common anchor does not end up in
    one task. The table is exchanged once.
    """
    met = F.count("*").over(Window.partitionBy("anchor", "before")) > 1
    return runs.withColumn("_met", met).where("many OR _met").drop("before", "many", "_met")


def variants(runs: DataFrame) -> DataFrame:
    """Rows of repeated anchors that matter, as a written table: ``copy`` marks those that repeat an earlier row whole.

    Rows with the same anchor, ``content`` hash and size hold the same items. The
    first of them is kept only if its anchor has other ``variants`` to be compared
    with; elsewhere it repeats nothing.
    """
    place = F.struct("doc_id", "part", "first")
    with passing(with_repeated_anchor(runs), "repeated-anchors") as repeated:
        sized = repeated.withColumn("size", F.col("last") - F.col("first"))
        sources = sized.groupBy("anchor", "content", "size").agg(F.min(place).alias("source"))
        counts = sources.groupBy("anchor").agg(F.count("*").alias("variants"))
        told = sized.join(sources.join(counts, "anchor"), ["anchor", "content", "size"]).withColumn("copy", ~place.eqNullSafe(F.col("source")))
        return written(told.where("copy OR variants > 1").select(*KEY, "anchor", "first", "last", "copy", "variants"), "variants", tidy=True)


def with_part(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``text``, and all other columns in ``rest``."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = [F.struct(*others).alias("rest")] if others else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("part"), "text", *rest)


def attach(docs: DataFrame, found: DataFrame, name: str, how: str) -> DataFrame:
    """``docs`` with the rows of ``found`` about each document as an array column."""
    values = [c for c in found.columns if c not in KEY]
    lists = found.groupBy(*KEY).agg(F.collect_list(F.struct(*values)).alias(name))
    same = docs["doc_id"].eqNullSafe(lists["doc_id"]) & (docs["part"] == lists["part"])
    return docs.join(lists, same, how).select(*(docs[c] for c in docs.columns), lists[name])


def covered(first: np.ndarray, last: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in any window that starts from ``first`` to ``last``."""
    steps = np.bincount(first, minlength=n + 1) - np.bincount(np.minimum(last + window, n), minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]
