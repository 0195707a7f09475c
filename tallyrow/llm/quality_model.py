"""Score documents by a quality classifier trained by co-training.

Two classifiers see different sides of a document. One reads its words, the
other only metadata: source, language, length and the layout of lines. Each
round both score all unlabelled documents, and what one is most sure of becomes
a training label for the other, if labelled documents kept aside bear out that
it is right. Every source and language gets its turn before any gives a second
document. In the end each classifier's output is calibrated on labelled
documents kept aside, and both are combined.

Good documents are those labelled as of quality and not as toxic.

Scoring runs over all documents in the tasks. Training runs in the calling
process, on at most ``MAX_LABELLED`` labelled documents (the first by a hash of
their id) and ``MAX_TAUGHT`` new labels per classifier and round. Documents with
more than ``MAX_FEATURES`` features are scored, but not trained on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrow.llm.repeats import runs_of
from tallyrow.llm.tables import read, written
from tallyrow.llm.words import BLANKS, LOWER, flat_bytes, mix, span_hashes, text_chunks, word_spans

MAX_LABELLED = 10_000
MAX_TAUGHT = 500
MAX_FEATURES = 20_000
ROUNDS = 2
#: Calibrated probability from which a classifier may label a document; wrong labels would spoil the other one.
SURE = 0.98
#: Features are hashed into this many weights (a power of two).
WEIGHTS = 1 << 20
#: Score from which a document is kept.
KEEP_FROM = 0.5
#: Standard errors between the classes at which a feature has half its say.
HALF_TRUSTED = 4.0
#: How strongly weights are held near zero.
PENALTY = 1e-4
#: Bytes of a word's beginning that are features, too: related words share them.
BEGINNINGS = (5, 7)
#: Signs that stand in tables, code and junk more than in prose.
SIGNS = np.isin(np.arange(256), list(b"#$%&*+/<=>@\\^_`{|}~"))

METADATA = ("source", "lang", "n_chars")


@dataclass
class Features:
    """Hashed binary features of a batch of rows: places of weights, and where each row's begin."""

    places: np.ndarray
    starts: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(weights[self.places])))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def rows(self, chosen: np.ndarray) -> Features:
        sizes = np.diff(self.starts)[chosen]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        within = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
        return Features(self.places[within + np.repeat(self.starts[chosen], sizes)], starts)


def _pack(owner: np.ndarray, hashes: np.ndarray, n: int) -> Features:
    keys = np.sort(owner * WEIGHTS + (hashes % np.uint64(WEIGHTS)).astype(np.int64))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]  # several times as fast as np.unique
    return Features((keys % WEIGHTS).astype(np.int32), np.searchsorted(keys, np.arange(n + 1) * WEIGHTS))


def _named(name: str, values: np.ndarray) -> np.ndarray:
    seed = int.from_bytes(name.encode()[:7], "little")
    return mix(mix(np.asarray(values).astype(np.int64).view(np.uint64)) + np.uint64(seed))


def text_features(texts: pa.Array) -> Features:
    """The distinct words of each row, their beginnings, and rough shares of odd words and signs among them."""
    raw, starts = flat_bytes(texts)
    data = LOWER[raw]
    first, end, row = word_spans(data, starts, BLANKS)
    words = span_hashes(data, first, end)
    stripped = (data >= 97) & (data <= 122) | (data >= 128)
    # the letters of each word alone, so that a comma makes no other word
    begin, stop = runs_of(stripped)
    inside = np.searchsorted(starts, begin, side="right") == np.searchsorted(starts, stop - 1, side="right")
    begin, stop = begin[inside], stop[inside]
    owner = np.searchsorted(starts, begin, side="right") - 1
    parts, owners = [span_hashes(data, begin, stop)], [owner]
    for size in BEGINNINGS:
        long = stop - begin >= size
        parts.append(_named("begin", span_hashes(data, begin[long], begin[long] + size)))
        owners.append(owner[long])
    n = len(texts)
    counts = np.maximum(np.bincount(row, minlength=n), 1)
    kinds = {
        "capitals": (raw[first] != data[first]) & (raw[np.minimum(first + 1, len(raw) - 1)] != data[np.minimum(first + 1, len(raw) - 1)]),
        "marks": raw[end - 1] == ord("!"),
        "symbols": ~stripped[first] & (end - first == 1),
        "again": np.append(False, (words[1:] == words[:-1]) & (row[1:] == row[:-1])) if len(words) else np.zeros(0, bool),
    } if len(words) else {}
    shares = [_named(k, np.ceil(10 * np.bincount(row, weights=v, minlength=n) / counts)) for k, v in kinds.items()]
    signs = np.concatenate(([0], np.cumsum(SIGNS[data])))
    shares.append(_named("signs", np.ceil(10 * np.minimum((signs[starts[1:]] - signs[starts[:-1]]) / counts, 1))))
    rows = np.arange(n)
    return _pack(np.concatenate([*owners, *([rows] * len(shares)), rows]), np.concatenate([*parts, *shares, _named("bias", rows * 0)]), n)


def metadata_features(batch: pa.RecordBatch) -> Features:
    """Source, language, length and line layout, each as one of a few classes."""
    raw, starts = flat_bytes(batch.column("text"))
    sums = np.concatenate(([0], np.cumsum(raw == 10)))
    lines = sums[starts[1:]] - sums[starts[:-1]] + 1
    n = batch.num_rows
    named = []
    for name in ("source", "lang"):
        data, at = flat_bytes(batch.column(name))
        filled = np.flatnonzero(np.diff(at))
        value = np.zeros(n, np.uint64)
        value[filled] = span_hashes(data, at[filled], at[filled + 1])
        named.append(_named(name, value.view(np.int64)))
    size = batch.column("n_chars").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    level = lambda x: np.floor(2 * np.log2(np.maximum(x, 0) + 1))
    named += [_named("size", level(size)), _named("lines", level(lines)), _named("width", level(size / lines)), _named("bias", np.zeros(n))]
    return _pack(np.tile(np.arange(n), len(named)), np.concatenate(named), n)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def trust(features: Features, good: np.ndarray) -> np.ndarray:
    """The say of each feature, from 0 to 1: the less clearly its share differs between the classes, the less."""
    owner = np.repeat(good, np.diff(features.starts))
    n_good, n_bad = int(good.sum()), int((~good).sum())
    in_good = np.bincount(features.places[owner], minlength=WEIGHTS)
    in_bad = np.bincount(features.places[~owner], minlength=WEIGHTS)
    share = (in_good + in_bad + 1) / (n_good + n_bad + 2)
    errors = (in_good / n_good - in_bad / n_bad) ** 2 / (share * (1 - share) * (1 / n_good + 1 / n_bad))
    say = errors / (errors + HALF_TRUSTED**2)
    say[_named("bias", np.zeros(1)) % np.uint64(WEIGHTS)] = 1
    return say


def train(features: Features, good: np.ndarray) -> np.ndarray:
    """Logistic regression with a penalty on large weights; both classes weigh the same.

    Newton's method, whose steps are found by conjugate gradients.
    """
    weights = np.zeros(WEIGHTS)
    if good.all() or not good.any():
        return weights
    used, place = np.unique(features.places, return_inverse=True)
    say = trust(features, good)[used]
    compact, sizes = Features(place, features.starts), np.diff(features.starts)
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)
    per_row = lambda x: compact.scores(say * x)
    per_place = lambda x: say * np.bincount(place, weights=np.repeat(x, sizes), minlength=len(used))
    found = np.zeros(len(used))
    for _ in range(8):
        p = _sigmoid(per_row(found))
        curve = np.maximum(p * (1 - p), 1e-4) * balance
        left = per_place((good - p) * balance) - PENALTY * found
        way, size = left.copy(), left @ left
        enough = 1e-3 * size
        for _ in range(12):
            if size <= enough:
                break
            bent = per_place(curve * per_row(way)) + PENALTY * way
            step = size / (way @ bent)
            found, left = found + step * way, left - step * bent
            before, size = size, left @ left
            way = left + size / before * way
    weights[used] = say * found
    return weights


def calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights (and a constant) that turn the columns of ``scores`` into log-odds."""
    columns = np.column_stack((scores, np.ones(len(scores))))
    weights = np.zeros(columns.shape[1])
    for _ in range(25):  # Newton's method with a small penalty
        p = _sigmoid(columns @ weights)
        curve = columns.T @ (columns * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, columns.T @ (p - good) + 1e-2 * weights)
    return weights


@dataclass
class Model:
    text: np.ndarray
    metadata: np.ndarray
    text_odds: np.ndarray
    metadata_odds: np.ndarray
    both_odds: np.ndarray

    def score(self, text: Features, metadata: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated text, metadata and combined scores from 0 to 1."""
        a = self.text_odds[0] * text.scores(self.text) + self.text_odds[1]
        b = self.metadata_odds[0] * metadata.scores(self.metadata) + self.metadata_odds[1]
        return _sigmoid(a), _sigmoid(b), _sigmoid(np.column_stack((a, b, np.ones(len(a)))) @ self.both_odds)


def _join(parts: list[Features]) -> Features:
    sizes = np.concatenate([np.diff(p.starts) for p in parts])
    return Features(np.concatenate([p.places for p in parts]), np.concatenate(([0], np.cumsum(sizes))))


def co_train(text: Features, metadata: Features, good: np.ndarray, teach: Callable[[list[np.ndarray], list[np.ndarray], float], list[tuple[Features, np.ndarray]]], rounds: int = ROUNDS) -> Model:
    """Fit both classifiers; every fifth labelled row is kept aside for calibration.

    After each round ``teach`` gets the weights of both, their calibration and
    the share of good documents, and returns new rows with labels for each.
    """
    aside = np.arange(len(good)) % 5 == 4
    views = (text, metadata)
    taught: list[list[tuple[Features, np.ndarray]]] = [[], []]
    for step in range(rounds + 1):
        weights = [train(_join([own.rows(np.flatnonzero(~aside)), *(f for f, _ in new)]), np.concatenate([good[~aside], *(known for _, known in new)])) for own, new in zip(views, taught, strict=True)]
        held_scores = [own.rows(np.flatnonzero(aside)).scores(w) for own, w in zip(views, weights, strict=True)]
        odds = [calibrate(s[:, None], good[aside]) for s in held_scores]
        if step == rounds or not len(good):
            break
        for new, lesson in zip(taught, teach(weights, odds, good[~aside].mean()), strict=True):
            new.append(lesson)
    both = calibrate(np.column_stack([o[0] * s + o[1] for o, s in zip(odds, held_scores, strict=True)]), good[aside])
    return Model(*weights, *odds, both)


def _sample_features(docs: DataFrame) -> tuple[Features, Features, np.ndarray, np.ndarray]:
    """Features, labels and ``pupil`` of a bounded sample, computed in the tasks."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            both = [text_features(chunk.column("text")), metadata_features(chunk)]
            lists = [pa.ListArray.from_arrays(pa.array(f.starts, pa.int32()), pa.array(f.places)) for f in both]
            rows = pa.RecordBatch.from_arrays([chunk.column("place"), *lists, chunk.column("good"), chunk.column("pupil")], ["place", "text", "metadata", "good", "pupil"])
            yield rows.filter(pa.array(np.diff(both[0].starts) <= MAX_FEATURES))

    found = docs.mapInArrow(extract, "place long, text array<int>, metadata array<int>, good boolean, pupil int").toArrow().sort_by("place").combine_chunks()
    if not found.num_rows:
        none = Features(np.zeros(0, np.int32), np.zeros(1, np.int64))
        return none, none, np.zeros(0, bool), np.zeros(0, int)
    unpack = lambda c: Features(c.flatten().to_numpy(), np.append(0, c.value_lengths().to_numpy().astype(np.int64).cumsum()))
    columns = [found.column(c).combine_chunks() for c in ("text", "metadata", "good", "pupil")]
    return unpack(columns[0]), unpack(columns[1]), columns[2].to_numpy(zero_copy_only=False), columns[3].to_numpy()


def _sure(docs: DataFrame, weights: list[np.ndarray], odds: list[np.ndarray]) -> DataFrame:
    """Documents that one view is sure about: ``good`` is its verdict, ``pupil`` the number of the other view."""
    sent = docs.sparkSession.sparkContext.broadcast((weights, odds))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, odds = sent.value
        for chunk in text_chunks(batches):
            for view, own in enumerate((text_features(chunk.column("text")), metadata_features(chunk))):
                p = _sigmoid(odds[view][0] * own.scores(weights[view]) + odds[view][1])
                rows = np.flatnonzero((p <= 1 - SURE) | (p >= SURE))
                named = [chunk.column(c).take(pa.array(rows)) for c in ("doc_id", "source", "lang")]
                yield pa.RecordBatch.from_arrays([*named, pa.array(np.full(len(rows), 1 - view, np.int32)), pa.array(p[rows] > 0.5), pa.array(np.abs(p[rows] - 0.5))], ["doc_id", "source", "lang", "pupil", "good", "sure"])

    return docs.mapInArrow(judge, "doc_id long, source string, lang string, pupil int, good boolean, sure double")


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_taught: int = MAX_TAUGHT, rounds: int = ROUNDS) -> Model:
    """Train on the labelled documents and on what the classifiers teach each other about the others.

    Labels without a document, with a null id or with a null quality are left
    out; of repeated labels the worst counts. Without labels every document
    scores 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", *METADATA)
    place = F.xxhash64("doc_id")
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    chosen = lambda ids: docs.join(F.broadcast(ids), "doc_id").withColumn("place", place)  # bounded by the limits
    text, metadata, good, _ = _sample_features(chosen(known.orderBy(place, "doc_id").limit(max_labelled).withColumn("pupil", F.lit(0))))
    done: list[DataFrame] = []

    def teach(weights: list[np.ndarray], odds: list[np.ndarray], share: float) -> list[tuple[Features, np.ndarray]]:
        fresh = _sure(docs, weights, odds).where("doc_id IS NOT NULL").join(known, "doc_id", "left_anti")
        for earlier in done:
            fresh = fresh.join(F.broadcast(earlier), ["doc_id", "pupil"], "left_anti")
        turn = F.row_number().over(Window.partitionBy("pupil", "good", "source", "lang").orderBy(F.desc("sure"), place, "doc_id"))
        first = fresh.withColumn("turn", turn).where(F.col("turn") <= max_taught)
        number = F.row_number().over(Window.partitionBy("pupil", "good").orderBy("turn", place, "doc_id"))
        most = F.when(F.col("good"), int(max_taught * share)).otherwise(int(max_taught * (1 - share)))
        lesson = written(first.withColumn("number", number).where((F.col("number") <= max_taught) & (F.col("number") <= most)).select("doc_id", "pupil", "good"), "lessons")
        done.append(lesson.select("doc_id", "pupil"))
        new_text, new_metadata, label, pupil = _sample_features(chosen(lesson))
        return [(new.rows(np.flatnonzero(pupil == i)), label[pupil == i]) for i, new in enumerate((new_text, new_metadata))]

    return co_train(text, metadata, good, teach, rounds)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and the ``text_score``, ``metadata_score`` and ``quality`` of every row.

    Nulls in any column are a class of their own; repeated rows score alike.
    Other columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # two arrays of WEIGHTS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            scores = sent.value.score(text_features(chunk.column("text")), metadata_features(chunk))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *map(pa.array, scores)], ["doc_id", "text_score", "metadata_score", "quality"])

    return docs.select(F.col("doc_id").cast("long"), "text", *METADATA).mapInArrow(run, "doc_id long, text_score double, metadata_score double, quality double")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, and which are good enough to keep."""
    docs = read(spark, root, "documents")
    return score(docs, fit(docs, read(spark, root, "labels"))).withColumn("kept", F.col("quality") >= KEEP_FROM)
