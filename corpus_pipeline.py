"""Prepare a corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes all documents that the one before kept. Its result is written
to the shared folder before the next one starts, so a failed stage repeats
only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.llm import bpe, byte_dedup, decontaminate, jaccard_join, quality_rules
from tallyrow.llm.tables import read, written


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the length that its text has now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.accepted(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 100 bytes that an earlier text has, too."""
    return _counted(byte_dedup.without_repeats(docs))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut phrases of ten words that stand in a benchmark item."""
    return _counted(decontaminate.cleaned(docs, read(spark, root, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("benchmark phrases", cut_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns their token ids."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
