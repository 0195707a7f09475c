"""Exact histogram of document lengths in tokens, and what it answers.

One row per distinct length. Sums from the long end answer how many documents
and tokens a context limit keeps, cuts or loses, for every limit at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrow.llm.bpe import codec, vocabulary_path
from tallyrow.llm.tables import read
from tallyrow.llm.words import text_chunks


def histogram(docs: DataFrame, path: str) -> DataFrame:
    """``n_tokens`` and ``n_docs``: rows of ``docs`` per encoded length.

    Null and empty texts have length 0; repeated rows count each.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sizes, counts = np.unique(codec(path).count_batch(chunk.column("text").to_pylist()), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["n_tokens", "n"])

    counted = docs.select("text").mapInArrow(lengths, "n_tokens long, n long")
    return counted.groupBy("n_tokens").agg(F.sum("n").alias("n_docs"))


def context_limits(lengths: DataFrame) -> DataFrame:
    """What each length in the histogram means as a context limit.

    ``docs_over``: longer documents; ``tokens_kept``: tokens left when every
    document is cut at the limit; ``tokens_whole``: tokens of the documents
    that fit; ``quantile``: share of documents that fit. The histogram has one
    row per distinct length, so it is small however many documents there are.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    tokens = F.col("n_docs") * F.col("n_tokens")
    sums = lengths.select(
        "n_tokens", "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_over"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("_tokens_over"),
        F.sum("n_docs").over(all_rows).alias("total_docs"),
        F.sum(tokens).over(all_rows).alias("total_tokens"),
    )
    return sums.select(
        "n_tokens", "n_docs", "docs_over",
        (F.col("total_tokens") - F.col("_tokens_over")).alias("tokens_whole"),
        (F.col("total_tokens") - F.col("_tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_kept"),
        (1 - F.col("docs_over") / F.col("total_docs")).alias("quantile"),
        "total_docs", "total_tokens",
    )


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """The length histogram of all documents with its answers per context limit."""
    return context_limits(histogram(read(spark, root, "documents"), vocabulary_path()))
