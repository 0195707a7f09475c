"""Helpers shared by the jobs: writing result tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet, replacing whatever a previous run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` and return the stored table, which also cuts the lineage."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
