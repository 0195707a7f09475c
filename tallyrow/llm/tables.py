"""Readers for the text tables, and written tables that cut a job's lineage."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyrow.session import run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def passing(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as a written table that is deleted again at the end of the ``with`` block.

    What the block makes of it has to be written by then.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    tidy_shuffles(spark)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def tidy_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished jobs deleted.

    Spark does that once the JVM has collected the job's plan as garbage, which
    listeners hold on to until the next job has ended.
    """
    spark.range(1).count()
    for _ in range(3):
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


def written(df: DataFrame, job: str, tidy: bool = False) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then start from files that survive a lost executor. With
    ``tidy``, the shuffle files behind the finished write are deleted, for steps
    that exchange about as much as their input.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    if tidy:
        tidy_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)
