"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrow.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its smallest reachable node, for links ``a``, ``b``.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node next to it. Rounds grow with the logarithm of the size,
    and end once every node either has one smaller neighbour and no other, or
    none. Every round is written, so a lost executor repeats only that round.
    Nodes without a link to another node are left out.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "stars")
    while True:
        both = edges.union(edges.select("v", "u"))
        near = both.groupBy("u").agg(F.count_if(F.col("v") < F.col("u")).alias("below"), F.count("*").alias("n"))
        if near.where("below > 0 AND n > 1").count() == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", F.col("m").alias("v")))
        edges = written(small.where("u != v").distinct(), "stars")


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots``, as ``components`` gives them, after adding ``links`` between any nodes.

    Only the components that the new links join are worked on, each as one node.
    """
    known = written(roots, "roots")
    ends = links
    for end in ("a", "b"):
        ends = ends.join(known.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left").withColumn(end, F.coalesce(f"{end}_root", end)).drop(f"{end}_root")
    joined = components(ends)
    moved = known.join(joined.select(F.col("node").alias("root"), F.col("root").alias("lower")), "root", "left")
    new = joined.join(known, "node", "left_anti")
    return moved.select("node", F.coalesce("lower", "root").alias("root")).union(new.select("node", "root"))
