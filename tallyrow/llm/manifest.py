"""A Merkle manifest of a corpus: one root digest, and a proof for every document.

Documents of a language, in the order of their ids, are the leaves of a tree
whose nodes have eight children each; the roots of the languages are the leaves
of the tree on top. Every level is a set of window functions over one sorted
block: siblings are the digests at fixed distances before and after a node, and
the first child of a family hashes its parent. Blocks hold whole subtrees, so a
language of any size spreads over many tasks, and only one digest per block
goes on to the next round.

A document's ``path`` has, for every level, the digests of its siblings before
and after it. With it anybody can recompute the root from one document alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrow.llm.tables import written

#: Children of a node, and levels that one round of windows climbs.
FAN = 8
LEVELS = 4
BLOCK = FAN**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of the parts joined together."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column | str) -> Column:
    """Digest of a record: ``-`` for a null, else the value's UTF-8 length, a colon and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _placed(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with their place ``at`` within the group, from 0, and the group's ``size``.

    Rows are sorted over all tasks at once. Places are counted per task, so no
    task needs a whole group, even if most rows are copies of one.
    """
    keys = [group, *order, "_tie"]
    rows = leaves.withColumn("_tie", F.monotonically_increasing_id())
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = written(ranges.drop("_tie").withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "manifest-order")
    tasks = rows.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select(F.col(group).alias("_group"), F.col("_task").alias("_of"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    placed = rows.join(tasks, rows[group].eqNullSafe(tasks["_group"]) & (rows["_task"] == tasks["_of"]))
    return placed.withColumn("at", F.col("_row") + F.col("_shift")).drop("_group", "_of", "_task", "_row", "_shift")


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``_block``, its ``top`` digest and ``path``, the siblings on the levels up to it."""
    window = "PARTITION BY family, _block ORDER BY at"
    rows = nodes.selectExpr("*", f"at DIV {BLOCK} AS _block", "digest AS _node")
    for level in range(LEVELS):
        step = FAN**level
        slot = f"at DIV {step} % {FAN}"
        left = ", ".join(f"IF({slot} >= {d}, lag(_node, {d * step}) OVER ({window}), NULL)" for d in range(FAN - 1, 0, -1))
        right = ", ".join(f"IF({slot} < {FAN - d}, lead(_node, {d * step}) OVER ({window}), NULL)" for d in range(1, FAN))
        # a level with a single node has no siblings and no parent: the node is the top
        near = f"IF(at % {step} = 0 AND size > {step}, named_struct('left', concat_ws('', {left}), 'right', concat_ws('', {right})), NULL)"
        rows = rows.selectExpr("*", f"{near} AS _near")
        rows = rows.selectExpr(
            *(c for c in rows.columns if c not in ("_node", "_near")),
            f"last(_near, true) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _level{level}",
            f"IF(at % {step * FAN} = 0, IF(size > {step}, sha2(concat(_node, _near.right), 256), _node), NULL) AS _node")
    levels = [f"_level{i}" for i in range(LEVELS)]
    return rows.selectExpr(*(c for c in rows.columns if c not in (*levels, "_node")), f"array_compact(array({', '.join(levels)})) AS path", "_node AS top")


def _rooted(nodes: DataFrame, longest: int) -> DataFrame:
    """``nodes`` (``family``, ``at``, ``size``, ``digest``) with their ``path`` and their family's ``top``."""
    rows = _climbed(nodes)
    tops = rows.where(F.col("at") % BLOCK == 0).select("family", F.col("_block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))
    tops = written(tops, "manifest-tops")
    if longest > BLOCK:
        tops = _rooted(tops, -(-longest // BLOCK))
    else:
        tops = tops.select("*", F.array().cast(rows.schema["path"].dataType).alias("path"), F.col("digest").alias("top"))
    tops = tops.select("family", F.col("at").alias("_block"), F.col("path").alias("_above"), F.col("top").alias("_top"))
    joined = rows.drop("top").join(tops, ["family", "_block"])
    return joined.withColumns({"path": F.concat("path", "_above"), "top": F.col("_top")}).drop("_block", "_above", "_top")


def _tree(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    placed = _placed(leaves, group, order)
    longest = placed.agg(F.max("size")).first()[0] or 1
    # windows and joins treat a null as a group of its own under another name
    family = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    return _rooted(placed.withColumn("family", family), longest)


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """``doc_id``, ``lang``, ``leaf``, ``path``, ``subroot`` and ``root`` of every document.

    ``leaf`` is the digest of the record, ``subroot`` the root of its language.
    With ``received``, the digest of a copy of the record as a column over
    ``docs``, the result keeps it under that name, ready for ``folded``.
    Nulls have a mark of their own in a record; rows without a language form
    one, and rows without an id come first. Repeated rows are leaves of their
    own. Columns other than those of the record play no role and are left out.
    """
    extra = [] if received is None else [received.alias("received")]
    leaves = docs.select("doc_id", "lang", record_digest(*FIELDS).alias("digest"), *extra)
    trees = written(_tree(leaves, "lang", ["doc_id", "digest"]).withColumnRenamed("digest", "leaf").drop("at", "size"), "manifest-trees")
    tops = trees.groupBy("family", "lang").agg(F.min("top").alias("digest"))
    top = _tree(tops.withColumn("all", F.lit("all")), "all", ["lang"])
    top = top.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("family"), F.col("path").alias("_above"), F.col("top").alias("root"))
    rows = trees.withColumnRenamed("top", "subroot").join(top, "family")
    return rows.withColumn("path", F.concat("path", "_above")).drop("family", "_above")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, near: digest(near["left"], node, near["right"]))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings, left to right and level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda near: F.concat(near["left"], near["right"])), ""), 256)


def verified(docs: DataFrame, received: Column) -> DataFrame:
    """The manifest of ``docs``, and whether the received copy of every record leads to its root.

    ``received`` is the ``record_digest`` of the copy. Adds ``proof_sha256``,
    ``folded_root`` and ``verified`` to the manifest without its paths.
    """
    rows = manifest(docs, received).withColumns({"proof_sha256": proof_digest(F.col("path")), "folded_root": folded(F.col("received"), F.col("path"))})
    return rows.withColumn("verified", F.col("folded_root") == F.col("root")).drop("path", "received")
