"""The Merkle manifest against plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyrow.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size long, at string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def _rows(n):
    langs = [None, "de", "en", "en", "en"]
    rows = [(i, "web", langs[i % 5], i, f"Überall {i}", 7, "x") for i in range(n)]
    return rows + [(None, None, None, None, None, 7, "x"), (3, "web", "en", 3, "Überall 3", 7, "x"), (n, "web", "fr", 0, "", 7, "x"), (n, "web", "fr", 0, "again", 7, "x")]


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)  # one level a round makes several rounds
    monkeypatch.setattr(m, "BLOCK", m.FAN**levels)
    rows = _rows(150)
    got = m.verified(spark.createDataFrame(rows, SCHEMA), m.record_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 5, "changed").otherwise(F.col("text")))).collect()
    families = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        families.setdefault(row[2], []).append(_leaf(row))
    tops = {lang: _root(leaves) for lang, leaves in families.items()}
    root = _root([tops[lang] for lang in sorted(tops, key=lambda x: (x is not None, x or ""))])
    assert sorted((r["leaf"], r["subroot"], r["root"]) for r in got) == sorted((_leaf(r), tops[r[2]], root) for r in rows)
    assert [r["doc_id"] for r in got if not r["verified"]] == [5]


def test_paths_lead_to_the_root_and_list_siblings_in_order(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("en").alias("lang"), F.col("id").alias("n_chars"), F.lit("t").alias("text"))
    rows = {r["doc_id"]: r for r in m.manifest(docs).withColumn("top", m.folded(F.col("leaf"), F.col("path"))).collect()}
    leaves = [rows[i]["leaf"] for i in range(20)]
    parents = [_hash(*leaves[i : i + 8]) for i in (0, 8, 16)]
    assert [(p["left"], p["right"]) for p in rows[9]["path"]] == [(leaves[8], "".join(leaves[10:16])), (parents[0], parents[2])]
    assert {r["top"] for r in rows.values()} == {_hash(*parents)} == {r["root"] for r in rows.values()}


def test_no_documents_and_a_single_one(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert m.manifest(none).count() == 0
    one = m.verified(spark.createDataFrame(_rows(0)[:1], SCHEMA), m.record_digest(*m.FIELDS)).first()
    assert one["leaf"] == one["subroot"] == one["root"] == _hash("-" * 5) and one["verified"] and one["proof_sha256"] == _hash()
