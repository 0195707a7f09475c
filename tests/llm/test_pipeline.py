"""Every stage of the corpus pipeline on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, items string, hits int, n_words int, rest int, part int"
WORDS = [f"word{i}" for i in range(400)]


def _prose(start, n):
    return " ".join(WORDS[(start + 7 * i * i + i) % 400] for i in range(n))


PHRASE = "the quick brown fox jumps over the lazy dog near ten green apples"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    long = " ".join(f"{w}x{i}" for i in range(300) for w in WORDS[:100])
    texts = [_prose(1, 90), _prose(1, 90), _prose(2, 80) + " " + PHRASE, None, "", "short", long, _prose(5, 60) + " " + _prose(2, 40)]
    rows = [(i, t, None if i == 1 else "en", "web", len(t or ""), "a", 1, 2, 3, 4) for i, t in enumerate(texts)]
    rows += [rows[0], (None, _prose(9, 70), None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", PHRASE), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_clean_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        path = f"{root}/{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and docs.where("doc_id IS NOT NULL AND (rest, part, hits, items, n_words) != (3, 4, 1, 'a', 2)").count() == 0
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(seen["quality rules"]) == {0, 1, 2, 6, 7, None}
    assert set(seen["near copies"]) == {0, 2, 6, 7, None}
    # document 7 repeats a stretch of document 2, and loses it only
    assert seen["repeated strings"][7]["text"].strip() == _prose(5, 60) and seen["repeated strings"][6]["text"] == seen["near copies"][6]["text"]
    assert seen["benchmark phrases"][2]["text"].strip() == _prose(2, 80)
    assert all(r["n_chars"] == len(r["text"]) for r in seen["benchmark phrases"].values())
    assert set(seen["encoding"]) == set(seen["near copies"]) and all(r["ids"] for r in seen["encoding"].values())


def test_no_documents(spark, root):
    none = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, root).count() == 0


def test_run_writes_every_stage(spark, root):
    assert corpus_pipeline.run(spark, root).select(F.count_distinct("doc_id")).first()[0] == 4
