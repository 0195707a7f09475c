"""Operators on single documents against plain Python, with odd rows."""

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyrow.llm import bpe, decontaminate, jaccard_join, quality_model, quality_rules, shards, token_lengths, url_filter
from tests.conftest import data_root


def test_encoding_equals_the_library_and_decodes_back(spark):
    path = bpe.vocabulary_path()
    library, codec, rnd = Tokenizer.from_file(path), bpe.Codec(path), random.Random(1)
    parts = ["a", "aa", "the", " ", "  ", "\n", "é", "日", "࢏", "1", "²", "!", "'s", "<|endoftext|>", "ing", "\x1c", "\x85", "\0", "\U0001e900"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 30))) for _ in range(3000)] + ["ab" * 20_000]
    texts += [r["text"] or "" for r in spark.read.parquet(f"{data_root('sf0.001')}/documents.parquet").collect()]
    ids = codec.encode_batch(texts)
    assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [codec.decode(i) for i in ids] == texts
    docs = spark.createDataFrame([(1, "the end"), (1, "the end"), (None, None)], "doc_id long, text string")
    assert sorted(r["text"] for r in bpe.decode(bpe.encode(docs, path), path).collect()) == ["", "the end", "the end"]


def test_length_histogram_answers_every_limit(spark):
    docs = spark.createDataFrame([("a a a",), ("a a a",), ("a",), (None,)], "text string")
    got = {r["n_tokens"]: r for r in token_lengths.context_limits(token_lengths.histogram(docs, bpe.vocabulary_path())).collect()}
    assert {k: (r["n_docs"], r["docs_over"], r["tokens_kept"], r["tokens_whole"]) for k, r in got.items()} == {0: (1, 3, 0, 0), 1: (1, 2, 3, 1), 3: (2, 0, 7, 7)}


def test_phrases_match_a_plain_search(spark):
    rnd, word = random.Random(1), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    vocabulary = ["The", "of", "é1", "日本", *(f"w{i}" for i in range(20))]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 3, 9, 10, 11, 25, 25])] + [(8, None)]
    docs = [(i, ", ".join(rnd.choice([rnd.choice(items)[1] or "", text(9)]) for _ in range(4))) for i in range(80)] + [(90, None), (91, "")]
    want = {}
    for doc, t in docs:
        w, hit, found = words(t), set(), set()
        for item, x in items:
            p = words(x)
            n = min(10, len(p))
            for at in range(len(w) - n + 1 if n else 0):
                if any(w[at : at + n] == p[j : j + n] for j in range(len(p) - n + 1)):
                    hit |= set(range(at, at + n))
                    found.add(str(item))
        want[doc] = len(w), len(hit), sorted(found)
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 100):
        found = decontaminate.contaminated(*tables, block_bytes=block)
        assert {r["doc_id"]: (r["n_words"], sum(b - a for a, b in r["hits"]), r["items"]) for r in found.collect()} == want
        assert {r["doc_id"]: len(words(r["text"])) for r in decontaminate.without_hits(found).collect()} == {d: n - h for d, (n, h, _) in want.items()}


@pytest.mark.parametrize("block", [1 << 20, 3])
def test_phrases_are_searched_and_cut_in_one_python_step(spark, block):
    docs = spark.createDataFrame([(1, "x a b, y"), (2, "c d"), (3, None), (4, "b a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A b"), (2, "c d"), (3, "e f")], "item_id long, text string")
    whole = decontaminate.contaminated(docs, items, block_bytes=block, cut=True)
    assert whole._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("MapInArrow") == 1
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, decontaminate.without_hits(decontaminate.contaminated(docs, items, block_bytes=block)).collect()))
    assert decontaminate.cleaned(docs, items)._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("MapInArrow") == 1


def test_similar_documents_match_all_pairs(spark):
    rnd, texts = random.Random(4), []
    for i in range(250):
        near = list(rnd.choice(texts[-20:])) if texts and rnd.random() < 0.7 else [f"W{rnd.randint(0, 300)}" for _ in range(rnd.choice([0, 1, 2, 5, 30, 150, 300]))]
        for _ in range(rnd.choice([0, 1, 2, len(near) // 25])):
            if near:
                near[rnd.randrange(len(near))] = f"w{rnd.randint(0, 300)}"
        texts.append(near)
    sets = [{tuple(x.lower() for x in t[i : i + 3]) for i in range(max(1, len(t) - 2))} if t else set() for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t) or None) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_similar(docs).collect()} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_groups_are_compared_in_bounded_blocks(spark):
    root = {node: 0 if node < 600 else node // 3 for node in range(800)}
    placed = spark.createDataFrame([(7, *x) for x in root.items()] + [(8, 1, 0), (8, 2, 0)], "sign long, node long, root long")
    cells = {}
    for r in jaccard_join._cells(placed, placed.where("sign = 7").selectExpr("node", "node AS n", "binary('') AS sketch"), block=50).collect():
        cells.setdefault((r["sign"], r["i"], r["j"]), ([], []))[r["asks"]].append(r["node"])
    assert max(len(rest) + len(asking) for rest, asking in cells.values()) < 200
    met = {frozenset((x, y)) for rest, asking in cells.values() for x in asking for y in rest}
    assert all(frozenset((x, y)) in met for x in root for y in range(x) if root[x] != root[y])


def test_rules_measure_and_judge(spark):
    texts = [None, "", "a b c a b c", "x\nx\n\n y", "# | $", "fine words " * 3 + " ".join(f"word{i}" for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: tuple(r[m] for m in quality_rules.MEASURES[:5]) for r in quality_rules.ledger(docs).collect()}
    assert got == {0: (0,) * 5, 1: (0,) * 5, 2: (6, 6, 0, 0, 6), 3: (3, 3, 0, 1, 0), 4: (3, 3, 3, 0, 0), 5: (66, 27 + 60 * 4 + 110, 0, 0, 6)}
    assert [r["doc_id"] for r in quality_rules.accepted(docs).collect()] == [5]


def test_addresses(spark):
    urls = {"http://A.example.NET/en/x": "allow", "http://a.net/x": "block", "http://a.net": "allow", "http://x.org/fr/casino": "allow", "http://x.org/casino": "block", "http://x.org/casinos": "allow", "http://x.org/bet/ads": "block", "http://x.org/ads-ads": "allow", "ftp": "allow", None: "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert [r["verdict"] for r in url_filter.judge(pages).orderBy("page_id").collect()] == list(urls.values())


def test_shards_keep_groups_whole_and_even(spark):
    rows = [(i, "x" * (i % 50) + str(i % 300)) for i in range(2000)] + [(None, None), (5, "")]
    got = shards.assign(spark.createDataFrame(rows, "doc_id long, text string"), 4).cache()
    assert got.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() <= 1  # null and empty texts are two groups
    per = got.groupBy("shard").agg(F.sum("size").alias("size"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("slots")).collect()
    assert len(per) == 4 and max(r["size"] for r in per) < 1.02 * min(r["size"] for r in per)
    assert all((r["low"], r["high"]) == (0, r["slots"] - 1) for r in per)


def test_signs_glued_to_words_are_seen():
    texts = pa.array(["of%%% the&&& thoner$$$", "of the thoner"])  # junk made up for the test
    found = quality_model.text_features(texts)
    assert set(found.places[: found.starts[1]]) != set(found.places[found.starts[1] :])


def test_quality_model_tells_held_out_documents_apart(spark):
    root = data_root("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4)) == 0
    scored = quality_model.score(docs.join(labels.where(held).select("doc_id"), "doc_id"), quality_model.fit(docs, labels.where(~held)))
    good = (F.col("label") == 1) & (F.col("toxic") == 0)
    right = scored.join(labels.withColumnRenamed("quality", "label"), "doc_id").groupBy(good.alias("good")).agg(F.avg((F.col("quality") >= 0.5).cast("int")).alias("kept"))
    kept = {r["good"]: r["kept"] for r in right.collect()}
    assert kept[True] > 0.97 and kept[False] < 0.05
    kinds = scored.join(labels.withColumnRenamed("quality", "label"), "doc_id").join(docs.select("doc_id", "text", "lang"), "doc_id")
    rejected = F.avg((F.col("quality") < 0.5).cast("int"))
    assert kinds.where(~good & F.col("text").rlike(r"\p{L}[#$%&*]{3}")).agg(rejected).first()[0] > 0.9
    toxic = {r["lang"]: r["rejected"] for r in kinds.where("toxic = 1").groupBy("lang").agg(rejected.alias("rejected")).collect()}
    assert min(toxic[lang] for lang in ("de", "en", "fr")) > 0.85
