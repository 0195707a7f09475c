"""Repeated strings and word sequences against a plain scan, with odd rows."""

import random

import numpy as np
import pytest

from tallyrow.llm import byte_dedup, phrase_dedup
from tallyrow.llm.suffixes import common_prefixes, suffix_array


def _later(rows, size, split):
    """Items left per id, and how many went, when windows seen earlier are removed."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        items = split(text or "")
        gone = [False] * len(items)
        for at in range(len(items) - size + 1):
            window = tuple(items[at : at + size])
            if window in seen:
                gone[at : at + size] = [True] * size
            seen.add(window)
        out[doc] = [x for x, g in zip(items, gone, strict=True) if not g], sum(gone)
    return out


def _texts(letters, sizes, seed):
    rnd = random.Random(seed)
    text = lambda n: "".join(rnd.choice(letters) for _ in range(n))
    shared = [text(rnd.randint(*sizes)) for _ in range(10)]
    rows = [(i, "".join(rnd.choice([rnd.choice(shared), text(rnd.randint(1, sizes[0]))]) for _ in range(rnd.randint(0, 5)))) for i in range(150)]
    return [*rows, (200, None), (201, ""), (202, letters[0] * 500), (203, letters[0] * 99), (204, rows[3][1])]


@pytest.mark.parametrize("hot", [10_000, 5])
def test_repeated_strings_match_a_plain_scan(spark, hot):
    rows = _texts("abcdé fg", (50, 400), 1)
    want = _later(rows, 100, lambda t: list(t.encode()))
    got = byte_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 100, hot).collect()
    assert {r["doc_id"]: (list(r["kept"]), r["n_bytes"] - len(r["kept"])) for r in got} == want


def test_repeated_sequences_match_a_plain_scan(spark):
    rows = _texts(["one ", "two ", "three\n", "é ", "\xa0x ", "four\t", "five ", "six "], (10, 80), 2)
    want = _later(rows, 20, lambda t: t.encode().split())
    got = phrase_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["kept"].encode().split(), r["n_removed"]) for r in got} == want


def test_repeated_rows_and_empty_tables(spark):
    text = "a long text that occurs twice " * 10
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, text[:150], None)], "doc_id long, text string, kept string")
    got = byte_dedup.without_repeats(docs).collect()
    assert docs.columns == ["doc_id", "text", "kept"] and len(got) == 3
    assert byte_dedup.cut_repeats(docs.limit(0)).count() == phrase_dedup.cut_repeats(docs.limit(0)).count() == 0


def test_suffix_order_and_prefixes():
    rnd = random.Random(3)
    for _ in range(300):
        text = bytes(rnd.randint(0, rnd.choice([1, 3, 255])) for _ in range(rnd.randint(1, 40))) * rnd.choice([1, 3])
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        for a, b in zip(order, order[1:], strict=False):
            n = shared[b]
            assert text[a : a + n] == text[b : b + n] and text[a + n : a + n + 1] != text[b + n : b + n + 1]
