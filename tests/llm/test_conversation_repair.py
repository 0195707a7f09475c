"""Mending conversations against a search through all edits. All chat turns here are made up for the tests."""

import hashlib
import random
from functools import lru_cache

from tallyrow.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, cost long"


def _cheapest(kinds):
    """Least cost, then least letters, over every way to edit the turns."""

    @lru_cache(None)
    def best(i, last, inserted):
        wanted = "a" if last == "u" else "u"
        ways = [(0, "")] if i == len(kinds) and last in ("", "a") else []
        if inserted < 3:
            ways.append((3, "I", best(i, wanted, inserted + 1)))
        if i < len(kinds):
            role, broken = "suax"[(kinds[i] - 2) // 2], 3 * (kinds[i] % 2)
            ways.append((4, "D", best(i + 1, last, 0)))
            if kinds[i] > 1:
                ways.append((3 + broken, "R", best(i + 1, wanted, 0)))
                if role == wanted or (role == "s" and last == ""):
                    ways.append((broken, "K", best(i + 1, role, 0)))
        return min(((w[0] + w[2][0], w[1] + w[2][1]) if len(w) == 3 else w for w in ways), default=(10**9, ""))

    return best(0, "", 0)


def test_edits_equal_a_full_search():
    rnd = random.Random(4)
    for n in [*range(10)] * 60 + [37]:
        kinds = bytes(rnd.choice((1, *range(2, 10), 4, 6, 4, 6)) for _ in range(n))
        assert cr.cheapest_edits(kinds) == _cheapest(kinds)


def test_few_cost_vectors_exist():
    vectors, to, added = cr.block_table()
    assert len(vectors) < 100 and to.shape == added.shape == (len(vectors), cr.KINDS**cr.BLOCK)


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", None),
    (3, None, "assistant", "Late."), (3, None, None, "Who?"), (3, 7, "user", "\t"),
]


def test_counts_and_text(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], SCHEMA)
    ids = spark.createDataFrame([(i, 0) for i in (1, 2, 3, 4, 4)], "conv_id long, audit int")
    got = {r["conv_id"]: tuple(r)[1:] for r in cr.repair(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello!", "assistant:Hi."))
    # the copy goes, the broken-off turn answers or goes, the empty one goes
    assert got[2][:5] == (2, 1, 1, 1, 2) and got[2][5:7] == _cheapest(bytes((4, 1, 5, 1)))
    assert got[3][:5] == (0, 1, 0, 0, 1) and len(got) == 4
    assert got[4] == (0, 0, 0, 0, 0, 0, "", digest())


def test_long_conversation_and_empty_table(spark):
    rows = [(5, i, ("user", "assistant")[i % 2], f"Line {i}.", 0) for i in range(25_000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    one = cr.repair(turns, turns).first()
    assert one["audit"] == "K" * 25_000 and one["cost"] == one["illegal"] == 0
    assert one["repaired_sha256"] == hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows).encode()).hexdigest()
    assert cr.repair(turns.limit(0), turns.limit(0)).count() == 0
