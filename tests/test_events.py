"""Event-log operators on hand-made logs, and the blocked scan against a plain window."""

import random

import pytest
from pyspark.sql import functions as F

from tallyrow.operators.events import first_accepted, session_summary, split_sessions, take_until, tiered_accrual
from tallyrow.operators.ordered import ROWS_PER_TASK, cluster_blocks, plain_running_sums, running_sums, tasks_for


def test_take_until(spark):
    rows = [("a", 1, "hello"), ("a", 2, ""), ("a", 3, "!QUIT"), ("a", 4, " !quit"), ("a", 5, "!quit"),
            ("a", 6, "after"), ("b", 1, "!quit"), ("b", 2, "x"), ("c", 1, "x"), ("c", 2, None)]
    df = spark.createDataFrame(rows, "key string, seq long, text string")
    got = sorted((r["key"], r["seq"]) for r in take_until(df, ["key"], "seq", F.col("text") == "!quit").collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("c", 1), ("c", 2)]
    again = take_until(take_until(df, ["key"], "seq", F.col("text") == "!quit"), ["key"], "seq", F.col("text") == "!quit")
    assert sorted((r["key"], r["seq"]) for r in again.collect()) == got


@pytest.mark.parametrize("width", [1, 2, 1 << 20])
def test_first_accepted(spark, width):
    rows = [("a", 1, False), ("a", 2, False), ("a", 3, True), ("a", 4, True), ("b", 1, True),
            ("c", 1, False), ("c", 2, None)]
    df = spark.createDataFrame(rows, "key string, seq long, ok boolean")
    got = {r["key"]: (r["attempts"], r["accepted_order"])
           for r in first_accepted(df, ["key"], "seq", F.col("ok"), block_width=width).collect()}
    assert got == {"a": (3, 3), "b": (1, 1), "c": (2, None)}


F4 = [
    ("a", 1, "event", 4), ("a", 2, "event", 4), ("a", 3, "event", 0), ("a", 4, "event", 3),
    ("a", 5, "event", 1), ("a", 6, "terminal", 2), ("a", 7, "event", 4), ("a", 8, "reset", 0),
    ("a", 9, "event", 5), ("a", 10, "event", 2), ("a", 11, "reset", 0), ("b", 1, "reset", 0),
]
# key, seq -> session_no, is_live, points, total_units, score, tier, interval_ms
F4_EXPECTED = {
    ("a", 1): (0, True, 800, 4, 800, 1, 800), ("a", 2): (0, True, 800, 8, 1600, 1, 800),
    ("a", 3): (0, True, 0, 8, 1600, 1, 800), ("a", 4): (0, True, 500, 11, 2100, 2, 730),
    ("a", 5): (0, True, 200, 12, 2300, 2, 730), ("a", 6): (0, True, 600, 14, 2900, 2, 730),
    ("a", 8): (1, True, 0, 0, 0, 1, 800), ("a", 9): (1, True, 0, 5, 0, 1, 800),
    ("a", 10): (1, True, 300, 7, 300, 1, 800), ("a", 11): (2, True, 0, 0, 0, 1, 800),
    ("b", 1): (1, True, 0, 0, 0, 1, 800),
}


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_sessions_and_accrual(spark, width):
    df = spark.createDataFrame(F4, "key string, seq long, kind string, units long")
    s = split_sessions(df, ["key"], "seq", F.col("kind") == "reset", F.col("kind") == "terminal", block_width=width)
    live = {(r["key"], r["seq"]): (r["session_no"], r["is_live"]) for r in s.collect()}
    assert live[("a", 7)] == (0, False)
    units = F.when(F.col("kind") == "reset", 0).otherwise(F.col("units"))
    scored = tiered_accrual(s.where("is_live"), ["key"], "seq", units, segment=["session_no"], block_width=width)
    got = {(r["key"], r["seq"]): (r["session_no"], True, r["points"], r["total_units"], r["score"], r["tier"], r["interval_ms"])
           for r in scored.collect()}
    assert got == F4_EXPECTED
    summary = {(r["key"], r["session_no"]): (r["n_events"], r["total_units"], r["score"], r["tier"], r["ended"])
               for r in session_summary(scored, ["key"], F.col("kind") == "terminal").collect()}
    assert summary == {("a", 0): (6, 14, 2900, 2, True), ("a", 1): (3, 7, 300, 1, False),
                       ("a", 2): (1, 0, 0, 1, False), ("b", 1): (1, 0, 0, 1, False)}


def test_negative_units_raise(spark):
    df = spark.createDataFrame([("a", 1, -1)], "key string, seq long, units long")
    with pytest.raises(Exception):
        tiered_accrual(df, ["key"], "seq", F.col("units")).collect()


@pytest.mark.parametrize("width", [1, 4, 37])
def test_blocked_scan_equals_plain_window(spark, width):
    rnd = random.Random(width)
    rows = []
    for key in range(6):
        n = rnd.choice([1, 5, 60, 300]) if key else 900  # one hot key
        seqs = rnd.sample(range(1, 3 * n + 1), n)        # gaps in the order
        for s in seqs:
            rows.append((key, s, rnd.random() < 0.05, rnd.choice([None, 0, 1, 2, 3])))
    df = spark.createDataFrame(rows, "k long, seq long, r boolean, v long").repartition(7)
    seg = plain_running_sums(df, ["k"], "seq", {"s": F.col("r").cast("long")})
    want = plain_running_sums(seg, ["k"], "seq", {"t": F.col("v")}, segment=["s"])
    d = cluster_blocks(df, ["k"], "seq", width)
    got = running_sums(d, ["k"], "seq", {"s": F.col("r").cast("long")}, block_width=width)
    got = running_sums(got, ["k"], "seq", {"t": F.col("v")}, segment=["s"], block_width=width)
    cols = ["k", "seq", "s", "t"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_fused_scan_on_fixture(spark, width):
    from tallyrow.operators.sessions import scored_sessions

    df = spark.createDataFrame(F4, "key string, seq long, kind string, units long")
    units = F.when(F.col("kind") == "reset", 0).otherwise(F.col("units"))
    s = scored_sessions(df, ["key"], "seq", F.col("kind") == "reset", F.col("kind") == "terminal", units, block_width=width)
    got = {(r["key"], r["seq"]): (r["session_no"], r["is_live"], r["points"], r["total_units"], r["score"], r["tier"], r["interval_ms"])
           for r in s.where("is_live").collect()}
    assert got == F4_EXPECTED


@pytest.mark.parametrize("width", [2, 9, 64])
def test_fused_scan_equals_chained_scans(spark, width):
    from tallyrow.operators.sessions import scored_sessions

    rnd = random.Random(width)
    rows = []
    for key in range(5):
        n = 700 if key == 0 else rnd.choice([3, 40, 200])   # one hot key, long games
        seqs = sorted(rnd.sample(range(1, 2 * n + 1), n))
        for s in seqs:
            kind = rnd.choices(["move", "lock", "reset", "top"], [60, 30, 2, 2])[0]
            rows.append((key, s, kind, rnd.choice([None, 0, 1, 2, 3, 4, 5]) if kind == "lock" else None))
    df = spark.createDataFrame(rows, "k long, seq long, kind string, lines int").repartition(5)
    reset, term = F.col("kind") == "reset", F.col("kind") == "top"
    units = F.when(reset, 0).otherwise(F.coalesce(F.col("lines"), F.lit(0)))
    fused = scored_sessions(df, ["k"], "seq", reset, term, units, block_width=width)
    s = split_sessions(df, ["k"], "seq", reset, term, block_width=width)
    chained = tiered_accrual(s.where("is_live"), ["k"], "seq", units, segment=["session_no"], block_width=width)
    cols = ["k", "seq", "session_no", "units", "total_units", "tier", "points", "score", "interval_ms"]
    want = sorted(map(tuple, chained.select(cols).collect()))
    assert sorted(map(tuple, fused.where("is_live").select(cols).collect())) == want
    assert sorted((r[0], r[1], r[2]) for r in fused.select("k", "seq", "is_live").collect()) == \
        sorted((r[0], r[1], r[2]) for r in s.select("k", "seq", "is_live").collect())


def test_rows_per_task_stay_bounded(spark):
    log = spark.range(1 << 21).select(F.lit(1).alias("k"), F.col("id").alias("seq"))
    parts = cluster_blocks(log, ["k"], "seq", tasks=tasks_for(log)).groupBy(F.spark_partition_id()).count()
    assert parts.agg(F.max("count")).first()[0] < 1 << 20
    assert tasks_for(spark.range(100 * ROWS_PER_TASK + 1)) == 101


def test_tasks_of_a_large_log_get_no_more_rows_than_those_of_a_small_one(spark):
    for rows in (1 << 19, 1 << 21, 1 << 23):
        log = spark.range(rows).select((F.col("id") % 2).alias("k"), F.col("id").alias("seq"))  # two very active keys
        parts = cluster_blocks(log, ["k"], "seq", tasks=tasks_for(log)).groupBy(F.spark_partition_id()).count()
        assert parts.agg(F.max("count")).first()[0] < 300_000


def test_copies_of_a_large_log_are_dropped_in_tasks_of_few_rows(spark):
    rows = 1 << 21
    # every row twice, and one row that makes up a third of the log
    log = spark.range(3 * rows).select(F.when(F.col("id") < 2 * rows, F.col("id") % rows).otherwise(7).alias("seq"))
    log = log.select((F.col("seq") % 2).alias("k"), "seq")
    tasks = tasks_for(log)
    d = cluster_blocks(log, ["k"], "seq", drop_copies=True, tasks=tasks)
    assert d.count() == rows == d.select("seq").distinct().count()
    plan = d._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2
