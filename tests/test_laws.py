"""Laws the jobs must keep on real tables: round trips, sums of parts, idempotence."""

import duckdb
from pyspark.sql import functions as F

from tallyrow.plans import attempts, boards, console, games


def test_dedup_round_trips(spark, sf001, tmp_path):
    out = str(tmp_path / "pass_attempts.parquet")
    once = attempts.dedup_attempts(spark, sf001, out=out)
    twice = attempts.dedup_attempts(spark, str(tmp_path), out=str(tmp_path / "again"))
    assert once.count() == twice.count() == once.select("attempt_id").distinct().count()
    assert once.exceptAll(twice).count() == 0
    ev = str(tmp_path / "play_events.parquet")
    e1 = games.event_dedup(spark, sf001, out=ev).drop("day")
    e2 = games.event_dedup(spark, str(tmp_path), out=str(tmp_path / "ev2")).drop("day")
    assert e1.exceptAll(e2).count() == 0 and e2.exceptAll(e1).count() == 0


def test_console_summary_adds_up(spark, sf001):
    s = console.console_session_summary(spark, sf001)
    bad = s.where(F.col("kept") + F.col("ignored") + F.col("stop_line_no").isNotNull().cast("long") != F.col("lines"))
    assert bad.count() == 0


def test_histogram_covers_every_account(spark, sf001):
    h = attempts.attempts_to_success_histogram(spark, sf001).agg(F.sum("accounts")).collect()[0][0]
    n = duckdb.sql(f"SELECT count(DISTINCT account_id) FROM '{sf001}/pass_attempts.parquet'").fetchall()[0][0]
    assert h == n


def test_counts_sum_to_totals(spark, sf001):
    k = boards.kick_offset_mix(spark, sf001)
    parts = sum(F.col(c) for c in ["k_0", "k_minus1", "k_plus1", "k_minus2", "k_plus2", "no_fit"])
    assert k.where(parts != F.col("requests")).count() == 0
    c = games.clear_mix(spark, sf001)
    parts = sum(F.col(x) for x in ["c0", "c1", "c2", "c3", "c4", "c_more", "c_null"])
    assert c.where(parts != F.col("events")).count() == 0
    s = attempts.strict_policy_validation(spark, sf001)
    assert s.where(F.col("passes_strict") + F.col("newly_rejected") != F.col("passes_default")).count() == 0
    v = attempts.validate_text(spark, sf001)
    flagged = v.where(~F.col("is_valid")).count()
    summary = attempts.violation_summary(spark, sf001).agg(F.sum("rows"), F.sum("valid_rows")).collect()[0]
    assert summary[1] + flagged == summary[0]


def test_clearing_twice_removes_nothing(spark, sf001):
    survivors = boards.drop_complete_groups(spark, sf001)
    counts = boards.complete_row_counts(spark, sf001)
    cells = boards.snapshot(spark, sf001).groupBy("board_id").agg(F.count(F.lit(1)).alias("n"))
    left = survivors.groupBy("board_id").agg(F.count(F.lit(1)).alias("left"))
    j = cells.join(counts, "board_id").join(left, "board_id", "left")
    assert j.where(F.coalesce(F.col("left"), F.lit(0)) != F.col("n") - 10 * F.col("complete_rows")).count() == 0
    from tallyrow.operators.boards import drop_complete_rows

    moved = survivors.select("board_id", F.col("new_row_no").alias("row_no"), "col_no", "color")
    _, again = drop_complete_rows(moved)
    assert again.where(F.col("complete_rows") > 0).count() == 0


def test_results_do_not_depend_on_row_order(spark, sf001, tmp_path):
    shuffled = str(tmp_path / "pass_attempts.parquet")
    attempts.attempts(spark, sf001).orderBy(F.rand(7)).repartition(5).write.parquet(shuffled)
    a = attempts.first_accepted(spark, sf001)
    b = attempts.first_accepted(spark, str(tmp_path))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
