"""Jobs without a SQL statement of their result, checked against Python or exact counts."""

import os
import unicodedata

import duckdb
import pyarrow.parquet as pq
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallyrow.plans import attempts, boards, console, games, models
from tests.conftest import data_root


def _arrow(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def test_near_misses_match_python(spark, sf001):
    rows = {r["line_id"]: r for r in _arrow(sf001, "console_lines")}.values()
    last_stop = {}
    for r in rows:
        if r["text"] == "!quit":
            last_stop[r["session_id"]] = max(last_stop.get(r["session_id"], -1), r["line_no"])
    want = {}
    for r in rows:
        t = r["text"]
        if t is None or t == "!quit" or unicodedata.normalize("NFKC", t).strip().lower() != "!quit":
            continue
        w = want.setdefault(t, [0, set(), set()])
        w[0] += 1
        w[1].add(r["session_id"])
        if last_stop.get(r["session_id"], -1) > r["line_no"]:
            w[2].add(r["session_id"])
    want = {t: (n, len(s), len(l)) for t, (n, s, l) in want.items()}
    got = {r["text"]: (r["lines"], r["sessions"], r["stopped_later"])
           for r in console.stop_marker_near_misses(spark, sf001).collect()}
    assert got == want and got


def test_near_misses_on_made_up_lines(spark, tmp_path):
    # Made-up console lines for the test.
    rows = [(1, 1, 1, "！quit"), (2, 1, 2, "!quit"), (3, 2, 1, " !QUIT\t"), (4, 2, 2, "!quit!"), (5, 3, 1, "!quit\n")]
    df = spark.createDataFrame(rows, "line_id long, session_id long, line_no long, text string").select(
        "line_id", "session_id", "line_no", F.current_timestamp().alias("received_at"), "text", F.lit("term-01").alias("host"))
    df.write.parquet(str(tmp_path / "console_lines.parquet"))
    got = {r["text"]: (r["lines"], r["sessions"], r["stopped_later"])
           for r in console.stop_marker_near_misses(spark, str(tmp_path)).collect()}
    assert got == {"！quit": (1, 1, 1), " !QUIT\t": (1, 1, 0), "!quit\n": (1, 1, 0)}


def _within(got, exact, rel=0.05, hard=0.10, share=0.95):
    keys = set(exact)
    assert set(got) == keys
    ok = sum(1 for k in keys if abs(got[k] - exact[k]) <= rel * exact[k])
    assert ok >= share * len(keys)
    assert all(abs(got[k] - exact[k]) <= hard * exact[k] for k in keys)


def test_distinct_estimates(spark, sf001):
    con = duckdb.connect()
    d = sf001
    exact = dict(con.sql(f"SELECT host, count(DISTINCT text) FROM '{d}/console_lines.parquet' GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in console.approx_distinct_lines_per_host(spark, d).collect()}
    _within(got, exact)
    exact = {(a, b): c for a, b, c in con.sql(
        f"SELECT CAST(timezone('UTC', ts) AS DATE), client, count(DISTINCT player_id) FROM '{d}/play_events.parquet' GROUP BY 1, 2").fetchall()}
    got = {(r[0], r[1]): r[2] for r in games.approx_daily_active_players(spark, d).collect()}
    _within(got, exact)
    assert all(got[k] == v for k, v in exact.items() if v < 100)


def test_top_players(spark, sf001):
    con = duckdb.connect()
    counts = dict(con.sql(f"SELECT player_id, count(DISTINCT event_id) FROM '{sf001}/play_events.parquet' GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in games.approx_top_players(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def _rank_ok(values, q, v):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = q * len(values)
    return below - 0.01 * len(values) <= target <= at_most + 0.01 * len(values)


def test_quantiles_within_rank_error(spark, sf001):
    per = games.game_summaries(spark, sf001).select(games.utc_date(F.col("started_at")).alias("day"), "score").collect()
    by_day = {}
    for r in per:
        by_day.setdefault(r["day"], []).append(r["score"])
    for r in games.approx_game_score_quantiles(spark, sf001).collect():
        assert _rank_ok(by_day[r["day"]], r["q"], r["value"]), r
    o = attempts.account_outcomes(spark, sf001).where("accepted_order IS NOT NULL").collect()
    by_ch = {}
    for r in o:
        by_ch.setdefault(r["accepted_channel"], []).append(r["attempts"])
    for r in attempts.approx_attempts_quantiles(spark, sf001).collect():
        assert _rank_ok(by_ch[r["channel"]], r["q"], r["value"]), r


def test_failing_accounts_estimate(spark, sf001):
    con = duckdb.connect()
    ok = attempts._OK_SQL
    exact = dict(con.sql(f"""SELECT CAST(timezone('UTC', submitted_at) AS DATE), count(DISTINCT account_id)
        FROM '{sf001}/pass_attempts.parquet' WHERE account_id IS NOT NULL AND NOT {ok} GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in attempts.approx_failing_accounts_daily(spark, sf001).collect()}
    _within(got, exact)


# Every way the catalog's footprints can lie.
TURNED = {
    "dot": [[[1]]],
    "bar2": [[[1, 1]], [[1], [1]]],
    "bar3": [[[1, 1, 1]], [[1], [1], [1]]],
    "bar4": [[[1, 1, 1, 1]], [[1], [1], [1], [1]]],
    "box2": [[[1, 1], [1, 1]]],
    "corner": [[[1, 0], [1, 1]], [[1, 1], [1, 0]], [[1, 1], [0, 1]], [[0, 1], [1, 1]]],
    "hook_a": [[[1, 0, 0], [1, 1, 1]], [[1, 1], [1, 0], [1, 0]], [[1, 1, 1], [0, 0, 1]], [[0, 1], [0, 1], [1, 1]]],
    "hook_b": [[[0, 0, 1], [1, 1, 1]], [[1, 0], [1, 0], [1, 1]], [[1, 1, 1], [1, 0, 0]], [[1, 1], [0, 1], [0, 1]]],
    "plus": [[[0, 1, 0], [1, 1, 1], [0, 1, 0]]],
    "skew_a": [[[0, 1, 1], [1, 1, 0]], [[1, 0], [1, 1], [0, 1]]],
    "skew_b": [[[1, 1, 0], [0, 1, 1]], [[0, 1], [1, 1], [1, 0]]],
    "tee": [[[0, 1, 0], [1, 1, 1]], [[1, 0], [1, 1], [1, 0]], [[1, 1, 1], [0, 1, 0]], [[0, 1], [1, 1], [0, 1]]],
}


def test_catalog_mask_check_matches_python(spark, sf001):
    assert {r["kind"] for r in _arrow(sf001, "footprints")} == set(TURNED)
    want = {}
    for r in _arrow(sf001, "piece_requests"):
        if r["mask"] is None:
            s = "no_mask"
        elif r["piece"] not in TURNED:
            s = "unknown_kind"
        elif r["mask"] in TURNED[r["piece"]]:
            s = "ok"
        else:
            s = "mismatch"
        want[r["request_id"]] = s
    got = {r["request_id"]: r["status"] for r in boards.catalog_mask_check(spark, sf001).collect()}
    assert got == want
    assert {"ok", "mismatch"} <= set(got.values())


def _held_out_auc(predictions, probability, outcome):
    test = predictions.where("split = 'test'").select(F.col(probability).alias("rawPrediction"), F.col(outcome).cast("double").alias("label"))
    assert test.select("label").distinct().count() == 2 and test.where("rawPrediction NOT BETWEEN 0 AND 1").count() == 0
    return BinaryClassificationEvaluator().evaluate(test)


def test_models_tell_outcomes_apart(spark):
    """Guessing gives 0.5; the tables at this size hold out a few hundred games and visits."""
    root = data_root("sf0.1")
    assert _held_out_auc(models.game_end_prediction(spark, root), "p_top_out", "ended") > 0.75
    assert _held_out_auc(models.session_quit_prediction(spark, root), "p_stop", "stopped") > 0.7


def test_score_forecast_beats_the_mean(spark):
    f = models.game_score_forecast(spark, data_root("sf0.1")).where("split = 'test'").collect()
    mean = sum(r["final_score"] for r in f) / len(f)
    model_err = sum((r["predicted_score"] - r["final_score"]) ** 2 for r in f)
    assert model_err < sum((mean - r["final_score"]) ** 2 for r in f)
