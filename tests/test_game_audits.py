"""Score audits do not depend on how a player's log is cut into blocks, and keep what they reject."""

import re

import pytest

from tallyrow.plans import game_audits
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (game_audits.score_integrity_batch, game_audits.SCORE_INTEGRITY_BATCH_SQL),
    (game_audits.late_event_rescoring, game_audits.LATE_EVENT_RESCORING_SQL),
])
def test_small_blocks_give_the_same_scores(spark, sf001, job, sql):
    assert_same(job(spark, sf001, block_width=64), duck(sf001), sql)


def test_impossible_events_are_kept_apart(spark, sf001, tmp_path):
    games = game_audits.score_integrity_batch(spark, sf001, out=str(tmp_path)).collect()
    kept = spark.read.parquet(f"{tmp_path}/impossible_events")
    assert games and sum(r["impossible_events"] for r in games) == kept.count() == kept.select("event_id").distinct().count()
    assert all(r["clean_score"] <= r["score"] for r in games)


def test_events_of_affected_games_are_picked_by_block(spark, sf001):
    """With more affected games than a broadcast holds, the events of a long game still spread over tasks."""
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        games = game_audits.score_integrity_batch(spark, sf001, block_width=64)
        plan = games._jdf.queryExecution().executedPlan().toString()
        assert_same(games, duck(sf001), game_audits.SCORE_INTEGRITY_BATCH_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert re.search(r"ShuffledHashJoin \[player_id#\d+L, game#\d+L, _block#\d+L\].* LeftSemi", plan)
