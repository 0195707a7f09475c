"""Jobs that test how far game scores can be trusted.

Games, units and points mean the same as in ``tallyrow.plans.games``. Both jobs
score every game twice, once as logged and once under another reading of the
log, and report the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.operators.ordered import BLOCK, DEFAULT_BLOCK_WIDTH, block_of, cluster_blocks, tasks_for
from tallyrow.operators.sessions import scored_sessions
from tallyrow.plans.common import written
from tallyrow.plans.games import _BASE_SQL, _SCORED_SQL, ORDER, PLAYER, RESTART, TOP_OUT, events, is_kind, session_units
from tallyrow.session import run_folder
from tallyrow.sources.tables import read_table


def score_integrity_batch(spark: SparkSession, root: str, out: str | None = None,
                          block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Games with events that report more cleared rows than their footprint can reach.

    A footprint reaches as many rows as its mask has on its longer side; an
    event without a known footprint may clear as many as the longest one. The
    impossible events go to the table ``impossible_events`` under ``out``.
    ``clean_score`` is what the game scores if they had cleared nothing.
    """
    base = out or run_folder(spark, "score_integrity_batch")
    reach = F.greatest(F.size("mask"), F.array_max(F.transform("mask", F.size)))
    catalog = read_table(spark, root, "footprints").groupBy(F.col("kind").alias("piece")).agg(F.max(reach).alias("reach"))
    rows = events(spark, root).select("event_id", PLAYER, ORDER, "kind", "lines_cleared", "piece")
    scored = scored_sessions(
        cluster_blocks(rows, [PLAYER], ORDER, block_width, drop_copies=True, tasks=tasks_for(rows)), [PLAYER], ORDER,
        reset=is_kind(RESTART), terminal=is_kind(TOP_OUT), units=session_units(), block_width=block_width, with_score=False,
    ).where("is_live").select("event_id", PLAYER, ORDER, "session_no", "kind", "piece", "units", "points")
    most = catalog.agg(F.max("reach")).scalar()
    live = scored.join(catalog, "piece", "left").withColumn(
        "impossible", F.coalesce(F.col("units") > F.coalesce("reach", most), F.lit(False))).drop("reach")
    live = written(spark, live, f"{base}/scored_events")
    found = written(spark, live.where("impossible").drop("impossible"), f"{base}/impossible_events")

    # Only affected games are scored again, each as a log of its own. Events are dealt by game and block
    # first and picked by both, so that even a very long game spreads over many tasks.
    game = [PLAYER, "game"]
    affected = found.select(PLAYER, F.col("session_no").alias("game")).distinct()
    rows = live.select(PLAYER, F.col("session_no").alias("game"), ORDER, "impossible", F.col("units").alias("logged_units"),
                       F.col("points").alias("logged_points"))
    places = rows.select(*game, block_of(ORDER, block_width)).distinct().join(affected, game, "left_semi")
    again = cluster_blocks(rows, game, ORDER, block_width, tasks=tasks_for(live)).join(places.hint("shuffle_hash"), [*game, BLOCK], "left_semi")
    clean = scored_sessions(again, game, ORDER, reset=F.lit(False), terminal=F.lit(False),
                            units=F.when(F.col("impossible"), 0).otherwise(F.col("logged_units")),
                            block_width=block_width, with_score=False)
    return clean.groupBy(PLAYER, F.col("game").alias("session_no")).agg(
        F.count_if("impossible").alias("impossible_events"), F.sum("logged_points").alias("score"),
        F.sum("points").alias("clean_score"))


SCORE_INTEGRITY_BATCH_SQL = f"""
WITH c AS (SELECT kind AS piece, max(greatest(len(mask), list_max(list_transform(mask, lambda r: len(r))))) AS reach FROM footprints GROUP BY 1),
l AS (SELECT s.player_id, s.session_no, s.seq, s.units, s.points,
        coalesce(s.units > coalesce(c.reach, (SELECT max(reach) FROM c)), false) AS impossible
      FROM ({_SCORED_SQL}) s LEFT JOIN c USING (piece)),
k AS (SELECT * REPLACE (CASE WHEN impossible THEN 0 ELSE units END AS units) FROM l),
t AS (SELECT *, sum(units) OVER (PARTITION BY player_id, session_no ORDER BY seq ROWS UNBOUNDED PRECEDING) - units AS earlier FROM k)
SELECT player_id, session_no, count_if(impossible) AS impossible_events, CAST(sum(points) AS BIGINT) AS score,
  CAST(sum({_BASE_SQL} * (floor(earlier / 10) + 1)) AS BIGINT) AS clean_score
FROM t GROUP BY 1, 2 HAVING count_if(impossible) > 0
"""


def _restart_scores(log: DataFrame, order: str, score: str, block_width: int) -> DataFrame:
    """Score of every game when ``order`` orders each player's events; games are named by their restart event."""
    s = scored_sessions(cluster_blocks(log, [PLAYER], order, block_width, tasks=tasks_for(log)), [PLAYER], order, reset=is_kind(RESTART),
                        terminal=is_kind(TOP_OUT), units=session_units(), block_width=block_width, with_score=False)
    return s.where("is_live").groupBy(PLAYER, "session_no").agg(
        F.max(F.when(is_kind(RESTART), F.col("event_id"))).alias("restart_event_id"), F.sum("points").alias(score),
    ).drop("session_no")


def late_event_rescoring(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per game, its score by the players' own event order and by order of arrival.

    Events are numbered by arrival in one sort of the whole table, in which a
    player with very many events spreads over many tasks. The numbers are
    stored, so a repeated task cannot change them.
    """
    rows = events(spark, root).select("event_id", PLAYER, ORDER, "received_at", "kind", "lines_cleared").distinct()
    arrival = [PLAYER, "received_at", ORDER]
    ranked = rows.repartitionByRange(*arrival).sortWithinPartitions(*arrival)
    ranked = ranked.withColumn("arrival", F.monotonically_increasing_id()).drop("received_at")
    log = written(spark, ranked, run_folder(spark, "late_event_rescoring"))
    by_seq = _restart_scores(log, ORDER, "score_by_seq", block_width)
    by_arrival = _restart_scores(log, "arrival", "score_by_arrival", block_width)
    both = by_seq.unionByName(by_arrival, allowMissingColumns=True).groupBy(PLAYER, "restart_event_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("score_by_seq", "score_by_arrival")])
    return both.withColumn("score_change", F.col("score_by_seq") - F.col("score_by_arrival"))


def _restart_scores_sql(order: str) -> str:
    window = f"PARTITION BY player_id, session_no ORDER BY {order} ROWS"
    return f"""
SELECT player_id, max(CASE WHEN kind = 'restart' THEN event_id END) AS restart_event_id,
  sum({_BASE_SQL} * (floor(earlier / 10) + 1)) AS score
FROM (SELECT *, sum(units) OVER ({window} UNBOUNDED PRECEDING) - units AS earlier
  FROM (SELECT *, CASE WHEN kind = 'restart' THEN 0 ELSE coalesce(lines_cleared, 0) END AS units,
      coalesce(sum(CASE WHEN kind = 'top_out' THEN 1 ELSE 0 END) OVER ({window} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS is_live
    FROM (SELECT *, sum(CASE WHEN kind = 'restart' THEN 1 ELSE 0 END) OVER (
        PARTITION BY player_id ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT DISTINCT * FROM play_events)))
  WHERE is_live)
GROUP BY player_id, session_no
"""


LATE_EVENT_RESCORING_SQL = f"""
SELECT player_id, restart_event_id, CAST(sum(s) AS BIGINT) AS score_by_seq, CAST(sum(a) AS BIGINT) AS score_by_arrival,
  CAST(sum(s) - sum(a) AS BIGINT) AS score_change
FROM (SELECT player_id, restart_event_id, score AS s, 0 AS a FROM ({_restart_scores_sql("seq")})
  UNION ALL SELECT player_id, restart_event_id, 0, score FROM ({_restart_scores_sql("received_at NULLS FIRST, seq")}))
GROUP BY 1, 2
"""
