"""Who plays, when they come back, and whether the game deals footprints fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrow.functions.time import utc_date
from tallyrow.plans.games import LOCK, PLAYER, events, is_kind
from tallyrow.sources.tables import read_table


def piece_draw_fairness(spark: SparkSession, root: str) -> DataFrame:
    """Per client: locked footprints and how far they are from even draws over the catalog (chi-square).

    Kinds that were never drawn count. Sums of whole numbers make the statistic
    exactly 0 for even draws.
    """
    catalog = read_table(spark, root, "footprints").select(F.col("kind").alias("piece"))
    locks = events(spark, root).where(is_kind(LOCK)).select("event_id", "client", "piece").join(catalog, "piece").distinct()
    drawn = locks.groupBy("client", "piece").agg(F.count("*").alias("n"))
    kinds = catalog.agg(F.count("*").alias("kinds"))
    totals = drawn.groupBy("client").agg(F.sum("n").alias("draws"), F.collect_list("n").alias("by_kind"))
    draws, k = F.col("draws"), F.col("kinds")
    apart = F.aggregate("by_kind", F.lit(0.0), lambda total, n: total + F.pow(n * k - draws, F.lit(2.0)))
    never = (k - F.size("by_kind")) * F.pow(draws, F.lit(2.0))
    return totals.crossJoin(F.broadcast(kinds)).select("client", "draws", (draws / k).alias("expected"), ((apart + never) / k / draws).alias("chi_square"))


PIECE_DRAW_FAIRNESS_SQL = """
WITH l AS (SELECT DISTINCT event_id, client, piece FROM play_events WHERE kind = 'lock' AND piece IN (SELECT kind FROM footprints)),
n AS (SELECT client, piece, count(*) AS n FROM l GROUP BY 1, 2),
t AS (SELECT client, count(*) AS draws, count(*) / (SELECT count(*) FROM footprints) AS expected FROM l GROUP BY 1)
SELECT t.client, t.draws, t.expected, sum(pow(coalesce(n.n, 0) - t.expected, 2)) / t.expected AS chi_square
FROM t CROSS JOIN footprints f LEFT JOIN n ON n.client = t.client AND n.piece = f.kind GROUP BY t.client, t.draws, t.expected
"""


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per day of first play: players who played again so many days later, and their share."""
    days = events(spark, root).groupBy(PLAYER).agg(F.collect_set(utc_date(F.col("ts"))).alias("days"))
    came = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = came.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count("*").alias("players"))
    newcomers = F.max(F.when(F.col("days_after") == 0, F.col("players"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_after", "players", (F.col("players") / newcomers).alias("share"))


PLAYER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT player_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM play_events),
f AS (SELECT player_id, min(day) AS first_day FROM d GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS players,
  count(*) / (SELECT count(*) FROM f g WHERE g.first_day = f.first_day) AS share
FROM d JOIN f USING (player_id) GROUP BY 1, 2
"""
