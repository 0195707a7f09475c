"""Jobs over whole-game telemetry (``game_locks``): one row per footprint locked, by ``move_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrow.functions.scoring import interval_ms, tier_of
from tallyrow.operators.ordered import DEFAULT_BLOCK_WIDTH, cluster_blocks, next_values, running_sums
from tallyrow.sources.tables import read_table

GAME = "game_id"
#: Microseconds per block when moments are counted along a day, about an hour.
HOUR_BLOCK = 1 << 32
DAY = 86_400_000_000


def difficulty_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Per tier: games, locks, how they ended there, and the mean stack height.

    A lock counts for the tier in force when it happened, before its own rows.
    """
    rows = read_table(spark, root, "game_locks").select("lock_id", GAME, "move_no", "kind", "lines_cleared", "stack_height")
    log = cluster_blocks(rows, [GAME], "move_no", drop_copies=True)
    log = running_sums(log, [GAME], "move_no", {"total": F.col("lines_cleared")})
    before = F.col("total") - F.coalesce("lines_cleared", F.lit(0))
    by_game = log.groupBy(tier_of(before).alias("tier"), GAME).agg(
        F.count("*").alias("locks"), F.count_if(F.col("kind") == "top_out").alias("top_outs"), F.count_if(F.col("kind") == "quit").alias("quits"),
        F.sum("stack_height").alias("_heights"), F.count("stack_height").alias("_known"))
    tiers = by_game.groupBy("tier").agg(F.count("*").alias("games"), *(F.sum(c).alias(c) for c in ("locks", "top_outs", "quits", "_heights", "_known")))
    return tiers.select("tier", interval_ms(F.col("tier")).alias("interval_ms"), "games", "locks", "top_outs", "quits",
                        (F.col("top_outs") / F.col("locks")).alias("top_out_rate"), F.try_divide("_heights", "_known").alias("mean_height"))


DIFFICULTY_BY_TIER_SQL = """
WITH l AS (SELECT DISTINCT * FROM game_locks),
t AS (SELECT *, CAST(coalesce(sum(lines_cleared) OVER (PARTITION BY game_id ORDER BY move_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) // 10 + 1 AS tier FROM l)
SELECT tier, greatest(100, 800 - 70 * (tier - 1)) AS interval_ms, count(DISTINCT game_id) AS games, count(*) AS locks,
  count_if(kind = 'top_out') AS top_outs, count_if(kind = 'quit') AS quits, count_if(kind = 'top_out') / count(*) AS top_out_rate, avg(stack_height) AS mean_height
FROM t GROUP BY 1
"""


def games_in_play(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: the most games in play at one moment, and the first such moment.

    Games add one where they start or run on from midnight and take it back just after
    their last lock. Sums of these steps are taken in blocks, so a busy day is split.
    """
    games = read_table(spark, root, "game_locks").groupBy(GAME).agg(F.min(F.unix_micros("locked_at")).alias("start"), F.max(F.unix_micros("locked_at")).alias("end"))
    day = lambda moment: F.floor(F.col(moment) / F.lit(DAY))
    daily = games.select("start", "end", F.explode(F.sequence(day("start"), day("end"))).alias("day"))
    steps = F.array(F.struct(F.greatest("start", F.col("day") * DAY).alias("at"), F.lit(1).alias("step")), F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("step")))
    moments = daily.select("day", F.inline(steps)).where(F.col("at") < (F.col("day") + 1) * DAY).groupBy("day", "at").agg(F.sum("step").alias("step"))
    counted = running_sums(moments, ["day"], "at", {"games": F.col("step")}, block_width=HOUR_BLOCK)
    peak = counted.groupBy("day").agg(F.max(F.struct("games", (-F.col("at")).alias("back"))).alias("_peak"))
    return peak.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("_peak.games").alias("peak"), F.timestamp_micros(-F.col("_peak.back")).alias("peak_at"))


GAMES_IN_PLAY_SQL = """
WITH g AS (SELECT game_id, min(epoch_us(locked_at)) AS s, max(epoch_us(locked_at)) AS e FROM game_locks GROUP BY 1),
d AS (SELECT g.*, u.day FROM g, LATERAL (SELECT unnest(range(s // 86400000000, e // 86400000000 + 1)) AS day) u),
c AS (SELECT DISTINCT day, greatest(s, day * 86400000000) AS moment FROM d),
n AS (SELECT c.day, c.moment, count(*) AS games FROM c JOIN d ON d.day = c.day AND d.s <= c.moment AND d.e >= c.moment GROUP BY 1, 2)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, max(games) AS peak, make_timestamptz(CAST(arg_max(moment, row(games, -moment)) AS BIGINT)) AS peak_at FROM n GROUP BY 1
"""


def piece_droughts(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per footprint and wait: how often it came back exactly so many moves after its last draw.

    ``waiting`` counts the draws after which the game went on for that long without the footprint,
    up to that move; ``return_rate`` is the share that came back on it. Even draws that do not depend
    on earlier ones give the same rate at every wait, one over the number of footprints. A game's
    end cuts waits short, and such waits count for as long as they were seen.
    """
    draw = [GAME, "piece"]
    rows = read_table(spark, root, "game_locks").select(*draw, "move_no")
    log = cluster_blocks(rows, draw, "move_no", block_width, drop_copies=True)
    log = next_values(log, draw, "move_no", F.col("move_no"), "next_move")
    # Waits of one footprint add up to less than the game, so a game has few different ones.
    waits = log.groupBy(*draw, (F.col("next_move") - F.col("move_no")).alias("wait")).agg(F.count("*").alias("n"), F.max("move_no").alias("last"))
    seen = F.max("last").over(Window.partitionBy(GAME)) - F.col("last")
    lengths = waits.select("piece", "n", F.when(F.col("wait").isNotNull(), F.col("n")).alias("back"), F.coalesce("wait", seen).alias("moves_waited"))
    lengths = lengths.groupBy("piece", "moves_waited").agg(F.sum("n").alias("n"), F.sum("back").alias("returned"))
    longest_first = lengths.withColumn("_order", -F.col("moves_waited"))
    counted = running_sums(longest_first, ["piece"], "_order", {"waiting": F.col("n")}, block_width=block_width)
    return counted.where("returned > 0").select("piece", "moves_waited", "waiting", "returned", (F.col("returned") / F.col("waiting")).alias("return_rate"))


PIECE_DROUGHTS_SQL = """
WITH l AS (SELECT DISTINCT game_id, move_no, piece FROM game_locks),
g AS (SELECT piece, lead(move_no) OVER (PARTITION BY game_id, piece ORDER BY move_no) - move_no AS wait, max(move_no) OVER (PARTITION BY game_id) - move_no AS seen FROM l),
r AS (SELECT piece, wait AS moves_waited, count(*) AS returned FROM g WHERE wait IS NOT NULL GROUP BY 1, 2)
SELECT r.piece, moves_waited, count(*) AS waiting, returned, returned / count(*) AS return_rate
FROM r JOIN g ON g.piece = r.piece AND coalesce(g.wait, g.seen) >= moves_waited GROUP BY r.piece, moves_waited, returned
"""
