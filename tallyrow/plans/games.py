"""Jobs over the game event log (``play_events``).

Per player, events are ordered by ``seq``. A ``restart`` event opens a new
game (``session_no`` counts restarts at or before the row, so rows before
the first restart are game 0), and the first ``top_out`` ends it; later
events of that game are stray input (not live). Kinds match exactly, so
``Restart`` or ``top_out `` play no role. Over live rows, cleared lines
(``units``) accumulate into a tier, and each event earns base points times
the tier held before it (``tallyrow.functions.scoring``).

Repeated deliveries share an ``event_id`` and are exact copies. One
bot-like player holds a large share of all rows, so games and scores come
from one fused blocked scan (``tallyrow.operators.sessions``): the table is
shuffled once, by ``(player_id, block of seq)``, and every later step keeps
that partitioning or works on the small per-block table.

Every public function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrow.functions.scoring import DEFAULT_SCHEDULE, base_points
from tallyrow.functions.time import seconds_between, utc_date
from tallyrow.operators.events import session_summary as session_summary_op
from tallyrow.operators.ordered import BLOCK, DEFAULT_BLOCK_WIDTH, cluster_blocks, tasks_for
from tallyrow.operators.sessions import scored_sessions
from tallyrow.plans.common import written
from tallyrow.session import run_folder
from tallyrow.sources.tables import read_table

PLAYER = "player_id"
ORDER = "seq"
RESTART = "restart"
TOP_OUT = "top_out"
LOCK = "lock"
# The known event kind codes.
KNOWN_KINDS = ("move_left", "move_right", "rotate", "soft_drop", "hard_drop", "lock", "restart", "top_out", "pause")
QUANTILES = (0.5, 0.9, 0.99)
TOP_N = 100
# DataSketches HLL precision for distinct counts: 2^14 registers, about 0.8% error.
HLL_LG_K = 14


def is_kind(kind: str) -> Column:
    return F.col("kind") == F.lit(kind)


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_events")


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event, without the long ``detail`` (a hash of it tells copies apart)."""
    e = events(spark, root)
    return e.withColumn("detail", F.xxhash64("detail")).distinct().drop("detail")


# Columns the game scan carries; copies are equal in every column, so dropping
# copies after this projection is exact, and the long ``detail`` text never
# reaches the shuffle.
GAME_COLUMNS = ("event_id", PLAYER, ORDER, "ts", "kind", "lines_cleared")


def game_rows(raw: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Distinct events of a raw event DataFrame, dealt by player and block of ``seq``."""
    return cluster_blocks(raw.select(*GAME_COLUMNS), [PLAYER], ORDER, block_width, drop_copies=True, tasks=tasks_for(raw))


def scored_of(raw: DataFrame, with_score: bool = True, block_width: int = DEFAULT_BLOCK_WIDTH,
              live_only: bool = True) -> DataFrame:
    """Distinct events of a raw event DataFrame, numbered into games and scored.

    One fused blocked scan (``operators.sessions``) gives ``session_no``,
    ``is_live``, ``pos``, ``units``, ``total_units``, ``tier``, ``points``,
    ``score`` (with ``with_score``) and ``interval_ms``; with ``live_only``
    only live rows remain. Events that ``game_rows`` has dealt are taken as they
    are, with any further columns.
    """
    s = scored_sessions(
        raw if BLOCK in raw.columns else game_rows(raw, block_width), [PLAYER], ORDER, reset=is_kind(RESTART), terminal=is_kind(TOP_OUT),
        units=session_units(), block_width=block_width, with_score=with_score,
    )
    return s.where(F.col("is_live")) if live_only else s


def sessions_of(raw: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Distinct events of a raw event DataFrame with ``session_no`` and ``is_live``."""
    return scored_of(raw, with_score=False, block_width=block_width, live_only=False)


def summaries_of(raw: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """One row per game of a raw event DataFrame (see ``session_summary``)."""
    return session_summary_op(scored_of(raw, with_score=False, block_width=block_width), [PLAYER], is_kind(TOP_OUT))


def sessions(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Distinct events with ``session_no`` and ``is_live``."""
    return sessions_of(events(spark, root), block_width)


def session_units() -> Column:
    """Units of a live event: cleared lines, null as 0, and 0 on a restart."""
    return F.when(is_kind(RESTART), F.lit(0)).otherwise(F.coalesce(F.col("lines_cleared"), F.lit(0)))


def scored_events(spark: SparkSession, root: str, with_score: bool = True,
                  block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Live events with units, total_units, tier, points (and score) per game.

    Live rows are a prefix of each game, so their running totals equal
    totals over live rows only.
    """
    return scored_of(events(spark, root), with_score, block_width)


def game_summaries(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """One row per game with live rows; also carries the game's first-row time."""
    s = scored_events(spark, root, with_score=False, block_width=block_width)
    return session_summary_op(s, [PLAYER], is_kind(TOP_OUT), extra=[F.min_by("ts", ORDER).alias("started_at")])


# -- per-event outputs -------------------------------------------------------

def split_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event with its game number and whether it is live."""
    return sessions(spark, root).select("event_id", PLAYER, ORDER, "kind", "session_no", "is_live")


_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_events),
s AS (SELECT *, CAST(sum(CASE WHEN kind = 'restart' THEN 1 ELSE 0 END) OVER (
        PARTITION BY player_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_no FROM e)
SELECT *, coalesce(sum(CASE WHEN kind = 'top_out' THEN 1 ELSE 0 END) OVER (
    PARTITION BY player_id, session_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS is_live
FROM s
"""

SPLIT_SESSIONS_SQL = f"SELECT event_id, player_id, seq, kind, session_no, is_live FROM ({_SESSIONS_SQL})"

_BASE_SQL = "(CASE units WHEN 1 THEN 100 WHEN 2 THEN 300 WHEN 3 THEN 500 WHEN 4 THEN 800 ELSE 0 END)"

_SCORED_SQL = f"""
WITH u AS (SELECT *, CAST(CASE WHEN kind = 'restart' THEN 0 ELSE coalesce(lines_cleared, 0) END AS BIGINT) AS units
           FROM ({_SESSIONS_SQL}) WHERE is_live),
t AS (SELECT *, CAST(sum(units) OVER (PARTITION BY player_id, session_no ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_units FROM u),
p AS (SELECT *, CAST(floor(total_units / 10) + 1 AS BIGINT) AS tier,
        CAST({_BASE_SQL} * (floor((total_units - units) / 10) + 1) AS BIGINT) AS points FROM t)
SELECT *, CAST(sum(points) OVER (PARTITION BY player_id, session_no ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS score,
  CAST(greatest(100, 800 - 70 * (tier - 1)) AS BIGINT) AS interval_ms
FROM p
"""

_GAMES_SQL = f"""
SELECT player_id, session_no, count(*) AS n_events, CAST(sum(units) AS BIGINT) AS total_units,
  CAST(sum(points) AS BIGINT) AS score, CAST(floor(sum(units) / 10) + 1 AS BIGINT) AS tier,
  bool_or(kind = 'top_out') AS ended, arg_min(ts, seq) AS started_at
FROM ({_SCORED_SQL}) GROUP BY 1, 2
"""


def tiered_accrual(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Running units, tier, points and score over each player's whole log (no games)."""
    # The whole log is one game per player: nothing resets and nothing ends it.
    t = scored_sessions(game_rows(events(spark, root), block_width), [PLAYER], ORDER, reset=F.lit(False),
                        terminal=F.lit(False), units=F.col("lines_cleared"), block_width=block_width)
    return t.select("event_id", PLAYER, ORDER, "units", "total_units", "tier", "points", "score", "interval_ms")


TIERED_ACCRUAL_SQL = f"""
WITH u AS (SELECT *, CAST(coalesce(lines_cleared, 0) AS BIGINT) AS units FROM (SELECT DISTINCT * FROM play_events)),
t AS (SELECT *, CAST(sum(units) OVER (PARTITION BY player_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_units FROM u),
p AS (SELECT *, CAST(floor(total_units / 10) + 1 AS BIGINT) AS tier,
        CAST({_BASE_SQL} * (floor((total_units - units) / 10) + 1) AS BIGINT) AS points FROM t)
SELECT event_id, player_id, seq, units, total_units, tier, points,
  CAST(sum(points) OVER (PARTITION BY player_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS score,
  CAST(greatest(100, 800 - 70 * (tier - 1)) AS BIGINT) AS interval_ms
FROM p
"""


def session_scored_events(spark: SparkSession, root: str) -> DataFrame:
    """Per live event: running units, tier, points and score within its game."""
    s = scored_events(spark, root)
    return s.select("event_id", PLAYER, ORDER, "session_no", "points", "total_units", "score", "tier", "interval_ms")


SESSION_SCORED_EVENTS_SQL = f"""
SELECT event_id, player_id, seq, session_no, points, total_units, score, tier, interval_ms FROM ({_SCORED_SQL})
"""


# -- per-game outputs --------------------------------------------------------

def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per game: live events, units, score, final tier, ended by top-out."""
    return summaries_of(events(spark, root))


SESSION_SUMMARY_SQL = f"""
SELECT player_id, session_no, n_events, total_units, score, tier, ended FROM ({_GAMES_SQL})
"""


def game_scoring_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score all games; write the per-event scored table and the per-game summary.

    Returns the stored summary. The scored table is written first and the
    summary is aggregated from it, so the scan runs once.
    """
    base = out or run_folder(spark, "game_scoring_batch")
    scored = scored_events(spark, root).select(
        "event_id", PLAYER, ORDER, "kind", "session_no", "units", "points", "total_units", "score", "tier", "interval_ms"
    )
    stored = written(spark, scored, f"{base}/scored_events")
    summary = session_summary_op(stored, [PLAYER], is_kind(TOP_OUT))
    return written(spark, summary, f"{base}/games")


GAME_SCORING_BATCH_SQL = SESSION_SUMMARY_SQL


def player_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top players by best single-game score (ties: lowest game number, then player)."""
    g = session_summary(spark, root)
    per = g.groupBy(PLAYER).agg(
        F.max(F.struct(F.col("score"), (-F.col("session_no")).alias("neg"))).alias("_best"),
        F.count(F.lit(1)).alias("games"),
    ).select(PLAYER, F.col("_best.score").alias("best_score"), (-F.col("_best.neg")).alias("best_session_no"), "games")
    top = per.orderBy(F.col("best_score").desc(), F.col(PLAYER).asc()).limit(TOP_N)
    w = Window.orderBy(F.col("best_score").desc(), F.col(PLAYER).asc())
    return top.select(F.row_number().over(w).alias("rank"), PLAYER, "best_score", "best_session_no", "games")


PLAYER_LEADERBOARD_SQL = f"""
WITH g AS ({_GAMES_SQL}),
p AS (SELECT player_id, max(score) AS best_score, count(*) AS games FROM g GROUP BY 1),
b AS (SELECT p.*, (SELECT min(session_no) FROM g WHERE g.player_id = p.player_id AND g.score = p.best_score) AS best_session_no FROM p)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY best_score DESC, player_id) AS INTEGER) AS rank,
  player_id, best_score, best_session_no, games FROM b) WHERE rank <= 100
"""


def stray_input_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per game ended by a top-out: where it ended and the input ignored after."""
    s = sessions(spark, root)
    agg = s.groupBy(PLAYER, "session_no").agg(
        F.min(F.when(is_kind(TOP_OUT), F.col(ORDER))).alias("ended_seq"),
        F.count_if(~F.col("is_live")).alias("ignored"),
        F.sum(F.when(~F.col("is_live"), F.coalesce(F.col("lines_cleared"), F.lit(0))).otherwise(F.lit(0))).cast("long").alias("ignored_units"),
    )
    return agg.where(F.col("ended_seq").isNotNull())


STRAY_INPUT_COUNTS_SQL = f"""
SELECT player_id, session_no, min(CASE WHEN kind = 'top_out' THEN seq END) AS ended_seq,
  count_if(NOT is_live) AS ignored,
  CAST(sum(CASE WHEN NOT is_live THEN coalesce(lines_cleared, 0) ELSE 0 END) AS BIGINT) AS ignored_units
FROM ({_SESSIONS_SQL}) GROUP BY 1, 2 HAVING count_if(kind = 'top_out') > 0
"""


def tier_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Per game and tier held by a live row: the seq at which it was first reached."""
    s = scored_events(spark, root, with_score=False)
    return s.groupBy(PLAYER, "session_no", "tier").agg(F.min(ORDER).alias("reached_seq"))


TIER_MILESTONES_SQL = f"""
SELECT player_id, session_no, tier, min(seq) AS reached_seq FROM ({_SCORED_SQL}) GROUP BY 1, 2, 3
"""


def game_length_distribution(spark: SparkSession, root: str, width: int = 50) -> DataFrame:
    """Ended games by live-event count bucket, with their mean score."""
    g = session_summary(spark, root).where(F.col("ended"))
    return g.groupBy((F.floor(F.col("n_events") / width) * width).cast("long").alias("bucket")).agg(
        F.count(F.lit(1)).alias("games"), F.avg("score").alias("avg_score")
    )


GAME_LENGTH_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(n_events / 50) * 50 AS BIGINT) AS bucket, count(*) AS games, avg(score) AS avg_score
FROM ({_GAMES_SQL}) WHERE ended GROUP BY 1
"""


def final_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Games by final tier and whether they ended, with mean units; running games count."""
    g = session_summary(spark, root)
    return g.groupBy("tier", "ended").agg(F.count(F.lit(1)).alias("games"), F.avg("total_units").alias("avg_units"))


FINAL_TIER_DISTRIBUTION_SQL = f"""
SELECT tier, ended, count(*) AS games, avg(total_units) AS avg_units FROM ({_GAMES_SQL}) GROUP BY 1, 2
"""


def daily_points(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the event: live events, points, units and scoring players."""
    s = scored_events(spark, root, with_score=False)
    return s.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("live_events"),
        F.sum("points").alias("points"),
        F.sum("units").alias("units"),
        F.count_distinct(F.when(F.col("points") > 0, F.col(PLAYER))).alias("scoring_players"),
    )


DAILY_POINTS_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS live_events, CAST(sum(points) AS BIGINT) AS points,
  CAST(sum(units) AS BIGINT) AS units, count(DISTINCT CASE WHEN points > 0 THEN player_id END) AS scoring_players
FROM ({_SCORED_SQL}) GROUP BY 1
"""


def approx_game_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate final-score quantiles per UTC day the game started."""
    g = game_summaries(spark, root)
    agg = g.groupBy(utc_date(F.col("started_at")).alias("day")).agg(
        F.percentile_approx("score", list(QUANTILES), 10000).alias("_v")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    z = agg.select("day", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_z"))
    return z.select("day", F.col("_z.q").alias("q"), F.col("_z.v").cast("long").alias("value"))


# -- whole-log counts ----------------------------------------------------------

def clear_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per player, exact 'lock' and 'top_out' events by lines cleared."""
    d = distinct_events(spark, root).where(F.col("kind").isin(LOCK, TOP_OUT))
    lc = F.col("lines_cleared")
    return d.groupBy(PLAYER).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(lc == n).alias(f"c{n}") for n in range(5)],
        F.count_if(lc > 4).alias("c_more"),
        F.count_if(lc.isNull()).alias("c_null"),
    )


CLEAR_MIX_SQL = """
SELECT player_id, count(*) AS events, count_if(lines_cleared = 0) AS c0, count_if(lines_cleared = 1) AS c1,
  count_if(lines_cleared = 2) AS c2, count_if(lines_cleared = 3) AS c3, count_if(lines_cleared = 4) AS c4,
  count_if(lines_cleared > 4) AS c_more, count_if(lines_cleared IS NULL) AS c_null
FROM (SELECT DISTINCT * FROM play_events) WHERE kind IN ('lock', 'top_out') GROUP BY 1
"""


def event_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one row per event_id, partitioned by UTC day of ``ts``; reruns replace."""
    path = out or f"{run_folder(spark, 'event_dedup')}/events"
    clean = events(spark, root).distinct().withColumn("day", utc_date(F.col("ts")))
    return written(spark, clean.hint("rebalance", "day"), path, partition_by=("day",)).select(
        "event_id", PLAYER, ORDER, "ts", "received_at", "kind", "lines_cleared", "piece", "client", "detail", "day"
    )


EVENT_DEDUP_SQL = "SELECT DISTINCT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM play_events"


def daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: exact distinct players, players who locked a piece, events."""
    e = events(spark, root)
    return e.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count_distinct(PLAYER).alias("players"),
        F.count_distinct(F.when(is_kind(LOCK), F.col(PLAYER))).alias("locking_players"),
        F.count_distinct("event_id").alias("events"),
    )


DAILY_ACTIVE_PLAYERS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT player_id) AS players,
  count(DISTINCT CASE WHEN kind = 'lock' THEN player_id END) AS locking_players, count(DISTINCT event_id) AS events
FROM play_events GROUP BY 1
"""


def approx_daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per UTC day and client build.

    DataSketches HLL sketches merge map-side, and stay exact at small counts.
    """
    e = events(spark, root)
    return e.groupBy(utc_date(F.col("ts")).alias("day"), "client").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(PLAYER, HLL_LG_K)).alias("players")
    )


def approx_top_players(spark: SparkSession, root: str, support: float = 0.01, slack: float = 0.1) -> DataFrame:
    """Players with more than ``support`` of all distinct events, with estimates.

    A first pass keeps a small HLL sketch per player (2^12 registers, 1.6 %
    error); united, these count all events. Only players that come near the
    support, which are at most a few per ``support``, get a large sketch
    (2^21 registers, about 0.07 % error) in the second pass. A player is
    reported when its estimate exceeds ``support * (1 - slack)`` of the total,
    so estimation error cannot hide a player just above the support.
    """
    e = events(spark, root).select(PLAYER, "event_id")
    small = e.groupBy(PLAYER).agg(F.hll_sketch_agg("event_id", 12).alias("_s"))
    total = small.agg((F.hll_sketch_estimate(F.hll_union_agg("_s")) * F.lit(support * (1.0 - slack))).alias("_threshold"))
    near = small.crossJoin(F.broadcast(total)).where(F.hll_sketch_estimate("_s") > F.lit(1.0 - slack) * F.col("_threshold"))
    large = e.join(F.broadcast(near.select(PLAYER, "_threshold")), PLAYER).groupBy(PLAYER, "_threshold")
    per = large.agg(F.hll_sketch_estimate(F.hll_sketch_agg("event_id", 21)).alias("events_estimate"))
    return per.where(F.col("events_estimate") > F.col("_threshold")).select(PLAYER, "events_estimate")


def late_arrivals_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of ``ts``: events, events over an hour late, worst delay, negative delays."""
    d = distinct_events(spark, root)
    delay = seconds_between(F.col("received_at"), F.col("ts"))
    return d.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > 3600.0).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(F.col("received_at") < F.col("ts")).alias("negative_delay_events"),
    )


LATE_ARRIVALS_DAILY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS events,
  count_if(epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_events,
  max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds,
  count_if(received_at < ts) AS negative_delay_events
FROM (SELECT DISTINCT * FROM play_events) GROUP BY 1
"""


def kind_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw kinds that are not a known code, with counts and the code they resemble."""
    d = distinct_events(spark, root).where(~F.col("kind").isin(*KNOWN_KINDS))
    folded = F.lower(F.regexp_replace(F.col("kind"), r"(?U)^\s+|\s+$", ""))
    codes = F.array(*[F.lit(k) for k in KNOWN_KINDS])
    agg = d.groupBy("kind").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct(PLAYER).alias("players")
    ).withColumn("_f", folded)
    return agg.select(
        "kind", "events", "players", F.when(F.array_contains(codes, F.col("_f")), F.col("_f")).alias("matches_code")
    )


KIND_VARIANT_AUDIT_SQL = f"""
SELECT kind, count(DISTINCT event_id) AS events, count(DISTINCT player_id) AS players,
  CASE WHEN lower(trim(kind)) IN {KNOWN_KINDS} THEN lower(trim(kind)) END AS matches_code
FROM play_events WHERE kind NOT IN {KNOWN_KINDS} GROUP BY kind
"""
