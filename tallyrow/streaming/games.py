"""Streaming game scoring over the event stream (see ``tallyrow.plans.games``).

Rows may arrive days late and ``seq`` may have gaps, so a micro-batch scores
again what it can change: for every player it touches, the games from the
earliest one touched on. Totals start afresh with a game, so all that has to be
carried over from earlier games is their number. Three tables grow by a folder
per batch:

* ``events``: the rows as they came, by player bucket and block of ``seq``, so
  that blocks before the earliest game touched are not read;
* ``result``: the results for the games scored again;
* ``games``: where each of these games starts, and its number.

What a batch wrote for a player holds until a later batch starts at the same
place or before it; readers keep just that. A batch repeated after a crash
writes its own folders again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrow.operators.events import session_summary
from tallyrow.operators.ordered import BLOCK, block_of
from tallyrow.plans.games import GAME_COLUMNS, ORDER, PLAYER, SESSION_SCORED_EVENTS_SQL, SESSION_SUMMARY_SQL, TOP_OUT, game_rows, is_kind, scored_of
from tallyrow.session import exists, run_folder
from tallyrow.sources.tables import read_stream
from tallyrow.streaming.runner import run_available

SCORED = ["event_id", "player_id", "seq", "session_no", "points", "total_units", "score", "tier", "interval_ms"]
SUMMARY = ["player_id", "session_no", "n_events", "total_units", "score", "tier", "ended"]
BUCKETS = 16
#: Values of ``seq`` per stored block.
STORED_BLOCK = 1 << 16

GAMES = f"{PLAYER} long, session_no long, starts long, restarted_at long, batch int"


def _current(rows: DataFrame, games: DataFrame, place: str) -> DataFrame:
    """``rows`` of all batches without those that a later batch has scored again.

    ``games`` tells from where on (``restarted_at``) a batch scored a player.
    """
    runs = games.select(PLAYER, "batch", "restarted_at").distinct()
    later = Window.partitionBy(PLAYER).orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    limits = runs.select(PLAYER, "batch", F.min("restarted_at").over(later).alias("_until"))
    joined = rows.join(limits.hint("shuffle_hash"), [PLAYER, "batch"])
    return joined.where(F.col("_until").isNull() | (F.col(place) < F.col("_until"))).select(*rows.columns)


def _restarts(touched: DataFrame, games: DataFrame) -> DataFrame:
    """Per touched player, where the earliest touched game starts and the games before it.

    An event before every known game belongs to game 0 and starts it anew.
    """
    own = games.join(touched, PLAYER)
    before = _current(own, own, "starts").where(F.col("starts") <= F.col("low")).groupBy(PLAYER).agg(F.max(F.struct("starts", "session_no")).alias("game"))
    found = touched.join(before, PLAYER, "left")
    return found.select(PLAYER, F.coalesce("game.starts", "low").alias("restarted_at"), F.coalesce("game.session_no", F.lit(0)).alias("first_no"))


def run_games(spark: SparkSession, root: str, base: str, build: Callable[[DataFrame], DataFrame], place: str) -> DataFrame:
    """Run the event stream to the end of its input; return ``build(scored events)`` over all of it.

    ``build`` keeps ``player_id`` and ``place``, a ``seq`` inside the game of each result row.
    """
    stored, results, starts = f"{base}/events", f"{base}/result", f"{base}/games"
    stream = read_stream(spark, root, "play_events").select(*GAME_COLUMNS).where(F.col(PLAYER).isNotNull() & F.col(ORDER).isNotNull())

    def score(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        tagged = df.withColumns({"bucket": F.pmod(F.xxhash64(PLAYER), F.lit(BUCKETS)).cast("int"), "block": F.floor(F.col(ORDER) / STORED_BLOCK)})
        tagged.write.mode("overwrite").partitionBy("bucket", "block").parquet(f"{stored}/batch={batch_id}")
        events = spark.read.schema(T.StructType([*tagged.schema.fields, T.StructField("batch", T.IntegerType())])).parquet(stored).where(F.col("batch") <= batch_id)
        new = events.where(F.col("batch") == batch_id)
        games = spark.read.schema(GAMES).parquet(starts).where(F.col("batch") < batch_id) if exists(spark, starts) else spark.createDataFrame([], GAMES)
        restarts = _restarts(new.groupBy(PLAYER).agg(F.min(ORDER).alias("low")), games).persist()
        # one row per bucket: blocks before it hold only earlier games
        first_blocks = restarts.groupBy(F.pmod(F.xxhash64(PLAYER), F.lit(BUCKETS)).cast("int").alias("bucket")).agg(F.floor(F.min("restarted_at") / STORED_BLOCK).alias("block")).collect()
        needed = F.lit(False)
        for row in first_blocks:
            needed = needed | ((F.col("bucket") == row["bucket"]) & (F.col("block") >= row["block"]))
        history = events.where(needed)
        # One row per player and block, the small side at any size. The events are dealt that way for scoring
        # anyway, so no task gets all events of a busy player, and none are sorted or shuffled for this join.
        places = history.select(PLAYER, block_of(ORDER)).distinct().join(restarts.hint("shuffle_hash"), PLAYER)
        again = game_rows(history).join(places.hint("shuffle_hash"), [PLAYER, BLOCK]).where(F.col(ORDER) >= F.col("restarted_at"))
        scored = scored_of(again.drop("restarted_at"))
        # the first game read again opens with a restart unless it is game 0
        scored = scored.withColumn("session_no", F.col("session_no") + F.greatest(F.col("first_no") - 1, F.lit(0)))
        build(scored).write.mode("overwrite").parquet(f"{results}/batch={batch_id}")
        written = spark.read.parquet(f"{results}/batch={batch_id}").groupBy(PLAYER, "session_no").agg(F.min(place).alias("starts"))
        written.join(restarts.drop("first_no"), PLAYER).write.mode("overwrite").parquet(f"{starts}/batch={batch_id}")
        restarts.unpersist()

    run_available(stream.writeStream.foreachBatch(score), f"{base}/checkpoint")
    if not exists(spark, starts):
        return build(scored_of(spark.createDataFrame([], stream.schema)))
    return _current(spark.read.parquet(results), spark.read.schema(GAMES).parquet(starts), place)


def game_scoring_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One scored row per live event, with running totals per game."""
    base = base or run_folder(spark, "game_scoring_stream")
    return run_games(spark, root, base, lambda scored: scored.select(*SCORED), ORDER).select(*SCORED)


def accrual_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Scored live events in the accrual layout (no interval)."""
    base = base or run_folder(spark, "accrual_stream")
    scored = game_scoring_stream(spark, root, base)
    return scored.select("player_id", "seq", "event_id", "session_no", "points", "total_units", "score", "tier")


def session_summary_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Per-game summaries, kept up to date as events arrive."""
    base = base or run_folder(spark, "session_summary_stream")
    summarize = lambda scored: session_summary(scored, [PLAYER], is_kind(TOP_OUT), extra=[F.min(ORDER).alias("starts")])
    return run_games(spark, root, base, summarize, "starts").select(*SUMMARY)


# DuckDB statements of the final tables, for the tests.
GAME_SCORING_STREAM_SQL = SESSION_SCORED_EVENTS_SQL
ACCRUAL_STREAM_SQL = f"""
SELECT player_id, seq, event_id, session_no, points, total_units, score, tier FROM ({SESSION_SCORED_EVENTS_SQL})
"""
SESSION_SUMMARY_STREAM_SQL = SESSION_SUMMARY_SQL
