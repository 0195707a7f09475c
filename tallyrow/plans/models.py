"""Models learned from the logs with Spark MLlib (distributed training, one row per game or visit).

Each job builds features from the first ``k`` rows of a game (or of a console
visit), trains on about 80% of the keys, and returns a prediction for every
eligible one with ``split`` set to ``train`` or ``test``. Only games (visits)
still going after ``k`` rows are eligible: for the others the outcome is already
known when the prediction would be made. A game that the log leaves open has no
outcome yet: it gets a prediction with ``split`` ``open``, and is neither
trained on nor held out.

How a game ends is learned from whole-game telemetry (``game_locks``), which
tells how the stack stands after every lock, and how a visit ends from
``console_visits``. The score forecast uses the game events (``play_events``); its
hold-out is by player, so one player's games never sit on both sides.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.functions.time import seconds_between
from tallyrow.operators.ordered import DEFAULT_BLOCK_WIDTH
from tallyrow.plans import console, games
from tallyrow.session import checkpoint_root
from tallyrow.sources.tables import read_table

HOLD_OUT_BUCKETS = 5


def split_of(key: str) -> Column:
    """'test' for about one key in ``HOLD_OUT_BUCKETS``, else 'train'."""
    return F.when(F.pmod(F.xxhash64(F.col(key)), F.lit(HOLD_OUT_BUCKETS)) == 0, F.lit("test")).otherwise(F.lit("train"))


def _positioned_games(spark: SparkSession, root: str, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Live events with running units, points, score and their position in the game."""
    return games.scored_of(games.events(spark, root), block_width=block_width)


GAME_FEATURES = ["events", "units", "score", "tier", "locks", "hard_drops", "soft_drops", "rotates", "moves",
                 "pauses", "seconds"]


def game_features(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per game with more than ``k`` live events: features after its first ``k``, and its outcome."""
    s = _positioned_games(spark, root)
    key = [games.PLAYER, "session_no"]
    outcome = s.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("points").alias("final_score"),
        F.bool_or(games.is_kind(games.TOP_OUT)).alias("ended"),
    )
    latest = outcome.groupBy(games.PLAYER).agg(F.max("session_no").alias("latest_session"))
    outcome = outcome.where(F.col("n_events") > k).join(latest, games.PLAYER)
    is_open = (F.col("session_no") == F.col("latest_session")) & ~F.col("ended")
    early = s.where(F.col("pos") <= k).groupBy(*key).agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.sum("units").cast("double").alias("units"),
        F.max("score").cast("double").alias("score"),
        F.max("tier").cast("double").alias("tier"),
        *[F.count_if(games.is_kind(kind)).cast("double").alias(name) for kind, name in
          [("lock", "locks"), ("hard_drop", "hard_drops"), ("soft_drop", "soft_drops"), ("rotate", "rotates"),
           ("pause", "pauses")]],
        F.count_if(F.col("kind").isin("move_left", "move_right")).cast("double").alias("moves"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("seconds"),
    )
    return early.join(outcome, key).withColumn("split", F.when(is_open, "open").otherwise(split_of(games.PLAYER)))


def _fit_predict(data: DataFrame, features: list[str], model) -> DataFrame:
    """Fit on the train split and predict every row.

    The feature table (one row per game or session) is checkpointed to the
    shared checkpoint folder first, so training iterations and prediction
    read it instead of re-running the scans.
    """
    checkpoint_root(data.sparkSession)
    data = data.checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(data)
    fitted = model.fit(assembled.where(F.col("split") == "train"))
    return fitted.transform(assembled)


def _first_rows(spark: SparkSession, root: str, table: str, columns: list[str], number: str, k: int) -> DataFrame:
    """Distinct rows 1 to ``k`` of every game or visit; ``number`` counts them without gaps."""
    return read_table(spark, root, table).where(F.col(number) <= k).select(*columns).distinct()


STACK_FEATURES = ["height", "holes", "mean_height", "mean_holes", "new_holes", "lines", "clears", "seconds"]


def stack_features(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per game with more than ``k`` locks: how the stack stands after the first ``k``, and the game's outcome."""
    locks = read_table(spark, root, "game_locks")
    last = F.max(F.struct("move_no", "kind"))
    outcome = locks.groupBy("game_id").agg(last.alias("_last")).where(F.col("_last.move_no") > k).select("game_id", F.col("_last.kind").alias("end"))

    def known(column: str, upto: int = k) -> Column:
        """The column's latest value that is not null, up to a lock."""
        found = F.when(F.col(column).isNotNull() & (F.col("move_no") <= upto), F.struct("move_no", F.col(column).alias("value")))
        return F.coalesce(F.max(found)["value"], F.lit(0)).cast("double")

    rows = _first_rows(spark, root, "game_locks", ["game_id", "move_no", "locked_at", "lines_cleared", "stack_height", "holes"], "move_no", k)
    early = rows.groupBy("game_id").agg(
        known("stack_height").alias("height"), known("holes").alias("holes"),
        F.coalesce(F.avg("stack_height"), F.lit(0.0)).alias("mean_height"), F.coalesce(F.avg("holes"), F.lit(0.0)).alias("mean_holes"),
        (known("holes") - known("holes", k // 2)).alias("new_holes"),
        F.sum("lines_cleared").cast("double").alias("lines"), F.count_if(F.col("lines_cleared") > 0).cast("double").alias("clears"),
        seconds_between(F.max("locked_at"), F.min("locked_at")).alias("seconds"))
    split = F.when(F.col("end").isin("top_out", "quit"), split_of("game_id")).otherwise(F.lit("open"))
    return early.join(outcome, "game_id").withColumn("split", split)


def game_end_prediction(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Probability that a game still running after ``k`` locks ends in a top-out."""
    data = stack_features(spark, root, k).withColumn("ended", F.col("end") == "top_out").withColumn("label", F.col("ended").cast("double"))
    pred = _fit_predict(data, STACK_FEATURES, LogisticRegression(maxIter=100, regParam=0.01))
    return pred.select("game_id", "split", vector_to_array("probability")[1].alias("p_top_out"), "ended")


def game_score_forecast(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Forecast of a game's final score from its state after its first ``k`` live events."""
    data = game_features(spark, root, k).withColumn("label", F.col("final_score").cast("double"))
    pred = _fit_predict(data, GAME_FEATURES, LinearRegression(maxIter=100, regParam=0.01))
    return pred.select(games.PLAYER, "session_no", "split", F.col("score").alias("score_so_far"),
                       F.col("prediction").alias("predicted_score"), "final_score")


VISIT_FEATURES = ["mean_length", "last_length", "empty", "nulls", "commands", "helps", "lookalikes", "seconds"]


def visit_features(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per console visit with more than ``k`` lines: features of the first ``k``, and how it ended."""
    text = F.col("text")
    visits = read_table(spark, root, "console_visits")
    outcome = visits.groupBy("visit_id").agg(F.max("entry_no").alias("n_lines"), F.bool_or(F.coalesce(console.is_stop(text), F.lit(False))).alias("stopped")).where(F.col("n_lines") > k)
    length = F.coalesce(F.length(text), F.lit(0))
    rows = _first_rows(spark, root, "console_visits", ["visit_id", "entry_no", "typed_at", "text"], "entry_no", k)
    folded = F.lower(F.trim(text))
    early = rows.groupBy("visit_id").agg(
        F.avg(F.log1p(length)).alias("mean_length"),
        F.max(F.struct("entry_no", F.log1p(length).alias("value")))["value"].alias("last_length"),
        F.count_if(text == "").cast("double").alias("empty"),
        F.count_if(text.isNull()).cast("double").alias("nulls"),
        F.count_if(text.startswith("!")).cast("double").alias("commands"),
        F.count_if(text == "!help").cast("double").alias("helps"),
        F.count_if(folded.isin("!quit", "quit")).cast("double").alias("lookalikes"),
        F.log1p(F.greatest(seconds_between(F.max("typed_at"), F.min("typed_at")), F.lit(0.0))).alias("seconds"))
    return early.join(outcome, "visit_id").withColumn("split", split_of("visit_id"))


def session_quit_prediction(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Probability that a console visit still going after ``k`` lines ends with the exact stop command."""
    data = visit_features(spark, root, k).withColumn("label", F.col("stopped").cast("double"))
    pred = _fit_predict(data, VISIT_FEATURES, LogisticRegression(maxIter=100, regParam=0.01))
    return pred.select("visit_id", "split", vector_to_array("probability")[1].alias("p_stop"), "stopped")
