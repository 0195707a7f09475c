"""Operators over ordered per-key event logs.

Every operator takes the log as a DataFrame, the key columns, the order
column (integral, unique within a key) and predicates as ``Column`` values,
so the same logic serves console lines, password attempts and game events.
Ordered prefixes use ``tallyrow.operators.ordered``, which stays parallel
when one key holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrow.functions.scoring import DEFAULT_SCHEDULE, Schedule, interval_ms, points_for, tier_of
from tallyrow.operators.ordered import DEFAULT_BLOCK_WIDTH, running_sums


def _flag(pred: Column) -> Column:
    """A predicate as 0/1 where null counts as false."""
    return F.coalesce(pred, F.lit(False)).cast("long")


def checked_units(units: Column) -> Column:
    """Units as BIGINT, null as 0; a negative value raises an error."""
    u = F.coalesce(units.cast("long"), F.lit(0))
    return F.when(u < 0, F.raise_error(F.lit("negative units"))).otherwise(u).cast("long")


def first_marker(df: DataFrame, keys: Sequence[str], order: str, marker: Column, name: str = "marker_order") -> DataFrame:
    """Per key, the order value of the first row matching ``marker`` (or null).

    A plain aggregate: partial results are combined before the shuffle.
    """
    return df.groupBy(*keys).agg(F.min(F.when(marker, F.col(order))).alias(name))


def take_until(df: DataFrame, keys: Sequence[str], order: str, stop: Column) -> DataFrame:
    """Keep each key's rows strictly before its first ``stop`` row.

    The stop row and everything after it are dropped; a key without a stop
    keeps every row; a null ``stop`` result is not a stop. Repeated rows stay
    repeated. The first stop per key is an aggregate joined back, a plan the
    adaptive skew-join rule can split when one key is hot.
    """
    stops = first_marker(df, keys, order, stop, "_stop_at")
    joined = df.join(stops, list(keys), "left")
    kept = joined.where(F.col("_stop_at").isNull() | (F.col(order) < F.col("_stop_at")))
    return kept.select(*df.columns)


def first_accepted(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    accept: Column,
    carry: Sequence[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Per key: attempts up to and including the first accepted row, and that row.

    Output: ``keys``, ``attempts``, ``accepted_order`` (null if none), plus
    ``accepted_<c>`` for every column ``c`` in ``carry``. A key that never
    succeeds reports all its rows. Rows after the first success never change
    the result. Rows must be distinct in ``(keys, order)``.
    """
    pos = running_sums(df, keys, order, {"_pos": F.lit(1)}, block_width=block_width)
    ok = F.coalesce(accept, F.lit(False))
    pos = pos.withColumn("_ok", ok)
    win = F.struct(F.col(order).alias("o"), F.col("_pos").alias("p"), *[F.col(c).alias(c) for c in carry])
    agg = pos.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(F.col("_ok"), win)).alias("_first"),
    )
    return agg.select(
        *keys,
        F.coalesce(F.col("_first.p"), F.col("_n")).alias("attempts"),
        F.col("_first.o").alias("accepted_order"),
        *[F.col(f"_first.{c}").alias(f"accepted_{c}") for c in carry],
    )


def split_sessions(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    reset: Column,
    terminal: Column,
    block_width: int = DEFAULT_BLOCK_WIDTH,
    session_sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``session_no`` and ``is_live``.

    ``session_no`` counts ``reset`` rows at or before the row, so rows before
    any reset are session 0 and a reset row opens its session. A row is live
    unless an earlier row of its session matched ``terminal``; the terminal
    row itself is live. Null predicate results match nothing.

    ``session_sums`` adds running sums per session computed in the same
    scan. Live rows are a prefix of their session, so on live rows they
    equal sums over live rows only.
    """
    d = df.withColumn("_term", _flag(terminal))
    d = running_sums(d, keys, order, {"session_no": _flag(reset)}, block_width=block_width)
    sums = {"_terms": F.col("_term"), **(session_sums or {})}
    d = running_sums(d, keys, order, sums, segment=["session_no"], block_width=block_width)
    d = d.withColumn("is_live", (F.col("_terms") - F.col("_term")) == 0)
    return d.drop("_term", "_terms")


def tiered_accrual(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    units: Column,
    segment: Sequence[str] = (),
    schedule: Schedule = DEFAULT_SCHEDULE,
    with_score: bool = True,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Running units, tier, points, score and step interval per key (and segment).

    Adds ``units`` (null as 0; negative values are an error), ``total_units``
    (running sum including the row), ``tier``, ``points`` (base points times
    the tier before the row), ``score`` (running sum of points, when
    ``with_score``) and ``interval_ms``. A ``total_units`` column already
    present (computed by an earlier scan of the same units) is reused.
    """
    d = df.withColumn("units", checked_units(units))
    if "total_units" not in d.columns:
        d = running_sums(d, keys, order, {"total_units": F.col("units")}, segment=segment, block_width=block_width)
    d = d.withColumn("tier", tier_of(F.col("total_units"), schedule))
    d = d.withColumn("points", points_for(F.col("units"), F.col("total_units"), schedule))
    if with_score:
        d = running_sums(d, keys, order, {"score": F.col("points")}, segment=segment, block_width=block_width)
    return d.withColumn("interval_ms", interval_ms(F.col("tier"), schedule))


def session_summary(
    scored: DataFrame,
    keys: Sequence[str],
    terminal: Column,
    schedule: Schedule = DEFAULT_SCHEDULE,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per (keys, session_no) of live scored rows.

    ``scored`` holds live rows with ``session_no``, ``units`` and ``points``.
    Output: ``n_events``, ``total_units``, ``score``, ``tier`` and
    ``ended`` (a live terminal row exists). A plain aggregate with a
    map-side partial step. ``extra`` adds named aggregate columns.
    """
    agg = scored.groupBy(*keys, "session_no").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("units").alias("total_units"),
        F.sum("points").alias("score"),
        F.bool_or(F.coalesce(terminal, F.lit(False))).alias("ended"),
        *extra,
    )
    names = [c for c in agg.columns if c not in (*keys, "session_no", "n_events", "total_units", "score", "ended")]
    return agg.select(
        *keys, "session_no", "n_events", "total_units", "score",
        tier_of(F.col("total_units"), schedule).alias("tier"), "ended", *names,
    )
