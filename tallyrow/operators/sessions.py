"""Games and tiered scoring of an ordered log in one blocked scan.

``split_sessions`` followed by ``tiered_accrual`` runs three blocked scans,
each reading the previous one's output. This operator computes the same
columns from one in-block pass, one small per-block table and one join:

* running counts and sums (game number, terminals, units, position) carry
  across blocks as plain sums;
* the score is not a plain sum, since each event's points depend on the
  units before it. With ``u0`` carried units, ``u0 = q * U + m`` (``U`` units
  per tier), a row's points are ``base * (1 + q + floor((m + p) / U))``, ``p``
  being the units before it within the block. So a block adds
  ``(1 + q) * B + R[m]`` to the score, where ``B`` and ``R[0..U-1]`` are sums
  over the block that need no carry. The small table resolves ``u0`` per block
  first, then the score carried into each block. Rows get their own points
  after the join, and one running sum of these.

Rows are hash-partitioned by ``(key, block)`` once; every step after that
keeps the partitioning or works on the per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrow.functions.scoring import DEFAULT_SCHEDULE, Schedule, base_points, interval_ms, tier_of
from tallyrow.operators.events import checked_units
from tallyrow.operators.ordered import BLOCK, DEFAULT_BLOCK_WIDTH, cluster_blocks


def _flag(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False)).cast("long")


def scored_sessions(
    log: DataFrame,
    keys: Sequence[str],
    order: str,
    reset: Column,
    terminal: Column,
    units: Column,
    schedule: Schedule = DEFAULT_SCHEDULE,
    block_width: int = DEFAULT_BLOCK_WIDTH,
    with_score: bool = True,
) -> DataFrame:
    """Add ``session_no``, ``is_live``, ``pos``, ``units``, ``total_units``, ``tier``,
    ``points``, ``score`` and ``interval_ms`` to every row.

    Without ``with_score`` the running score (and the in-block sums it
    needs) is skipped; points per row are still computed.

    Same meaning as ``split_sessions`` then ``tiered_accrual`` per
    ``(keys, session_no)`` over live rows: on live rows the values equal
    sums over live rows only, since live rows are a prefix of their game.
    ``pos`` is the row's position in its game (1 for its first row).
    ``units`` is the caller's unit expression (give 0 on reset rows).
    """
    k = list(keys)
    U = schedule.units_per_tier
    d = log if BLOCK in log.columns else cluster_blocks(log, k, order, block_width)
    d = d.select("*", _flag(reset).alias("_r"), _flag(terminal).alias("_t"), checked_units(units).alias("_u"))
    d = d.withColumn("_base", base_points(F.col("_u"), schedule))
    upto = (Window.unboundedPreceding, Window.currentRow)

    # In-block pass: local game index and running sums within each local game.
    w_block = Window.partitionBy(*k, BLOCK).orderBy(order).rowsBetween(*upto)

    def since_reset(total: str, value: Column) -> Column:
        """A running sum of the block, without what came before its latest reset.

        The sums never fall, so that part is the greatest one found at a reset. Windows over
        the block alone share one sort.
        """
        return F.col(total) - F.coalesce(F.max(F.when(F.col("_r") == 1, F.col(total) - value)).over(w_block), F.lit(0))

    sums = d.select("*", F.sum("_r").over(w_block).alias("_lr"), F.sum("_u").over(w_block).alias("_su"),
                    F.sum("_t").over(w_block).alias("_st"), F.count(F.lit(1)).over(w_block).alias("_sc"))
    d = sums.select(*d.columns, "_lr", since_reset("_su", F.col("_u")).alias("_lu"), since_reset("_st", F.col("_t")).alias("_lt"),
                    since_reset("_sc", F.lit(1)).alias("_lc"))
    prior = F.col("_lu") - F.col("_u")

    def residue_points(m: int) -> Column:
        return F.col("_base") * F.floor((F.lit(m) + prior) / F.lit(U))

    score_sums = [f"R{m}" for m in range(U)] if with_score else []

    # Per local game, then per block: grouping contains the partitioning, no exchange.
    seg = d.groupBy(*k, BLOCK, "_lr").agg(
        F.sum("_u").alias("U"), F.sum("_t").alias("T"), F.count(F.lit(1)).alias("C"), F.sum("_base").alias("B"),
        *[F.sum(residue_points(m)).alias(f"R{m}") for m in range(U) if with_score],
    )
    tail = F.struct("U", "T", "C", "B", *score_sums)
    blocks = seg.groupBy(*k, BLOCK).agg(F.max("_lr").alias("n_r"), F.max_by(tail, F.col("_lr")).alias("tl"))
    blocks = blocks.repartition(*k)  # small table: one exchange by key serves every step below

    w_before = Window.partitionBy(*k).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    w_prev = Window.partitionBy(*k).orderBy(BLOCK)
    b = blocks.withColumn("game_start", F.coalesce(F.sum("n_r").over(w_before), F.lit(0)))
    b = b.withColumn("game_end", F.col("game_start") + F.col("n_r"))
    w_end = Window.partitionBy(*k, "game_end").orderBy(BLOCK).rowsBetween(*upto)
    # Units, terminals and rows of the game open at each block's end.
    b = b.select("*", *[F.sum(f"tl.{c}").over(w_end).alias(f"{c}_end") for c in ("U", "T", "C")])
    b = b.select("*", *[F.coalesce(F.lag(f"{c}_end").over(w_prev), F.lit(0)).alias(f"{c}_start") for c in ("U", "T", "C")])
    if with_score:
        q = F.floor(F.col("U_start") / F.lit(U))
        m = F.pmod(F.col("U_start"), F.lit(U)).cast("int")
        residues = F.array(*[F.col(f"tl.R{i}") for i in range(U)])
        # Score the block adds to the game open at its end.
        added = F.when(F.col("n_r") > 0, F.col("tl.B") + F.col("tl.R0")).otherwise(
            (F.lit(1) + q) * F.col("tl.B") + F.element_at(residues, m + 1))
        b = b.withColumn("score_add", added)
        b = b.withColumn("score_end", F.sum("score_add").over(w_end))
        b = b.withColumn("score_start", F.coalesce(F.lag("score_end").over(w_prev), F.lit(0)))
    carry = b.select(*k, BLOCK, "game_start", "U_start", "T_start", "C_start", *(["score_start"] if with_score else []))

    j = d.join(carry, [*k, BLOCK], "left")
    first = F.col("_lr") == 0

    def carried(c: str) -> Column:
        return F.when(first, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0))

    u0, t0, c0 = carried("U_start"), carried("T_start"), carried("C_start")
    total = u0 + F.col("_lu")
    points = (F.col("_base") * tier_of(total - F.col("_u"), schedule)).cast("long")
    j = j.withColumn("_points", points)
    score = []
    if with_score:
        j = j.withColumn("_sp", F.sum("_points").over(w_block))
        score = [(carried("score_start") + since_reset("_sp", F.col("_points"))).cast("long").alias("score")]
    out = j.select(
        *[c for c in log.columns if c != BLOCK], *([BLOCK] if BLOCK in log.columns else []),
        (F.coalesce(F.col("game_start"), F.lit(0)) + F.col("_lr")).alias("session_no"),
        ((t0 + F.col("_lt") - F.col("_t")) == 0).alias("is_live"),
        (c0 + F.col("_lc")).alias("pos"),
        F.col("_u").alias("units"),
        total.cast("long").alias("total_units"),
        tier_of(total, schedule).alias("tier"),
        F.col("_points").alias("points"),
        *score,
    )
    return out.withColumn("interval_ms", interval_ms(F.col("tier"), schedule))
