"""Operators over board snapshots (occupied cells) and placement requests.

A board is ``WIDTH`` columns by ``HEIGHT`` rows, row 0 at the top; a missing
cell row is a free cell. ``board_profile`` reduces a board to bitmaps in one
aggregate, which merges map-side (so duplicates and hot boards cost nothing
extra), and each request is checked against its board's bitmaps in a
single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrow.functions.masks import (
    HEIGHT,
    KICKS,
    WIDTH,
    complete_rows_mask,
    drop_distance,
    first_kick,
    fits_at,
    mask_cells,
    occupied,
    out_of_bounds,
    rows_completed_by,
    shl,
    shr,
)

BOARD = "board_id"
#: Bits that a bitmap of one row or column can use.
MAX_SIDE = 31


def board_profile(cells: DataFrame, width: int = WIDTH, height: int = HEIGHT) -> DataFrame:
    """Per board: ``col_bits`` (array of ``width`` ints) and ``row_bits`` (``height`` ints).

    ``cells`` has ``board_id``, ``row_no``, ``col_no``; cells outside the
    board are ignored. Repeated rows change nothing (bitwise or). A bitmap
    holds 31 rows or columns; ``tallyrow.operators.slots`` takes any size.
    """
    if max(width, height) > MAX_SIDE:
        raise ValueError(f"boards have at most {MAX_SIDE} rows and columns; use tallyrow.operators.slots for larger tables")
    inside = cells.where(
        F.col("row_no").between(0, height - 1) & F.col("col_no").between(0, width - 1)
    ).select(BOARD, "row_no", "col_no")
    bit_r = shl(F.lit(1), F.col("row_no"))
    bit_c = shl(F.lit(1), F.col("col_no"))
    return inside.groupBy(BOARD).agg(
        F.array(*[F.bit_or(F.when(F.col("col_no") == c, bit_r).otherwise(F.lit(0))) for c in range(width)]).alias("col_bits"),
        F.array(*[F.bit_or(F.when(F.col("row_no") == r, bit_c).otherwise(F.lit(0))) for r in range(height)]).alias("row_bits"),
    )


def expand_mask(requests: DataFrame, mask: str = "mask", pos: str = "anchor_row", slot: str = "anchor_col") -> DataFrame:
    """One row per covered mask cell, shifted by the anchor; no bounds checks.

    Output: request columns ``request_id`` and ``board_id`` plus ``mask_row``,
    ``mask_col``, ``cell_row``, ``cell_col``. A null anchor coordinate makes
    the matching cell coordinate null.
    """
    cells = requests.select("request_id", BOARD, pos, slot, F.explode(mask_cells(F.col(mask))).alias("_c"))
    return cells.select(
        "request_id", BOARD,
        F.col("_c.i").alias("mask_row"), F.col("_c.j").alias("mask_col"),
        (F.col(pos) + F.col("_c.i")).alias("cell_row"), (F.col(slot) + F.col("_c.j")).alias("cell_col"),
    )


def with_board(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Requests with their covered ``cells`` and their board's bitmaps.

    Requests without a covered cell are dropped; boards without cells get
    empty bitmaps.
    """
    r = requests.withColumn("cells", mask_cells(F.col("mask"))).where(F.size("cells") > 0)
    return r.join(profile, BOARD, "left")


def check_claims(req: DataFrame, width: int = WIDTH, height: int = HEIGHT) -> DataFrame:
    """Add ``n_cells``, ``out_of_bounds``, ``conflicts`` and ``fits`` to ``with_board`` output."""
    ar, ac, bits = F.col("anchor_row"), F.col("anchor_col"), F.col("col_bits")

    def oob(x):
        return out_of_bounds(ar + x["i"], ac + x["j"], width, height)

    def conflict(x):
        return ~oob(x) & occupied(bits, ar + x["i"], ac + x["j"])

    return req.select(
        "*",
        F.size("cells").alias("n_cells"),
        F.size(F.filter("cells", oob)).alias("out_of_bounds"),
        F.size(F.filter("cells", conflict)).alias("conflicts"),
        fits_at(F.col("cells"), ar, ac, bits, 0, width, height).alias("fits"),
    )


def first_fit(req: DataFrame, kicks: tuple[int, ...] = KICKS, width: int = WIDTH, height: int = HEIGHT) -> DataFrame:
    """Add ``kick``: the first column shift at which the whole footprint fits, or null."""
    return req.withColumn(
        "kick", first_kick(F.col("cells"), F.col("anchor_row"), F.col("anchor_col"), F.col("col_bits"), kicks, width, height)
    )


def headroom(req: DataFrame, width: int = WIDTH, height: int = HEIGHT) -> DataFrame:
    """Add ``drop_rows`` for requests that fit at their anchor (null otherwise).

    The closed form of stepping down until blocked: the least gap below any
    of the footprint's cells, so an obstacle is never jumped.
    """
    ok = fits_at(F.col("cells"), F.col("anchor_row"), F.col("anchor_col"), F.col("col_bits"), 0, width, height)
    d = drop_distance(F.col("cells"), F.col("anchor_row"), F.col("anchor_col"), F.col("col_bits"), height)
    return req.withColumn("drop_rows", F.when(ok, d))


def drop_outcome(req: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add ``rows_completed``: rows the footprint completes after a hard drop.

    Needs ``drop_rows`` (``headroom``); null when the request does not fit.
    """
    done = rows_completed_by(F.col("cells"), F.col("anchor_row"), F.col("anchor_col"), F.col("drop_rows"),
                             F.col("row_bits"), width)
    return req.withColumn("rows_completed", F.when(F.col("drop_rows").isNotNull(), done))


def apply_updates(base: DataFrame, updates: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Last-write-wins upsert of ``updates`` into ``base`` on ``keys``.

    Updates outrank the base and rank among themselves by ``order``; the
    winning update's ``value`` is kept even when null. Output: ``keys``,
    ``value`` and ``last_<order>`` (null for untouched base rows). A union
    and one aggregate with a map-side step: no join, one shuffle.
    """
    b = base.select(*keys, F.struct(F.lit(0).alias("src"), F.lit(None).cast("long").alias("o"), F.col(value).alias("v")).alias("_w"))
    u = updates.select(*keys, F.struct(F.lit(1).alias("src"), F.col(order).cast("long").alias("o"), F.col(value).alias("v")).alias("_w"))
    win = b.unionByName(u).groupBy(*keys).agg(F.max("_w").alias("_w"))
    return win.select(*keys, F.col("_w.v").alias(value), F.col("_w.o").alias(f"last_{order}"))


def drop_complete_rows(cells: DataFrame, width: int = WIDTH, height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """Remove complete rows and move the cells above them down.

    ``cells`` holds distinct ``board_id, row_no, col_no`` (and any payload).
    Returns ``(survivors, counts)``: survivors keep their columns and get
    ``new_row_no = row_no + complete rows below``; ``counts`` has
    ``complete_rows`` and ``complete_mask`` per board. Empty rows are not
    collapsed.
    """
    prof = board_profile(cells, width, height).select(BOARD, complete_rows_mask(F.col("row_bits"), width, height).alias("complete_mask"))
    counts = prof.select(BOARD, "complete_mask", F.bit_count("complete_mask").cast("long").alias("complete_rows"))
    j = cells.join(counts.select(BOARD, "complete_mask"), BOARD, "left")
    m = F.coalesce(F.col("complete_mask"), F.lit(0))
    inside = F.col("row_no").between(0, height - 1)
    removed = inside & (shr(m, F.greatest(F.col("row_no"), F.lit(0))).bitwiseAND(F.lit(1)) == 1)
    below = F.when(F.col("row_no") + 1 < 0, F.bit_count(m)).otherwise(F.bit_count(shr(m, F.col("row_no") + 1)))
    survivors = j.where(~removed).withColumn("new_row_no", (F.col("row_no") + below).cast("int")).drop("complete_mask")
    return survivors, counts
