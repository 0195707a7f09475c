"""Footprint masks and board bitmaps as column expressions.

A mask is ``array<array<int>>``: rows of cells, any non-zero entry covered,
a null entry treated as 0. A board's occupancy is held as two small integer
arrays: ``col_bits[c]`` has bit ``r`` set when cell (r, c) is occupied, and
``row_bits[r]`` has bit ``c`` set. With them a footprint's fit, its free fall
and the rows it completes are bit arithmetic on one row, evaluated by
Spark's higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 10
HEIGHT = 20
# Column shifts tried, in preference order, when a footprint does not fit.
KICKS = (0, -1, 1, -2, 2)

def _empty_ints() -> Column:
    return F.array().cast("array<int>")


def mask_cells(mask: Column) -> Column:
    """Covered cells of a mask as ``array<struct<i, j>>`` (mask row, mask column).

    A null or empty mask, or one without a non-zero entry, gives an empty array.
    """
    nested = F.transform(
        F.coalesce(mask, F.array().cast("array<array<int>>")),
        lambda row, i: F.transform(
            F.coalesce(row, _empty_ints()),
            lambda v, j: F.struct(i.alias("i"), j.alias("j"), F.coalesce(v, F.lit(0)).alias("v")),
        ),
    )
    covered = F.filter(F.flatten(nested), lambda c: c["v"] != 0)
    return F.transform(covered, lambda c: F.struct(c["i"].alias("i"), c["j"].alias("j")))


def shl(word: Column, bits: Column) -> Column:
    """``word << bits`` where the shift is itself a column."""
    return F.call_function("shiftleft", word, bits)


def shr(word: Column, bits: Column) -> Column:
    """``word >> bits`` where the shift is itself a column."""
    return F.call_function("shiftright", word, bits)


def bit_at(bits: Column, index: Column) -> Column:
    """Element ``index`` (zero-based) of an int array; null when out of range."""
    return F.try_element_at(bits, index + F.lit(1))


def is_set(word: Column, bit: Column) -> Column:
    return shr(word, bit).bitwiseAND(F.lit(1)) == 1


def out_of_bounds(r: Column, c: Column, width: int = WIDTH, height: int = HEIGHT) -> Column:
    """Null coordinate, column outside the board, or row below the bottom (never null).

    Rows above the top (negative) are allowed.
    """
    bad = (c < 0) | (c > width - 1) | (r > height - 1)
    return F.coalesce(bad, F.lit(True)) | r.isNull() | c.isNull()


def occupied(col_bits: Column, r: Column, c: Column) -> Column:
    """Cell (r, c) is occupied; rows above the board never are (never null)."""
    word = F.coalesce(bit_at(col_bits, c), F.lit(0))
    return F.coalesce((r >= 0) & is_set(word, F.greatest(r, F.lit(0))), F.lit(False))


def fits_at(cells: Column, anchor_row: Column, anchor_col: Column, col_bits: Column, shift: int = 0,
            width: int = WIDTH, height: int = HEIGHT) -> Column:
    """Every cell in bounds and free with the footprint moved ``shift`` columns (never null)."""
    def good(x: Column) -> Column:
        r = anchor_row + x["i"]
        c = anchor_col + x["j"] + F.lit(shift)
        return ~out_of_bounds(r, c, width, height) & ~occupied(col_bits, r, c)

    return (F.size(cells) > 0) & F.coalesce(F.forall(cells, good), F.lit(False))


def first_kick(cells: Column, anchor_row: Column, anchor_col: Column, col_bits: Column,
               kicks: tuple[int, ...] = KICKS, width: int = WIDTH, height: int = HEIGHT) -> Column:
    """First shift in ``kicks`` at which the footprint fits, else null."""
    expr = None
    for k in kicks:
        cond = fits_at(cells, anchor_row, anchor_col, col_bits, k, width, height)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.cast("int")


def next_occupied_row(col_bits: Column, r: Column, c: Column, height: int = HEIGHT) -> Column:
    """Smallest occupied row greater than ``r`` in column ``c``, or ``height``."""
    word = F.coalesce(bit_at(col_bits, c), F.lit(0))
    below_r = F.when(r + 1 <= 0, word).otherwise(
        word.bitwiseAND(F.bitwise_not(shl(F.lit(1), r + 1) - F.lit(1)))
    )
    lowest = below_r.bitwiseAND(-below_r)
    return F.when(below_r == 0, F.lit(height)).otherwise(F.log2(lowest).cast("int"))


def drop_distance(cells: Column, anchor_row: Column, anchor_col: Column, col_bits: Column,
                  height: int = HEIGHT) -> Column:
    """Rows a fitting footprint can fall before meeting a cell or the bottom."""
    def gap(x: Column) -> Column:
        r = anchor_row + x["i"]
        c = anchor_col + x["j"]
        return next_occupied_row(col_bits, r, c, height) - r - F.lit(1)

    return F.array_min(F.transform(cells, gap)).cast("int")


def full_row(width: int = WIDTH) -> int:
    return (1 << width) - 1


def rows_completed_by(cells: Column, anchor_row: Column, anchor_col: Column, drop: Column,
                      row_bits: Column, width: int = WIDTH) -> Column:
    """Rows that become complete when the cells land ``drop`` rows lower.

    Landed cells above the board are discarded. A landing row was not
    complete before, since a fitting footprint never lands on a cell.
    """
    landed = F.filter(
        F.transform(cells, lambda x: F.struct((anchor_row + x["i"] + drop).alias("r"), (anchor_col + x["j"]).alias("c"))),
        lambda p: p["r"] >= 0,
    )
    rows = F.array_distinct(F.transform(landed, lambda p: p["r"]))

    def completes(r: Column) -> Column:
        added = F.aggregate(
            F.filter(landed, lambda p: p["r"] == r), F.lit(0),
            lambda acc, p: acc.bitwiseOR(shl(F.lit(1), p["c"])),
        )
        before = F.coalesce(bit_at(row_bits, r), F.lit(0))
        return before.bitwiseOR(added) == F.lit(full_row(width))

    return F.size(F.filter(rows, completes)).cast("int")


def complete_rows_mask(row_bits: Column, width: int = WIDTH, height: int = HEIGHT) -> Column:
    """Bit ``r`` set for every complete row ``r`` of a board."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(height - 1)), F.lit(0),
        lambda acc, r: acc.bitwiseOR(
            F.when(F.coalesce(bit_at(row_bits, r), F.lit(0)) == F.lit(full_row(width)), shl(F.lit(1), r))
            .otherwise(F.lit(0))
        ),
    )


def rotate_clockwise(mask: Column) -> Column:
    """A rectangular mask turned a quarter turn clockwise."""
    h = F.size(mask)
    w = F.size(F.element_at(mask, 1))
    return F.transform(
        F.sequence(F.lit(0), w - 1),
        lambda i: F.transform(F.sequence(F.lit(0), h - 1),
                              lambda j: F.element_at(F.element_at(mask, h - j), i + 1)),
    )
