"""What every footprint of the catalog can still do on every board.

The catalog travels as one row with an array, so boards are read once and no
pair of tables is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.functions.masks import HEIGHT, WIDTH, full_row, mask_cells, rotate_clockwise, shl
from tallyrow.functions.scoring import base_points
from tallyrow.operators import boards as ops
from tallyrow.plans.boards import BOARD, board_cells
from tallyrow.sources.tables import read_table


def _with_catalog(boards: DataFrame, entries: DataFrame) -> DataFrame:
    """Every board with every catalog entry; ``entries`` is a small fixed table."""
    one_row = entries.agg(F.collect_list(F.struct("*")).alias("_entries"))
    return boards.crossJoin(F.broadcast(one_row)).select(*boards.columns, F.inline("_entries"))


def board_start_check(spark: SparkSession, root: str) -> DataFrame:
    """Per board and footprint: whether it can start at the top centre once all writes are in and full rows are cleared.

    Cleared rows are taken out of the board's list of row bitmaps and replaced by
    empty ones on top, which moves everything above them down.
    """
    place = [BOARD, "row_no", "col_no"]
    cells = board_cells(spark, root).select(*place).union(read_table(spark, root, "cell_writes").select(*place))
    inside = F.col("row_no").between(0, HEIGHT - 1) & F.col("col_no").between(0, WIDTH - 1)
    bit = F.when(inside, shl(F.lit(1), F.col("col_no"))).otherwise(F.lit(0))
    rows = F.array(*(F.bit_or(F.when(F.col("row_no") == r, bit).otherwise(F.lit(0))) for r in range(HEIGHT)))
    boards = cells.groupBy(BOARD).agg(rows.alias("rows"))  # boards with writes above the top only are empty
    left = F.filter("rows", lambda row: row != full_row())
    boards = boards.select(BOARD, F.concat(F.array_repeat(F.lit(0), F.lit(HEIGHT) - F.size(left)), left).alias("rows"))

    catalog = read_table(spark, root, "footprints")
    first_column = F.lit(WIDTH // 2) - F.floor(F.array_max(F.transform("mask", F.size)) / 2).cast("int")
    covered = F.transform(mask_cells(F.col("mask")), lambda c: F.struct(c["i"].alias("row"), (first_column + c["j"]).alias("column")))
    starts = _with_catalog(boards, catalog.select("kind", covered.alias("covered")))
    taken = F.exists("covered", lambda c: F.coalesce(c["column"].between(0, WIDTH - 1) & (F.get("rows", c["row"]).bitwiseAND(shl(F.lit(1), F.greatest(c["column"], F.lit(0)))) != 0), F.lit(False)))
    return starts.select(BOARD, "kind", (~taken).alias("can_start"))


BOARD_START_CHECK_SQL = """
WITH c AS (SELECT DISTINCT board_id, row_no, col_no FROM (SELECT board_id, row_no, col_no FROM board_cells
           UNION ALL SELECT board_id, row_no, col_no FROM cell_writes WHERE row_no >= 0)),
b AS (SELECT board_id FROM board_cells UNION SELECT board_id FROM cell_writes),
f AS (SELECT board_id, row_no FROM c GROUP BY 1, 2 HAVING count(*) = 10),
s AS (SELECT c.board_id, c.row_no + (SELECT count(*) FROM f WHERE f.board_id = c.board_id AND f.row_no > c.row_no) AS row_no, c.col_no
      FROM c WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.board_id = c.board_id AND f.row_no = c.row_no)),
p AS (SELECT kind, i.i - 1 AS row_no, 5 - len(mask[1]) // 2 + j.j - 1 AS col_no FROM footprints, range(1, 9) i(i), range(1, 9) j(j)
      WHERE i.i <= len(mask) AND j.j <= len(mask[i.i]) AND mask[i.i][j.j] <> 0)
SELECT b.board_id, k.kind, NOT EXISTS (SELECT 1 FROM p JOIN s USING (row_no, col_no) WHERE p.kind = k.kind AND s.board_id = b.board_id) AS can_start
FROM b CROSS JOIN footprints k
"""


def best_drop(spark: SparkSession, root: str) -> DataFrame:
    """Per board and footprint: a turn and column whose hard drop from the top completes the most rows."""
    catalog = read_table(spark, root, "footprints")
    turns = [F.col("mask")]
    for _ in range(3):
        turns.append(rotate_clockwise(turns[-1]))
    turned = catalog.select("kind", F.posexplode(F.array(*turns)).alias("turns", "turned"))
    # columns outside fail the check of bounds, as a mask may have empty ones at its sides
    columns = F.explode(F.sequence(-F.size(F.element_at("turned", 1)), F.lit(WIDTH - 1)))
    drops = turned.withColumn("cells", mask_cells(F.col("turned"))).select("kind", "turns", "cells", columns.alias("anchor_col"))
    tried = _with_catalog(ops.board_profile(board_cells(spark, root)), drops).withColumn("anchor_row", F.lit(0))
    landed = ops.drop_outcome(ops.headroom(tried)).where("drop_rows IS NOT NULL")
    best = landed.groupBy(BOARD, "kind").agg(F.max(F.struct("rows_completed", (-F.col("turns")).alias("back"), (-F.col("anchor_col")).alias("left"))).alias("_best"))
    return best.select(BOARD, "kind", "_best.rows_completed", base_points(F.col("_best.rows_completed")).alias("base_points"),
                       (-F.col("_best.back")).alias("turns"), (-F.col("_best.left")).alias("left_col"))
