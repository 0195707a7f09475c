"""Jobs over board snapshots, placement requests and the cell write log.

Tables: ``board_cells`` (occupied cells of each 10 x 20 board; a missing
row is a free cell), ``piece_requests`` (a footprint mask at an anchor on a
board), ``cell_writes`` (a change log of cells written onto boards) and
``footprints`` (the catalog of footprint kinds).

A request's cells are its mask's non-zero entries shifted by the anchor. It
fits when every cell has non-null coordinates, a column from 0 to 9, a row
of at most 19, and is free; rows above the board (negative) are allowed and
never occupied. Requests are checked against the snapshot, not each other.

Every public function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrow.functions.masks import HEIGHT, KICKS, WIDTH, rotate_clockwise
from tallyrow.functions.scoring import base_points
from tallyrow.operators import boards as ops
from tallyrow.operators.folds import place_in_order
from tallyrow.plans.common import write_table, written
from tallyrow.session import exists, run_folder
from tallyrow.sources.tables import read_table

BOARD = "board_id"
CELL = [BOARD, "row_no", "col_no"]


def board_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "board_cells")


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct occupied cells with their color (copies are equal rows)."""
    return board_cells(spark, root).select(*CELL, "color").distinct()


def kept_writes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct writes landing on the board (rows above it are skipped)."""
    w = read_table(spark, root, "cell_writes").distinct()
    return w.where(F.col("row_no") >= 0)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "piece_requests")


def checked_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests with cells, joined to their board's occupancy bitmaps."""
    return ops.with_board(requests(spark, root), ops.board_profile(board_cells(spark, root)))


def expand_mask(spark: SparkSession, root: str) -> DataFrame:
    """One row per covered cell of each request's mask, shifted by its anchor."""
    return ops.expand_mask(requests(spark, root))


_CELLS_SQL = """
WITH r AS (SELECT * FROM piece_requests),
m AS (SELECT r.request_id, r.board_id, r.piece, r.anchor_row, r.anchor_col, r.requested_at,
        CAST(i.i - 1 AS INTEGER) AS mask_row, CAST(j.j - 1 AS INTEGER) AS mask_col, r.mask[i.i][j.j] AS v
      FROM r, range(1, 64) i(i), range(1, 64) j(j)
      WHERE r.mask IS NOT NULL AND i.i <= len(r.mask) AND r.mask[i.i] IS NOT NULL AND j.j <= len(r.mask[i.i]))
SELECT request_id, board_id, piece, requested_at, mask_row, mask_col,
  anchor_row + mask_row AS cell_row, anchor_col + mask_col AS cell_col
FROM m WHERE coalesce(v, 0) <> 0
"""

EXPAND_MASK_SQL = f"SELECT request_id, board_id, mask_row, mask_col, cell_row, cell_col FROM ({_CELLS_SQL})"

_OCC_SQL = "(SELECT DISTINCT board_id, row_no, col_no FROM board_cells)"


def _fit_sql(shift: int) -> str:
    return f"""(SELECT c.request_id,
      bool_and(c.cell_row IS NOT NULL AND c.cell_col IS NOT NULL AND c.cell_col + ({shift}) BETWEEN 0 AND 9
               AND c.cell_row <= 19 AND o.board_id IS NULL) AS ok
    FROM ({_CELLS_SQL}) c LEFT JOIN {_OCC_SQL} o
      ON o.board_id = c.board_id AND o.row_no = c.cell_row AND o.col_no = c.cell_col + ({shift})
    GROUP BY c.request_id)"""


def check_claims(spark: SparkSession, root: str) -> DataFrame:
    """All-or-nothing check of each request against bounds and occupied cells."""
    c = ops.check_claims(checked_requests(spark, root))
    return c.select("request_id", BOARD, F.col("n_cells").cast("int").alias("cells"),
                    F.col("out_of_bounds").cast("int"), F.col("conflicts").cast("int"), "fits")


CHECK_CLAIMS_SQL = f"""
SELECT c.request_id, c.board_id, CAST(count(*) AS INTEGER) AS cells,
  CAST(count_if(c.cell_row IS NULL OR c.cell_col IS NULL OR c.cell_col < 0 OR c.cell_col > 9 OR c.cell_row > 19) AS INTEGER) AS out_of_bounds,
  CAST(count_if(o.board_id IS NOT NULL) AS INTEGER) AS conflicts,
  count_if(c.cell_row IS NULL OR c.cell_col IS NULL OR c.cell_col < 0 OR c.cell_col > 9 OR c.cell_row > 19 OR o.board_id IS NOT NULL) = 0 AS fits
FROM ({_CELLS_SQL}) c LEFT JOIN {_OCC_SQL} o ON o.board_id = c.board_id AND o.row_no = c.cell_row AND o.col_no = c.cell_col
GROUP BY c.request_id, c.board_id
"""


def _kick_sql() -> str:
    joins = " ".join(f"JOIN {_fit_sql(k)} f{i} USING (request_id)" for i, k in enumerate(KICKS))
    case = " ".join(f"WHEN f{i}.ok THEN {k}" for i, k in enumerate(KICKS))
    return f"""SELECT r.request_id, r.board_id, r.piece, CAST(CASE {case} END AS INTEGER) AS kick
      FROM (SELECT DISTINCT request_id, board_id, piece FROM ({_CELLS_SQL})) r {joins}"""


def first_fit(spark: SparkSession, root: str) -> DataFrame:
    """First column shift, in the order 0, -1, +1, -2, +2, at which the footprint fits."""
    return ops.first_fit(checked_requests(spark, root)).select("request_id", BOARD, "kick")


FIRST_FIT_SQL = f"SELECT request_id, board_id, kick FROM ({_kick_sql()})"


def rotated_fit(spark: SparkSession, root: str) -> DataFrame:
    """First column shift at which the footprint fits after a clockwise quarter turn.

    The turned mask keeps its anchor; whether the unturned one fits plays no role.
    """
    turned = F.transform("cells", lambda c: F.struct(c["j"].alias("i"), (F.size("mask") - 1 - c["i"]).alias("j")))
    req = checked_requests(spark, root).withColumn("cells", turned)
    return ops.first_fit(req).select("request_id", BOARD, F.col("kick").alias("turn_kick"))


def _moves(spark: SparkSession, root: str) -> DataFrame:
    req = checked_requests(spark, root)
    return ops.headroom(ops.first_fit(req))


def headroom(spark: SparkSession, root: str) -> DataFrame:
    """For requests fitting at their anchor: rows they can fall before meeting a cell."""
    h = ops.headroom(checked_requests(spark, root))
    return h.where(F.col("drop_rows").isNotNull()).select("request_id", BOARD, "drop_rows")


_DROP_SQL = f"""
SELECT c.request_id, c.board_id,
  CAST(min(coalesce((SELECT min(o.row_no) FROM {_OCC_SQL} o WHERE o.board_id = c.board_id
       AND o.col_no = c.cell_col AND o.row_no > c.cell_row), 20) - c.cell_row - 1) AS INTEGER) AS drop_rows
FROM ({_CELLS_SQL}) c JOIN {_fit_sql(0)} f USING (request_id) WHERE f.ok
GROUP BY c.request_id, c.board_id
"""

HEADROOM_SQL = _DROP_SQL


def move_check_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per request: fits at its anchor, first fitting shift, and drop distance if it fits."""
    m = _moves(spark, root)
    fits = F.coalesce(F.col("kick") == 0, F.lit(False))
    return m.select("request_id", BOARD, fits.alias("fits"), "kick", "drop_rows")


MOVE_CHECK_BATCH_SQL = f"""
SELECT k.request_id, k.board_id, coalesce(k.kick = 0, false) AS fits, k.kick, d.drop_rows
FROM ({_kick_sql()}) k LEFT JOIN ({_DROP_SQL}) d USING (request_id)
"""


def drop_outcome(spark: SparkSession, root: str) -> DataFrame:
    """For each fitting request alone: drop distance, rows a hard drop completes, their points."""
    d = ops.drop_outcome(ops.headroom(checked_requests(spark, root)))
    d = d.where(F.col("drop_rows").isNotNull())
    return d.select("request_id", BOARD, "drop_rows", "rows_completed",
                    base_points(F.col("rows_completed")).alias("base_points"))


DROP_OUTCOME_SQL = f"""
WITH d AS ({_DROP_SQL}),
landed AS (SELECT DISTINCT c.request_id, c.board_id, c.cell_row + d.drop_rows AS row_no, c.cell_col AS col_no
           FROM ({_CELLS_SQL}) c JOIN d USING (request_id) WHERE c.cell_row + d.drop_rows >= 0),
after AS (SELECT l.request_id, l.row_no,
            (SELECT count(*) FROM {_OCC_SQL} o WHERE o.board_id = l.board_id AND o.row_no = l.row_no)
            + count(*) AS filled
          FROM landed l GROUP BY l.request_id, l.board_id, l.row_no),
done AS (SELECT request_id, CAST(count_if(filled = 10) AS INTEGER) AS rows_completed FROM after GROUP BY 1)
SELECT d.request_id, d.board_id, d.drop_rows, coalesce(done.rows_completed, 0) AS rows_completed,
  CAST(CASE coalesce(done.rows_completed, 0) WHEN 1 THEN 100 WHEN 2 THEN 300 WHEN 3 THEN 500 WHEN 4 THEN 800 ELSE 0 END AS BIGINT) AS base_points
FROM d LEFT JOIN done USING (request_id)
"""


def kick_offset_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per footprint kind: requests fitting in place, after each shift, or not at all."""
    k = ops.first_fit(checked_requests(spark, root))
    names = {0: "k_0", -1: "k_minus1", 1: "k_plus1", -2: "k_minus2", 2: "k_plus2"}
    return k.groupBy("piece").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("kick") == s).alias(n) for s, n in names.items()],
        F.count_if(F.col("kick").isNull()).alias("no_fit"),
    )


KICK_OFFSET_MIX_SQL = f"""
SELECT piece, count(*) AS requests, count_if(kick = 0) AS k_0, count_if(kick = -1) AS k_minus1,
  count_if(kick = 1) AS k_plus1, count_if(kick = -2) AS k_minus2, count_if(kick = 2) AS k_plus2,
  count_if(kick IS NULL) AS no_fit
FROM ({_kick_sql()}) GROUP BY piece
"""


def request_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of requests that each fit alone but claim a common on-board cell.

    Cells of fitting requests are joined with themselves on (board, row,
    column), so only pairs that really share a cell are produced, at most
    once per shared cell; the adaptive skew-join rule splits a hot cell.
    """
    c = ops.check_claims(checked_requests(spark, root)).where(F.col("fits"))
    cells = c.select("request_id", BOARD, F.explode("cells").alias("_c"), "anchor_row", "anchor_col").select(
        "request_id", BOARD,
        (F.col("anchor_row") + F.col("_c.i")).alias("r"), (F.col("anchor_col") + F.col("_c.j")).alias("c"),
    ).where(F.col("r") >= 0).distinct()
    a = cells.select(F.col("request_id").alias("request_a"), BOARD, "r", "c")
    b = cells.select(F.col("request_id").alias("request_b"), BOARD, "r", "c")
    pairs = a.join(b, [BOARD, "r", "c"]).where(F.col("request_a") < F.col("request_b"))
    return pairs.groupBy(BOARD, "request_a", "request_b").agg(F.count(F.lit(1)).cast("int").alias("shared_cells"))


REQUEST_CONFLICTS_SQL = f"""
WITH c AS (SELECT DISTINCT x.request_id, x.board_id, x.cell_row, x.cell_col
           FROM ({_CELLS_SQL}) x JOIN {_fit_sql(0)} f USING (request_id) WHERE f.ok AND x.cell_row >= 0)
SELECT a.board_id, a.request_id AS request_a, b.request_id AS request_b, CAST(count(*) AS INTEGER) AS shared_cells
FROM c a JOIN c b ON a.board_id = b.board_id AND a.cell_row = b.cell_row AND a.cell_col = b.cell_col
  AND a.request_id < b.request_id
GROUP BY 1, 2, 3
"""


# -- snapshot summaries --------------------------------------------------------

def complete_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per board with cells: complete rows and their base points."""
    _, counts = ops.drop_complete_rows(snapshot(spark, root).select(*CELL))
    return counts.select(BOARD, "complete_rows", base_points(F.col("complete_rows")).alias("base_points"))


_FULL_ROWS_SQL = f"(SELECT board_id, row_no FROM {_OCC_SQL} WHERE col_no BETWEEN 0 AND 9 GROUP BY 1, 2 HAVING count(*) = 10)"

COMPLETE_ROW_COUNTS_SQL = f"""
SELECT b.board_id, count(f.row_no) AS complete_rows,
  CAST(CASE count(f.row_no) WHEN 1 THEN 100 WHEN 2 THEN 300 WHEN 3 THEN 500 WHEN 4 THEN 800 ELSE 0 END AS BIGINT) AS base_points
FROM (SELECT DISTINCT board_id FROM board_cells) b LEFT JOIN {_FULL_ROWS_SQL} f USING (board_id) GROUP BY 1
"""


def drop_complete_groups(spark: SparkSession, root: str) -> DataFrame:
    """Remove complete rows; every other cell moves down by the complete rows below it."""
    survivors, _ = ops.drop_complete_rows(snapshot(spark, root))
    return survivors.select(*CELL, "color", "new_row_no")


DROP_COMPLETE_GROUPS_SQL = f"""
SELECT s.board_id, s.row_no, s.col_no, s.color,
  CAST(s.row_no + (SELECT count(*) FROM {_FULL_ROWS_SQL} f WHERE f.board_id = s.board_id AND f.row_no > s.row_no) AS INTEGER) AS new_row_no
FROM (SELECT DISTINCT board_id, row_no, col_no, color FROM board_cells) s
WHERE NOT EXISTS (SELECT 1 FROM {_FULL_ROWS_SQL} f WHERE f.board_id = s.board_id AND f.row_no = s.row_no)
"""


def board_occupancy_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per board: occupied cells, top row, stack height, complete rows, cells without color."""
    s = snapshot(spark, root)
    _, counts = ops.drop_complete_rows(s.select(*CELL))
    agg = s.groupBy(BOARD).agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("row_no").alias("top_row"),
        F.count_if(F.col("color").isNull()).alias("null_color_cells"),
    )
    j = agg.join(counts.select(BOARD, "complete_rows"), BOARD, "left")
    return j.select(BOARD, "cells", "top_row", (F.lit(HEIGHT) - F.col("top_row")).cast("int").alias("stack_height"),
                    F.coalesce(F.col("complete_rows"), F.lit(0)).alias("complete_rows"), "null_color_cells")


BOARD_OCCUPANCY_PROFILE_SQL = f"""
SELECT s.board_id, count(*) AS cells, min(row_no) AS top_row, CAST(20 - min(row_no) AS INTEGER) AS stack_height,
  (SELECT count(*) FROM {_FULL_ROWS_SQL} f WHERE f.board_id = s.board_id) AS complete_rows,
  count_if(color IS NULL) AS null_color_cells
FROM (SELECT DISTINCT board_id, row_no, col_no, color FROM board_cells) s GROUP BY s.board_id
"""


def cell_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """For each of the 200 board positions: boards occupying it and their share."""
    s = board_cells(spark, root).select(*CELL).distinct()
    boards = s.agg(F.count_distinct(BOARD).alias("_n"))
    counts = s.groupBy("row_no", "col_no").agg(F.count(F.lit(1)).alias("boards"))
    grid = spark.range(HEIGHT * WIDTH).select(
        (F.col("id") / WIDTH).cast("int").alias("row_no"), (F.col("id") % WIDTH).cast("int").alias("col_no")
    )
    j = grid.join(counts, ["row_no", "col_no"], "left").crossJoin(F.broadcast(boards))
    n = F.coalesce(F.col("boards"), F.lit(0))
    return j.select("row_no", "col_no", n.alias("boards"),
                    F.when(F.col("_n") > 0, n / F.col("_n")).otherwise(F.lit(0.0)).alias("share"))


CELL_HEATMAP_SQL = f"""
WITH g AS (SELECT CAST(r AS INTEGER) AS row_no, CAST(c AS INTEGER) AS col_no FROM range(20) t(r), range(10) u(c)),
n AS (SELECT count(DISTINCT board_id) AS n FROM board_cells),
k AS (SELECT row_no, col_no, count(*) AS boards FROM {_OCC_SQL} GROUP BY 1, 2)
SELECT g.row_no, g.col_no, coalesce(k.boards, 0) AS boards,
  CASE WHEN n.n > 0 THEN coalesce(k.boards, 0) / n.n ELSE 0.0 END AS share
FROM g CROSS JOIN n LEFT JOIN k USING (row_no, col_no)
"""


# -- write log -----------------------------------------------------------------

def apply_updates(spark: SparkSession, root: str) -> DataFrame:
    """Last-write-wins upsert of the write log into the snapshot, naming the winning write."""
    return ops.apply_updates(snapshot(spark, root), kept_writes(spark, root), CELL, "write_seq", "color")


_MERGED_SQL = """
WITH s AS (SELECT DISTINCT board_id, row_no, col_no, color FROM board_cells),
w AS (SELECT DISTINCT * FROM cell_writes WHERE row_no >= 0),
lw AS (SELECT board_id, row_no, col_no, arg_max({'c': color}, write_seq).c AS color, max(write_seq) AS last_write_seq
       FROM w GROUP BY 1, 2, 3)
SELECT board_id, row_no, col_no,
  CASE WHEN lw.last_write_seq IS NOT NULL THEN lw.color ELSE s.color END AS color, lw.last_write_seq
FROM s FULL OUTER JOIN lw USING (board_id, row_no, col_no)
"""

APPLY_UPDATES_SQL = _MERGED_SQL


def _versions(spark: SparkSession, table: str) -> tuple[int, int]:
    """The last complete version of a versioned table and the last begun one (0: none)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    begun = [int(s.getPath().getName().split("=")[1]) for s in files.globStatus(path) or []]
    complete = [v for v in begun if exists(spark, f"{table}/version={v}/_SUCCESS")]
    return max(complete, default=0), max(begun, default=0)


def board_snapshot_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the write log into the board snapshot table at ``table``.

    A missing table starts from the distinct cells of ``board_cells``. Every
    run writes a new version beside the one that it reads; readers take the
    last complete one. An interrupted run thus loses nothing, and rerunning
    with the same writes gives the same cells. Old versions are left in place.
    """
    path = table or f"{run_folder(spark, 'board_snapshot_merge')}/boards"
    complete, begun = _versions(spark, path)
    current = spark.read.parquet(f"{path}/version={complete}") if complete else snapshot(spark, root)
    merged = ops.apply_updates(current.select(*CELL, "color"), kept_writes(spark, root), CELL, "write_seq", "color")
    return written(spark, merged.drop("last_write_seq"), f"{path}/version={begun + 1}")


BOARD_SNAPSHOT_MERGE_SQL = f"SELECT board_id, row_no, col_no, color FROM ({_MERGED_SQL})"


def board_lock_and_clear(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all writes, then clear complete rows; store the new board table.

    Returns per board with cells after the writes: rows cleared and cells left.
    """
    base = out or run_folder(spark, "board_lock_and_clear")
    merged = ops.apply_updates(snapshot(spark, root), kept_writes(spark, root), CELL, "write_seq", "color")
    survivors, counts = ops.drop_complete_rows(merged.drop("last_write_seq"))
    moved = survivors.select(BOARD, F.col("new_row_no").alias("row_no"), "col_no", "color")
    stored = written(spark, moved, f"{base}/boards")
    left = stored.groupBy(BOARD).agg(F.count(F.lit(1)).alias("cells_left"))
    return counts.join(left, BOARD, "left").select(
        BOARD, F.col("complete_rows").alias("cleared_rows"), F.coalesce(F.col("cells_left"), F.lit(0)).alias("cells_left")
    )


BOARD_LOCK_AND_CLEAR_SQL = f"""
WITH m AS ({_MERGED_SQL}),
f AS (SELECT board_id, row_no FROM m WHERE col_no BETWEEN 0 AND 9 GROUP BY 1, 2 HAVING count(DISTINCT col_no) = 10)
SELECT board_id, (SELECT count(*) FROM f WHERE f.board_id = b.board_id) AS cleared_rows,
  count(*) - 10 * (SELECT count(*) FROM f WHERE f.board_id = b.board_id) AS cells_left
FROM m b GROUP BY board_id
"""


# -- catalog -------------------------------------------------------------------

def _catalog(spark: SparkSession, root: str) -> DataFrame:
    """Footprint kinds with their four quarter-turn rotations."""
    fp = read_table(spark, root, "footprints")
    r1 = rotate_clockwise(F.col("mask"))
    cat = fp.select(F.col("kind").alias("piece"), F.col("mask").alias("r0"), r1.alias("r1"))
    cat = cat.withColumn("r2", rotate_clockwise(F.col("r1"))).withColumn("r3", rotate_clockwise(F.col("r2")))
    # Spark broadcasts the catalog if its size in bytes allows
    return cat.select("piece", F.array("r0", "r1", "r2", "r3").alias("turns"))


def catalog_mask_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Status of each request's mask against its kind's rotations; quarantines the rest.

    Statuses: 'no_mask', 'unknown_kind', 'ok', 'mismatch'. Requests whose
    status is not 'ok' are written to a quarantine table under ``out``.
    """
    base = out or run_folder(spark, "catalog_mask_check")
    r = requests(spark, root).join(_catalog(spark, root), "piece", "left")
    status = (
        F.when(F.col("mask").isNull(), F.lit("no_mask"))
        .when(F.col("turns").isNull(), F.lit("unknown_kind"))
        .when(F.coalesce(F.array_contains(F.col("turns"), F.col("mask")), F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    checked = r.select("request_id", "piece", status.alias("status"), BOARD, "mask", "anchor_row", "anchor_col", "requested_at")
    stored = written(spark, checked, f"{base}/checked")
    written(spark, stored.where(F.col("status") != "ok"), f"{base}/quarantine")
    return stored.select("request_id", "piece", "status")


# -- sequential folds ----------------------------------------------------------

def sequential_placement(spark: SparkSession, root: str) -> DataFrame:
    """First-come placement per board, in requested_at order (ties by request_id).

    Each request is placed at its first fitting shift given the snapshot and
    earlier placements, else rejected. Placements only add cells, so a
    request that fits nowhere on the snapshot is rejected without entering
    the fold, and the fold only sees the rest.
    """
    return place_in_order(ops.first_fit(checked_requests(spark, root)))
