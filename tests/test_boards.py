"""Board operators on a hand-made 3 x 4 board, and the folds against plain Python."""

import random

from pyspark.sql import functions as F

from tallyrow.functions.masks import KICKS, mask_cells, rotate_clockwise
from tallyrow.operators import boards as ops
from tallyrow.operators.folds import place_in_order

W, H = 3, 4
OCCUPIED = [(1, 0), (2, 0), (2, 1), (2, 2), (3, 1)]
# claim_id -> (mask, anchor_row, anchor_col)
CLAIMS = {
    1: ([[1, 1]], 0, 1), 2: ([[1, 1]], 1, 0), 3: ([[1]], 0, 3), 4: ([[1]], -1, 0),
    5: ([[1]], 4, 0), 6: ([[1]], 3, 1), 7: ([[1]], 3, 2), 8: ([[1]], 2, 1),
}


def _frames(spark):
    cells = spark.createDataFrame([(7, r, c, "x") for r, c in OCCUPIED + [(2, 1)]],
                                  "board_id long, row_no int, col_no int, color string")
    req = spark.createDataFrame([(i, 7, m, r, c) for i, (m, r, c) in CLAIMS.items()],
                                "request_id long, board_id long, mask array<array<int>>, anchor_row int, anchor_col int")
    return cells, req


def test_fit_kick_headroom(spark):
    cells, req = _frames(spark)
    b = ops.with_board(req, ops.board_profile(cells, W, H))
    b = ops.headroom(ops.first_fit(ops.check_claims(b, W, H), KICKS, W, H), W, H)
    got = {r["request_id"]: (r["fits"], r["kick"], r["drop_rows"]) for r in b.collect()}
    assert got == {1: (True, 0, 1), 2: (False, 1, None), 3: (False, -1, None), 4: (True, 0, 1),
                   5: (False, None, None), 6: (False, -1, None), 7: (True, 0, 0), 8: (False, None, None)}
    for r in b.collect():
        assert (r["kick"] == 0) == r["fits"]


def test_drop_complete_rows(spark):
    cells, _ = _frames(spark)
    survivors, counts = ops.drop_complete_rows(cells.distinct(), W, H)
    assert {(r["row_no"], r["col_no"]): r["new_row_no"] for r in survivors.collect()} == {(1, 0): 2, (3, 1): 3}
    assert counts.collect()[0]["complete_rows"] == 1
    again, counts2 = ops.drop_complete_rows(
        survivors.select("board_id", F.col("new_row_no").alias("row_no"), "col_no", "color"), W, H)
    assert counts2.collect()[0]["complete_rows"] == 0


def test_apply_updates(spark):
    base = spark.createDataFrame([(7, r, c, "x") for r, c in OCCUPIED], "board_id long, row_no int, col_no int, color string")
    upd = spark.createDataFrame([(7, 1, 0, "y", 1), (7, 1, 0, "z", 2), (7, 0, 0, "w", 3), (7, 2, 2, None, 4)],
                                "board_id long, row_no int, col_no int, color string, write_seq long")
    out = ops.apply_updates(base, upd, ["board_id", "row_no", "col_no"], "write_seq", "color")
    got = {(r["row_no"], r["col_no"]): (r["color"], r["last_write_seq"]) for r in out.collect()}
    assert got[(1, 0)] == ("z", 2) and got[(0, 0)] == ("w", 3) and got[(2, 2)] == (None, 4)
    assert got[(3, 1)] == ("x", None) and len(got) == 6
    twice = ops.apply_updates(out.drop("last_write_seq"), upd, ["board_id", "row_no", "col_no"], "write_seq", "color")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, out.collect()))


def test_expand_mask_and_rotation(spark):
    df = spark.createDataFrame([(1, 1, [[0, 1, 0], [1, 1, 1]], 0, 4), (2, 1, None, 0, 0), (3, 1, [[0, 0]], 0, 0),
                                (4, 1, [[2, None]], None, 1)],
                               "request_id long, board_id long, mask array<array<int>>, anchor_row int, anchor_col int")
    got = sorted((r["request_id"], r["cell_row"], r["cell_col"]) for r in ops.expand_mask(df).collect())
    assert got == [(1, 0, 5), (1, 1, 4), (1, 1, 5), (1, 1, 6), (4, None, 1)]
    m = spark.createDataFrame([([[0, 1, 0], [1, 1, 1]],)], "m array<array<int>>")
    r = m.select(rotate_clockwise(F.col("m")).alias("r")).collect()[0]["r"]
    assert r == [[1, 0], [1, 1], [1, 0]]


# -- plain Python versions of the folds -------------------------------------

def _cells(mask):
    return [(i, j) for i, row in enumerate(mask or []) for j, v in enumerate(row or []) if v]


def _py_place(start, reqs):
    occ = set(start)
    out = {}
    for rid, mask, ar, ac in reqs:
        cs = _cells(mask)
        kick = None
        for k in KICKS:
            if all(0 <= ac + j + k <= 9 and ar + i <= 19 and (ar + i < 0 or (ar + i, ac + j + k) not in occ) for i, j in cs):
                kick = k
                break
        if kick is not None:
            occ |= {(ar + i, ac + j + kick) for i, j in cs if ar + i >= 0}
        out[rid] = (kick is not None, kick)
    return out


def test_sequential_placement_matches_python(spark):
    rnd = random.Random(3)
    shapes = [[[1, 1, 1, 1]], [[1, 1], [1, 1]], [[0, 1, 0], [1, 1, 1]], [[1]], [[1, 0], [1, 1]]]
    start = {b: {(r, c) for r in range(12, 20) for c in range(10) if rnd.random() < 0.5} for b in range(3)}
    reqs = {b: [(b * 1000 + n, rnd.choice(shapes), rnd.randint(-2, 19), rnd.randint(-1, 9)) for n in range(120)]
            for b in range(3)}
    cells = spark.createDataFrame([(b, r, c, "x") for b, s in start.items() for r, c in s],
                                  "board_id long, row_no int, col_no int, color string")
    req = spark.createDataFrame([(rid, b, m, ar, ac, rid) for b, rs in reqs.items() for rid, m, ar, ac in rs],
                                "request_id long, board_id long, mask array<array<int>>, anchor_row int, anchor_col int, t long")
    checked = ops.first_fit(ops.with_board(req, ops.board_profile(cells)))
    want = {}
    for b in reqs:
        want.update(_py_place(start[b], reqs[b]))
    folded = place_in_order(checked, order=("t", "request_id"))
    assert {r["request_id"]: (r["placed"], r["kick"]) for r in folded.collect()} == want


def test_many_equal_requests_match_python(spark):
    rnd = random.Random(8)
    shapes = [[[1, 1, 1, 1]], [[1, 1], [1, 1]], [[1]], [[1, 0], [1, 1]]]
    start = {b: {(r, c) for r in range(17, 20) for c in range(10) if rnd.random() < 0.6} for b in range(2)}
    reqs = {b: [(b * 100 + n, rnd.choice(shapes), rnd.randint(17, 18), rnd.randint(3, 5)) for n in range(90)]
            for b in range(2)}
    cells = spark.createDataFrame([(b, r, c, "x") for b, s in start.items() for r, c in s],
                                  "board_id long, row_no int, col_no int, color string")
    req = spark.createDataFrame([(rid, b, m, ar, ac, rid) for b, rs in reqs.items() for rid, m, ar, ac in rs],
                                "request_id long, board_id long, mask array<array<int>>, anchor_row int, anchor_col int, t long")
    checked = ops.first_fit(ops.with_board(req, ops.board_profile(cells)))
    want = {}
    for b in reqs:
        want.update(_py_place(start[b], reqs[b]))
    rounds = place_in_order(checked, order=("t", "request_id"))
    assert {r["request_id"]: (r["placed"], r["kick"]) for r in rounds.collect()} == want


def test_mask_cells_ignores_null_entries(spark):
    df = spark.createDataFrame([([[None, 1], None, [0, 3]],)], "m array<array<int>>")
    got = df.select(mask_cells(F.col("m")).alias("c")).collect()[0]["c"]
    assert [(x["i"], x["j"]) for x in got] == [(0, 1), (2, 1)]


def test_snapshot_merge_in_place_is_idempotent(spark, sf001, tmp_path):
    from tallyrow.plans import boards as plans

    table = str(tmp_path / "boards")
    first = sorted(map(tuple, plans.board_snapshot_merge(spark, sf001, table).collect()), key=repr)
    again = sorted(map(tuple, plans.board_snapshot_merge(spark, sf001, table).collect()), key=repr)
    assert first == again and first


def test_sequential_placement_on_odd_rows_matches_python(spark, odd_root):
    import os

    import pyarrow.parquet as pq

    from tallyrow.plans import boards as plans

    reqs = pq.read_table(os.path.join(odd_root, "piece_requests.parquet")).to_pylist()
    cells = pq.read_table(os.path.join(odd_root, "board_cells.parquet")).to_pylist()
    start = {}
    for c in cells:
        if 0 <= c["row_no"] < 20 and 0 <= c["col_no"] < 10:
            start.setdefault(c["board_id"], set()).add((c["row_no"], c["col_no"]))
    per_board = {}
    for r in sorted(reqs, key=lambda r: (r["requested_at"], r["request_id"])):
        if not _cells(r["mask"]):
            continue
        per_board.setdefault(r["board_id"], []).append(r)
    want = {}
    for b, rs in per_board.items():
        occ = set(start.get(b, set()))
        for r in rs:
            cs, ar, ac = _cells(r["mask"]), r["anchor_row"], r["anchor_col"]
            kick = None
            if ar is not None and ac is not None:
                for k in KICKS:
                    if all(0 <= ac + j + k <= 9 and ar + i <= 19 and (ar + i < 0 or (ar + i, ac + j + k) not in occ)
                           for i, j in cs):
                        kick = k
                        break
            if kick is not None:
                occ |= {(ar + i, ac + j + kick) for i, j in cs if ar + i >= 0}
            want[r["request_id"]] = (kick is not None, kick)
    got = {r["request_id"]: (r["placed"], r["kick"]) for r in plans.sequential_placement(spark, odd_root).collect()}
    assert got == want


def test_turned_footprint_keeps_its_anchor(spark, tmp_path):
    from tallyrow.plans import boards as plans

    at = "timestamp'2026-02-02'"
    bar = "array(array(1, 1, 1, 1))"
    rows = [(1, 1, 16, 9), (2, 1, 17, 9), (3, 1, 16, 4), (4, 2, 0, 10)]
    spark.sql(" UNION ALL ".join(
        f"SELECT {i}L request_id, {b}L board_id, 'I' piece, {bar} mask, {r} anchor_row, {c} anchor_col, {at} requested_at"
        for i, b, r, c in rows)).write.parquet(str(tmp_path / "piece_requests.parquet"))
    spark.sql(f"SELECT 1L board_id, 19 row_no, 4 col_no, 'x' color, {at} captured_at").write.parquet(str(tmp_path / "board_cells.parquet"))
    got = {r["request_id"]: r["turn_kick"] for r in plans.rotated_fit(spark, str(tmp_path)).collect()}
    assert got == {1: 0, 2: None, 3: -1, 4: -1}
