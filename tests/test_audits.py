"""Password audits and board hints that SQL alone does not cover, against plain Python."""

import os

import pyarrow.parquet as pq

from tallyrow.plans import board_openings, password_audits
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def test_next_attempt_is_found_across_blocks(spark, odd_root):
    for root in (data_root("sf0.001"), odd_root):
        assert_same(password_audits.retry_rule_fixes(spark, root, block_width=2), duck(root), password_audits.RETRY_RULE_FIXES_SQL)


def test_next_attempt_of_no_attempts(spark, tmp_path):
    source = spark.read.parquet(f"{data_root('sf0.001')}/pass_attempts.parquet")
    source.limit(0).write.parquet(str(tmp_path / "pass_attempts.parquet"))
    rows = password_audits.retry_rule_fixes(spark, str(tmp_path)).collect()
    assert len(rows) == 6 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in rows)


def test_no_password_or_digest_leaves_the_audit(spark, sf001):
    shared = password_audits.shared_password_accounts(spark, sf001)
    assert shared.dtypes == [("account_id", "bigint"), ("set_at", "timestamp"), ("others", "bigint")] and shared.count()
    assert all(set(r["shape"]) == set("luds") for r in password_audits.password_shapes(spark, sf001).collect())


def _drop(taken, cells, column):
    """Rows that the cells complete when dropped from the top at this column, or None if they cannot start."""
    free = lambda down: all(0 <= column + j < 10 and i + down < 20 and (i + down, column + j) not in taken for i, j in cells)
    if not free(0):
        return None
    down = 0
    while free(down + 1):
        down += 1
    after = taken | {(i + down, column + j) for i, j in cells}
    return sum(all((r, c) in after for c in range(10)) and not all((r, c) in taken for c in range(10)) for r in range(20))


def test_best_drop_tries_every_turn_and_column(spark, odd_root):
    boards, catalog = {}, {}
    for c in pq.read_table(os.path.join(odd_root, "board_cells.parquet")).to_pylist():
        boards.setdefault(c["board_id"], set()).add((c["row_no"], c["col_no"]))
    for f in pq.read_table(os.path.join(odd_root, "footprints.parquet")).to_pylist():
        cells = [(i, j) for i, row in enumerate(f["mask"]) for j, v in enumerate(row) if v]
        turns = [cells]
        for height in (len(f["mask"]), len(f["mask"][0]), len(f["mask"])):
            turns.append([(j, height - 1 - i) for i, j in turns[-1]])  # clockwise, what was on top is on the right
        catalog[f["kind"]] = turns
    got = {(r["board_id"], r["kind"]): r for r in board_openings.best_drop(spark, odd_root).collect()}
    some = 0
    for board in sorted(boards)[:60]:
        for kind, turns in catalog.items():
            tried = [_drop(boards[board], cells, column) for cells in turns for column in range(-4, 10)]
            possible = [n for n in tried if n is not None]
            found = got.get((board, kind))
            assert (found is None) == (not possible)
            if found:
                assert found["rows_completed"] == max(possible) == _drop(boards[board], turns[found["turns"]], found["left_col"])
                some += max(possible)
    assert some
