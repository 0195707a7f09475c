"""Game telemetry on small games, and with logs cut into small blocks."""

import pytest

from tallyrow.plans import telemetry
from tests.oracle import assert_same, duck


def _droughts(spark, folder, games):
    """The job over games given as strings, one letter per footprint drawn; every row is stored twice."""
    rows = [(game, move, piece) for game, pieces in enumerate(games) for move, piece in enumerate(pieces, 1)]
    spark.createDataFrame(rows * 2, "game_id long, move_no long, piece string").write.parquet(f"{folder}/game_locks.parquet")
    return {tuple(r)[:2]: tuple(r)[2:] for r in telemetry.piece_droughts(spark, str(folder), block_width=2).collect()}


def test_waits_end_with_a_return_or_with_the_game(spark, tmp_path):
    # a: waits 1 and 3, then one move seen; in the second game one wait of 3 and none seen
    assert _droughts(spark, tmp_path, ["aabbab", "acca"]) == {
        ("a", 1): (4, 1, 0.25), ("a", 3): (2, 2, 1.0),
        ("b", 1): (2, 1, 0.5), ("b", 2): (1, 1, 1.0),
        ("c", 1): (2, 1, 0.5),
    }


def test_no_games(spark, tmp_path):
    assert _droughts(spark, tmp_path, []) == {}


@pytest.mark.parametrize("block_width", [16, 1 << 20])
def test_droughts_do_not_depend_on_blocks(spark, sf001, block_width):
    assert_same(telemetry.piece_droughts(spark, sf001, block_width), duck(sf001), telemetry.PIECE_DROUGHTS_SQL)
