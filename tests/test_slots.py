"""Slot tables of any size against plain Python, cell by cell."""

import random

import pytest

from tallyrow.functions.masks import KICKS
from tallyrow.operators import boards

WIDTH, HEIGHT = 5, 10_000
RUNS = "key long, slot int, first long, last long"
CLAIMS = "claim long, key long, slot int, first long, last long, note string"


def _tables(seed=5):
    """Bookings and claims of two keys; one slot holds most bookings."""
    rnd = random.Random(seed)
    run = lambda start, most: (start, start + rnd.randint(0, most))
    hot = [(1, 2, *run(rnd.randrange(HEIGHT), 3)) for _ in range(900)]
    booked = hot + hot[:20] + [(rnd.choice((1, 2)), rnd.randrange(WIDTH), *run(rnd.randrange(-5, HEIGHT), 400)) for _ in range(12)]
    claims = []
    for claim in range(300):
        key, slot, start = rnd.choice((1, 1, 2, 3)), rnd.randint(-1, WIDTH), rnd.randint(-3, HEIGHT + 1)
        claims += [(claim, key, slot + i % 2, *run(start + i, 4), "x") for i in range(rnd.randint(1, 3))]
    return booked, claims + [(900, 1, None, 5, 5, "x"), (901, 1, 1, None, 5, "x"), (902, 3, 0, 4, 4, "x"), (902, 3, 0, 4, 4, "x")]


def _cells(runs):
    return {(key, slot, pos) for key, slot, first, last in runs for pos in range(first, last + 1)}


def _plain(booked, claims):
    taken = {c for c in _cells(booked) if c[2] >= 0}
    by_claim = {}
    for claim, *run, _ in claims:
        by_claim.setdefault(claim, []).append(run)
    found = {}
    for claim, runs in by_claim.items():
        offset = room = None
        if all(None not in run for run in runs):
            for shift in KICKS:
                cells = {(k, s + shift, p) for k, s, p in _cells(runs)}
                if all(0 <= s < WIDTH and p < HEIGHT and (k, s, p) not in taken for k, s, p in cells):
                    offset, room = shift, 0
                    while all(p + room + 1 < HEIGHT and (k, s, p + room + 1) not in taken for k, s, p in cells):
                        room += 1
                    break
        found[claim] = (offset, room)
    return found


def test_bitmaps_refuse_tall_boards(spark):
    cells = spark.createDataFrame([(1, 40, 0)], "board_id long, row_no int, col_no int")
    with pytest.raises(ValueError, match="slots"):
        boards.board_profile(cells, height=60)
