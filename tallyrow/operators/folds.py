"""Per-board sequential folds that no set operation can express.

When each step depends on the outcome of the previous one (first-come
placement), the rows of a board are hash
partitioned by board, sorted within the partition, and folded by
``mapInPandas``. The iterator streams Arrow batches; only the current
board's state is held, a 10 x 20 grid, so memory stays constant however
many rows a board has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrow.functions.masks import KICKS, WIDTH

PLACEMENT_SCHEMA = "request_id long, board_id long, placed boolean, kick int"


def _place_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    board = None
    bits: list[int] = []
    for pdf in batches:
        out_placed, out_kick = [], []
        for b, cells, ar, ac, start in zip(pdf["board_id"], pdf["cells"], pdf["anchor_row"], pdf["anchor_col"], pdf["col_bits"]):
            if b != board:
                board = b
                bits = [int(x) for x in start] if start is not None else [0] * WIDTH
            shape: dict[int, int] = {}  # rows on the board that each column of the footprint covers
            for c in cells:
                column = int(ac) + c["j"]
                shape[column] = shape.get(column, 0) | (1 << int(ar) + c["i"] if int(ar) + c["i"] >= 0 else 0)
            free = (k for k in KICKS if all(0 <= c + k < WIDTH and not bits[c + k] & rows for c, rows in shape.items()))
            kick = next(free, None)
            if kick is not None:
                for c, rows in shape.items():
                    bits[c + kick] |= rows
            out_placed.append(kick is not None)
            out_kick.append(kick)
        yield pd.DataFrame({
            "request_id": pdf["request_id"], "board_id": pdf["board_id"],
            "placed": out_placed, "kick": pd.array(out_kick, dtype="Int32"),
        })


def place_in_order(req: DataFrame, order: tuple[str, ...] = ("requested_at", "request_id")) -> DataFrame:
    """First-come placement per board; ``req`` is ``first_fit`` output with bitmaps.

    Decided without the fold:

    * requests fitting nowhere on the snapshot (occupancy only grows, so they
      never fit later), and those lying wholly above the board (they never
      conflict and add no cell);
    * of requests with the same board, footprint and anchor, all but the first
      few. A placed footprint blocks its shift for its equals for good, and once
      one is rejected all later ones are, so at most one per shift is placed.

    What is left depends on the number of different footprints and anchors, not
    on the number of requests, and is folded per board.
    """
    above = F.forall("cells", lambda c: F.col("anchor_row") + c["i"] < 0)
    decided = lambda rows, placed: rows.select("request_id", "board_id", F.lit(placed).alias("placed"), F.when(F.lit(placed), F.col("kick")).cast("int").alias("kick"))
    equals = Window.partitionBy("board_id", "cells", "anchor_row", "anchor_col").orderBy(*order)
    pending = req.where(F.col("kick").isNotNull() & ~above).withColumn("_turn", F.row_number().over(equals))
    cols = ["request_id", "board_id", *[c for c in order if c not in ("request_id", "board_id")],
            "cells", "anchor_row", "anchor_col", "col_bits"]
    folded = (
        pending.where(F.col("_turn") <= len(KICKS)).select(*cols)
        .repartition("board_id")
        .sortWithinPartitions("board_id", *order)
        .mapInPandas(_place_batches, PLACEMENT_SCHEMA)
    )
    return (
        folded.unionByName(decided(pending.where(F.col("_turn") > len(KICKS)), False))
        .unionByName(decided(req.where(F.col("kick").isNull()), False))
        .unionByName(decided(req.where(F.col("kick").isNotNull() & above), True))
    )
