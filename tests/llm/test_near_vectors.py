"""Links between vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tallyrow.llm import near_vectors as nv

SCHEMA = "vec_id long, embedding array<double>, label int, n long, row int"


def _plain(rows, cosine):
    usable = [i for i, r in enumerate(rows) if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    width = max((len(rows[i][1]) for i in usable), default=0)
    unit = {i: np.array(rows[i][1] + [0.0] * (width - len(rows[i][1]))) for i in usable}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = {i: [j for j in usable if i in unit and i != j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= cosine] for i in range(len(rows))}
    least = {i: rows[i][0] for i in links}
    for _ in rows:
        least = {i: min([least[i], *(least[j] for j in near)]) for i, near in links.items()}
    return sorted((rows[i][0], len(near), least[i], least[i] == rows[i][0]) for i, near in links.items())


@pytest.mark.parametrize("block_bytes", [32 << 20, 2048])
def test_equals_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(nv, "BLOCK_BYTES", block_bytes)  # small blocks cut grid rows apart
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 12))
    vectors = np.concatenate([centres, *(centres[:12] + scale * random.standard_normal((12, 12)) for scale in (0, 0.02, 0.05, 0.08, 0.15)), np.tile(centres[:1], (30, 1)) * 3])
    rows = [(i, v.tolist(), i % 40 % 3, 0, 0) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 1, 0, 0), (n + 1, [], 1, 0, 0), (n + 2, [0.0] * 12, 1, 0, 0), (n + 3, [None] * 12, 1, 0, 0), (n + 4, [float("nan")] * 12, 1, 0, 0),
             (n + 5, rows[0][1], None, 0, 0), (n + 6, [1.0], 0, 0, 0), (n + 7, [2.0, 0.0], 0, 0, 0)]
    got = nv.link_vectors(spark.createDataFrame(rows, SCHEMA), recall=1.0)
    assert sorted(map(tuple, got.collect())) == _plain(rows, nv.COSINE)


def test_no_vectors(spark):
    assert nv.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    only = nv.link_vectors(spark.createDataFrame([(4, None, 1, 0, 0)], SCHEMA)).collect()
    assert [tuple(r) for r in only] == [(4, 0, 4, True)]


def test_reach_meets_partners_at_the_widest_angle():
    random = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    sample, others = unit(random.standard_normal((4000, 64))), unit(random.standard_normal((1000, 64)))
    grid = nv.fit_grid(sample, 16, 32, 0.98, 0.99)
    turn = random.standard_normal(others.shape)
    turn = unit(turn - (turn * others).sum(axis=1, keepdims=True) * others)
    partners = grid.distances(0.98 * others + (1 - 0.98**2) ** 0.5 * turn)
    far = sum(own[np.arange(1000), near.argmin(axis=1)] for own, near in zip(grid.distances(others), partners))
    assert (far <= grid.reach).mean() > 0.97
