"""Whitening against a direct computation with exact whole numbers."""

import numpy as np
import pytest

from omnibus.llm import whitening


def made_up():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(60, 9)) @ np.diag([4, 3, 2.5, 2, 1.5, 1, 0.5, 0.25, 0]) + 0.3
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(100 + i, rows[3][1], "x") for i in range(40)] + [(3, rows[3][1], "x"), (None, rows[4][1], "x")]
    odd = [(200, None, "x"), (201, [None] + rows[0][1][1:], "x"), (202, [float("nan")] * 9, "x"), (203, [float("inf")] + rows[0][1][1:], "x"), (204, [], "x")]
    return rows, odd


@pytest.mark.parametrize("counted", [False, True])
def test_whitened_vectors(spark, counted):
    rows, odd = made_up()
    found = whitening.whitened(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string").repartition(5), 6, counted).collect()
    grid = [tuple(int(np.floor(64 * c)) + 1_000_000 for c in v) for _, v, _ in rows]
    fit = grid if counted else sorted(set(grid))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in fit])
    size, axes = np.linalg.eigh(centred.T @ centred / n)
    size, axes = size[::-1], axes[:, ::-1]
    assert len(found) == 6 * len(rows) and {r.n for r in found} == {n}
    assert all(r.identity_error < 1e-9 for r in found)
    by_row = sorted((repr(r.vec_id), int(r.deviation), r.component, abs(r.whitened), r.explained) for r in found)
    expected = sorted((repr(vec_id), sum((n * c - s) ** 2 for c, s in zip(x, sums)), k + 1,
                       abs((np.array([(n * c - s) / n for c, s in zip(x, sums)]) @ axes[:, k]) / np.sqrt(size[k])), size[k] / size.sum())
                      for (vec_id, *_), x in zip(rows, grid) for k in range(6))
    assert [r[:3] for r in by_row] == [r[:3] for r in expected]
    np.testing.assert_allclose([r[3:] for r in by_row], [r[3:] for r in expected], atol=1e-8)
    signs = {}
    for r in found:
        if r.vec_id == 3:
            signs.setdefault(r.component, set()).add(r.whitened)
    assert all(len(s) == 1 for s in signs.values())


def test_deviation_beyond_64_bits(spark):
    rows = [(i, [v]) for i, v in enumerate((1e8, -1e8, 0.0))]
    found = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(int(r.deviation) for r in found) == [0, (3 * 64 * 10**8) ** 2, (3 * 64 * 10**8) ** 2]


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0]), (4, [6.0])], "vec_id long, embedding array<double>")
    found = whitening.whitened(df).collect()
    assert sorted((r.vec_id, r.component, r.n, abs(r.whitened)) for r in found) == [(3, 1, 2, 1.0), (4, 1, 2, 1.0)]
    assert whitening.whitened(df.limit(0)).count() == 0
