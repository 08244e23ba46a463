import math
from collections import Counter

import numpy as np
import pytest

from quayside.llm.spectral import eigen_components
from quayside.llm.whitening import whiten


@pytest.mark.parametrize("values", [
    [5.0], [2.0, 1.0], [1.0] * 9, [0.0] * 4, [3.0] * 5 + [2.0] * 5 + [1.0] * 6, list(10.0 ** -np.arange(20)),
    [1e6] + [1.0] * 20 + [0.0], list(1 + 1e-13 * np.arange(12)), [4.0, -3.0, 2.0, -1.0, 0.0], list(range(1, 65)),
])
def test_components_of_known_matrices(values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = eigen_components(matrix)
    scale = max(1e-300, np.abs(values).max())
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * scale


def whole(vector):
    return None if vector is None or any(c is None or not math.isfinite(c) for c in vector) else tuple(math.floor(64 * c) + 1_000_000 for c in vector)


def test_equals_dense_computation(spark):
    rng = np.random.default_rng(5)
    mix = rng.normal(size=(20, 20)) * np.arange(1, 21)
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(rng.normal(size=(400, 20)) @ mix / 20)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)] + [rows[3], (None, rows[4][1])]
    odd = [(2000, None), (2001, [None] * 20), (2002, [float("nan")] * 20), (2003, [float("-inf")] + [0.0] * 19), (2004, []), (2005, [1.0, 2.0])]
    vectors = spark.createDataFrame([(*r, 0.5, 1) for r in rows + odd], "vec_id long, embedding array<float>, whitened double, x int")
    got = whiten(vectors.repartition(4)).collect()

    usable = [(i, whole(v)) for i, v in rows]
    distinct = sorted({x for _, x in usable})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    fit = np.array(distinct, dtype=float) - np.array(sums) / n
    values, directions = np.linalg.eigh(fit.T @ fit / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert Counter((r.vec_id, r.component) for r in got) == Counter((i, c) for i, _ in usable for c in range(1, 17))
    of = {i: np.array(x, dtype=float) - np.array(sums) / n for i, x in usable}
    signs = {}
    for r in got:
        expected = of[r.vec_id] @ directions[:, r.component - 1] / math.sqrt(values[r.component - 1])
        if abs(expected) > 1e-3:
            assert signs.setdefault(r.component, math.copysign(1, expected * r.whitened)) == math.copysign(1, expected * r.whitened)
        assert math.isclose(abs(expected), abs(r.whitened), rel_tol=1e-8, abs_tol=1e-8)
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-10)
        assert r.n == n and r.identity_error < 1e-9
    exact = {i: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for i, x in usable}
    assert all(r.deviation == exact[r.vec_id] for r in got)


def test_few_directions(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0]) for i in range(10)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.component for r in got} == {1}
    assert math.isclose(sum(r.whitened**2 for r in got), 10)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_fit(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_huge_deviations_are_null(spark):
    rows = [(i, [5e9 * i, 0.5]) for i in range(3)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.deviation for r in got} == {0: None, 1: 0, 2: None}


def test_many_vectors_with_large_entries(spark):
    # 2**23 times the largest deviation exceeds a long, as with a few million distinct vectors.
    rows = [(i, [float(i % 2) * 1.7e10 * (1 - i / 1e5), float(i)]) for i in range(4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    many = vectors.union(spark.range(10, 9_000_010, 1, 8).selectExpr("id", "array(0D, id / 64D)")).where("vec_id < 4 or vec_id >= 10")
    got = {r.vec_id: r for r in whiten(many).where("vec_id < 4 and component = 1").collect()}
    assert got[1].n > 8_000_000 and got[1].deviation is None
    assert abs(got[1].whitened) > 1000 and math.isclose(got[1].whitened, got[3].whitened, rel_tol=1e-3)
