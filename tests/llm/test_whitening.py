"""Whitening against NumPy's eigenvectors and exact fractions (the vectors are made up)."""

import numpy as np
import pytest

from sheetwise.llm.polynomial import characteristic_polynomial, largest_roots, roots_above
from sheetwise.llm.whitening import fixed_point, whiten


@pytest.mark.parametrize("roots", [[3], [5, 2], [0, 0, 0], [7, 7, 1, 0], [10**9, 4, 4, 4, 1, 0]])
def test_polynomial_and_roots_of_known_matrices(spark, roots):
    turn = np.eye(len(roots), dtype=int).astype(object)
    polynomial = characteristic_polynomial(spark, turn.T @ np.diag(roots).astype(object) @ turn)
    expected = [1]
    for r in roots:
        expected = [a - r * b for a, b in zip([0, *expected], [*expected, 0])]
    assert polynomial == expected
    for t in range(12):
        assert roots_above(polynomial, t) == sum(r > t for r in roots)
    found = largest_roots(polynomial, len(roots))
    assert [round(r / 2**96, 9) for r, n in found for _ in range(n)] == sorted((r for r in roots if r), reverse=True)


def test_polynomial_of_a_full_matrix(spark):
    rows = np.random.default_rng(1).integers(-50, 50, (40, 9))
    matrix = (rows.T @ rows).astype(object)
    polynomial = characteristic_polynomial(spark, matrix)
    total, power = np.zeros((9, 9), object), np.eye(9, dtype=int).astype(object)
    for c in polynomial:
        total, power = total + c * power, power @ matrix
    assert not total.any()          # a matrix is a root of its own polynomial


def expected(x, count):
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    order = np.argsort(-values)[:count]
    return len(fit), (x - mean) @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_rows_equal_numpy(spark):
    dice = np.random.default_rng(2)
    vectors = dice.normal(size=(300, 6)) * [3, 2, 1, .5, .2, .1] + 5
    vectors[100:200] = vectors[100]                     # copies count once in the fit
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1e300] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)] + [(900 + i, v, "odd") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n string").repartition(7)
    got = whiten(fixed_point(table, 64, 1_000_000), 4, keep=["vec_id", "n"]).orderBy("vec_id", "component").collect()
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    n, white, share = expected(x.astype(float), 4)
    assert len(got) == 300 * 4 and {r.n for r in got} == {n}
    ours = np.array([r.whitened for r in got]).reshape(300, 4)
    signs = np.sign((ours * white).sum(axis=0))
    np.testing.assert_allclose(ours * signs, white, atol=1e-7)
    np.testing.assert_allclose([r.explained for r in got[:4]], share, rtol=1e-9)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9
    sums = np.unique(x, axis=0).sum(axis=0)
    assert [int(r.deviation) for r in got[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_equal_variances_and_dependent_entries(spark):
    rows = [(i, [a, b, 0.0, 0.0, a + b]) for i, (a, b) in enumerate([(1.0, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.0, -1.0)])]
    rows += [(i + 4, [v[0], v[1], v[0] - v[1], 0.0, 0.0]) for i, v in rows]
    got = whiten(fixed_point(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 1), 5, ["vec_id"]).collect()
    assert {r.component for r in got} == {1, 2, 3, 4}
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_no_variance_gives_no_rows(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    assert whiten(fixed_point(table, 64), 3).count() == 0
