"""Whitening against numpy's eigenvectors, and its exact parts against plain integers."""

import numpy as np
import pytest

from larder.llm import whitening


def integer_matrix(size, rank):
    rows = np.random.default_rng(size).integers(-9, 9, (rank, size)).astype(object)
    return rows.T @ rows


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (7, 7), (9, 4)])
def test_polynomial_is_exact(spark, size, rank):
    """Faddeev and LeVerrier's method gives the same coefficients."""
    matrix = integer_matrix(size, rank)
    expected, power = [1], np.zeros((size, size), object)
    for k in range(1, size + 1):
        power = matrix @ power + expected[-1] * np.eye(size, dtype=int).astype(object)
        expected.append(-int(np.trace(matrix @ power)) // k)
    assert whitening.characteristic_polynomial(spark, matrix) == expected


def test_roots_are_counted_and_found():
    polynomial = np.array([1], object)
    for root in (2, 2, 2, 5, 9, 10):
        polynomial = np.convolve(polynomial, np.array([1, -root], object))
    assert [whitening.roots_above(polynomial.tolist(), at) for at in (0, 1, 2, 4, 5, 9, 10)] == [6, 6, 3, 3, 2, 1, 0]
    assert whitening.largest_roots(polynomial.tolist(), 5, 100) == [10, 9, 5, 2, 2]


def test_products_of_large_integers_are_exact():
    y = np.array([[3 * 10**9, 1], [-(10**9), 7]])
    assert whitening.products(y).tolist() == [[10**19, -4 * 10**9], [-4 * 10**9, 50]]


def test_equals_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.3, (400, 6)) @ rng.normal(0, 1, (6, 6))
    odd = [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, [float(c) for c in v], 1.5) for i, v in enumerate([*vectors, vectors[0]])]
    table = spark.createDataFrame([*rows, *((1000 + i, v, 0.0) for i, v in enumerate(odd))], "vec_id long, embedding array<double>, whitened double")
    found = whitening.whiten(table, count=4).toPandas()
    x = np.floor(np.vstack([vectors, vectors[:1]]) * 64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    own = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(np.abs(own), np.abs(expected), atol=1e-9)
    assert (found.n == 401).all() and found.identity_error.max() < 1e-9
    np.testing.assert_allclose(found.explained[:4], values[::-1][:4] / values.sum(), rtol=1e-12)
    whole = x.astype(int)
    exact = ((401 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert found.deviation.tolist() == np.repeat(exact, 4).tolist()


def test_equal_variances_and_constant_directions(spark):
    """Two directions vary alike, a third not at all; the shorter vector ends in a zero."""
    table = spark.createDataFrame([(1, [1.0, 0.0, 0.0]), (2, [-1.0, 0.0, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [0.0, -1.0])], "vec_id long, embedding array<float>")
    found = whitening.whiten(table).toPandas()
    assert len(found) == 8 and found.identity_error.max() < 1e-12
    assert found.explained.tolist() == [0.5] * 8


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])], [(1, None)], [(1, [])]])
def test_nothing_varies(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
