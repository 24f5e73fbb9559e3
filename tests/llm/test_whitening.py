"""Whitening against NumPy's own eigenvectors."""

import math

import numpy as np
import pytest

from marquee.llm import whitening


def learned(spark, vectors):
    rows = whitening.vectors_of(spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "id int, v array<double>, vector_note string").repartition(3), "v")
    return rows, whitening.learn(rows, components=4)


@pytest.mark.parametrize("scale", [1e-1, 1e5])
def test_equals_an_eigendecomposition(spark, scale):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(400, 7)) @ rng.normal(size=(7, 7)) * scale + 3
    odd = [None, [], [1.0] * 6, [math.nan] * 7, [math.inf] * 7, [None] * 7, [1e300] * 7]
    vectors = data.tolist() + odd + [data[0].tolist()] * 5
    rows, model = learned(spark, vectors)
    x = np.floor(1024 * np.array(data.tolist() + [data[0].tolist()] * 5)).astype(np.int64) + 100_000
    values, found = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 405 and model.sums == x.sum(axis=0).tolist()
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-9) and math.isclose(model.total, values.sum(), rel_tol=1e-9)
    white = whitening.whiten(rows, model)
    got = sorted(white.collect(), key=lambda r: r.row.id)
    want = (x - x.mean(axis=0)) @ found[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = np.array([r.whitened for r in got])
    assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-7)
    assert [int(r.deviation) for r in got] == [sum((405 * int(v) - s) ** 2 for v, s in zip(row, model.sums)) for row in x]
    assert whitening.identity_error(white, 4) < 1e-9


def test_small_eigenvalues_stay_precise():
    rng = np.random.default_rng(6)
    basis = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    values = np.array([1e12, 1e6, 1e3, 10, 10, 1, 1e-1, 1e-2, 1e-2])
    got, vectors = whitening.principal(basis * values @ basis.T, 9)
    assert np.allclose(got, values, rtol=1e-2) and np.allclose(vectors @ vectors.T, np.eye(9), atol=1e-9)


def test_vectors_without_variance_and_empty_tables(spark):
    rows, model = learned(spark, [[1.0, 2.0]] * 3)
    assert len(model.variances) == 0 and [r.whitened for r in whitening.whiten(rows, model).collect()] == [[]] * 3
    rows, model = learned(spark, [[1.0, 2.0], [3.0, 2.0]])
    assert sorted(r.whitened for r in whitening.whiten(rows, model).collect()) == [[-1.0], [1.0]] and model.n == 2
    rows, model = learned(spark, [None])
    assert model.n == 0 and whitening.whiten(rows, model).count() == 0
