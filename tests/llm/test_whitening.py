"""Eigenpairs against numpy's, and whitening against a plain version."""

from __future__ import annotations

import numpy as np
import pytest

from epiflow.llm.eigen import leading_eigenpairs
from epiflow.llm.whitening import complete_vectors, fit_whitening, whitened


def matrices():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 10, 60):
        a = rng.standard_normal((n, n + 5))
        yield a @ a.T
    q = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    yield q @ np.diag([5.0] * 6 + [5 + 1e-9, 3] + [1.0] * 12) @ q.T  # equal and almost equal eigenvalues
    yield np.diag([1.0, 4, 4, 2])
    yield np.ones((12, 12)) * 1e-200
    yield np.zeros((5, 5))


@pytest.mark.parametrize("matrix", list(matrices()))
def test_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 8)
    scale = np.abs(matrix).max() * len(matrix) or 1
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:8] / scale, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix @ vectors.T / scale, vectors.T * values / scale, atol=1e-13)


def test_whitening_matches_a_plain_version(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((500, 12)) * np.arange(1, 13) * 40).astype(int) + 10**9
    x[:, 0] = 7  # a constant dimension
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, x[:200], x[:1].repeat(300, 0)]))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, whitened int").repartition(5)
    found = fit_whitening(vectors, components=16)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert found.n == 500 and found.sums.tolist() == x.sum(axis=0).tolist() and found.identity_error < 1e-9
    assert len(found.variances) == 11 and np.allclose(found.variances, values[:11])
    assert np.allclose(found.explained, values[:11] / values.sum())
    got = {r.vec_id: r.whitened for r in whitened(vectors, found).collect()}
    assert len(got) == len(rows)
    out = np.array([got[i] for i in range(500)])
    assert np.allclose(out.T @ out / 500, np.eye(11), atol=1e-9)


def test_odd_vectors(spark):
    good = [[1.0, 2.0], [3.0, 1.0], [1.0, 2.0]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0, 3.0]]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(good + odd)], "vec_id long, embedding array<float>")
    assert {r.vec_id for r in complete_vectors(vectors).collect()} == {0, 1, 2}
    kept = complete_vectors(vectors).selectExpr("vec_id", "cast(embedding as array<double>) embedding")
    found = fit_whitening(kept)
    assert found.n == 2 and len(found.variances) == 1
    one = kept.where("vec_id = 1")
    assert [r.whitened for r in whitened(one, fit_whitening(one)).collect()] == [[]]
    assert fit_whitening(kept.limit(0)) is None
