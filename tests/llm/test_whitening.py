"""Whitening against numpy's own eigenvectors, on clean and on odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from captionflow.llm import whitening


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(1).standard_normal((90, 40)) * np.exp(-np.arange(40) / 6), rowvar=False),
    np.cov(np.random.default_rng(2).standard_normal((10, 40)), rowvar=False),
    np.diag([-1.0, 0, 1]), np.diag([3.0, 2, 2, 2, 1]), np.eye(4), np.zeros((3, 3)), np.array([[2.0]])])
def test_components_are_eigenvectors(matrix):
    values, vectors = whitening.principal_components(matrix)
    size = np.linalg.norm(matrix) + 1e-300
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-14 * size
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-13


def test_every_usable_row_is_whitened(spark):
    pick = np.random.default_rng(3)
    good = [[float(c) for c in row] for row in pick.standard_normal((60, 6)).astype(np.float32)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("-inf")] * 6, [1.0, 2.0]]
    vectors = good + [good[0]] * 40 + odd
    rows = spark.createDataFrame([(i // 2 if i else None, v, "x") for i, v in enumerate(vectors)],
                                 "vec_id bigint, embedding array<float>, x string")
    usable = whitening.whole_vectors(rows)
    fitted, error = whitening.fit_whitening(usable)
    assert error < 1e-12
    x = np.floor(np.array(good, np.float64) * 256)
    apart = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / 60)
    expected = apart @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = whitening.whiten(usable, fitted).collect()
    assert len(found) == 100
    assert np.allclose(fitted.variances, values[:-5:-1], rtol=1e-12)
    deviations = ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()
    known = {deviation: row for deviation, row in zip(deviations, expected)}
    assert sorted(r.deviation for r in found) == sorted(deviations + deviations[:1] * 40)
    assert all(np.allclose(np.abs(r.whitened), np.abs(known[r.deviation]), atol=1e-12) for r in found)


def test_vectors_without_variance_and_none_at_all(spark):
    one = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id bigint, embedding array<float>")
    usable = whitening.whole_vectors(one)
    fitted, error = whitening.fit_whitening(usable)
    assert (fitted.n, error) == (1, 0)
    assert [tuple(r) for r in whitening.whiten(usable, fitted).orderBy("vec_id").collect()] == [
        (1, 0, [0, 0]), (2, 0, [0, 0])]
    assert whitening.fit_whitening(whitening.whole_vectors(one.limit(0))) is None


def test_deviations_are_exact_or_missing():
    far = whitening.Whitening(3, (3 * 2 ** 20, 0), np.eye(2), np.ones(2), 2.0)
    rows = np.array([[2 ** 20 + 1, 1], [2 ** 20 + 10 ** 9, 0], [2 ** 32, 1]])
    assert far.deviations(rows) == [18, 9 * 10 ** 18, None]
