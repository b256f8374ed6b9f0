"""Whitening and its eigenvalue solver against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm.eigen import count_below, leading_components, tridiagonal
from paylens.llm.whitening import whiten

FORM = "vec_id long, embedding array<float>"


def symmetric(kind: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(n)
    basis, _ = np.linalg.qr(rng.normal(size=(n, n)))
    spectrum = {"spread": np.arange(n) + 1.0, "repeated": np.r_[np.full(min(n, 3), 7.0), np.ones(max(0, n - 3))], "rank one": np.eye(1, n)[0], "zero": np.zeros(n), "close": 5 + 1e-9 * np.arange(n)}[kind]
    matrix = basis * spectrum @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("kind", ["spread", "repeated", "rank one", "zero", "close"])
@pytest.mark.parametrize("n", [1, 2, 5, 64])
def test_leading_components_solve_the_matrix(kind, n):
    matrix = symmetric(kind, n)
    values, vectors = leading_components(matrix, 4)
    scale = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * scale)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_sturm_counts_equal_the_eigenvalues_below():
    matrix = symmetric("spread", 20)
    diagonal, off, _ = tridiagonal(matrix)
    assert count_below(diagonal, off, np.arange(22) + 0.5).tolist() == [min(i, 20) for i in range(22)]


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(300, 8)) * np.arange(1, 9)).astype(np.float32)
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *[x[0].tolist()] * 150])]
    found = whiten(spark.createDataFrame(rows, FORM).withColumn("x", F.lit("kept")).repartition(6)).toPandas()
    whole = np.floor(256 * x.astype(float)).astype(np.int64)
    covariance = np.cov(whole.T.astype(float), bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 4 * 450 and (found["n"] == 300).all() and (found["identity_error"] < 1e-9).all()
    deviation = ((300 * whole - whole.sum(0)) ** 2).sum(1)
    for c in range(1, 5):
        one = found[found["component"] == c].sort_values("vec_id")
        want = (whole - whole.mean(0)) @ vectors[:, -c] / math.sqrt(values[-c])
        got = one["whitened"].to_numpy()
        assert np.allclose(got[:300] * np.sign(got[0] * want[0]), want, atol=1e-9) and (got[300:] == got[0]).all()
        assert np.allclose(one["explained"], values[-c] / values.sum()) and (one["deviation"].to_numpy()[:300] == deviation).all()


def test_odd_vectors_have_a_defined_result(spark):
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [1.0, 4.0], [1.0, 2.0], [-0.0] * 5, [3e38] * 3, [-3e38, 1.0, 1.0]]
    found = whiten(spark.createDataFrame(list(enumerate(odd)), FORM)).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], r["deviation"]) for r in found if r["vec_id"] < 9) == [(5, 1, 2, 512**2), (6, 1, 2, 512**2), (7, 1, 2, 512**2)]
    assert {r["vec_id"]: r["deviation"] for r in found if r["vec_id"] >= 9} == {9: None, 10: None}
    assert whiten(spark.createDataFrame([], FORM)).count() == 0
