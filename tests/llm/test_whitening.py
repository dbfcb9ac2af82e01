"""Whitening against a dense eigensolver and exact integer sums."""

import math

import numpy as np
import pytest

from tidewater.llm import whitening


def _check(triangle, k):
    squares, directions = whitening.right_singular(triangle, k)
    want = np.linalg.svd(triangle, compute_uv=False) ** 2
    np.testing.assert_allclose(squares, want[: len(squares)], rtol=1e-11)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-9)
    np.testing.assert_allclose(triangle.T @ (triangle @ directions), directions * squares, atol=1e-9 * want[0])
    return squares


@pytest.mark.parametrize("size", [1, 2, 3, 8, 64])
def test_solver_matches_dense_svd(size):
    rng = np.random.default_rng(size)
    for spread in (0.0, 3.0):
        rows = rng.normal(size=(3 * size, size)) * 10.0 ** (-spread * rng.random(size))
        assert len(_check(np.linalg.qr(rows, mode="r"), size)) == size


def test_solver_handles_equal_and_missing_values():
    assert len(_check(np.eye(6), 6)) == 6
    assert len(_check(np.diag([3.0, 3.0, 1.0, 0.0]), 4)) == 3
    assert len(_check(np.zeros((4, 4)), 4)) == 0
    rows = np.random.default_rng(1).normal(size=(40, 3)) @ np.random.default_rng(2).normal(size=(3, 10))
    assert len(_check(np.linalg.qr(rows, mode="r"), 10)) == 3
    equal = np.linalg.qr(np.random.default_rng(3).normal(size=(12, 12)))[0]
    assert len(_check(np.linalg.qr(equal, mode="r"), 12)) == 12


def test_small_values_are_accurate():
    q = whitening.squared_singular_values(np.array([1.0, 1e-4, 1e-8]), np.array([0.5, 1e-5]))
    want = np.array([1.25, 8.0e-9, 1.0e-16])
    assert np.all(np.abs(np.log10(q / want)) < 0.1) and q[0] * q[1] * q[2] == pytest.approx(1e-24, rel=1e-12)


@pytest.mark.parametrize("fan_in", [2, 64])
def test_whitened_table(spark, monkeypatch, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rng = np.random.default_rng(9)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 8).astype(np.float32).tolist()
    good[1] = good[0]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string").repartition(5)
    x = whitening.scaled(table)
    fitted = whitening.fit(x, 4)
    white = whitening.whiten(x, fitted)
    got = {r["vec_id"]: r for r in white.collect()}
    whole = np.floor(np.array(good) * 1024).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert fitted.n == len(good) == len(got)
    np.testing.assert_allclose(fitted.variances, values[::-1][:4], rtol=1e-10)
    want = (whole - whole.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    own = np.array([got[i]["whitened"] for i in range(len(good))])
    np.testing.assert_allclose(np.abs(own), np.abs(want), atol=1e-8)
    sums = whole.sum(axis=0).tolist()
    assert [got[i]["deviation"] for i in range(len(good))] == [sum((300 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for v in whole.tolist()]
    assert whitening.identity_error(white, 4) < 1e-9


def test_table_without_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).collect() == []
