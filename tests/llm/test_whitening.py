"""Whitening against numpy's eigenvectors, and its exact parts against plain arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabletriage.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, label int"


def some_vectors(count=300, dims=20):
    rng = np.random.default_rng(4)
    return (rng.normal(size=(count, dims)) * np.linspace(2, 0.2, dims) @ rng.normal(size=(dims, dims))).astype(np.float32)


def test_components_equal_those_of_numpy(spark):
    vectors = some_vectors()
    rows = [(i, v.tolist(), 0, 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v.tolist(), 0, 1) for i, v in enumerate(vectors[:50])]  # repeated vectors count once
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    x = np.floor(64 * vectors.astype(float))
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - mean) @ axes[:, :16] / np.sqrt(values[:16])
    assert len(got) == 350 * 16
    for r in got:
        k, i = r.component - 1, r.vec_id % 1000
        assert r.n == n
        assert abs(r.whitened) == pytest.approx(abs(want[i, k]), abs=1e-6)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    sums = [int(s) for s in distinct.sum(axis=0)]
    assert {(r.vec_id, int(r.deviation)) for r in got} == {
        (row[0], sum((n * int(a) - s)**2 for a, s in zip(x[row[0] % 1000], sums, strict=True))) for row in rows}


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(1)
    half = rng.integers(-10**6, 10**6, (6, 6)).astype(object)
    matrix = half @ half.T
    got = whitening.characteristic_polynomial(spark, matrix)
    for point in (0, 1, -5, 10**9):  # the determinant of point - matrix, by fraction-free elimination
        a, last = (np.eye(6, dtype=int).astype(object) * point - matrix), 1
        for k in range(5):
            a[k + 1:, k + 1:] = (a[k + 1:, k + 1:] * a[k, k] - np.outer(a[k + 1:, k], a[k, k + 1:])) // last
            last = a[k, k]
        assert sum(c * point**k for k, c in enumerate(got)) == a[5, 5]
    # (x - 2)^2 (x - 1/3) (x - 10^9) times 3
    polynomial = [1]
    for factor in ([-2, 1], [-2, 1], [-1, 3], [-10**9, 1]):
        polynomial = [int(c) for c in np.convolve(np.array(polynomial, dtype=object), np.array(factor, dtype=object))]
    assert [whitening.roots_above(polynomial, t) for t in (0, 1, 2, 10**9 - 1, 10**9)] == [4, 3, 1, 1, 0]


def test_repeated_roots_and_missing_variance(spark):
    # All corners of a box with two equal sides, and one dimension that never changes.
    corners = [(a, b, c, 1.0) for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 3.0)]
    rows = [(i, list(v), 0, 0) for i, v in enumerate(corners)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 8 * 3
    assert {(r.component, round(r.explained, 12)) for r in got} == {(1, round(9 / 11, 12)), (2, round(1 / 11, 12)), (3, round(1 / 11, 12))}
    assert all(r.identity_error < 1e-9 for r in got)


def test_odd_vectors_and_no_vectors(spark):
    rows = [(1, None, 0, 0), (2, [1.0, None], 0, 0), (3, [math.nan, 1.0], 0, 0), (4, [math.inf, 1.0], 0, 0), (5, [1.0], 0, 0),
            (6, [0.0, 1.0], 0, 0), (None, [1.0, 1.0], 0, 0), (8, [1e38, 2.0], 0, 0), (8, [1e38, 2.0], 0, 0), (9, [], 0, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = whitening.whiten(vectors).collect()
    assert sorted((str(r.vec_id), r.component, r.n) for r in got) == sorted(
        (i, k, 3) for i in ("6", "8", "8", "None") for k in (1, 2))
    assert whitening.whiten(vectors.limit(0)).collect() == []
    assert whitening.whiten(vectors.where("vec_id = 6")).collect() == []
