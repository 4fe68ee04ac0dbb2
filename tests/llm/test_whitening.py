"""Whitened components against an eigendecomposition of the exact covariance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridledger.llm import whitening

KINDS = "vec_id long, vector array<long>"


def table(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else int(x) for x in r]) for i, r in enumerate(rows)], KINDS)


def expected(x):
    exact = x.astype(object)
    apart = len(x) * exact - exact.sum(axis=0)
    values, vectors = np.linalg.eigh((apart.astype(float) / len(x)).T @ (apart.astype(float) / len(x)) / len(x))
    return apart, values[::-1], vectors[:, ::-1]


def test_components_of_far_off_centre_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.standard_normal((500, 6)) @ np.diag([3000, 400, 60, 20, 8, 3]) @ np.linalg.qr(rng.standard_normal((6, 6)))[0]).astype(int) + 10**6
    frame = table(spark, [*x, None, [1, None, 2, 3, 4, 5], []]).selectExpr("*", "'x' as n", "0 as whitened").repartition(5)
    rows = whitening.whiten(frame, 5).collect()
    assert len(rows) == 500 * 5
    apart, values, vectors = expected(x)
    for r in rows:
        k = r.component - 1
        assert r.n == 500 and int(r.deviation) == (apart[r.vec_id] ** 2).sum()
        assert abs(r.explained - values[k] / values.sum()) <= 1e-9 * r.explained and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - abs(apart[r.vec_id].astype(float) / 500 @ vectors[:, k]) / np.sqrt(values[k])) < 1e-6


def test_vectors_that_do_not_vary_in_all_directions(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (40, 3))
    x = np.c_[x, x[:, 0] + x[:, 1], np.full(40, 7), x[:, 2]]  # rank 3 in 6 dimensions
    found = whitening.whiten(table(spark, x), 6).groupBy("component").agg(F.avg("whitened").alias("mean"), F.avg(F.col("whitened")**2).alias("square")).collect()
    assert len(found) == 3 and all(abs(r["mean"]) < 1e-9 and abs(r.square - 1) < 1e-9 for r in found)
    for rows in ([], [[1, 2]], [[1, 2]] * 5):
        assert whitening.whiten(table(spark, rows), 6).count() == 0


def test_lengths_apart_and_huge_numbers(spark):
    rows = [[1, 5], [2, 3], [4, 4], [9], [7], [2**61], [-2**61]]
    found = whitening.whiten(table(spark, rows), 2).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(0, 1, 3), (0, 2, 3), (1, 1, 3), (1, 2, 3), (2, 1, 3), (2, 2, 3)] + [
        (i, 1, 4) for i in range(3, 7)]
    assert {int(r.deviation) for r in found if r.vec_id == 3} == {(4 * 9 - 16) ** 2}
