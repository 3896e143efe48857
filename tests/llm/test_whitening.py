"""Whitening against plain linear algebra, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm import whitening


@pytest.mark.parametrize("size, wanted", [(1, 1), (2, 5), (40, 12), (90, 32)])
def test_eigenpairs(size, wanted):
    rng = np.random.default_rng(size)
    values = np.sort(rng.exponential(size=size) ** 3)[::-1]
    if size == 40:
        values[8:15] = values[8]  # equal eigenvalues across the wanted number stay together
    axes, _ = np.linalg.qr(rng.normal(size=(size, size)))
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    low, count = whitening.lower_end(matrix, wanted)
    assert count == (15 if size == 40 else min(size, wanted)) == whitening.count_above(matrix, low)
    found, vectors = whitening.eigenpairs_within(matrix, low, 1.01 * np.abs(matrix).sum(axis=1).max(), count)
    assert np.allclose(found, values[:count], rtol=1e-10, atol=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * values[0])


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], "id int, v array<bigint>, n string").repartition(3)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50 + 10 ** 6).astype(int)
    rows[:, 5] = rows[:, 4]  # a direction without variance
    good = [r.tolist() for r in rows] + [rows[0].tolist()] * 3
    odd = [None, [], [None] * 6, [1, 2, 3]]
    vectors = table(spark, good + odd)
    learned = whitening.fit(vectors.select("v"), components=10)
    assert learned.n == 303 and len(learned.variances) == 5
    found = vectors.select("id", learned.whiten(F.col("v")).alias("w"), learned.deviation(F.col("v")).alias("d")).orderBy("id").collect()
    assert all(r["w"] is None and r["d"] is None for r in found[303:])
    whole = np.array(good, object)
    apart = len(good) * whole - whole.sum(axis=0)
    assert [int(r["d"]) for r in found[:303]] == (apart * apart).sum(axis=1).tolist()
    along = np.array([r["w"] for r in found[:303]])
    assert np.allclose(along.T @ along / 303, np.eye(5), atol=1e-9) and np.allclose(along.mean(axis=0), 0, atol=1e-9)
    assert whitening.identity_error(vectors.select(learned.whiten(F.col("v"))), learned.n) < 1e-9


def test_fractions_with_non_finite_entries(spark):
    rows = [[0.5, 1.0], [1.5, -1.0], [2.5, 4.0], [float("nan"), 0.0], [float("inf"), 1.0]]
    vectors = spark.createDataFrame([(r,) for r in rows], "v array<double>")
    learned = whitening.fit(vectors)
    assert learned.n == 3 and learned.total_variance == pytest.approx(np.var(rows[:3], axis=0).sum())


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4]], [[3, 4]] * 5])
def test_nothing_to_learn_from(spark, vectors):
    rows = table(spark, vectors)
    learned = whitening.fit(rows.select("v"))
    assert len(learned.variances) == 0
    whitened = rows.select(learned.whiten(F.col("v")).alias("w"))
    assert all(not r["w"] for r in whitened.collect()) and whitening.identity_error(whitened, learned.n) == 0
