"""Bernoulli sampling: size, membership, repeatability and per-country shares."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from epiframe.operators import stats
from epiframe.sources.tables import observations


def test_sample_laws(spark, sf001):
    obs = observations(spark, sf001)
    n, p = obs.count(), 0.05
    sample = stats.sample_rows(obs, fraction=p, seed=7)
    size = sample.count()
    assert abs(size - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    assert sample.exceptAll(obs).count() == 0
    again = stats.sample_rows(obs, fraction=p, seed=7)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    shares = obs.groupBy("country").agg((F.count(F.lit(1)) / n).alias("share"))
    top = shares.orderBy(F.desc("share")).first()
    got = sample.where(F.col("country") == top["country"]).count() / size
    assert abs(got - top["share"]) <= 5 * math.sqrt(top["share"] * (1 - top["share"]) / size)
