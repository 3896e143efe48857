"""Laws that tie the analyses together, and results that must not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiframe.operators import quality
from epiframe.plans import analyses as A
from epiframe.sources.tables import observations


@pytest.fixture(scope="module")
def obs(spark, sf001):
    return observations(spark, sf001)


def _sums(df, cols):
    return tuple(df.agg(*[F.sum(c) for c in cols]).first())


def test_breakdowns_add_up_to_world_totals(obs):
    world = tuple(A.world_totals(obs).first())
    flows = ["total_cases", "total_deaths", "total_recovered"]
    assert _sums(A.country_totals(obs), flows) == world
    assert _sums(A.continent_totals(obs), flows) == world
    assert _sums(A.yearly_trend(obs), ["yearly_cases", "yearly_deaths", "yearly_recovered"]) == world


def test_reporting_gaps_add_up_to_missing_days(obs):
    gaps = quality.reporting_gaps(obs).groupBy("country").agg(F.sum("missing_days").alias("g"))
    missing = quality.missing_country_days(obs).select("country", "days_missing")
    joined = missing.join(gaps, "country", "left").fillna(0, ["g"])
    assert joined.where(F.col("g") != F.col("days_missing")).count() == 0


def test_dedupe_copies_sum_to_rows(obs):
    deduped = quality.dedupe(obs)
    assert deduped.agg(F.sum("n_copies")).first()[0] == obs.count()
    assert deduped.count() == obs.distinct().count()
