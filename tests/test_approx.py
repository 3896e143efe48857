"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiframe.functions import report_day
from epiframe.operators import stats
from epiframe.schema import COUNTERS
from epiframe.sources.tables import observations


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def obs(spark, request):
    import os

    return observations(spark, f"{os.environ['TEST_DATA_DIR']}/{request.param}")


def test_approx_country_days_within_five_percent(obs):
    day = report_day(obs)
    exact = (obs.where(F.col("country").isNotNull() & day.isNotNull())
                .groupBy("country").agg(F.countDistinct(day).alias("exact")))
    joined = exact.join(stats.approx_country_days(obs), "country", "full")
    assert joined.where(F.col("approx_days").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.where(F.abs(F.col("approx_days") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def _rank_ok(values, got, q):
    """Is ``got`` a value of the set whose rank is within 1% of n of q*n?"""
    values = sorted(values)
    n = len(values)
    ranks = [i for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_quartiles_rank_bound(obs):
    got = {r["column_name"]: r for r in stats.approx_describe_numeric(obs).collect()}
    exact = {r["column_name"]: r for r in stats.describe_numeric(obs).collect()}
    for c in COUNTERS:
        values = [r[0] for r in obs.where(F.col(c).isNotNull()).select(c).collect()]
        for key, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(values, got[c][key], q), (c, key)
        for key in ("count", "min", "max"):
            assert got[c][key] == exact[c][key]
        assert got[c]["mean"] == pytest.approx(exact[c]["mean"], rel=1e-9)
        assert got[c]["std"] == pytest.approx(exact[c]["std"], rel=1e-9)


def test_approx_country_quartiles_rank_bound(obs):
    result = {r["country"]: r for r in stats.approx_country_quartiles(obs).collect()}
    per = {}
    for country, value in obs.where(F.col("new_cases").isNotNull()).select("country", "new_cases").collect():
        per.setdefault(country, []).append(value)
    assert set(result) == set(per)
    for country, values in per.items():
        r = result[country]
        assert r["n_values"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9), country
