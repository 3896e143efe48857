"""Suites validate names before work and store one table per result."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from epiframe.plans import analyses as A
from epiframe.plans import suite
from epiframe.sources.tables import observations


def test_unknown_or_repeated_names_fail_before_writing(spark, sf0001):
    obs = observations(spark, sf0001)
    root = tempfile.mkdtemp(prefix="suite-")
    for plan in ([("world_totals", {}), ("no_such_analysis", {})], [("peak_day", {}), ("peak_day", {})]):
        with pytest.raises(ValueError):
            suite.run_suite(spark, obs, plan, f"s_{uuid.uuid4().hex[:8]}", root)
    assert not any(t.name for t in spark.catalog.listTables() if t.name in ("world_totals", "peak_day"))


def test_counts_match_each_analysis(spark, sf0001):
    obs = observations(spark, sf0001)
    plan = [("country_totals", {}), ("monthly_deaths", {"n": 12}), ("weekly_trend", {"n": 52})]
    db = f"s_{uuid.uuid4().hex[:8]}"
    got = {r.analysis: r.n_rows for r in suite.run_suite(spark, obs, plan, db, tempfile.mkdtemp()).collect()}
    assert got == {"country_totals": A.country_totals(obs).count(), "monthly_deaths": 12, "weekly_trend": 52}
    assert spark.table(f"{db}.country_totals").agg(F.sum("total_cases")).first()[0] == \
        A.world_totals(obs).first()[0]


def _counts(df, label="analysis"):
    return {r[label]: r.n_rows for r in df.collect()}


def test_catalog_and_report_runs_match_each_analysis(spark, sf0001):
    from epiframe.operators import stats
    from epiframe.sources import storage
    from epiframe.sources.tables import read_table

    obs = observations(spark, sf0001)
    table = f"c_{uuid.uuid4().hex[:8]}"
    obs.write.option("path", tempfile.mkdtemp() + "/t").saveAsTable(table)
    got = _counts(suite.catalog_analysis_run(spark, f"default.{table}", f"r_{uuid.uuid4().hex[:8]}",
                                             tempfile.mkdtemp()))
    assert got == {name: suite.NAMED_ANALYSES[name](obs, **params).count() for name, params in suite.CATALOG_PLAN}
    files = read_table(spark, sf0001, "stored_files")
    report = _counts(suite.report_tables(spark, obs, files, f"r_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp()),
                     "section")
    assert report["describe_numeric"] == 6 and report["dataset_profile"] == 1
    assert report["storage_inventory"] == storage.storage_inventory(files).count()
    assert report["monthly_deaths"] == 12 and report["mortality_by_country"] == 10
    assert len(report) == 11 and stats.dataset_profile(obs).first().n_rows == obs.count()


def test_local_run_end_to_end(spark, sf0001):
    from epiframe.sources.tables import read_table

    geography = read_table(spark, sf0001, "geography")
    got = _counts(suite.local_analysis_run(spark, geography, f"l_{uuid.uuid4().hex[:8]}",
                                           tempfile.mkdtemp(prefix="local-"), n=2_000))
    assert got["world_totals"] == 1 and got["dataset_profile"] == 1 and got["describe_numeric"] == 6
    assert got["country_totals"] == geography.count()
    assert got["storage_inventory"] == 1
