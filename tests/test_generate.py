"""Generator invariants: size, calendar, bounds, keyed flows, partition independence, factors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiframe.plans import generate
from epiframe.sources.tables import read_table


@pytest.fixture(scope="module")
def geography(spark, sf001):
    return read_table(spark, sf001, "geography")


@pytest.fixture(scope="module")
def table(spark, geography):
    return generate.generate_observations(spark, geography, n=20_000, seed=42).cache()


def test_size_calendar_and_bounds(table):
    assert table.count() == 20_000
    row = table.agg(F.min("date"), F.max("date"), F.min("new_cases"), F.max("new_cases")).first()
    assert row[0] >= dt.date(2020, 1, 1) and row[1] <= dt.date(2023, 12, 31)
    assert row[2] >= 0 and row[3] <= 1_000_000


def test_one_continent_per_country_and_keyed_flows(table, geography):
    assert table.groupBy("country").agg(F.countDistinct("continent").alias("k")).where("k > 1").count() == 0
    versions = table.groupBy("country", "date").agg(
        F.countDistinct("new_cases", "new_deaths", "new_recovered").alias("v"))
    assert versions.where("v > 1").count() == 0
    dim = {r["country"]: r["continent"] for r in geography.collect()}
    for r in table.select("country", "continent").distinct().collect():
        assert dim[r["country"]] == r["continent"]


def test_same_rows_for_any_partitioning(spark, geography):
    a = generate.generate_observations(spark, geography, n=3_000, seed=5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_observations(spark, geography, n=3_000, seed=5).repartition(7)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = generate.generate_observations(spark, geography, n=3_000, seed=6)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_running_totals_end_at_country_sums(table):
    last = table.groupBy("country").agg(F.max("total_cases").alias("t"), F.sum("new_cases").alias("s"))
    assert last.where("t != s").count() == 0


def test_continent_totals_follow_factors(table, geography):
    per_country = table.groupBy("country").agg(F.sum("new_cases").alias("cases"), F.count(F.lit(1)).alias("n"))
    joined = per_country.join(geography.select("country", "factor"), "country")
    ratio = joined.select((F.col("cases") / F.col("n") / F.col("factor")).alias("r")).collect()
    values = [r[0] for r in ratio]
    assert max(values) / min(values) < 1.6
