"""Run several analyses over one input and store each result as its own table.

The input is read once and written, as the few columns the analyses use,
to a Parquet table in the shared folder; every analysis reads that table,
so a lost executor recomputes from it instead of from the source. Names are
validated before anything runs; an error in any analysis fails the whole
run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions import report_day
from epiframe.operators import stats
from epiframe.plans import analyses as A
from epiframe.schema import FLOWS
from epiframe.sources import landed, storage

# The named analyses a suite may run, by name.
NAMED_ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "world_totals": A.world_totals,
    "country_totals": A.country_totals,
    "top_countries_by_cases": A.top_countries_by_cases,
    "top_countries_by_deaths": A.top_countries_by_deaths,
    "mortality_by_country": A.mortality_by_country,
    "continent_totals": A.continent_totals,
    "daily_averages": A.daily_averages,
    "monthly_deaths": A.monthly_deaths,
    "yearly_trend": A.yearly_trend,
    "top_recovery_rates": A.top_recovery_rates,
    "quarterly_trend": A.quarterly_trend,
    "compare_countries": A.compare_countries,
    "weekly_trend": A.weekly_trend,
    "peak_days": A.peak_days,
    "monthly_growth": A.monthly_growth,
    "weekday_averages": A.weekday_averages,
    "peak_day": A.peak_day,
    "top_mortality_unrounded": A.top_mortality_unrounded,
    "global_summary": A.global_summary,
    "country_summary": A.country_summary,
    "time_summary": A.time_summary,
}

Plan = Sequence[tuple[str, Mapping[str, Any]]]

# How many result tables are written at the same time.
WRITE_THREADS = 8


def validate_plan(plan: Plan, known: Mapping[str, Callable[..., DataFrame]]) -> None:
    """Fail on an unknown or repeated name, before any work starts."""
    seen: set[str] = set()
    for name, _ in plan:
        if name not in known:
            raise ValueError(f"unknown analysis: {name!r}")
        if name in seen:
            raise ValueError(f"analysis listed twice: {name!r}")
        seen.add(name)


def store_results(spark: SparkSession, results: Mapping[str, DataFrame], database: str, root: str,
                  label: str = "analysis") -> DataFrame:
    """Write each result as an external table ``database.name``; return (label, n_rows) per table.

    Row counts are read back from what was written.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/db'")

    def store(item: tuple[str, DataFrame]) -> None:
        name, result = item
        result.write.format("parquet").option("path", f"{root}/{name}").saveAsTable(f"{database}.{name}")

    # Results are small and independent: submit their jobs side by side so
    # the cluster is not idle between them. Any failure is raised here.
    with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, len(results))) as pool:
        list(pool.map(store, results.items()))
    counts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias(label), "n_rows") for name in results]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


ANALYSIS_INPUT = ["date", "country", "continent", *FLOWS]


def materialize(obs: DataFrame, path: str) -> DataFrame:
    """Write the columns the analyses read, with the day parsed once, and read them back.

    A Parquet table in the shared folder rather than an in-memory cache: it
    survives lost executors, keeps column pruning and filter pushdown for
    every analysis, and holds six of the eleven columns.
    """
    (obs.select(report_day(obs).alias("date"), *ANALYSIS_INPUT[1:])
        .write.parquet(path))
    return obs.sparkSession.read.parquet(path)


def run_suite(spark: SparkSession, obs: DataFrame, plan: Plan, database: str, root: str,
              known: Mapping[str, Callable[..., DataFrame]] = NAMED_ANALYSES) -> DataFrame:
    """Run each (name, params) of ``plan`` over one read of ``obs`` and store each result."""
    validate_plan(plan, known)
    shared = materialize(obs, f"{root}/_input")
    results = {name: known[name](shared, **dict(params)) for name, params in plan}
    return store_results(spark, results, database, root)


FULL_PLAN: list[tuple[str, dict]] = [
    ("world_totals", {}), ("country_totals", {}), ("top_countries_by_cases", {"k": 10}),
    ("top_countries_by_deaths", {"k": 10}), ("mortality_by_country", {"min_cases": 0}),
    ("continent_totals", {}), ("daily_averages", {}), ("monthly_deaths", {}), ("yearly_trend", {}),
    ("top_recovery_rates", {"min_cases": 1000, "k": 5}), ("quarterly_trend", {}),
    ("compare_countries", {"countries": A.SAMPLE_COMPARISON}), ("weekly_trend", {"n": 52}),
    ("peak_days", {"k": 10}), ("monthly_growth", {}), ("weekday_averages", {}), ("peak_day", {}),
    ("top_mortality_unrounded", {"k": 10}), ("global_summary", {}), ("country_summary", {}),
    ("time_summary", {}),
]

# The catalog-table job: eight analyses and the global summary.
CATALOG_PLAN: list[tuple[str, dict]] = [
    ("world_totals", {}), ("top_countries_by_cases", {"k": 10}), ("top_mortality_unrounded", {"k": 10}),
    ("continent_totals", {}), ("yearly_trend", {}), ("monthly_deaths", {}), ("peak_day", {}),
    ("weekday_averages", {}), ("global_summary", {}),
]


def catalog_analysis_run(spark: SparkSession, table: str, database: str, root: str) -> DataFrame:
    """Read ``table`` by qualified name, record its schema and row count, run the catalog plan.

    The schema and row count are stored beside the results as
    ``input_schema`` and ``input_profile``.
    """
    obs = spark.table(table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/db'")
    stats.describe_schema(obs).write.option("path", f"{root}/input_schema").saveAsTable(
        f"{database}.input_schema")
    stats.dataset_profile(obs).write.option("path", f"{root}/input_profile").saveAsTable(
        f"{database}.input_profile")
    return run_suite(spark, obs, CATALOG_PLAN, database, root)


# The CSV job: ten analyses plus the chart data.
CSV_PLAN: list[tuple[str, dict]] = [
    ("world_totals", {}), ("country_totals", {}), ("top_countries_by_cases", {"k": 10}),
    ("top_countries_by_deaths", {"k": 10}), ("mortality_by_country", {"min_cases": 0}),
    ("continent_totals", {}), ("monthly_deaths", {}), ("yearly_trend", {}),
    ("top_recovery_rates", {"min_cases": 1000, "k": 5}), ("quarterly_trend", {}),
]


def csv_analysis_run(spark: SparkSession, locations: list[str], database: str, root: str) -> DataFrame:
    """Load landed CSV from the first existing location, run ten analyses and the chart data.

    Counters are 64-bit integers from the fixed parsing rules.
    """
    rows = landed.load_with_fallback(spark, locations).drop("file_path", "line_no")
    known = {**NAMED_ANALYSES,
             "continent_share": A.continent_share,
             "chart_series": lambda obs: A.chart_series(A.yearly_trend(obs))}
    plan = [*CSV_PLAN, ("continent_share", {}), ("chart_series", {})]
    return run_suite(spark, rows, plan, database, root, known=known)


REPORT_PLAN: list[tuple[str, dict]] = [
    ("dataset_profile", {}), ("describe_numeric", {}), ("world_totals", {}),
    ("top_countries_by_cases", {"k": 10}), ("top_countries_by_deaths", {"k": 10}),
    ("mortality_by_country", {"min_cases": 0, "k": 10}), ("continent_totals", {}),
    ("monthly_deaths", {"n": 12}), ("yearly_trend", {}), ("top_recovery_rates", {"min_cases": 1000, "k": 5}),
]


def report_tables(spark: SparkSession, obs: DataFrame, stored_files: DataFrame, database: str,
                  root: str) -> DataFrame:
    """Every table behind the written report, one stored table per section."""
    profiles = {"dataset_profile": stats.dataset_profile, "describe_numeric": stats.describe_numeric}
    known = {**NAMED_ANALYSES, **profiles}
    validate_plan(REPORT_PLAN, known)
    shared = materialize(obs, f"{root}/_input")
    # the profiles describe every column, the analyses read only the shared ones
    results = {name: known[name](obs if name in profiles else shared, **params) for name, params in REPORT_PLAN}
    results["storage_inventory"] = storage.storage_inventory(stored_files)
    return store_results(spark, results, database, root, label="section")


def local_analysis_run(spark: SparkSession, geography: DataFrame, database: str, root: str,
                       n: int = 100_000, seed: int = 42) -> DataFrame:
    """End to end: generate observations, land them as CSV, load a table, run the analyses.

    Stores the ten CSV-job analyses, the chart data and the report tables;
    the storage inventory covers the files this run wrote.
    """
    from epiframe.plans import generate, warehouse
    from epiframe.sources import csv_io

    generated = generate.generate_observations(spark, geography, n=n, seed=seed)
    landing = f"{root}/landing"
    csv_io.write_csv(generated, landing)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/db'")
    warehouse.reload_observations_table(spark, landed.read_with_headers(spark, landing),
                                        f"{database}.observations", f"{root}/load")
    obs = spark.table(f"{database}.observations")
    known = {**NAMED_ANALYSES, "continent_share": A.continent_share,
             "chart_series": lambda o: A.chart_series(A.yearly_trend(o)),
             "dataset_profile": stats.dataset_profile, "describe_numeric": stats.describe_numeric}
    plan = [*CSV_PLAN, ("continent_share", {}), ("chart_series", {}), ("dataset_profile", {}),
            ("describe_numeric", {})]
    validate_plan(plan, known)
    results = {name: known[name](obs, **params) for name, params in plan}
    results["storage_inventory"] = storage.storage_inventory(storage.list_files(spark, landing, "raw_csv"))
    return store_results(spark, results, f"{database}", f"{root}/results")
