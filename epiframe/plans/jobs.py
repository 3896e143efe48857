"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

A job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
dataset per table (``observations.parquet``, ``landed_lines.parquet`` ...).
Jobs that write tables put them under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import conform, curate, quality, stats, timeseries, upsert
from epiframe.plans import analyses as A
from epiframe.plans import generate, models, sql_view, suite, warehouse
from epiframe.session import path_exists, run_dir, session_database, session_dir, source_tag
from epiframe.sources import csv_io, landed, storage
from epiframe.sources.tables import observations, read_table, table_path


def world_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.world_totals(observations(spark, tables_dir))


def country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.country_totals(observations(spark, tables_dir))


def top_countries_by_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_countries_by_cases(observations(spark, tables_dir), k=10)


def top_countries_by_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_countries_by_deaths(observations(spark, tables_dir), k=10)


def mortality_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mortality_by_country(observations(spark, tables_dir), min_cases=0)


def continent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.continent_totals(observations(spark, tables_dir))


def daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_averages(observations(spark, tables_dir))


def monthly_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_deaths(observations(spark, tables_dir))


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.yearly_trend(observations(spark, tables_dir))


def top_recovery_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_recovery_rates(observations(spark, tables_dir), min_cases=1000, k=5)


def quarterly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.quarterly_trend(observations(spark, tables_dir))


def compare_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.compare_countries(observations(spark, tables_dir), A.SAMPLE_COMPARISON)


def compare_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.compare_watchlists(observations(spark, tables_dir), read_table(spark, tables_dir, "watchlists"))


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekly_trend(observations(spark, tables_dir), n=52)


def peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.peak_days(observations(spark, tables_dir), k=10)


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_growth(observations(spark, tables_dir))


def weekday_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekday_averages(observations(spark, tables_dir))


def peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.peak_day(observations(spark, tables_dir))


def top_mortality_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_mortality_unrounded(observations(spark, tables_dir), k=10)


def global_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.global_summary(observations(spark, tables_dir))


def continent_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.continent_share(observations(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.chart_series(A.yearly_trend(observations(spark, tables_dir)))


def continent_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.continent_monthly_trend(observations(spark, tables_dir))


def monthly_cumulative_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_cumulative_by_country(observations(spark, tables_dir))


def top_countries_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_countries_per_continent(observations(spark, tables_dir), k=3)


def peak_day_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.peak_day_by_country(observations(spark, tables_dir))


# --- reporting quality ----------------------------------------------------------

def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated observations with their copy counts, and read them back."""
    out = run_dir(spark, "deduplicated")
    quality.dedupe(observations(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def conflicting_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_reports(observations(spark, tables_dir))


def check_stored_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_stored_totals(observations(spark, tables_dir))


def missing_country_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_country_days(observations(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reporting_gaps(observations(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(observations(spark, tables_dir), lag_days=28)


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.running_totals(observations(spark, tables_dir))


def normalize_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.normalize_observations(observations(spark, tables_dir))


def conform_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map spellings to geography; unmatched spellings are written to a quarantine table."""
    mapped = conform.conform_countries(observations(spark, tables_dir),
                                       read_table(spark, tables_dir, "geography"))
    out = run_dir(spark, "conformed-countries")
    mapped.write.parquet(f"{out}/all")
    result = spark.read.parquet(f"{out}/all")
    conform.unmatched_spellings(result).write.parquet(f"{out}/unmatched")
    return result


def upsert_latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivery batches into a latest-report table in two waves."""
    obs = observations(spark, tables_dir)
    middle = obs.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    target = f"{run_dir(spark, 'latest-reports')}/table"
    early, late = obs.where(F.col("batch_id") < middle), obs.where(F.col("batch_id") >= middle)
    upsert.merge_latest(spark, target, early)
    return upsert.merge_latest(spark, target, late)


# --- the clean country-day table and what builds on it -------------------------------

def curate_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean country-day table, and beside it the reports it can't use with the reason."""
    obs, root = observations(spark, tables_dir), run_dir(spark, "daily-counts")
    curate.match_countries(obs, read_table(spark, tables_dir, "geography")).write.parquet(f"{root}/countries")
    matches = spark.read.parquet(f"{root}/countries")
    curate.with_totals(curate.latest_reports(obs, matches)).write.parquet(f"{root}/curated")
    curate.unusable_reports(obs, matches).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/curated")


def _daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.daily_counts(observations(spark, tables_dir), read_table(spark, tables_dir, "geography"))


def report_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of the country-day counts with the time it was current, and read it back."""
    out = f"{run_dir(spark, 'revisions')}/table"
    curate.revisions(observations(spark, tables_dir), read_table(spark, tables_dir, "geography")).write.parquet(out)
    return spark.read.parquet(out)


def seven_day_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.seven_day_averages(_daily_counts(spark, tables_dir))


def flag_suspect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.suspect_counts(_daily_counts(spark, tables_dir), factor=10)


def conformed_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.conformed_running_totals(observations(spark, tables_dir),
                                           read_table(spark, tables_dir, "geography"))


# --- landed CSV ----------------------------------------------------------------

def _classified_landing(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Parse the landed lines once, write accepted rows and quarantine side by side, and report
    the accepted and rejected counts as a one-row table next to them."""
    root = run_dir(spark, "landed-parse")
    classified = landed.classify(read_table(spark, tables_dir, "landed_lines"))
    accepted, rejected = landed.write_classified(classified, f"{root}/lines")
    landed.status_counts(spark, accepted).write.parquet(f"{root}/counts")
    return accepted, rejected


def parse_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of the landed files; rejected lines go to a quarantine table beside them."""
    accepted, _ = _classified_landing(spark, tables_dir)
    return landed.read_parsed(spark, accepted)


def quarantine_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed lines with where they came from and the first check they failed."""
    _, rejected = _classified_landing(spark, tables_dir)
    return landed.read_quarantine(spark, rejected)


def land_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landed file to a fresh folder on shared storage; list files and line counts."""
    dest = f"{run_dir(spark, 'landing')}/files"
    return landed.land_files(spark, read_table(spark, tables_dir, "landed_lines"), dest, overwrite=False)


def load_observations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop and reload the observations catalog table from the landed files; report counts."""
    tag = source_tag(tables_dir)
    database = warehouse.ensure_database(spark, session_database(spark, f"epiframe_load_{tag}"),
                                         session_dir(spark, f"load-warehouse-{tag}"))
    return warehouse.reload_observations_table(
        spark, read_table(spark, tables_dir, "landed_lines"), f"{database}.observations",
        run_dir(spark, "load-quarantine"))


# --- warehouse and catalog ---------------------------------------------------------

def _warehouse_database(spark: SparkSession, tables_dir: str) -> str:
    return session_database(spark, f"epiframe_warehouse_{source_tag(tables_dir)}")


def warehouse_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse from the landed files; one row per year/month partition."""
    return warehouse.warehouse_setup(spark, read_table(spark, tables_dir, "landed_lines"),
                                     _warehouse_database(spark, tables_dir),
                                     session_dir(spark, f"warehouse-{source_tag(tables_dir)}"))


def list_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and views of the warehouse database, after making sure it is set up."""
    warehouse_setup(spark, tables_dir)
    return warehouse.list_tables(spark, _warehouse_database(spark, tables_dir))


def _observations_catalog(spark: SparkSession, tables_dir: str) -> str:
    """Register the stored observations as an external catalog table; returns its name."""
    tag = source_tag(tables_dir)
    database = warehouse.ensure_database(spark, session_database(spark, f"epiframe_catalog_{tag}"),
                                         session_dir(spark, f"catalog-{tag}"))
    name = f"{database}.observations"
    warehouse.register_external(spark, name, "parquet", table_path(tables_dir, "observations"))
    return name


def copy_to_parquet_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the observations table to a Parquet table unless it exists (the first call creates it)."""
    source = _observations_catalog(spark, tables_dir)
    target = f"{source.split('.')[0]}.observations_copy"
    return warehouse.copy_to_parquet_once(spark, spark.table(source), target,
                                          session_dir(spark, f"catalog-copy-{source_tag(tables_dir)}"))


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored country summary view over the observations catalog table."""
    source = _observations_catalog(spark, tables_dir)
    database = source.split(".")[0]
    warehouse.create_summary_views(spark, database, source, text_dates=True)
    return spark.table(f"{database}.country_summary")


def time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored monthly summary view over the observations catalog table."""
    source = _observations_catalog(spark, tables_dir)
    database = source.split(".")[0]
    warehouse.create_summary_views(spark, database, source, text_dates=True)
    return spark.table(f"{database}.time_summary")


def describe_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe_schema(spark.table(_observations_catalog(spark, tables_dir)))


def load_batch_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivery batches one by one into a year/month partitioned catalog table."""
    root = run_dir(spark, "batch-partitions")
    return warehouse.replay_batches(spark, observations(spark, tables_dir), _run_database(spark, "epiframe_batches", root), root)


def _observations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations in the month-partitioned layout, written once for each state of the stored table."""
    obs = observations(spark, tables_dir)
    state = obs.agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
    path = session_dir(spark, f"by-month-{source_tag(f'{table_path(tables_dir, "observations")} {tuple(state)}')}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        warehouse.overwrite_partition_path(warehouse.with_year_month(obs), path, others="drop")
    return warehouse.read_partitioned(spark, path)


def range_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country totals for 1 March to 31 May 2021, read from the month-partitioned layout."""
    from datetime import date

    return warehouse.range_country_totals(_observations_by_month(spark, tables_dir), date(2021, 3, 1),
                                          date(2021, 5, 31))


def cluster_by_country_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.cluster_by_key(observations(spark, tables_dir), f"{run_dir(spark, 'clustered')}/table",
                                    ["country", "date", "continent"])


def export_sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_io.export_sample(observations(spark, tables_dir), f"{run_dir(spark, 'sample-export')}/csv", n=999)


def sample_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of observations, written as a table and read back."""
    out = f"{run_dir(spark, 'sample')}/table"
    stats.sample_rows(observations(spark, tables_dir), fraction=0.01, seed=42).write.parquet(out)
    return spark.read.parquet(out)


# --- profiles ------------------------------------------------------------------------

def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.dataset_profile(observations(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe_numeric(observations(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_describe_numeric(observations(spark, tables_dir))


def approx_country_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_country_days(observations(spark, tables_dir))


def approx_country_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_country_quartiles(observations(spark, tables_dir))


def case_death_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.case_death_correlation(observations(spark, tables_dir))


def storage_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.storage_inventory(read_table(spark, tables_dir, "stored_files"))


def partition_storage_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.partition_skew(read_table(spark, tables_dir, "stored_files"))


# --- suites ----------------------------------------------------------------------------

def _run_database(spark: SparkSession, prefix: str, root: str) -> str:
    """A database name tied to one run folder, so each run stores its tables apart."""
    return session_database(spark, f"{prefix}_{root.rsplit('-', 1)[-1]}")


def analysis_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all twenty-one named analyses over one read of observations; store each result."""
    root = run_dir(spark, "suite")
    return suite.run_suite(spark, observations(spark, tables_dir), suite.FULL_PLAN,
                           _run_database(spark, "epiframe_suite", root), root)


def catalog_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog-table job: read observations by qualified table name and store nine results."""
    root = run_dir(spark, "catalog-run")
    return suite.catalog_analysis_run(spark, _observations_catalog(spark, tables_dir),
                                      _run_database(spark, "epiframe_catalog_run", root),
                                      root)


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table behind the written report, stored one per section."""
    root = run_dir(spark, "report")
    return suite.report_tables(spark, observations(spark, tables_dir), read_table(spark, tables_dir, "stored_files"),
                               _run_database(spark, "epiframe_report", root), root)


# --- generation, models and ad hoc SQL ----------------------------------------------------

def generate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate 100,000 rows from the geography table, write them as CSV and read them back."""
    out = f"{run_dir(spark, 'generated')}/csv"
    table = generate.generate_observations(spark, read_table(spark, tables_dir, "geography"), n=100_000, seed=42)
    csv_io.write_csv(table, out)
    return csv_io.read_csv(spark, out, generate.GENERATED_SCHEMA)


def local_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate as many rows as the stored observations hold from the geography table, then land,
    load and analyse them end to end."""
    root = run_dir(spark, "local-run")
    n = observations(spark, tables_dir).count()
    return suite.local_analysis_run(spark, read_table(spark, tables_dir, "geography"),
                                    _run_database(spark, "epiframe_local", root), root,
                                    n=max(n, 1))


def fit_wave_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fit_wave_curve(observations(spark, tables_dir))


def forecast_country_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.forecast_country_cases(observations(spark, tables_dir), horizon=14)


# A sample ad hoc question: rows and cases per continent.
SAMPLE_ADHOC_QUERY = ("SELECT continent, count(*) AS n_rows, CAST(sum(new_cases) AS BIGINT) AS total_cases "
                      "FROM observations GROUP BY continent")


def adhoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose observations as the view ``observations`` and run a user's SQL over it."""
    return sql_view.run_sql(spark, observations(spark, tables_dir), "observations", SAMPLE_ADHOC_QUERY)


def dropped_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dropped_late_rows(observations(spark, tables_dir), lag_days=28)


def unmatched_country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported country spellings that match no geography row, with their row counts."""
    return conform.unmatched_spellings(conform.conform_countries(observations(spark, tables_dir),
                                                                 read_table(spark, tables_dir, "geography")))


def conformed_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conformed_country_totals(observations(spark, tables_dir),
                                            read_table(spark, tables_dir, "geography"))


def country_rates_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.country_rates_by_month(observations(spark, tables_dir))


def weekly_rates_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekly_rates_by_continent(observations(spark, tables_dir))
