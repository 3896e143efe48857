"""Checks on how rows were reported: copies, conflicting versions, gaps, lateness.

All of these reduce rows to a few per key through ``groupBy``, which Spark
pre-aggregates in each task before the shuffle. Where a distinct count is
needed, it is taken as a second grouping over the first one's output
instead of a single ``countDistinct``, so a key holding most rows still only
ships one partial row per task and per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import report_day
from epiframe.functions.dates import DAYS_CTE
from epiframe.schema import FLOWS


def _keyed_days(obs: DataFrame) -> DataFrame:
    """Rows with a country and a real reported day, the day as ``day``."""
    day = report_day(obs)
    return obs.withColumn("day", day).where(F.col("country").isNotNull() & F.col("day").isNotNull())


def dedupe(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """One row per distinct row, comparing every column with null equal to null."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def conflicting_reports(obs: DataFrame) -> DataFrame:
    """Country-days reported with more than one distinct (cases, deaths, recovered)."""
    versions = (_keyed_days(obs)
                .groupBy("country", "day", *FLOWS)
                .agg(F.count(F.lit(1)).alias("n")))
    per_day = versions.groupBy("country", "day").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("new_cases").alias("min_cases"),
        F.max("new_cases").alias("max_cases"),
    )
    return (per_day.where(F.col("n_versions") > 1)
                   .select("country", F.col("day").alias("date"), "n_rows", "n_versions",
                           "min_cases", "max_cases"))


def check_stored_totals(obs: DataFrame) -> DataFrame:
    """Per batch and country: does the largest reported running total equal the summed flows?

    Reported totals restart in every delivery batch, so within a batch the
    last running total should equal the batch's summed new cases.
    """
    agg = (obs.where(F.col("country").isNotNull())
              .groupBy("batch_id", "country")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.sum("new_cases").alias("sum_new_cases"),
                   F.max("total_cases").alias("max_total_cases")))
    consistent = F.when(F.col("sum_new_cases").isNotNull() & F.col("max_total_cases").isNotNull(),
                        F.col("sum_new_cases") == F.col("max_total_cases"))
    return agg.withColumn("consistent", consistent)


def reported_days(obs: DataFrame) -> DataFrame:
    """Distinct (country, day) pairs: one row per day a country reported."""
    return _keyed_days(obs).select("country", "day").distinct()


def missing_country_days(obs: DataFrame) -> DataFrame:
    """Per country: first and last day, days reported, and days missing in between."""
    per_country = reported_days(obs).groupBy("country").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"))
    span = F.datediff("last_date", "first_date") + 1
    return per_country.withColumn("days_missing", (span - F.col("days_reported")).cast("long"))


def reporting_gaps(obs: DataFrame) -> DataFrame:
    """Each run of missing days between two consecutive reported days of a country.

    The window runs over distinct reported days, at most one row per
    calendar day and country, however many rows were reported.
    """
    w = Window.partitionBy("country").orderBy("day")
    paired = reported_days(obs).withColumn("next_date", F.lead("day").over(w))
    missing = (F.datediff("next_date", "day") - 1).cast("long")
    return (paired.where(missing > 0)
                  .select("country", F.col("day").alias("gap_start"), "next_date",
                          missing.alias("missing_days")))


def late_arrivals(obs: DataFrame, lag_days: int = 28) -> DataFrame:
    """Per delivery batch: rows, rows that landed more than ``lag_days`` after their day, oldest day."""
    day = report_day(obs)
    late = day.isNotNull() & (F.datediff(F.to_date("ingested_at"), day) > lag_days)
    return (obs.groupBy("batch_id")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count(F.when(late, 1)).alias("n_late"),
                    F.min(day).alias("oldest_date")))


# Reference statements in DuckDB SQL over a view named ``observations``.

DEDUPE_OBSERVATIONS_SQL = """
SELECT date, country, continent, new_cases, new_deaths, new_recovered, total_cases, total_deaths,
       total_recovered, batch_id, ingested_at, count(*)::BIGINT AS n_copies
FROM observations GROUP BY ALL
"""

CONFLICTING_REPORTS_SQL = DAYS_CTE + """
, v AS (SELECT country, day, new_cases, new_deaths, new_recovered, count(*) AS n FROM obs
        WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT country, day AS date, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       min(new_cases) AS min_cases, max(new_cases) AS max_cases
FROM v GROUP BY country, day HAVING count(*) > 1
"""

CHECK_STORED_TOTALS_SQL = """
SELECT batch_id, country, count(*)::BIGINT AS n_rows, sum(new_cases)::BIGINT AS sum_new_cases,
       max(total_cases) AS max_total_cases,
       CASE WHEN sum(new_cases) IS NOT NULL AND max(total_cases) IS NOT NULL
            THEN sum(new_cases) = max(total_cases) END AS consistent
FROM observations WHERE country IS NOT NULL GROUP BY batch_id, country
"""

MISSING_COUNTRY_DAYS_SQL = DAYS_CTE + """
SELECT country, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day)::BIGINT AS days_reported,
       ((max(day) - min(day)) + 1 - count(DISTINCT day))::BIGINT AS days_missing
FROM obs WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY country
"""

REPORTING_GAPS_SQL = DAYS_CTE + """
, d AS (SELECT DISTINCT country, day FROM obs WHERE country IS NOT NULL AND day IS NOT NULL),
p AS (SELECT country, day, lead(day) OVER (PARTITION BY country ORDER BY day) AS next_date FROM d)
SELECT country, day AS gap_start, next_date, (next_date - day - 1)::BIGINT AS missing_days
FROM p WHERE next_date - day > 1
"""

LATE_ARRIVALS_SQL = DAYS_CTE + """
SELECT batch_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE day IS NOT NULL AND ingested_at::DATE - day > 28)::BIGINT AS n_late,
       min(day) AS oldest_date
FROM obs GROUP BY batch_id
"""


def dropped_late_rows(obs: DataFrame, lag_days: int = 28) -> DataFrame:
    """Per reported day, the rows that landed more than ``lag_days`` after it, with their cases.

    The batch counterpart of the side output of the streaming daily world
    cases: what a 28-day lateness cut-off leaves out, day by day.
    """
    day = report_day(obs)
    late = day.isNotNull() & (F.datediff(F.to_date("ingested_at"), day) > lag_days)
    return (obs.where(late).groupBy(day.alias("date"))
               .agg(F.count(F.lit(1)).alias("n_dropped"), F.sum("new_cases").alias("dropped_cases")))


DROPPED_LATE_ROWS_SQL = DAYS_CTE + """
SELECT day AS date, count(*)::BIGINT AS n_dropped, sum(new_cases)::BIGINT AS dropped_cases
FROM obs WHERE day IS NOT NULL AND ingested_at::DATE - day > 28 GROUP BY day
"""
