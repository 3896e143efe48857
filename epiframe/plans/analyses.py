"""The named analyses over the observations table.

Each function takes the observations DataFrame (raw text dates or typed
dates) and returns a lazy DataFrame; nothing is collected to the driver.
Country and continent text is grouped exactly as stored and null is its own
group. Sums skip nulls, so a group with no value sums to null, and repeated
rows all count. Stored ``total_*`` columns are never read: totals are sums of
the daily flows.

Next to each analysis sits its statement in DuckDB SQL over a view named
``observations``; the tests run both and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import (
    month_label,
    pct,
    quarter_label,
    ratio_percent,
    report_day,
    week_label,
    weekday_name,
    year_label,
)
from epiframe.functions.dates import DAYS_CTE
from epiframe.operators.aggregate import grouped_sum, previous_present, ranked, top_k, top_k_per_group

FLOW_TOTALS = {"total_cases": "new_cases", "total_deaths": "new_deaths",
               "total_recovered": "new_recovered"}



def _duck_pct(a: str, b: str) -> str:
    return f"(round(({a})::DOUBLE * 10000.0 / nullif({b}, 0)) / 100 + 0.0)"


# --- world and country totals -------------------------------------------------

def world_totals(obs: DataFrame) -> DataFrame:
    """Total cases, deaths and recoveries over every row."""
    return obs.agg(
        F.sum("new_cases").alias("total_cases_worldwide"),
        F.sum("new_deaths").alias("total_deaths_worldwide"),
        F.sum("new_recovered").alias("total_recovered_worldwide"),
    )


WORLD_TOTALS_SQL = """
SELECT sum(new_cases)::BIGINT AS total_cases_worldwide,
       sum(new_deaths)::BIGINT AS total_deaths_worldwide,
       sum(new_recovered)::BIGINT AS total_recovered_worldwide
FROM observations
"""


def country_totals(obs: DataFrame) -> DataFrame:
    """Flows per country, most cases first."""
    return grouped_sum(obs, ["country"], FLOW_TOTALS).orderBy(*ranked("total_cases", "country"))


COUNTRY_TOTALS_SQL = """
SELECT country, sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       sum(new_recovered)::BIGINT AS total_recovered
FROM observations GROUP BY country
ORDER BY total_cases DESC NULLS LAST, country ASC NULLS LAST
"""


def top_countries_by_cases(obs: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most cases; ties at the cut go to the smaller name."""
    return top_k(grouped_sum(obs, ["country"], {"total_cases": "new_cases"}),
                 ranked("total_cases", "country"), k)


TOP_COUNTRIES_BY_CASES_SQL = """
SELECT country, sum(new_cases)::BIGINT AS total_cases FROM observations GROUP BY country
ORDER BY total_cases DESC NULLS LAST, country ASC NULLS LAST LIMIT 10
"""


def top_countries_by_deaths(obs: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most deaths."""
    return top_k(grouped_sum(obs, ["country"], {"total_deaths": "new_deaths"}),
                 ranked("total_deaths", "country"), k)


TOP_COUNTRIES_BY_DEATHS_SQL = """
SELECT country, sum(new_deaths)::BIGINT AS total_deaths FROM observations GROUP BY country
ORDER BY total_deaths DESC NULLS LAST, country ASC NULLS LAST LIMIT 10
"""


def mortality_by_country(obs: DataFrame, min_cases: int = 0, k: int | None = None,
                         with_totals: bool = False) -> DataFrame:
    """Deaths as a percentage of cases, among countries with more than ``min_cases``."""
    agg = (grouped_sum(obs, ["country"], {"total_cases": "new_cases", "total_deaths": "new_deaths"})
           .where(F.col("total_cases") > min_cases)
           .withColumn("mortality_rate", pct("total_deaths", "total_cases")))
    cols = ["country", "mortality_rate"] + (["total_cases", "total_deaths"] if with_totals else [])
    return top_k(agg.select(*cols), ranked("mortality_rate", "country"), k)


MORTALITY_BY_COUNTRY_SQL = f"""
SELECT country, {_duck_pct('d', 'c')} AS mortality_rate
FROM (SELECT country, sum(new_cases)::BIGINT AS c, sum(new_deaths)::BIGINT AS d
      FROM observations GROUP BY country) t
WHERE c > 0
ORDER BY mortality_rate DESC NULLS LAST, country ASC NULLS LAST
"""


def continent_totals(obs: DataFrame) -> DataFrame:
    """Flows per continent, most cases first."""
    return grouped_sum(obs, ["continent"], FLOW_TOTALS).orderBy(*ranked("total_cases", "continent"))


CONTINENT_TOTALS_SQL = """
SELECT continent, sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       sum(new_recovered)::BIGINT AS total_recovered
FROM observations GROUP BY continent
ORDER BY total_cases DESC NULLS LAST, continent ASC NULLS LAST
"""


def top_recovery_rates(obs: DataFrame, min_cases: int = 1000, k: int | None = 5,
                       with_totals: bool = False) -> DataFrame:
    """Best recovery percentages among countries with more than ``min_cases`` cases."""
    agg = (grouped_sum(obs, ["country"], {"total_cases": "new_cases", "total_recovered": "new_recovered"})
           .where(F.col("total_cases") > min_cases)
           .withColumn("recovery_rate", pct("total_recovered", "total_cases")))
    cols = ["country", "recovery_rate"] + (["total_cases", "total_recovered"] if with_totals else [])
    return top_k(agg.select(*cols), ranked("recovery_rate", "country"), k)


TOP_RECOVERY_RATES_SQL = f"""
SELECT country, {_duck_pct('r', 'c')} AS recovery_rate
FROM (SELECT country, sum(new_cases)::BIGINT AS c, sum(new_recovered)::BIGINT AS r
      FROM observations GROUP BY country) t
WHERE c > 1000
ORDER BY recovery_rate DESC NULLS LAST, country ASC NULLS LAST LIMIT 5
"""


def compare_countries(obs: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Totals and mortality for the listed countries, matched on exact text.

    The ``isin`` filter reaches the Parquet scan as a pushed filter.
    """
    wanted = sorted({c for c in countries if c is not None})
    agg = grouped_sum(obs.where(F.col("country").isin(wanted)), ["country"],
                      {"total_cases": "new_cases", "total_deaths": "new_deaths"})
    return (agg.withColumn("mortality_rate", pct("total_deaths", "total_cases"))
               .orderBy(*ranked("total_cases", "country")))


# A sample list for the comparison, with one name that is not reported.
SAMPLE_COMPARISON = ["Velmora", "Kasheth", "Saint-Élanor", "Atlantis Minor"]

COMPARE_COUNTRIES_SQL = f"""
SELECT country, sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       {_duck_pct('sum(new_deaths)', 'sum(new_cases)')} AS mortality_rate
FROM observations
WHERE country IN ('Velmora', 'Kasheth', 'Saint-Élanor', 'Atlantis Minor')
GROUP BY country ORDER BY total_cases DESC NULLS LAST, country
"""


def compare_watchlists(obs: DataFrame, watchlists: DataFrame) -> DataFrame:
    """compare_countries for every watchlist at once, as one join.

    Lists are exploded to (list_id, country) pairs, deduplicated, and joined
    to per-country totals computed once for all lists. Both sides of the join
    are aggregates, so neither grows with the row count.
    """
    listed = (watchlists.select("list_id", F.explode("countries").alias("country"))
              .where(F.col("country").isNotNull()).distinct())
    totals = grouped_sum(obs, ["country"], {"total_cases": "new_cases", "total_deaths": "new_deaths"})
    return (listed.join(totals, "country")
            .withColumn("mortality_rate", pct("total_deaths", "total_cases"))
            .select("list_id", "country", "total_cases", "total_deaths", "mortality_rate")
            .orderBy("list_id", *ranked("total_cases", "country")))


COMPARE_WATCHLISTS_SQL = f"""
WITH listed AS (SELECT DISTINCT list_id, unnest(countries) AS country FROM watchlists),
totals AS (SELECT country, sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths
           FROM observations GROUP BY country)
SELECT l.list_id, l.country, t.total_cases, t.total_deaths,
       {_duck_pct('t.total_deaths', 't.total_cases')} AS mortality_rate
FROM listed l JOIN totals t ON l.country = t.country
"""


def top_mortality_unrounded(obs: DataFrame, k: int = 10) -> DataFrame:
    """Highest unrounded mortality percentage among countries with cases above 0."""
    agg = (grouped_sum(obs, ["country"], {"cases": "new_cases", "deaths": "new_deaths"})
           .where(F.col("cases") > 0)
           .select("country", ratio_percent("deaths", "cases").alias("mortality_rate")))
    return top_k(agg, ranked("mortality_rate", "country"), k)


TOP_MORTALITY_UNROUNDED_SQL = """
SELECT country, d::DOUBLE / c * 100 AS mortality_rate
FROM (SELECT country, sum(new_cases)::BIGINT AS c, sum(new_deaths)::BIGINT AS d
      FROM observations GROUP BY country) t
WHERE c > 0 ORDER BY mortality_rate DESC NULLS LAST, country ASC NULLS LAST LIMIT 10
"""


def global_summary(obs: DataFrame) -> DataFrame:
    """One row: world totals, world rates and the country with the most cases.

    One aggregation per country, then one over those few rows: the world
    totals are sums of the country sums, and the top country is the minimum
    of a sort key (cases descending with nulls last, then name with null
    last). No join is needed.
    """
    per_country = grouped_sum(obs, ["country"], FLOW_TOTALS)
    sort_key = F.struct(F.col("total_cases").isNull(), -F.col("total_cases"),
                        F.col("country").isNull(), F.col("country"))
    top = F.min(F.struct(sort_key.alias("k"), F.col("country"), F.col("total_cases")))
    return (per_country.agg(
                F.sum("total_cases").alias("total_cases_worldwide"),
                F.sum("total_deaths").alias("total_deaths_worldwide"),
                F.sum("total_recovered").alias("total_recovered_worldwide"),
                top.alias("top"))
            .select("total_cases_worldwide", "total_deaths_worldwide", "total_recovered_worldwide",
                    pct("total_deaths_worldwide", "total_cases_worldwide").alias("mortality_rate"),
                    pct("total_recovered_worldwide", "total_cases_worldwide").alias("recovery_rate"),
                    F.col("top.country").alias("top_country"),
                    F.col("top.total_cases").alias("top_country_cases")))


GLOBAL_SUMMARY_SQL = f"""
WITH w AS (SELECT sum(new_cases)::BIGINT AS c, sum(new_deaths)::BIGINT AS d, sum(new_recovered)::BIGINT AS r
           FROM observations),
top AS (SELECT country, sum(new_cases)::BIGINT AS tc FROM observations GROUP BY country
        ORDER BY tc DESC NULLS LAST, country ASC NULLS LAST LIMIT 1)
SELECT w.c AS total_cases_worldwide, w.d AS total_deaths_worldwide, w.r AS total_recovered_worldwide,
       {_duck_pct('w.d', 'w.c')} AS mortality_rate, {_duck_pct('w.r', 'w.c')} AS recovery_rate,
       top.country AS top_country, top.tc AS top_country_cases
FROM w LEFT JOIN top ON true
"""


def country_summary(obs: DataFrame) -> DataFrame:
    """Totals and both rates per (country, continent) pair as stored; unsorted."""
    agg = grouped_sum(obs, ["country", "continent"], FLOW_TOTALS)
    return agg.select("country", "continent", "total_cases", "total_deaths", "total_recovered",
                      pct("total_deaths", "total_cases").alias("mortality_rate"),
                      pct("total_recovered", "total_cases").alias("recovery_rate"))


COUNTRY_SUMMARY_SQL = f"""
SELECT country, continent, sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       sum(new_recovered)::BIGINT AS total_recovered,
       {_duck_pct('sum(new_deaths)', 'sum(new_cases)')} AS mortality_rate,
       {_duck_pct('sum(new_recovered)', 'sum(new_cases)')} AS recovery_rate
FROM observations GROUP BY country, continent
"""


def continent_share(obs: DataFrame) -> DataFrame:
    """Each continent's share of all cases to one decimal, as a pie chart shows.

    The total comes from a window without partition over the continent
    totals, which are a handful of rows.
    """
    totals = continent_totals(obs).select("continent", "total_cases")
    all_cases = F.sum("total_cases").over(Window.partitionBy())
    return (totals.withColumn("share_pct", pct("total_cases", all_cases, places=1))
                  .orderBy(F.desc_nulls_last("total_cases"), F.asc_nulls_last("continent")))


CONTINENT_SHARE_SQL = """
WITH t AS (SELECT continent, sum(new_cases)::BIGINT AS total_cases FROM observations GROUP BY continent)
SELECT continent, total_cases,
       round(total_cases::DOUBLE * 1000.0 / nullif(sum(total_cases) OVER (), 0)) / 10 + 0.0 AS share_pct
FROM t
"""


def top_countries_per_continent(obs: DataFrame, k: int = 3) -> DataFrame:
    """The k countries with the most cases within each continent."""
    agg = grouped_sum(obs.where(F.col("country").isNotNull() & F.col("continent").isNotNull()),
                      ["continent", "country"], {"total_cases": "new_cases"})
    ranked_rows = top_k_per_group(agg, "continent", ranked("total_cases", "country"), k)
    return ranked_rows.select("continent", "rank", "country", "total_cases").orderBy("continent", "rank")


TOP_COUNTRIES_PER_CONTINENT_SQL = """
SELECT continent, rank::INTEGER AS rank, country, total_cases FROM (
  SELECT continent, country, total_cases,
         row_number() OVER (PARTITION BY continent ORDER BY total_cases DESC NULLS LAST, country) AS rank
  FROM (SELECT continent, country, sum(new_cases)::BIGINT AS total_cases FROM observations
        WHERE country IS NOT NULL AND continent IS NOT NULL GROUP BY continent, country) a) r
WHERE rank <= 3
"""


# --- periods ------------------------------------------------------------------

def daily_averages(obs: DataFrame, n: int | None = None) -> DataFrame:
    """Unrounded mean of each flow over the rows of each day, in date order."""
    agg = (obs.groupBy(report_day(obs).alias("date"))
              .agg(F.avg("new_cases").alias("avg_daily_cases"),
                   F.avg("new_deaths").alias("avg_daily_deaths"),
                   F.avg("new_recovered").alias("avg_daily_recovered")))
    return top_k(agg, [F.asc_nulls_last("date")], n)


DAILY_AVERAGES_SQL = DAYS_CTE + """
SELECT day AS date, avg(new_cases) AS avg_daily_cases, avg(new_deaths) AS avg_daily_deaths,
       avg(new_recovered) AS avg_daily_recovered
FROM obs GROUP BY day ORDER BY day
"""


def monthly_deaths(obs: DataFrame, n: int | None = None) -> DataFrame:
    """Deaths per calendar month (``yyyy-MM``), in month order; null month kept."""
    agg = grouped_sum(obs, [month_label(report_day(obs)).alias("month")], {"monthly_deaths": "new_deaths"})
    return top_k(agg, [F.asc_nulls_last("month")], n)


MONTHLY_DEATHS_SQL = DAYS_CTE + """
SELECT strftime(day, '%Y-%m') AS month, sum(new_deaths)::BIGINT AS monthly_deaths
FROM obs GROUP BY 1 ORDER BY 1
"""


def yearly_trend(obs: DataFrame) -> DataFrame:
    """Flows per calendar year as four-digit text, in year order."""
    agg = grouped_sum(obs, [year_label(report_day(obs)).alias("year")],
                      {"yearly_cases": "new_cases", "yearly_deaths": "new_deaths",
                       "yearly_recovered": "new_recovered"})
    return agg.orderBy(F.asc_nulls_last("year"))


YEARLY_TREND_SQL = DAYS_CTE + """
SELECT strftime(day, '%Y') AS year, sum(new_cases)::BIGINT AS yearly_cases,
       sum(new_deaths)::BIGINT AS yearly_deaths, sum(new_recovered)::BIGINT AS yearly_recovered
FROM obs GROUP BY 1 ORDER BY 1
"""


def quarterly_trend(obs: DataFrame) -> DataFrame:
    """Cases and deaths per calendar quarter, labelled ``2020-Q1``; gaps stay absent."""
    agg = grouped_sum(obs, [quarter_label(report_day(obs)).alias("quarter")],
                      {"quarterly_cases": "new_cases", "quarterly_deaths": "new_deaths"})
    return agg.orderBy(F.asc_nulls_last("quarter"))


QUARTERLY_TREND_SQL = DAYS_CTE + """
SELECT strftime(day, '%Y') || '-Q' || quarter(day) AS quarter, sum(new_cases)::BIGINT AS quarterly_cases,
       sum(new_deaths)::BIGINT AS quarterly_deaths
FROM obs GROUP BY 1 ORDER BY 1
"""


def weekly_trend(obs: DataFrame, n: int | None = 52) -> DataFrame:
    """Cases and deaths per seven-day block from 1 January; the n earliest blocks present."""
    day = report_day(obs)
    agg = grouped_sum(obs.where(day.isNotNull()), [week_label(day).alias("week")],
                      {"weekly_cases": "new_cases", "weekly_deaths": "new_deaths"})
    return top_k(agg, [F.col("week")], n)


WEEKLY_TREND_SQL = DAYS_CTE + """
SELECT strftime(day, '%Y') || '-W' || lpad(((dayofyear(day) - 1) // 7 + 1)::VARCHAR, 2, '0') AS week,
       sum(new_cases)::BIGINT AS weekly_cases, sum(new_deaths)::BIGINT AS weekly_deaths
FROM obs WHERE day IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 52
"""


def peak_days(obs: DataFrame, k: int = 10) -> DataFrame:
    """The k days with the most cases worldwide; the null day is a group too."""
    agg = grouped_sum(obs, [report_day(obs).alias("date")], {"daily_cases": "new_cases"})
    return top_k(agg, ranked("daily_cases", "date"), k)


PEAK_DAYS_SQL = DAYS_CTE + """
SELECT day AS date, sum(new_cases)::BIGINT AS daily_cases FROM obs GROUP BY day
ORDER BY daily_cases DESC NULLS LAST, date ASC NULLS LAST LIMIT 10
"""


def peak_day(obs: DataFrame) -> DataFrame:
    """The single worst day: the first row of peak_days, renamed."""
    return peak_days(obs, k=1).withColumnRenamed("daily_cases", "total_new_cases")


PEAK_DAY_SQL = DAYS_CTE + """
SELECT day AS date, sum(new_cases)::BIGINT AS total_new_cases FROM obs GROUP BY day
ORDER BY total_new_cases DESC NULLS LAST, date ASC NULLS LAST LIMIT 1
"""


def monthly_growth(obs: DataFrame) -> DataFrame:
    """Change and percentage change in cases from the previous month present.

    The earliest month has no previous month and is dropped; a zero or null
    previous month gives a null rate.
    """
    day = report_day(obs)
    monthly = grouped_sum(obs.where(day.isNotNull()), [month_label(day).alias("month")],
                          {"monthly_cases": "new_cases"})
    paired = previous_present(monthly, "month", "monthly_cases", "previous_cases")
    growth = F.col("monthly_cases") - F.col("previous_cases")
    return (paired.where(F.col("_has_prev"))
                  .select("month", "monthly_cases", growth.alias("growth"),
                          pct(growth, F.col("previous_cases")).alias("growth_rate"))
                  .orderBy("month"))


MONTHLY_GROWTH_SQL = DAYS_CTE + f"""
, m AS (SELECT strftime(day, '%Y-%m') AS month, sum(new_cases)::BIGINT AS monthly_cases
        FROM obs WHERE day IS NOT NULL GROUP BY 1),
p AS (SELECT month, monthly_cases, lag(monthly_cases) OVER (ORDER BY month) AS prev,
             row_number() OVER (ORDER BY month) AS rn FROM m)
SELECT month, monthly_cases, monthly_cases - prev AS growth,
       {_duck_pct('monthly_cases - prev', 'prev')} AS growth_rate
FROM p WHERE rn > 1 ORDER BY month
"""


def weekday_averages(obs: DataFrame) -> DataFrame:
    """Mean cases per row by weekday name, highest first."""
    agg = (obs.groupBy(weekday_name(report_day(obs)).alias("day_of_week"))
              .agg(F.avg("new_cases").alias("avg_cases")))
    return agg.orderBy(F.desc_nulls_last("avg_cases"), F.asc_nulls_last("day_of_week"))


WEEKDAY_AVERAGES_SQL = DAYS_CTE + """
SELECT dayname(day) AS day_of_week, avg(new_cases) AS avg_cases FROM obs GROUP BY 1
ORDER BY avg_cases DESC NULLS LAST, day_of_week
"""


def time_summary(obs: DataFrame) -> DataFrame:
    """Flows per calendar month; unsorted, as the stored time view defines it."""
    return grouped_sum(obs, [month_label(report_day(obs)).alias("month")],
                       {"monthly_cases": "new_cases", "monthly_deaths": "new_deaths",
                        "monthly_recovered": "new_recovered"})


TIME_SUMMARY_SQL = DAYS_CTE + """
SELECT strftime(day, '%Y-%m') AS month, sum(new_cases)::BIGINT AS monthly_cases,
       sum(new_deaths)::BIGINT AS monthly_deaths, sum(new_recovered)::BIGINT AS monthly_recovered
FROM obs GROUP BY 1
"""


def continent_monthly_trend(obs: DataFrame) -> DataFrame:
    """Cases and deaths per continent and calendar month; rows with no day are left out."""
    day = report_day(obs)
    agg = grouped_sum(obs.where(day.isNotNull()), ["continent", month_label(day).alias("month")],
                      {"monthly_cases": "new_cases", "monthly_deaths": "new_deaths"})
    return agg.orderBy(F.asc_nulls_last("continent"), "month")


CONTINENT_MONTHLY_TREND_SQL = DAYS_CTE + """
SELECT continent, strftime(day, '%Y-%m') AS month, sum(new_cases)::BIGINT AS monthly_cases,
       sum(new_deaths)::BIGINT AS monthly_deaths
FROM obs WHERE day IS NOT NULL GROUP BY 1, 2
"""


def monthly_cumulative_by_country(obs: DataFrame) -> DataFrame:
    """Per country and month: the month's cases and the cumulative cases so far.

    The running sum runs over the monthly aggregate (one row per country and
    month), so a country holding most of the rows still gives a short window.
    """
    day = report_day(obs)
    monthly = grouped_sum(obs.where(F.col("country").isNotNull() & day.isNotNull()),
                          ["country", month_label(day).alias("month")], {"monthly_cases": "new_cases"})
    w = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("cumulative_cases", F.sum("monthly_cases").over(w))
                   .orderBy("country", "month"))


MONTHLY_CUMULATIVE_BY_COUNTRY_SQL = DAYS_CTE + """
, m AS (SELECT country, strftime(day, '%Y-%m') AS month, sum(new_cases)::BIGINT AS monthly_cases
        FROM obs WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT country, month, monthly_cases,
       (sum(monthly_cases) OVER (PARTITION BY country ORDER BY month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_cases
FROM m
"""


def peak_day_by_country(obs: DataFrame) -> DataFrame:
    """Per country, the day with the most cases (nulls lowest), ties to the earliest day."""
    day = report_day(obs)
    daily = grouped_sum(obs.where(F.col("country").isNotNull() & day.isNotNull()),
                        ["country", day.alias("date")], {"daily_cases": "new_cases"})
    best = top_k_per_group(daily, "country", [F.desc_nulls_last("daily_cases"), F.col("date")], 1, "_rn")
    return best.select("country", "date", "daily_cases").orderBy("country")


PEAK_DAY_BY_COUNTRY_SQL = DAYS_CTE + """
, d AS (SELECT country, day AS date, sum(new_cases)::BIGINT AS daily_cases FROM obs
        WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT country, date, daily_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY daily_cases DESC NULLS LAST, date) AS rn FROM d) r
WHERE rn = 1
"""


def chart_series(yearly: DataFrame) -> DataFrame:
    """Long-form (label, series, value) rows from the yearly trend, nulls kept."""
    measures = ["yearly_cases", "yearly_deaths", "yearly_recovered"]
    return (yearly.unpivot(["year"], measures, "series", "value")
                  .select(F.col("year").alias("label"), "series", F.col("value").cast("long")))


CHART_SERIES_SQL = DAYS_CTE + """
, y AS (SELECT strftime(day, '%Y') AS year, sum(new_cases)::BIGINT AS yearly_cases,
               sum(new_deaths)::BIGINT AS yearly_deaths, sum(new_recovered)::BIGINT AS yearly_recovered
        FROM obs GROUP BY 1)
SELECT year AS label, 'yearly_cases' AS series, yearly_cases AS value FROM y
UNION ALL SELECT year, 'yearly_deaths', yearly_deaths FROM y
UNION ALL SELECT year, 'yearly_recovered', yearly_recovered FROM y
"""


def country_rates_by_month(obs: DataFrame) -> DataFrame:
    """Per country and calendar month: cases, deaths, recoveries and both percentages.

    Rows without a country or a real day are left out; a month with no
    cases has null rates.
    """
    day = report_day(obs)
    monthly = grouped_sum(obs.where(F.col("country").isNotNull() & day.isNotNull()),
                          ["country", month_label(day).alias("month")], FLOW_TOTALS)
    return (monthly.withColumn("mortality_rate", pct("total_deaths", "total_cases"))
                   .withColumn("recovery_rate", pct("total_recovered", "total_cases"))
                   .orderBy("country", "month"))


COUNTRY_RATES_BY_MONTH_SQL = DAYS_CTE + f"""
SELECT country, strftime(day, '%Y-%m') AS month, sum(new_cases)::BIGINT AS total_cases,
       sum(new_deaths)::BIGINT AS total_deaths, sum(new_recovered)::BIGINT AS total_recovered,
       {_duck_pct('sum(new_deaths)', 'sum(new_cases)')} AS mortality_rate,
       {_duck_pct('sum(new_recovered)', 'sum(new_cases)')} AS recovery_rate
FROM obs WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""


def weekly_rates_by_continent(obs: DataFrame) -> DataFrame:
    """Per continent and seven-day block from 1 January: cases, deaths and both percentages.

    Rows without a real day are left out; continent text is grouped as
    stored, null included.
    """
    day = report_day(obs)
    weekly = grouped_sum(obs.where(day.isNotNull()), ["continent", week_label(day).alias("week")], FLOW_TOTALS)
    return (weekly.withColumn("mortality_rate", pct("total_deaths", "total_cases"))
                  .withColumn("recovery_rate", pct("total_recovered", "total_cases"))
                  .orderBy(F.asc_nulls_last("continent"), "week"))


WEEKLY_RATES_BY_CONTINENT_SQL = DAYS_CTE + f"""
SELECT continent, strftime(day, '%Y') || '-W' || lpad(((dayofyear(day) - 1) // 7 + 1)::VARCHAR, 2, '0') AS week,
       sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       sum(new_recovered)::BIGINT AS total_recovered,
       {_duck_pct('sum(new_deaths)', 'sum(new_cases)')} AS mortality_rate,
       {_duck_pct('sum(new_recovered)', 'sum(new_cases)')} AS recovery_rate
FROM obs WHERE day IS NOT NULL GROUP BY 1, 2
"""
