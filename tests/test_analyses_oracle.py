"""Each named analysis equals its DuckDB statement on the stored tables."""

from __future__ import annotations

import pytest

from epiframe.plans import analyses as A
from epiframe.plans import jobs
from tests.oracle import assert_same_rows, duck

CASES = {
    "world_totals": (jobs.world_totals, A.WORLD_TOTALS_SQL),
    "country_totals": (jobs.country_totals, A.COUNTRY_TOTALS_SQL),
    "top_countries_by_cases": (jobs.top_countries_by_cases, A.TOP_COUNTRIES_BY_CASES_SQL),
    "top_countries_by_deaths": (jobs.top_countries_by_deaths, A.TOP_COUNTRIES_BY_DEATHS_SQL),
    "mortality_by_country": (jobs.mortality_by_country, A.MORTALITY_BY_COUNTRY_SQL),
    "continent_totals": (jobs.continent_totals, A.CONTINENT_TOTALS_SQL),
    "daily_averages": (jobs.daily_averages, A.DAILY_AVERAGES_SQL),
    "monthly_deaths": (jobs.monthly_deaths, A.MONTHLY_DEATHS_SQL),
    "yearly_trend": (jobs.yearly_trend, A.YEARLY_TREND_SQL),
    "top_recovery_rates": (jobs.top_recovery_rates, A.TOP_RECOVERY_RATES_SQL),
    "quarterly_trend": (jobs.quarterly_trend, A.QUARTERLY_TREND_SQL),
    "compare_countries": (jobs.compare_countries, A.COMPARE_COUNTRIES_SQL),
    "compare_watchlists": (jobs.compare_watchlists, A.COMPARE_WATCHLISTS_SQL),
    "weekly_trend": (jobs.weekly_trend, A.WEEKLY_TREND_SQL),
    "peak_days": (jobs.peak_days, A.PEAK_DAYS_SQL),
    "monthly_growth": (jobs.monthly_growth, A.MONTHLY_GROWTH_SQL),
    "weekday_averages": (jobs.weekday_averages, A.WEEKDAY_AVERAGES_SQL),
    "peak_day": (jobs.peak_day, A.PEAK_DAY_SQL),
    "top_mortality_unrounded": (jobs.top_mortality_unrounded, A.TOP_MORTALITY_UNROUNDED_SQL),
    "global_summary": (jobs.global_summary, A.GLOBAL_SUMMARY_SQL),
    "country_summary": (lambda s, d: A.country_summary(jobs.observations(s, d)), A.COUNTRY_SUMMARY_SQL),
    "time_summary": (lambda s, d: A.time_summary(jobs.observations(s, d)), A.TIME_SUMMARY_SQL),
    "continent_share": (jobs.continent_share, A.CONTINENT_SHARE_SQL),
    "chart_series": (jobs.chart_series, A.CHART_SERIES_SQL),
    "continent_monthly_trend": (jobs.continent_monthly_trend, A.CONTINENT_MONTHLY_TREND_SQL),
    "monthly_cumulative_by_country": (jobs.monthly_cumulative_by_country, A.MONTHLY_CUMULATIVE_BY_COUNTRY_SQL),
    "top_countries_per_continent": (jobs.top_countries_per_continent, A.TOP_COUNTRIES_PER_CONTINENT_SQL),
    "peak_day_by_country": (jobs.peak_day_by_country, A.PEAK_DAY_BY_COUNTRY_SQL),
    "country_rates_by_month": (jobs.country_rates_by_month, A.COUNTRY_RATES_BY_MONTH_SQL),
    "weekly_rates_by_continent": (jobs.weekly_rates_by_continent, A.WEEKLY_RATES_BY_CONTINENT_SQL),
}

ORDERED = {"country_totals", "top_countries_by_cases", "top_countries_by_deaths", "mortality_by_country",
           "continent_totals", "monthly_deaths", "yearly_trend", "top_recovery_rates", "quarterly_trend",
           "compare_countries", "weekly_trend", "peak_days", "monthly_growth", "weekday_averages"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, dataset):
    import os
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/{dataset}"
    job, sql = CASES[name]
    got = job(spark, tables_dir).collect()
    want = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED)
