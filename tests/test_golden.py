"""Hand-worked expectations on a small invented fixture: order, ties, thresholds, nulls, rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from epiframe.plans import analyses as A
from epiframe.schema import OBSERVATIONS_SCHEMA

# Invented rows: a duplicate, a tie, an exact threshold, zero cases, a rounding
# tie (201 of 20,000), recoveries above cases, a null, a leap day, month gaps,
# and week and year boundaries.
EDGE = [
    ("2020-01-07", "A", "North", 600, 6, 300),
    ("2020-01-07", "A", "North", 600, 6, 300),
    ("2020-01-08", "B", "North", 1000, 25, 900),
    ("2020-02-29", "C", "South", 0, 0, 0),
    ("2020-04-01", "D", "South", 20000, 201, 21000),
    ("2020-12-31", "E", "South", 700, 7, 350),
    ("2021-01-01", "E", "South", 500, None, 250),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(d, c, k, a, b, r, None, None, None, 1, dt.datetime(2021, 6, 1)) for d, c, k, a, b, r in EDGE]
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_world_totals(edge):
    assert rows(A.world_totals(edge)) == [(23400, 245, 23100)]


def test_top_countries_tie_break(edge):
    assert rows(A.top_countries_by_cases(edge, k=10)) == [
        ("D", 20000), ("A", 1200), ("E", 1200), ("B", 1000), ("C", 0)]
    assert rows(A.top_countries_by_cases(edge, k=2)) == [("D", 20000), ("A", 1200)]


def test_mortality_rounds_half_up_and_skips_zero(edge):
    assert rows(A.mortality_by_country(edge)) == [("B", 2.5), ("D", 1.01), ("A", 1.0), ("E", 0.58)]


def test_recovery_threshold_is_strict(edge):
    assert rows(A.top_recovery_rates(edge)) == [("D", 105.0), ("A", 50.0), ("E", 50.0)]


def test_quarters_are_whole_and_gaps_absent(edge):
    assert rows(A.quarterly_trend(edge)) == [
        ("2020-Q1", 2200, 37), ("2020-Q2", 20000, 201), ("2020-Q4", 700, 7), ("2021-Q1", 500, None)]


def test_compare_countries_zero_divisor(edge):
    assert rows(A.compare_countries(edge, ["B", "C", "B", "nowhere"])) == [("B", 1000, 25, 2.5), ("C", 0, 0, None)]


def test_weeks_count_from_first_january(edge):
    assert rows(A.weekly_trend(edge)) == [
        ("2020-W01", 1200, 12), ("2020-W02", 1000, 25), ("2020-W09", 0, 0), ("2020-W14", 20000, 201),
        ("2020-W53", 700, 7), ("2021-W01", 500, None)]


def test_monthly_growth_uses_previous_month_present(edge):
    assert rows(A.monthly_growth(edge)) == [
        ("2020-02", 0, -2200, -100.0), ("2020-04", 20000, 20000, None), ("2020-12", 700, -19300, -96.5),
        ("2021-01", 500, -200, -28.57)]


def test_continent_share_one_decimal(edge):
    assert rows(A.continent_share(edge)) == [("South", 21200, 90.6), ("North", 2200, 9.4)]


def test_global_summary_picks_top_country(edge):
    assert rows(A.global_summary(edge)) == [(23400, 245, 23100, 1.05, 98.72, "D", 20000)]


def test_global_summary_on_empty_input(edge):
    assert rows(A.global_summary(edge.where(F.lit(False)))) == [(None, None, None, None, None, None, None)]


def test_peak_day_and_days(edge):
    assert rows(A.peak_day(edge)) == [(dt.date(2020, 4, 1), 20000)]
    assert rows(A.peak_days(edge, k=2)) == [(dt.date(2020, 4, 1), 20000), (dt.date(2020, 1, 7), 1200)]


def test_chart_series_three_rows_per_year(edge):
    got = sorted(rows(A.chart_series(A.yearly_trend(edge))))
    assert got == [("2020", "yearly_cases", 22900), ("2020", "yearly_deaths", 245),
                   ("2020", "yearly_recovered", 22850), ("2021", "yearly_cases", 500),
                   ("2021", "yearly_deaths", None), ("2021", "yearly_recovered", 250)]
