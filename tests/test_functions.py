"""Column functions on awkward values: dates, labels, percentages, sizes, text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiframe.functions import human_size, parse_day, pct, quarter_label, week_label, weekday_name


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_day_accepts_only_real_iso_days(spark):
    values = ["2021-02-03", " 2021-02-03\t", "2021-2-3", "2021-02-30", "2021-13-01", "2021/02/03",
              "03.02.2021", "2021-02-03T00:00:00", "", None, "2020-02-29", "2021-02-29"]
    got = [r[0] for r in one_column(spark, values).select(parse_day(F.col("v"))).collect()]
    day = dt.date(2021, 2, 3)
    assert got == [day, day, None, None, None, None, None, None, None, None, dt.date(2020, 2, 29), None]


def test_period_labels(spark):
    df = one_column(spark, [dt.date(2020, 1, 1), dt.date(2020, 1, 7), dt.date(2020, 1, 8),
                            dt.date(2020, 12, 31), dt.date(2021, 12, 31), dt.date(2021, 1, 4)], "date")
    got = df.select(week_label(F.col("v")), quarter_label(F.col("v")), weekday_name(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [
        ("2020-W01", "2020-Q1", "Wednesday"), ("2020-W01", "2020-Q1", "Tuesday"),
        ("2020-W02", "2020-Q1", "Wednesday"), ("2020-W53", "2020-Q4", "Thursday"),
        ("2021-W53", "2021-Q4", "Friday"), ("2021-W01", "2021-Q1", "Monday")]


def test_pct_rounds_halves_away_from_zero_and_nulls_zero_divisor(spark):
    df = spark.createDataFrame([(201, 20000), (-201, 20000), (1, 3), (2, 3), (5, 0), (None, 4), (1, None)],
                               "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [1.01, -1.01, 33.33, 66.67, None, None, None]
    one = [r[0] for r in df.select(pct("a", "b", places=1)).collect()]
    assert one[:4] == [1.0, -1.0, 33.3, 66.7]


def test_human_size_units_and_rounding(spark):
    values = [0, 1023, 1024, 1536, 1024 + 128, 1024**2 - 1, 5 * 1024**2, 1024**3, 5000 * 1024**3, None]
    got = [r[0] for r in one_column(spark, values, "long").select(human_size("v")).collect()]
    assert got == ["0 bytes", "1023 bytes", "1.00 KB", "1.50 KB", "1.12 KB", "1024.00 KB", "5.00 MB",
                   "1.00 GB", "5000.00 GB", None]
