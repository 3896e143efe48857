"""Input that once broke jobs: long fields, old files, line breaks in text and far-off dates.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from epiframe.plans.models import forecast_country_cases
from epiframe.schema import CSV_COLUMNS
from epiframe.session import run_dir
from epiframe.sources import csv_io
from epiframe.streaming import streams


def test_text_with_line_breaks_survives_export(spark):
    rows = spark.createDataFrame([("a\nb", 1), ("c\r\nd", 2), ("e\rf", 3), ("", 4), (None, 5)], "t string, n int")
    path = run_dir(spark, "breaks")
    csv_io.write_csv(rows, path)
    assert sorted(map(tuple, csv_io.read_csv(spark, path, rows.schema).collect()), key=lambda r: r[1]) == [
        tuple(r) for r in rows.collect()]


def test_old_files_arrive_and_a_new_checkpoint_is_refused(spark, sf0001, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    rows = spark.read.parquet(f"{sf0001}/observations.parquet").limit(50).coalesce(1)
    rows.write.parquet(str(tmp_path / "file"))
    part = next(p for p in (tmp_path / "file").iterdir() if p.suffix == ".parquet")
    for k, age in enumerate((0, 30)):
        shutil.copy(part, source / f"{k}.parquet")
        then = dt.datetime.now().timestamp() - age * 86400
        os.utime(source / f"{k}.parquet", (then, then))
    stream = streams.observation_stream(spark, str(source), files_per_batch=1)
    query = stream.writeStream.format("memory").queryName("old_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("old_files").count() == 2 * rows.count()
    streams.continent_totals(spark, str(source), str(tmp_path / "c1"), out).awaitTermination()
    with pytest.raises(ValueError):
        streams.continent_totals(spark, str(source), str(tmp_path / "c2"), out)


def test_forecast_of_a_weekly_reporter_with_a_mistyped_year(spark):
    first = dt.date(2021, 1, 4)
    rows = [((first + dt.timedelta(days=7 * k)).isoformat(), "A", 700) for k in range(30)] + [("9999-12-31", "A", 5)]
    got = forecast_country_cases(spark.createDataFrame(rows, "date string, country string, new_cases bigint")).collect()
    assert len(got) == 14 and 600 <= sum(r["forecast_cases"] for r in got[:7]) <= 800
    assert min(r["date"] for r in got) == first + dt.timedelta(days=7 * 29 + 1)
