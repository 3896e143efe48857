"""The country-day table, its revisions and what builds on it: hand-worked rows, laws and reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from epiframe.schema import OBSERVATIONS_SCHEMA
from epiframe.sources import storage
from epiframe.sources.tables import observations

GEOGRAPHY = [(2, "Orlan", "ORL", "Europe", ["Land of Orl"]), (1, "Velm", "VLM", "Asia", ["the twin"]),
             (3, "Twin", "TWN", "Asia", ["The  Twin"])]


def day(n: int) -> dt.date:
    return dt.date(2021, 3, 1) + dt.timedelta(n)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2021, 6, 1, hour)


def report(date, country, cases, hour, batch=1, deaths=0, recovered=0):
    return (date if isinstance(date, (str, type(None))) else day(date).isoformat(), country, "x", cases, deaths, recovered,
            9, 9, 9, batch, at(hour))


@pytest.fixture(scope="module")
def geography(spark):
    return spark.createDataFrame(GEOGRAPHY, "country_id long, country string, code string, continent string, "
                                            "aliases array<string>")


def table(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def test_partition_folders(spark):
    files = [("t/a b/year=2021/month=1/f", 10), ("t/a b/year=2021/month=1/_SUCCESS", 0), ("t/a b/year=2021/month=01/f", 30),
             ("year=2020/month=12/year=2021/month=1/f", 0), ("t/year=2021/x/month=1/f", 5), ("t/year=2021/month=1", 5)]
    got = storage.partition_skew(spark.createDataFrame(files, "file_path string, size_bytes long")).collect()
    assert sorted(tuple(r) for r in got if r.table_path) == [("t/a b", "2021", "01", 1, 30, 30.0, 1.5), ("t/a b", "2021", "1", 2, 10, 10.0, 0.5)]
    assert [tuple(r) for r in got if not r.table_path] == [("", "2020", "12", 1, 0, None, None)]
