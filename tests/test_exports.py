"""CSV exports read back exactly, awkward text included."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from epiframe.schema import OBSERVATIONS_SCHEMA
from epiframe.sources import csv_io

# Made-up rows with text that a naive CSV writer would corrupt.
ROWS = [
    ("2021-01-01", "Velmora, Rep.", 'He said "hi"', 1, None, 3, 4, 5, 6, 7, dt.datetime(2021, 1, 2, 3, 4, 5, 123456)),
    ("", "  padded  ", "", None, 0, -1, None, None, None, 8, dt.datetime(2021, 1, 2, 3, 4, 5, 1)),
    (None, "Saint-Élanor", None, 9, 9, 9, 9, 9, 9, 9, dt.datetime(2022, 12, 31, 23, 59, 59)),
]


def test_overwrite_then_append_reads_back(spark):
    df = spark.createDataFrame(ROWS, OBSERVATIONS_SCHEMA)
    target = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    csv_io.write_csv(df.limit(1), target, mode="overwrite")
    csv_io.write_csv(df, target, mode="overwrite")
    csv_io.write_csv(df, target, mode="append")
    back = csv_io.read_csv(spark, target, OBSERVATIONS_SCHEMA)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.union(df).collect()))
    for part in glob.glob(f"{target}/part-*"):
        with open(part, encoding="utf-8") as f:
            lines = f.read().splitlines()
        if lines:
            assert lines[0] == ",".join(OBSERVATIONS_SCHEMA.names)
            assert sum(1 for line in lines if line == lines[0]) == 1


def test_sample_export_is_ordered_top_n(spark):
    df = spark.createDataFrame(ROWS * 3, OBSERVATIONS_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="sample-"), "csv")
    back = csv_io.export_sample(df, path, n=4).collect()
    assert [r.date for r in back] == [None, None, None, ""]
    assert len(glob.glob(f"{path}/part-*")) == 1
