"""Streams end in the same state as the batch answers, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epiframe.plans import analyses as A
from epiframe.sources.tables import observations
from epiframe.streaming import streams
from epiframe.streaming.batches import finished_batches
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def tables(sf0001):
    return sf0001


def _deliver_in_two_runs(spark, tables, start):
    """Half of the rows arrive, the stream runs and stops; the rest arrive, it resumes."""
    obs = observations(spark, tables)
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "feed")
    cut = obs.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    for part in (obs.where(F.col("ingested_at") <= cut), obs.where(F.col("ingested_at") > cut)):
        part.repartition(2).write.mode("append").parquet(source)
        for query in start(root, source):
            query.awaitTermination()
    return root


def test_partition_append(spark, tables):
    def start(root, source):
        return [streams.append_partitioned(spark, source, f"{root}/ck", f"{root}/table", f"{root}/quarantine",
                                           files_per_batch=1)]

    root = _deliver_in_two_runs(spark, tables, start)
    got = streams.read_partition_counts(spark, f"{root}/table").collect()
    assert_same_rows(got, duck(tables).execute(streams.STREAM_PARTITION_APPEND_SQL).fetchall())
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert sum(r.n_rows for r in got) + quarantined == observations(spark, tables).count()


def test_continent_totals(spark, tables):
    def start(root, source):
        return [streams.continent_totals(spark, source, f"{root}/ck", f"{root}/out", files_per_batch=1)]

    root = _deliver_in_two_runs(spark, tables, start)
    got = streams.read_latest_snapshot(spark, f"{root}/out").collect()
    assert_same_rows(got, A.continent_totals(observations(spark, tables)).collect())


def test_daily_world_cases_and_late_side_count(spark, tables):
    def start(root, source):
        return [streams.daily_world_cases(spark, source, f"{root}/ck", f"{root}/out", lag_days=28, files_per_batch=1)]

    root = _deliver_in_two_runs(spark, tables, start)
    got = streams.read_daily_world_cases(spark, f"{root}/out").collect()
    assert_same_rows(got, duck(tables).execute(streams.STREAM_DAILY_WORLD_CASES_SQL).fetchall())
    dropped = streams.read_dropped_late_rows(spark, f"{root}/out").agg(F.sum("n_dropped")).first()[0] or 0
    dated = observations(spark, tables).where(F.try_to_date(F.trim("date"), "yyyy-MM-dd").isNotNull()).count()
    assert sum(r.n_rows for r in got) + dropped == dated


def test_running_totals(spark, tables):
    def start(root, source):
        return [streams.country_running_cases(spark, source, f"{root}/ck", f"{root}/out", files_per_batch=1)]

    root = _deliver_in_two_runs(spark, tables, start)
    got = streams.read_running_cases(spark, f"{root}/out").collect()
    assert_same_rows(got, duck(tables).execute(streams.STREAM_RUNNING_TOTALS_SQL).fetchall())


def test_unfinished_batch_folder_is_not_read(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "out")
    spark.createDataFrame([("done",)], "v string").write.parquet(f"{out}/micro_batch=0")
    spark.createDataFrame([("partial",)], "v string").write.parquet(f"{out}/micro_batch=1")
    os.remove(f"{out}/micro_batch=1/_SUCCESS")
    assert [r.v for r in streams.read_latest_snapshot(spark, out).collect()] == ["done"]


def test_many_small_files_make_one_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{root}/landing")
    for i in range(250):
        with open(f"{root}/landing/{i}.csv", "w", encoding="utf-8") as f:
            f.write("date,country\n")
    streams.ingest_landed_files(spark, f"{root}/landing", f"{root}/ck", f"{root}/table", f"{root}/rejected").awaitTermination()
    assert finished_batches(spark, f"{root}/table") == [0]


def test_a_task_sends_one_sum_a_country_and_day(monkeypatch):
    rows = {"country": ["Velmora", "Velmora", "Tevana"], "date": [dt.date(2021, 5, 27)] * 3, "new_cases": [1, 2, None]}
    batch = pa.record_batch(rows, pa.schema([("country", pa.string()), ("date", pa.date32()), ("new_cases", pa.int64())]))
    monkeypatch.setattr(streams, "ROWS_AT_ONCE", 7)
    sums = pa.Table.from_batches(streams._partial_sums(iter([batch] * 5))).to_pylist()
    assert sorted((r["country"], r["new_cases"]) for r in sums) == [("Tevana", None), ("Velmora", 15)]
    monkeypatch.setattr(streams, "MOST_SUMS", 1)
    early = pa.Table.from_batches(streams._partial_sums(iter([batch] * 5))).to_pylist()
    assert len(early) > 2 and sum(r["new_cases"] or 0 for r in early) == 15
