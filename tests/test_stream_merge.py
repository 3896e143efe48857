"""Merging a stream table's small files never changes what the table holds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epiframe.plans import warehouse
from epiframe.sources.tables import observations
from epiframe.streaming import batches, streams
from tests.oracle import assert_same_rows, duck


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")


def rows_of(table):
    return sorted(map(str, table.collect()))


@pytest.fixture(scope="module")
def obs(spark, sf0001):
    return warehouse.with_year_month(observations(spark, sf0001)).withColumn("date", F.col("date").cast("string"))


def test_a_stopped_merge_changes_nothing(spark, obs):
    table = folder()
    for n in range(6):
        batches.write_batch(obs.where(F.col("batch_id") % 6 == n), table, n, ["year", "month"])
    before = rows_of(streams.read_by_month(spark, table))
    streams.merge_by_month(spark, table)
    marker = f"{table}/_merged/0-5/_SUCCESS"
    assert os.path.exists(marker) and rows_of(streams.read_by_month(spark, table)) == before
    months = obs.select("year", "month").distinct().count()
    assert batches.data_files(spark, table) == months  # one small file a month
    assert batches.replaced_folders(spark, table) == [f"{table}/micro_batch={n}" for n in range(6)]
    os.remove(marker)  # as if the merge had stopped before its end
    assert rows_of(streams.read_by_month(spark, table)) == before and batches.data_files(spark, table) > months
    streams.merge_by_month(spark, table)
    streams.merge_by_month(spark, table)
    assert rows_of(streams.read_by_month(spark, table)) == before and batches.data_files(spark, table) == months


def test_large_files_are_left_alone(spark, obs):
    table, schema = folder(), obs.schema
    for n in range(4):
        batches.write_batch(obs.where(F.col("batch_id") % 4 == n), table, n)
        if n % 2:
            batches.merge_batches(spark, table, schema, target_bytes=20_000)
            assert min(batches._file_sizes(spark, f"{table}/_merged/{n - 1}-{n}")) >= 5_000
    assert batches.merged_ranges(spark, table) == [(0, 1), (2, 3)]
    assert rows_of(batches.read_batches(spark, table, schema).drop("micro_batch")) == rows_of(obs)


def test_running_totals_go_on_after_a_merge(spark, sf0001):
    source, root = observations(spark, sf0001), tempfile.mkdtemp(prefix="running-")
    cut = source.agg(F.percentile_approx("ingested_at", [0.3, 0.6])).first()[0]
    arrived = F.col("ingested_at")
    for part in (arrived <= cut[0], (arrived > cut[0]) & (arrived <= cut[1]), arrived > cut[1]):
        source.where(part).repartition(2).write.mode("append").parquet(f"{root}/feed")
        streams.country_running_cases(spark, f"{root}/feed", f"{root}/ck", f"{root}/out", files_per_batch=1).awaitTermination()
        streams.merge_running_cases(spark, f"{root}/out")
    assert batches.data_files(spark, f"{root}/out") == 1
    want = duck(sf0001).execute(streams.STREAM_RUNNING_TOTALS_SQL).fetchall()
    assert_same_rows(streams.read_running_cases(spark, f"{root}/out").collect(), want)


def test_a_late_row_changes_every_later_total(spark):
    root = tempfile.mkdtemp(prefix="late-")
    for rows in ([("2021-01-02", "Velm", 5), ("2021-01-04", "Velm", None), ("2021-01-05", "Velm", 2), ("2021-01-01", "Orlan", 1)],
                 [("2021-01-03", "Velm", 10), ("2021-01-05", "Velm", 1), ("2021-01-01", "Velm", None), (None, "Velm", 7)]):
        table = spark.createDataFrame([(d, c, None, n, *[None] * 7) for d, c, n in rows], streams.OBSERVATIONS_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(f"{root}/feed")
        streams.country_running_cases(spark, f"{root}/feed", f"{root}/ck", f"{root}/out").awaitTermination()
    got = {(r.country, r.date.day): (r.daily_cases, r.cumulative_cases) for r in streams.read_running_cases(spark, f"{root}/out").collect()}
    assert got == {("Orlan", 1): (1, 1), ("Velm", 1): (None, None), ("Velm", 2): (5, 5), ("Velm", 3): (10, 15),
                   ("Velm", 4): (None, 15), ("Velm", 5): (3, 18)}
    # only changed days are written again
    assert spark.read.parquet(f"{root}/out/micro_batch=1").where("country = 'Orlan'").isEmpty()


def test_many_small_files_are_looked_up_in_few_tasks(spark):
    root, files = tempfile.mkdtemp(prefix="many-"), 80
    os.mkdir(f"{root}/landing")
    for n in range(files):
        with open(f"{root}/landing/{n}.csv", "w") as out:
            out.write("date,country,continent,a,b,c,d,e,f\n2021-01-02,Velm,Asia,1,0,0,1,0,0\n")
    query = streams.ingest_landed_files(spark, f"{root}/landing", f"{root}/ck", f"{root}/table", f"{root}/quarantine")
    query.awaitTermination()
    assert streams.read_ingested(spark, f"{root}/table").count() == files
    tracker = spark.sparkContext.statusTracker()
    jobs = tracker.getJobIdsForGroup(str(query.runId))
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) < files
