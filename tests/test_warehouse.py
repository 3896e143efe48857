"""Catalog and layout: idempotent setup, dynamic partition overwrite, batch replay, pruning."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from epiframe.plans import warehouse
from epiframe.schema import OBSERVATIONS_SCHEMA
from epiframe.sources.tables import observations, read_table


@pytest.fixture(scope="module")
def obs(spark, sf0001):
    return observations(spark, sf0001)


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), "t")


def test_load_batch_replaces_only_touched_months(spark, obs):
    path = _fresh("months")
    dated = warehouse.with_year_month(obs)
    first = dated.where((F.col("year") == "2021") & F.col("month").isin("01", "02"))
    warehouse.load_batch(obs.join(first.select("batch_id").distinct(), "batch_id", "left_semi")
                         .where(F.try_to_date(F.trim("date"), "yyyy-MM-dd").between("2021-01-01", "2021-02-28")),
                         path)
    before = {(r.year, r.month): r.n_rows for r in warehouse.partition_counts(
        warehouse.read_partitioned(spark, path, ["batch_id"])).collect()}
    assert set(before) == {("2021", "01"), ("2021", "02")}
    february = obs.where(F.try_to_date(F.trim("date"), "yyyy-MM-dd").between("2021-02-01", "2021-02-28")).limit(3)
    warehouse.load_batch(february, path)
    after = {(r.year, r.month): r.n_rows for r in warehouse.partition_counts(
        warehouse.read_partitioned(spark, path, ["batch_id"])).collect()}
    assert after[("2021", "01")] == before[("2021", "01")]
    assert after[("2021", "02")] == 3
    warehouse.load_batch(february, path)
    again = {(r.year, r.month): r.n_rows for r in warehouse.partition_counts(
        warehouse.read_partitioned(spark, path, ["batch_id"])).collect()}
    assert again == after


def test_replay_equals_batch_by_batch(spark, obs):
    ids = sorted(r[0] for r in obs.select("batch_id").distinct().collect())[:12]
    subset = obs.where(F.col("batch_id").isin(ids))
    one_by_one = _fresh("sequential")
    for b in ids:
        warehouse.load_batch(subset.where(F.col("batch_id") == b), one_by_one)
    want = warehouse.read_partitioned(spark, one_by_one, ["batch_id"])
    want = sorted(tuple(r) for r in want.groupBy("year", "month").agg(F.max("batch_id"), F.count(F.lit(1))).collect())
    database, root = f"replay_{uuid.uuid4().hex[:8]}", _fresh("replay")
    got = warehouse.replay_batches(spark, subset, database, root)
    assert sorted(tuple(r) for r in got.collect()) == want
    # every batch is stored, and a second run changes nothing
    assert spark.table(f"{database}.batches").count() == warehouse.with_year_month(subset).count()
    warehouse.apply_batches(spark, f"{database}.batches", f"{root}/batches", f"{database}.by_month")
    again = spark.table(f"{database}.by_month").groupBy("year", "month").agg(F.max("batch_id"), F.count(F.lit(1)))
    assert sorted(tuple(r) for r in again.collect()) == want


def test_a_batch_leaves_other_months_alone(spark):
    days = [("2021-01-05", 1), ("2021-02-05", 1), ("2021-02-06", 1), ("2021-02-07", 2), (" 2021-03-01", 2), ("2021-13-01", 2)]
    rows = [(day, "Velm", "Asia", 1, 1, 1, 1, 1, 1, batch, None) for day, batch in days]
    table = spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)
    got = warehouse.replay_batches(spark, table, f"months_{uuid.uuid4().hex[:8]}", _fresh("months")).collect()
    assert sorted(tuple(r) for r in got) == [("2021", "01", 1, 1), ("2021", "02", 2, 1), ("2021", "03", 2, 1)]


def test_range_query_reads_only_its_months(spark, obs):
    path = _fresh("range")
    warehouse.overwrite_partition_path(warehouse.with_year_month(obs), path)
    result = warehouse.range_country_totals(warehouse.read_partitioned(spark, path),
                                            dt.date(2021, 3, 1), dt.date(2021, 5, 31))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2021-03" in plan
    assert warehouse.months_between(dt.date(2021, 11, 15), dt.date(2022, 2, 1)) == [
        "2021-11", "2021-12", "2022-01", "2022-02"]


def test_copy_once_and_setup_is_idempotent(spark, sf0001):
    tag = uuid.uuid4().hex[:8]
    db = f"wh_test_{tag}"
    root = tempfile.mkdtemp(prefix="warehouse-")
    lines = read_table(spark, sf0001, "landed_lines")
    first = sorted(map(tuple, warehouse.warehouse_setup(spark, lines, db, root).collect()))
    second = sorted(map(tuple, warehouse.warehouse_setup(spark, lines, db, root).collect()))
    assert first == second
    tables = {r.table_name: r.is_view for r in warehouse.list_tables(spark, db).collect()}
    assert tables == {"landed_text": False, "observations_parquet": False, "observations_by_month": False,
                      "country_summary": True, "time_summary": True}
    copy = warehouse.copy_to_parquet_once(spark, spark.table(f"{db}.observations_parquet"), f"{db}.c",
                                          f"{root}/c").first()
    again = warehouse.copy_to_parquet_once(spark, spark.table(f"{db}.observations_parquet").limit(1), f"{db}.c",
                                           f"{root}/c").first()
    assert copy.created and not again.created and copy.target_rows == again.target_rows


def test_clustered_files_are_sorted_ranges(spark, obs):
    path = _fresh("clustered")
    with_file = warehouse.cluster_by_key(obs, path, ["country", "date", "continent"]).withColumn(
        "_f", F.input_file_name())
    assert with_file.count() == obs.count()
    spans = with_file.groupBy("_f").agg(F.min(F.struct("country", "date")).alias("lo"),
                                        F.max(F.struct("country", "date")).alias("hi")).collect()
    spans = sorted(((r.lo.country or "", r.lo.date or ""), (r.hi.country or "", r.hi.date or "")) for r in spans)
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi <= lo
