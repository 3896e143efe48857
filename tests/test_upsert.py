"""Merging report batches: reruns and order change nothing, and only touched months are read."""

from __future__ import annotations

from pyspark.sql import functions as F

from epiframe.operators.upsert import keyed_reports, latest_reports, merge_latest
from epiframe.session import run_dir
from epiframe.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_merging_again_or_in_another_order_changes_nothing(spark, sf0001):
    obs = read_table(spark, sf0001, "observations")
    middle = obs.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    early, late = obs.where(F.col("batch_id") < middle), obs.where(F.col("batch_id") >= middle)
    a, b = f"{run_dir(spark, 'merge')}/a", f"{run_dir(spark, 'merge')}/b"
    merge_latest(spark, a, early)
    once = _rows(merge_latest(spark, a, late))
    assert _rows(merge_latest(spark, a, late)) == once
    merge_latest(spark, b, late)
    assert _rows(merge_latest(spark, b, early)) == once
    expected = latest_reports(keyed_reports(obs.where(F.col("batch_id").isNotNull())))
    assert len(once) == expected.count()


def test_a_batch_of_one_month_leaves_the_others(spark, sf0001):
    """The added report is made up for the test."""
    obs = read_table(spark, sf0001, "observations")
    target = f"{run_dir(spark, 'merge')}/month"
    before = merge_latest(spark, target, obs).collect()
    new = (obs.limit(1).withColumn("date", F.lit("2021-02-03").cast(obs.schema["date"].dataType))
           .withColumn("country", F.lit("Nowhere")))
    after = merge_latest(spark, target, new).collect()
    assert {tuple(r) for r in before} < {tuple(r) for r in after} and len(after) == len(before) + 1
