"""Keep the latest report per (country, day) in a table that batches merge into.

Spark's built-in Parquet tables have no MERGE, so a merge rewrites only the
months a batch touches: the touched months of the target are read (the
month filter prunes partitions), unioned with the batch, reduced to the
latest report per key, written to the shared checkpoint folder to cut the
read-write cycle, and written back with dynamic partition overwrite. Months
the batch does not touch are never read or rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions import month_label, report_day
from epiframe.functions.dates import DAYS_CTE
from epiframe.schema import FLOWS
from epiframe.session import path_exists

LATEST_COLUMNS = ["country", "date", *FLOWS, "batch_id", "ingested_at"]


def latest_reports(rows: DataFrame) -> DataFrame:
    """One row per (country, date): the greatest (ingested_at, batch_id, flows), nulls lowest.

    ``max`` over a struct compares field by field, with null below any
    value, and aggregates map-side before the shuffle.
    """
    best = F.max(F.struct("ingested_at", "batch_id", *FLOWS)).alias("_best")
    return (rows.groupBy("country", "date").agg(best)
                .select("country", "date", *[F.col(f"_best.{c}").alias(c) for c in FLOWS],
                        F.col("_best.batch_id").alias("batch_id"),
                        F.col("_best.ingested_at").alias("ingested_at")))


def keyed_reports(obs: DataFrame) -> DataFrame:
    """Reports with a country and a real day, as merge input."""
    return (obs.select("country", report_day(obs).alias("date"), *FLOWS, "batch_id", "ingested_at")
               .where(F.col("country").isNotNull() & F.col("date").isNotNull()))


def merge_latest(spark: SparkSession, target_path: str, updates: DataFrame) -> DataFrame:
    """Merge a batch of reports into the table at ``target_path``; newer reports win.

    Merging the same batch again changes nothing, and merging batches one by
    one in any order gives the same table as merging them all at once.
    """
    incoming = (latest_reports(keyed_reports(updates)).withColumn("month", month_label(F.col("date")))
                .checkpoint(eager=True))
    if path_exists(spark, target_path):
        current = spark.read.parquet(target_path)
        # calendar months are few, and as literals they prune the target's folders
        kind = current.schema["month"].dataType
        months = [F.lit(r["month"]).cast(kind) for r in incoming.select("month").distinct().collect()]
        existing = current.where(F.col("month").isin(months))
        merged = latest_reports(existing.select(*LATEST_COLUMNS).unionByName(incoming.select(*LATEST_COLUMNS)))
    else:
        merged = incoming.select(*LATEST_COLUMNS)
    merged = merged.withColumn("month", month_label(F.col("date"))).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("month").parquet(target_path))
    return read_latest(spark, target_path)


def read_latest(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).select(*LATEST_COLUMNS)


UPSERT_LATEST_OBSERVATIONS_SQL = DAYS_CTE + """
SELECT country, day AS date, new_cases, new_deaths, new_recovered, batch_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY ingested_at DESC, batch_id DESC,
         new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST, new_recovered DESC NULLS LAST) AS rn
  FROM obs WHERE country IS NOT NULL AND day IS NOT NULL) r
WHERE rn = 1
"""
