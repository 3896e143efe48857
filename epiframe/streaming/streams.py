"""Structured Streaming jobs over arriving observations and landed files.

Every job reads a folder as a file stream, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point: the file
source records which files each micro-batch took, and every write goes into a
folder named by the batch's number, which a repeated batch finds finished or
writes again. Jobs started with ``trigger_once=True`` process what is there and
stop (``availableNow``), which is how a scheduled run picks up new files.

Results are read back with the ``read_*`` functions below; the final state
of an aggregate is assembled from the batch folders (latest batch wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from epiframe.functions import month_of_year, report_day, year_label
from epiframe.functions.dates import DAYS_CTE
from epiframe.schema import OBSERVATIONS_SCHEMA
from epiframe.session import path_exists
from epiframe.sources import landed
from epiframe.streaming.batches import BATCH, finished_batches, merge_batches, read_batches, write_batch

PARSED_SCHEMA = T.StructType([f for f in landed.classify_schema().fields if f.name in landed.PARSED_COLUMNS])

def _start(stream, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = stream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _check_fresh(spark: SparkSession, checkpoint: str, *folders: str) -> None:
    """Refuse a new checkpoint over folders that hold batches: their numbers would start again and be skipped."""
    if not path_exists(spark, f"{checkpoint}/metadata"):
        for folder in folders:
            if path_exists(spark, f"{folder}/{BATCH}=0"):
                raise ValueError(f"{folder} holds batches of another checkpoint than {checkpoint}")


# Bytes taken per micro-batch: enough to keep a cluster busy, also where files are small and many.
BYTES_PER_BATCH = 512 << 20
# No file is ever too old to be read: late deliveries keep their own time stamps.
MAX_FILE_AGE = "36500d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """A reader of new files, up to ``files_per_batch`` per micro-batch, or ``BYTES_PER_BATCH`` where that is None.

    Spark looks up every file of a micro-batch again, by default in a task
    each up to 10,000. Unless the session names a number of such tasks, it is
    set to that of shuffle partitions; the setting stays, since a stream reads
    it while it runs.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, spark.conf.get("spark.sql.shuffle.partitions"))
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (reader.option("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None
            else reader.option("maxFilesPerTrigger", files_per_batch))


def observation_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Observations arriving as Parquet files in ``source``."""
    return _file_stream(spark, files_per_batch).schema(OBSERVATIONS_SCHEMA).parquet(source)


# --- landed files into the observations table ------------------------------------------

def ingest_landed_files(spark: SparkSession, source: str, checkpoint: str, table: str, quarantine: str,
                        files_per_batch: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Parse newly landed CSV files with the fixed rules; append accepted rows and quarantine the rest.

    Each micro-batch numbers its files' lines in parallel, classifies them
    and writes both outcomes under the batch id, so every line lands exactly
    once across stops and restarts.
    """
    root = landed.qualified_path(spark, source)
    text = (_file_stream(spark, files_per_batch).option("lineSep", "\n").option("recursiveFileLookup", "true")
            .format("text").load(source))
    _check_fresh(spark, checkpoint, table, quarantine)

    def load(batch: DataFrame, batch_id: int) -> None:
        # both outcomes come from one pass over the files
        classified = landed.classify(landed.number_lines(batch, root)).persist()
        write_batch(landed.accepted_rows(classified), table, batch_id)
        write_batch(landed.rejected_lines(classified), quarantine, batch_id)
        classified.unpersist()

    return _start(landed.with_file_metadata(text).writeStream.foreachBatch(load), checkpoint, trigger_once)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, PARSED_SCHEMA).select(*landed.PARSED_COLUMNS)


def merge_ingested(spark: SparkSession, table: str, target_bytes: int = 128 << 20) -> None:
    """Merge the small files that ``ingest_landed_files`` left in ``table``."""
    merge_batches(spark, table, PARSED_SCHEMA, target_bytes=target_bytes)


# --- observations into a year/month partitioned table ------------------------------------

BY_MONTH_SCHEMA = T.StructType([*OBSERVATIONS_SCHEMA.fields, T.StructField("year", T.StringType()),
                                T.StructField("month", T.StringType())])


def append_partitioned(spark: SparkSession, source: str, checkpoint: str, table: str, quarantine: str,
                       trigger_once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append streamed rows with a real day into year/month partitions; quarantine the rest.

    Each micro-batch writes both under its number, once across restarts.
    """
    stream = observation_stream(spark, source, files_per_batch)
    day = report_day(stream)
    _check_fresh(spark, checkpoint, table, quarantine)

    def load(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(day.isNotNull()).withColumns({"year": year_label(day), "month": month_of_year(day)})
        write_batch(dated, table, batch_id, partitions=["year", "month"])
        write_batch(batch.where(day.isNull()), quarantine, batch_id)

    return _start(stream.writeStream.foreachBatch(load), checkpoint, trigger_once)


def read_by_month(spark: SparkSession, table: str) -> DataFrame:
    """All appended rows; filters on year and month read those partitions only."""
    return read_batches(spark, table, BY_MONTH_SCHEMA).drop(BATCH)


def read_partition_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_by_month(spark, table).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def merge_by_month(spark: SparkSession, table: str, target_bytes: int = 128 << 20) -> None:
    """Merge the small files that ``append_partitioned`` left in each month of ``table``."""
    merge_batches(spark, table, BY_MONTH_SCHEMA, partitions=["year", "month"], target_bytes=target_bytes)


# --- running continent totals -------------------------------------------------------------

def continent_totals(spark: SparkSession, source: str, checkpoint: str, output: str,
                     trigger_once: bool = True,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Keep cases, deaths and recoveries per continent current; each batch writes the full table.

    The state holds one row per continent, so the complete output of each
    micro-batch is small.
    """
    totals = (observation_stream(spark, source, files_per_batch).groupBy("continent")
              .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"),
                   F.sum("new_recovered").alias("total_recovered")))
    _check_fresh(spark, checkpoint, output)
    return _start(totals.writeStream.outputMode("complete")
                  .foreachBatch(lambda df, bid: write_batch(df, output, bid)), checkpoint, trigger_once)


def latest_batch_folder(spark: SparkSession, output: str) -> str:
    """The newest finished micro-batch folder under ``output``, found by listing folder names only."""
    done = finished_batches(spark, output)
    if not done:
        raise FileNotFoundError(f"no finished micro-batch under {output}")
    return f"{output}/{BATCH}={done[-1]}"


def read_latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The complete result written by the latest micro-batch; older snapshots are not read."""
    return spark.read.parquet(latest_batch_folder(spark, output))


# --- world cases per day with a lateness cut-off ------------------------------------------

def daily_world_cases(spark: SparkSession, source: str, checkpoint: str, output: str, lag_days: int = 28,
                      trigger_once: bool = True,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """World cases per day from rows at most ``lag_days`` late; later rows only counted aside.

    A row is late when the calendar date it was ingested is more than
    ``lag_days`` after its day. One aggregation keyed by (day, late) keeps
    both the result and the side count of dropped rows; its state is one
    row per day.
    """
    stream = observation_stream(spark, source, files_per_batch)
    day = report_day(stream)
    late = F.datediff(F.to_date("ingested_at"), day) > lag_days
    per_day = (stream.where(day.isNotNull())
               .groupBy(day.alias("date"), late.alias("late"))
               .agg(F.sum("new_cases").alias("daily_cases"), F.count(F.lit(1)).alias("n_rows")))
    _check_fresh(spark, checkpoint, output)
    return _start(per_day.writeStream.outputMode("complete")
                  .foreachBatch(lambda df, bid: write_batch(df, output, bid)), checkpoint, trigger_once)


def read_daily_world_cases(spark: SparkSession, output: str) -> DataFrame:
    snap = read_latest_snapshot(spark, output)
    return snap.where(~F.col("late")).select("date", "daily_cases", "n_rows")


def read_dropped_late_rows(spark: SparkSession, output: str) -> DataFrame:
    snap = read_latest_snapshot(spark, output)
    return snap.where(F.col("late")).select("date", F.col("n_rows").alias("n_dropped"))


# --- per-country daily and cumulative cases -------------------------------------------------

RUNNING_SCHEMA = T.StructType([T.StructField("country", T.StringType()), T.StructField("date", T.DateType()),
                               T.StructField("daily_cases", T.LongType()), T.StructField("cumulative_cases", T.LongType())])


# Rows that a task collects before it adds them up, and the most sums it holds.
ROWS_AT_ONCE = 200_000
MOST_SUMS = 500_000


def _partial_sums(batches):
    """One row a country and day for all rows of a task, so a country that reports a lot sends little to its state.

    Sums are sent on early only where a task meets more than ``MOST_SUMS`` countries and days.
    """
    import pyarrow as pa

    def added_up(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(["country", "date"]).aggregate([("new_cases", "sum")])
        return sums.select(["country", "date", "new_cases_sum"]).rename_columns(["country", "date", "new_cases"])

    held, waiting = [], 0
    for batch in batches:
        held.append(pa.table(batch))
        waiting += batch.num_rows
        if waiting >= ROWS_AT_ONCE:
            held, waiting = [added_up(held)], 0
            if held[0].num_rows > MOST_SUMS:
                yield from held.pop().to_batches()
    if held:
        yield from added_up(held).to_batches()


def _changed_days(key, batches, state: GroupState):
    """Add new sums to a country's state and yield every day whose daily or running total has changed.

    The state has one entry a calendar day: days since 1970, and the day's sum, null while no report had a value.
    """
    import pandas as pd

    known = dict(zip(*state.get)) if state.exists else {}
    first = None
    for batch in batches:
        for date, cases in zip(batch["date"], batch["new_cases"]):
            day = (pd.Timestamp(date) - pd.Timestamp(0)).days
            old = known.get(day)
            known[day] = old if pd.isna(cases) else int(cases) + (old or 0)
            first = day if first is None else min(first, day)
    days = sorted(known)
    state.update((days, [known[d] for d in days]))
    total, out = None, []
    for day in days:
        if known[day] is not None:
            total = known[day] + (total or 0)
        if day >= first:
            out.append((key[0], (pd.Timestamp(0) + pd.Timedelta(days=day)).date(), known[day], total))
    changed = pd.DataFrame(out, columns=RUNNING_SCHEMA.fieldNames())
    yield changed.astype({"daily_cases": "Int64", "cumulative_cases": "Int64"})


def country_running_cases(spark: SparkSession, source: str, checkpoint: str, output: str, trigger_once: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Daily and cumulative cases per country, late rows included; each batch writes the days it changed.

    The state holds one entry a country and calendar day. A late row changes
    its day and every later cumulative value, which are all written again.
    """
    stream = observation_stream(spark, source, files_per_batch)
    dated = (stream.select("country", report_day(stream).alias("date"), "new_cases")
             .where(F.col("country").isNotNull() & F.col("date").isNotNull()))
    sums = dated.mapInArrow(_partial_sums, "country string, date date, new_cases bigint")
    _check_fresh(spark, checkpoint, output)
    running = sums.groupBy("country").applyInPandasWithState(
        _changed_days, RUNNING_SCHEMA, "days array<int>, cases array<bigint>", "update", GroupStateTimeout.NoTimeout)
    return _start(running.writeStream.outputMode("update")
                  .foreachBatch(lambda df, bid: write_batch(df, output, bid)), checkpoint, trigger_once)


def _latest_values(updates: DataFrame) -> DataFrame:
    """The values that the latest batch wrote for each country and day."""
    latest = F.max_by(F.struct("daily_cases", "cumulative_cases"), BATCH).alias("latest")
    return updates.groupBy("country", "date").agg(latest).select("country", "date", "latest.*")


def read_running_cases(spark: SparkSession, output: str) -> DataFrame:
    """The current daily and cumulative cases of every country and day seen."""
    return _latest_values(read_batches(spark, output, RUNNING_SCHEMA))


def merge_running_cases(spark: SparkSession, output: str, target_bytes: int = 128 << 20) -> None:
    """Merge the small files of ``country_running_cases``, leaving out values that later batches replaced."""
    merge_batches(spark, output, RUNNING_SCHEMA, reduce=_latest_values, target_bytes=target_bytes)


# Final states in DuckDB SQL over the stored tables: what each stream must
# hold once every row has arrived.

STREAM_PARTITION_APPEND_SQL = DAYS_CTE + """
SELECT strftime(day, '%Y') AS year, strftime(day, '%m') AS month, count(*)::BIGINT AS n_rows
FROM obs WHERE day IS NOT NULL GROUP BY 1, 2
"""

STREAM_DAILY_WORLD_CASES_SQL = DAYS_CTE + """
SELECT day AS date, sum(new_cases)::BIGINT AS daily_cases, count(*)::BIGINT AS n_rows
FROM obs WHERE day IS NOT NULL AND ingested_at::DATE - day <= 28 GROUP BY day
"""

STREAM_RUNNING_TOTALS_SQL = DAYS_CTE + """
, d AS (SELECT country, day AS date, sum(new_cases)::BIGINT AS daily_cases FROM obs
        WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT country, date, daily_cases,
       (sum(daily_cases) OVER (PARTITION BY country ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_cases
FROM d
"""
