"""Catalog tables and storage layout: the warehouse the analyses read from.

The warehouse keeps every table's data in folders the caller names (external
tables), so dropping or replacing a catalog entry never deletes data, and a
rerun of any step leaves the warehouse as it was:

* the landed CSV files, registered as an external text table;
* a Parquet copy of the accepted rows, made only if absent;
* the ``country_summary`` and ``time_summary`` views, created if absent;
* a table partitioned by ``year`` (``yyyy``) and ``month`` (``MM``), filled
  by dynamic partition overwrite so a load replaces only the months it
  carries.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions import month_of_year, report_day, year_label
from epiframe.functions.dates import DAYS_CTE, ISO_DAY, WHITE_SPACE
from epiframe.schema import COUNTERS
from epiframe.session import session_conf
from epiframe.sources import landed

RAW_TABLE = "landed_text"
PARQUET_TABLE = "observations_parquet"
PARTITIONED_TABLE = "observations_by_month"

PARTITIONED_COLUMNS = ["date", "country", "continent", *COUNTERS]
BATCH_COLUMNS = [*PARTITIONED_COLUMNS, "batch_id"]

COUNTRY_SUMMARY_VIEW = """
SELECT country, continent,
       sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths, sum(new_recovered) AS total_recovered,
       round(try_divide(sum(new_deaths) * 10000D, sum(new_cases))) / 100 AS mortality_rate,
       round(try_divide(sum(new_recovered) * 10000D, sum(new_cases))) / 100 AS recovery_rate
FROM {source}
GROUP BY country, continent
"""

TIME_SUMMARY_VIEW = """
SELECT date_format({day}, 'yyyy-MM') AS month,
       sum(new_cases) AS monthly_cases, sum(new_deaths) AS monthly_deaths,
       sum(new_recovered) AS monthly_recovered
FROM {source}
GROUP BY date_format({day}, 'yyyy-MM')
"""

# The reported day in Spark SQL, for views over tables with text dates: the
# same white-space set and pattern as ``parse_day``, written as SQL unicode escapes.
_SQL_WHITE_SPACE = "".join(f"\\u{ord(c):04x}" for c in WHITE_SPACE)
_TRIMMED_SQL = f"btrim(date, '{_SQL_WHITE_SPACE}')"
TEXT_DAY_SQL = f"CASE WHEN {_TRIMMED_SQL} RLIKE '{ISO_DAY}' THEN try_cast({_TRIMMED_SQL} AS date) END"


def ensure_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def register_external(spark: SparkSession, table: str, fmt: str, location: str,
                      options: dict[str, str] | None = None, schema: str | None = None) -> None:
    """Register files as a catalog table without copying them."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    cols = f"({schema}) " if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {cols}USING {fmt} "
              f"{'OPTIONS (' + opts + ') ' if opts else ''}LOCATION '{location}'")


def copy_to_parquet_once(spark: SparkSession, source: DataFrame, target: str, location: str) -> DataFrame:
    """Copy ``source`` into Parquet table ``target`` unless that table exists.

    An existing target is left untouched even when it differs. Returns one
    row: whether this call created the table, and its row count after.
    """
    created = not spark.catalog.tableExists(target)
    if created:
        source.write.format("parquet").mode("ignore").option("path", location).saveAsTable(target)
    rows = spark.table(target).count()
    return spark.createDataFrame([(created, rows)], "created boolean, target_rows long")


def create_summary_views(spark: SparkSession, database: str, source: str, text_dates: bool) -> None:
    """Create the country and time summary views over ``source`` if they are absent."""
    day = TEXT_DAY_SQL if text_dates else "date"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.country_summary AS "
              + COUNTRY_SUMMARY_VIEW.format(source=source))
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.time_summary AS "
              + TIME_SUMMARY_VIEW.format(source=source, day=day))


def with_year_month(rows: DataFrame) -> DataFrame:
    """Rows with a real day, as the partitioned layout stores them: typed day plus year and month text."""
    day = report_day(rows)
    return (rows.withColumn("date", day).where(F.col("date").isNotNull())
                .withColumn("year", year_label(F.col("date")))
                .withColumn("month", month_of_year(F.col("date"))))


def _clustered_for_write(rows: DataFrame) -> DataFrame:
    """Range-partition by (year, month, country, date) so each task writes one or two months.

    A month holding a large share of the rows is split across tasks by
    country and day instead of landing in one task.
    """
    return rows.repartitionByRange("year", "month", "country", "date")


def overwrite_partitions(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace exactly the (year, month) partitions present in ``rows`` of a catalog table.

    ``insertInto`` follows the session setting rather than a writer
    option, so the setting is switched to dynamic for this write and
    restored afterwards.
    """
    columns = spark.table(table).columns
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        _clustered_for_write(rows.select(*columns)).write.insertInto(table, overwrite=True)


def overwrite_partition_path(rows: DataFrame, path: str, extra: list[str] | None = None,
                             others: str = "keep") -> None:
    """Replace the (year, month) partitions present in ``rows`` under ``path``; keep or drop the others."""
    cols = [*PARTITIONED_COLUMNS, *(extra or []), "year", "month"]
    (_clustered_for_write(rows.select(*cols)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if others == "keep" else "static").partitionBy("year", "month").parquet(path))


def read_partitioned(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame:
    """Read the month-partitioned layout with year and month kept as text.

    Without a schema, partition discovery would turn ``month=09`` into the
    integer 9.
    """
    cols = ["date DATE", "country STRING", "continent STRING", *[f"{c} BIGINT" for c in COUNTERS],
            *[f"{c} BIGINT" for c in (extra or [])], "year STRING", "month STRING"]
    return spark.read.schema(", ".join(cols)).parquet(path)


def partition_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def warehouse_setup(spark: SparkSession, lines: DataFrame, database: str, root: str) -> DataFrame:
    """Land, register, copy, summarise and partition the landed CSV; one row per partition.

    Every step is idempotent, so running it again changes nothing.
    """
    ensure_database(spark, database, f"{root}/db")
    landing = f"{root}/landing"
    landed.land_files(spark, lines, landing, overwrite=False)
    raw = f"{database}.{RAW_TABLE}"
    register_external(spark, raw, "text", landing, {"lineSep": "\\n", "recursiveFileLookup": "true"},
                      schema="value STRING")
    copy = f"{database}.{PARQUET_TABLE}"
    if not spark.catalog.tableExists(copy):
        numbered = landed.number_lines(spark.table(raw), landed.qualified_path(spark, landing))
        parsed = landed.accepted_rows(landed.classify(numbered)).select(*landed.CSV_COLUMNS)
        copy_to_parquet_once(spark, parsed, copy, f"{root}/parquet_copy")
    create_summary_views(spark, database, copy, text_dates=False)
    by_month = f"{database}.{PARTITIONED_TABLE}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {by_month} (date DATE, country STRING, continent STRING, "
              + ", ".join(f"{c} BIGINT" for c in COUNTERS)
              + f", year STRING, month STRING) USING parquet PARTITIONED BY (year, month) "
              f"LOCATION '{root}/by_month'")
    overwrite_partitions(spark, with_year_month(spark.table(copy)), by_month)
    return partition_counts(spark.table(by_month))


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables and views of a database, temporary views left out."""
    tables = spark.sql(f"SHOW TABLES IN {database}").where(~F.col("isTemporary"))
    views = (spark.sql(f"SHOW VIEWS IN {database}").where(~F.col("isTemporary"))
                  .select(F.col("viewName").alias("tableName"), F.lit(True).alias("is_view")))
    return (tables.join(views, "tableName", "left")
                  .select(F.col("tableName").alias("table_name"),
                          F.coalesce(F.col("is_view"), F.lit(False)).alias("is_view")))


def reload_observations_table(spark: SparkSession, lines: DataFrame, table: str, work: str) -> DataFrame:
    """Drop and reload ``table`` with the accepted landed rows; quarantine the rest.

    The table is external and each load writes a fresh folder, so dropping
    the old entry deletes nothing. Returns loaded and rejected line counts,
    read back from what was written.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    accepted, rejected = landed.write_classified(landed.classify(lines), f"{work}/parsed")
    (landed.read_parsed(spark, accepted).drop("file_path", "line_no")
        .write.format("parquet").option("path", f"{work}/table").saveAsTable(table))
    loaded = spark.table(table).count()
    quarantined = landed.read_quarantine(spark, rejected).count()
    return spark.createDataFrame([(loaded, quarantined)], "loaded_rows long, rejected_rows long")


# --- delivery batches into the partitioned layout ---------------------------------------

def load_batch(rows: DataFrame, path: str) -> None:
    """Load one delivery batch: its rows with a real day replace the months they touch."""
    overwrite_partition_path(with_year_month(rows), path, extra=["batch_id"])


def stage_batches(spark: SparkSession, obs: DataFrame, table: str, path: str) -> None:
    """Write every delivery batch once, a folder for each month it carries, as the new catalog table ``table``."""
    staged = with_year_month(obs).withColumn("batch", F.col("batch_id"))
    # small batches cost a task by the file, not by the byte, so tasks aren't merged by size
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (staged.select(*BATCH_COLUMNS, "batch", "year", "month")
     .repartitionByRange(tasks, "batch", "year", "month", "country", "date")
     .write.partitionBy("batch", "year", "month").parquet(path))
    spark.sql(f"CREATE TABLE {table} ({_ddl(BATCH_COLUMNS)}, batch BIGINT, year STRING, month STRING) USING parquet "
              f"PARTITIONED BY (batch, year, month) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def _ddl(columns: list[str]) -> str:
    kinds = {"date": "DATE", "country": "STRING", "continent": "STRING"}
    return ", ".join(f"{c} {kinds.get(c, 'BIGINT')}" for c in columns)


def apply_batches(spark: SparkSession, batches: str, path: str, table: str) -> None:
    """Load the staged batches into ``table`` in ascending order, each replacing the months it carries.

    A month is replaced by pointing its partition to the batch's folder, so no
    row is copied, a reader sees either the old month or the new one, and the
    months a batch doesn't carry keep their files. Applying batches again
    changes nothing.
    """
    carried = defaultdict(list)
    for row in spark.sql(f"SHOW PARTITIONS {batches}").collect():
        values = dict(part.split("=") for part in row["partition"].split("/"))
        carried[int(values["batch"])].append((values["year"], values["month"]))
    known = {tuple(part.split("=")[1] for part in row["partition"].split("/"))
             for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def switch(batch: int, year: str, month: str) -> None:
        partition = f"PARTITION (year = '{year}', month = '{month}')"
        action = f"{partition} SET LOCATION" if (year, month) in known else f"ADD {partition} LOCATION"
        spark.sql(f"ALTER TABLE {table} {action} '{path}/batch={batch}/year={year}/month={month}'")

    with ThreadPoolExecutor(8) as pool:
        for batch in sorted(carried):
            # a batch's months don't depend on each other; the next batch waits for all of them
            list(pool.map(lambda month: switch(batch, *month), carried[batch]))
            known |= set(carried[batch])


def replay_batches(spark: SparkSession, obs: DataFrame, database: str, root: str) -> DataFrame:
    """Load all delivery batches of ``obs`` one after another into a new table ``by_month`` of ``database``.

    The source is read once. Returns one row per month: the batch it holds and that batch's rows.
    """
    ensure_database(spark, database, f"{root}/db")
    stage_batches(spark, obs, f"{database}.batches", f"{root}/batches")
    spark.sql(f"CREATE TABLE {database}.by_month ({_ddl(BATCH_COLUMNS)}, year STRING, month STRING) USING parquet "
              f"PARTITIONED BY (year, month) LOCATION '{root}/by_month'")
    apply_batches(spark, f"{database}.batches", f"{root}/batches", f"{database}.by_month")
    return spark.table(f"{database}.by_month").groupBy("year", "month").agg(
        F.max("batch_id").alias("last_batch_id"), F.count(F.lit(1)).alias("n_rows"))


def months_between(start: date, end: date) -> list[str]:
    """``yyyy-MM`` labels of every month from start to end, inclusive."""
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def range_country_totals(partitioned: DataFrame, start: date, end: date) -> DataFrame:
    """Flows per country over [start, end], reading only the months of the range.

    The month predicate is on partition columns only, so the scan lists and
    reads just those folders; the day predicate trims the edge months.
    """
    months = months_between(start, end)
    in_range = (partitioned.where(F.concat_ws("-", "year", "month").isin(months))
                           .where(F.col("date").between(F.lit(start), F.lit(end))))
    agg = in_range.groupBy("country").agg(F.sum("new_cases").alias("total_cases"),
                                          F.sum("new_deaths").alias("total_deaths"),
                                          F.sum("new_recovered").alias("total_recovered"))
    return agg.orderBy(F.desc_nulls_last("total_cases"), F.asc_nulls_last("country"))


def cluster_by_key(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Write ``df`` as Parquet files range-clustered and sorted on ``key``.

    The remaining columns break ties in the range partitioning, so a single
    hot key value can spread over several files; files still cover ranges of
    ``key`` that overlap at most in a boundary value.
    """
    order = [*key, *[c for c in df.columns if c not in key]]
    (df.repartitionByRange(*[F.asc_nulls_first(c) for c in order])
       .sortWithinPartitions(*[F.asc_nulls_first(c) for c in order])
       .write.parquet(path))
    return df.sparkSession.read.parquet(path)


# Reference statements in DuckDB SQL over views named like the stored tables.

LOAD_BATCH_PARTITIONS_SQL = DAYS_CTE + """
, m AS (SELECT strftime(day, '%Y') AS year, strftime(day, '%m') AS month, batch_id FROM obs WHERE day IS NOT NULL),
l AS (SELECT year, month, max(batch_id) AS last_batch_id FROM m GROUP BY year, month)
SELECT l.year, l.month, l.last_batch_id, count(*)::BIGINT AS n_rows
FROM l JOIN m ON m.year = l.year AND m.month = l.month AND m.batch_id = l.last_batch_id
GROUP BY l.year, l.month, l.last_batch_id
"""

RANGE_COUNTRY_TOTALS_SQL = DAYS_CTE + """
SELECT country, sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       sum(new_recovered)::BIGINT AS total_recovered
FROM obs WHERE day BETWEEN DATE '2021-03-01' AND DATE '2021-05-31'
GROUP BY country ORDER BY total_cases DESC NULLS LAST, country
"""

WAREHOUSE_SETUP_SQL = landed._CLASSIFIED_SQL + """
SELECT strftime(d, '%Y') AS year, strftime(d, '%m') AS month, count(*)::BIGINT AS n_rows
FROM v WHERE reason IS NULL GROUP BY 1, 2
"""

CLUSTER_BY_COUNTRY_DATE_SQL = "SELECT * FROM observations"

EXPORT_SAMPLE_ROWS_SQL = """
SELECT * FROM observations
ORDER BY date NULLS FIRST, country NULLS FIRST, continent NULLS FIRST, new_cases NULLS FIRST,
         new_deaths NULLS FIRST, new_recovered NULLS FIRST, total_cases NULLS FIRST, total_deaths NULLS FIRST,
         total_recovered NULLS FIRST, batch_id NULLS FIRST, ingested_at NULLS FIRST
LIMIT 999
"""

DESCRIBE_TABLE_SCHEMA_SQL = """
SELECT (row_number() OVER ())::INTEGER AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE observations)
"""
