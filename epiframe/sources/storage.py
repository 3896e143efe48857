"""How much is stored where: file counts and sizes per dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions import human_size

# What stands before the first year folder that a month folder follows, the year and the month.
PARTITION_FOLDERS = r"(?s)^(|.*?/)year=([^/]*)/month=([^/]*)/"


def storage_inventory(files: DataFrame) -> DataFrame:
    """Per dataset: files, total bytes and a human-readable total, largest first.

    ``files`` has one row per stored file with ``dataset`` and ``size_bytes``;
    zero-byte marker files count as files.
    """
    per = files.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_files"),
                                       F.sum("size_bytes").alias("total_bytes"))
    return (per.withColumn("total_size", human_size("total_bytes"))
               .orderBy(F.desc_nulls_last("total_bytes"), "dataset"))


def partition_skew(files: DataFrame) -> DataFrame:
    """File count and bytes of each year/month partition, beside the usual size in its table.

    A file's partition is the first ``year=Y/month=M`` pair of folders in its
    path; files outside such folders are left out. A low ``avg_file_bytes``
    shows small files, a high ``size_ratio`` an oversized partition. Empty
    marker files count as files, but not in the average.
    """
    def part(k: int) -> Column:
        return F.regexp_extract("file_path", PARTITION_FOLDERS, k)

    inside = files.where(F.col("file_path").rlike(PARTITION_FOLDERS))
    parts = (inside.groupBy(F.regexp_replace(part(1), "/$", "").alias("table_path"), part(2).alias("year"),
                            part(3).alias("month"))
             .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes"),
                  F.try_divide(F.sum("size_bytes"), F.count_if(F.col("size_bytes") > 0)).alias("avg_file_bytes")))
    usual = F.avg("total_bytes").over(Window.partitionBy("table_path"))
    return parts.withColumn("size_ratio", F.try_divide("total_bytes", usual))


def list_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """One row per file under ``path`` with its size, read as file metadata only.

    The ``binaryFile`` source lists files in parallel; selecting only the
    path and length never reads file contents.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select(F.col("path").alias("file_path"), F.lit(dataset).alias("dataset"),
                         F.col("length").alias("size_bytes"),
                         F.col("modificationTime").alias("modified_at")))


STORAGE_INVENTORY_SQL = """
SELECT dataset, count(*)::BIGINT AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
  CASE WHEN sum(size_bytes) < 1024 THEN sum(size_bytes)::VARCHAR || ' bytes'
       WHEN sum(size_bytes) < 1048576 THEN printf('%.2f', sum(size_bytes) / 1024.0) || ' KB'
       WHEN sum(size_bytes) < 1073741824 THEN printf('%.2f', sum(size_bytes) / 1048576.0) || ' MB'
       ELSE printf('%.2f', sum(size_bytes) / 1073741824.0) || ' GB' END AS total_size
FROM stored_files GROUP BY dataset ORDER BY total_bytes DESC
"""

PARTITION_STORAGE_SKEW_SQL = r"""
WITH f AS (SELECT size_bytes, regexp_extract(file_path, '^(|.*?/)year=([^/]*)/month=([^/]*)/', ['path', 'year', 'month'], 's') AS p
           FROM stored_files WHERE regexp_matches(file_path, '^(|.*?/)year=([^/]*)/month=([^/]*)/', 's')),
parts AS (SELECT regexp_replace(p.path, '/$', '') AS table_path, p.year AS year, p.month AS month, count(*) AS n_files,
            sum(size_bytes)::BIGINT AS total_bytes, sum(size_bytes) / nullif(count(*) FILTER (size_bytes > 0), 0) AS avg_file_bytes
          FROM f GROUP BY 1, 2, 3)
SELECT *, total_bytes / nullif(avg(total_bytes) OVER (PARTITION BY table_path), 0) AS size_ratio FROM parts
"""
