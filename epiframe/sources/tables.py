"""Readers for the stored tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("observations", "landed_lines", "geography", "watchlists", "stored_files")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")
