"""Comma-separated exports that read back exactly as written.

Spark's CSV defaults do not round-trip arbitrary text: the writer trims
leading and trailing white space and escapes quotes with a backslash, and
the default timestamp pattern drops microseconds. These options keep text
as is, double embedded quotes, write empty text as ``""`` and null as an
empty field, and keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# Null is written as an empty field and empty text as "".
CSV_WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}

# On reading, an unquoted empty field is null and a quoted one is empty text;
# the null marker is set to a character that never occurs so that the
# quoted empty field is not turned into null as well.
CSV_READ_OPTIONS = {**_COMMON, "nullValue": "\u0000", "mode": "FAILFAST", "multiLine": "true"}

# Text may hold line breaks, so a part file can't be split on reading; this keeps parts small.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV part files, each starting with one header line."""
    if mode not in ("overwrite", "append", "errorifexists", "ignore"):
        raise ValueError(f"unknown write mode: {mode}")
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a fixed schema; bad rows fail the read."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def export_sample(df: DataFrame, path: str, n: int = 999) -> DataFrame:
    """Write the first ``n`` rows, ordered by every column ascending with nulls first, as one CSV file.

    ``orderBy`` then ``limit`` is a top-k: each task keeps its own n best
    rows and one final merge picks n, so the full table is never sorted.
    Text sorts by Unicode code point. Returns the file read back.
    """
    order = [F.asc_nulls_first(c) for c in df.columns]
    df.orderBy(*order).limit(n).coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)
