"""Column names and schemas of the observations fact table and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

FLOWS = ["new_cases", "new_deaths", "new_recovered"]
STORED_TOTALS = ["total_cases", "total_deaths", "total_recovered"]
COUNTERS = FLOWS + STORED_TOTALS

# The nine columns of a landed CSV file, in file order.
CSV_COLUMNS = ["date", "country", "continent", *COUNTERS]

OBSERVATIONS_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType()),
     T.StructField("country", T.StringType()),
     T.StructField("continent", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
    + [T.StructField("batch_id", T.LongType()),
       T.StructField("ingested_at", T.TimestampNTZType())]
)
