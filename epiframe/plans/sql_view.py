"""Ad hoc SQL over a DataFrame exposed as a named view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as temporary view ``view`` and return what ``query`` gives.

    The view is a name for the DataFrame's plan, so the query is optimised
    together with it: filters and column choices still reach the scan.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(query)
