"""Generic grouped sums, rankings and top-k over any keyed fact table.

Every aggregate here is a plain ``groupBy().agg()``: Spark computes partial
sums map-side before the shuffle, so a key holding a large share of the rows
(one country with a third of the data) costs one row per task in the
exchange, not a hot task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sums(measures: Mapping[str, str]) -> list[Column]:
    """``{output: input}`` to ``sum(input) AS output`` expressions."""
    return [F.sum(src).alias(out) for out, src in measures.items()]


def grouped_sum(df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, str]) -> DataFrame:
    """Sum each measure per key; nulls are skipped and an all-null group sums to null."""
    return df.groupBy(*keys).agg(*sums(measures))


def ranked(measure: str, key: str) -> list[Column]:
    """Order by a measure descending, then by the key, nulls last in both."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Sort, and keep the first k rows when k is given.

    ``orderBy`` directly followed by ``limit`` plans as a single
    TakeOrderedAndProject: each task keeps its own k best rows and only
    those reach the final merge, so no full sort happens.
    """
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the k first rows of each group, numbered 1..k with no shared ranks.

    Apply to aggregated rows (one per group member), not to raw facts.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def previous_present(df: DataFrame, key: str, value: str, prev_col: str) -> DataFrame:
    """Pair each row with the value of the latest earlier key present.

    Gaps are skipped, not filled. The window has no partition, so use it on
    aggregated periods only (one row per month, say), never on raw rows.
    """
    w = Window.orderBy(key)
    return (df.withColumn(prev_col, F.lag(value).over(w))
              .withColumn("_has_prev", F.lag(F.lit(True)).over(w)))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A few rows in a fixed order (every column ascending), so a preview is repeatable."""
    return top_k(df, [F.asc_nulls_first(c) for c in df.columns], n)
