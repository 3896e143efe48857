"""Profiles of a dataset: shape, numeric descriptions, sketches, correlation, sampling.

Every description is a single aggregation over all requested columns at
once (one scan), reshaped into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions import report_day
from epiframe.functions.dates import DAYS_CTE
from epiframe.schema import COUNTERS

QUARTILES = [0.25, 0.5, 0.75]

# percentile_approx accuracy: a returned value's rank is within n / accuracy
# of the requested rank, so 10,000 keeps quartiles within 0.01% of n.
APPROX_ACCURACY = 10_000


def dataset_profile(df: DataFrame) -> DataFrame:
    """One row: row count, column count and column names in table order."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"))


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark's simple type string."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def _describe(df: DataFrame, columns: Sequence[str], quartiles) -> DataFrame:
    aggs: list[Column] = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max"), quartiles(c).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").cast("long").alias("min"),
                     F.col(f"{c}__q")[0].alias("p25"), F.col(f"{c}__q")[1].alias("p50"),
                     F.col(f"{c}__q")[2].alias("p75"), F.col(f"{c}__max").cast("long").alias("max"))
            for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles, interpolated linearly between closest ranks, without one task seeing all values.

    Returns (column_name, q, value). Quantile q of the n sorted non-null
    values v_0..v_{n-1} is v at position q * (n - 1), interpolated between
    its neighbours. Values are first counted per distinct value (combined
    map-side). That histogram is range-partitioned by value and written to
    the checkpoint folder, so every later step sees the same partitions;
    per-partition counts give each partition's starting rank, a window
    inside each partition gives every distinct value its rank interval,
    and only the values whose interval holds a wanted rank are kept.
    """
    spark = df.sparkSession
    long = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).cast("double").alias("value"))
                                           for c in columns])).alias("_e"))
              .select("_e.column_name", "_e.value").where(F.col("value").isNotNull()))
    hist = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    ranged = (hist.repartitionByRange("column_name", "value")
                  .withColumn("_p", F.spark_partition_id()).checkpoint(eager=True))
    per_part = ranged.groupBy("column_name", "_p").agg(F.sum("_n").alias("_pn"))
    earlier = Window.partitionBy("column_name").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("column_name", "_p", F.coalesce(F.sum("_pn").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("column_name", "_p").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.join(starts, ["column_name", "_p"])
                    .withColumn("_upto", F.col("_start") + F.sum("_n").over(inside)))
    # Wanted ranks: a few rows per column, so the range join below broadcasts them.
    totals = per_part.groupBy("column_name").agg(F.sum("_pn").alias("_total"))
    q = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    pos = totals.select("column_name", q, "_total").withColumn("_pos", F.col("q") * (F.col("_total") - 1))
    wanted = (pos.select("column_name", "q", "_pos", F.explode(F.array(
                  F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_rank")).distinct())
    hit = F.broadcast(wanted).join(
        ranked, (wanted["column_name"] == ranked["column_name"])
        & (ranked["_upto"] - ranked["_n"] <= wanted["_rank"]) & (wanted["_rank"] < ranked["_upto"]))
    picked = hit.select(wanted["column_name"], "q", "_pos", "_rank", "value")
    lo = F.min_by("value", "_rank")
    hi = F.max_by("value", "_rank")
    return (picked.groupBy("column_name", "q", "_pos")
                  .agg(lo.alias("_lo"), hi.alias("_hi"))
                  .select("column_name", "q", (F.col("_lo") + (F.col("_pos") - F.floor("_pos"))
                                               * (F.col("_hi") - F.col("_lo"))).alias("value"))
                  .unionByName(spark.createDataFrame([], "column_name string, q double, value double")))


def describe_numeric(df: DataFrame, columns: Sequence[str] = COUNTERS) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max per column.

    Quartiles are exact and come from ``exact_quantiles``, which never holds
    a column's distinct values in one task; the other statistics come from
    one aggregation pass. Everything but count is null for a column with
    no values.
    """
    def none(c: str) -> Column:
        return F.array(*[F.lit(None)] * len(QUARTILES)).cast("array<double>")

    basics = _describe(df, columns, none).drop("p25", "p50", "p75")
    quartiles = (exact_quantiles(df, columns, QUARTILES)
                 .groupBy("column_name")
                 .agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
                        for q, name in zip(QUARTILES, ("p25", "p50", "p75"))]))
    return (basics.join(quartiles, "column_name", "left")
                  .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def approx_describe_numeric(df: DataFrame, columns: Sequence[str] = COUNTERS) -> DataFrame:
    """As describe_numeric, with quartiles from a fixed-size sketch: cheap at any size."""
    def approx(c: str) -> Column:
        return F.percentile_approx(F.col(c), QUARTILES, APPROX_ACCURACY).cast("array<long>")

    return _describe(df, columns, approx)


def approx_country_days(obs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct reported days per country from a HyperLogLog++ sketch."""
    day = report_day(obs)
    return (obs.where(F.col("country").isNotNull() & day.isNotNull())
               .groupBy("country")
               .agg(F.approx_count_distinct(day, relative_error).cast("long").alias("approx_days")))


def approx_country_quartiles(obs: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per country, with exact counts."""
    return (obs.where(F.col("new_cases").isNotNull())
               .groupBy("country")
               .agg(F.count("new_cases").alias("n_values"),
                    F.percentile_approx("new_cases", [0.5, 0.9], APPROX_ACCURACY).alias("_q"))
               .select("country", "n_values", F.col("_q")[0].cast("long").alias("p50"),
                       F.col("_q")[1].cast("long").alias("p90")))


def case_death_correlation(obs: DataFrame) -> DataFrame:
    """Per country, the Pearson correlation of daily cases and deaths over its reported days.

    Days are first summed per (country, day); days where either sum is null
    are left out. The correlation is null below two days or when either
    side does not vary.
    """
    day = report_day(obs)
    daily = (obs.where(F.col("country").isNotNull() & day.isNotNull())
                .groupBy("country", day.alias("day"))
                .agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
                .where(F.col("cases").isNotNull() & F.col("deaths").isNotNull()))
    per = daily.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("cases", "deaths").alias("_cov"),
        F.var_pop("cases").alias("_vx"), F.var_pop("deaths").alias("_vy"))
    defined = (F.col("n_days") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return per.select("country", "n_days", F.when(defined, r).cast(T.DoubleType()).alias("correlation"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling).

    The same seed, input and partitioning give the same rows.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


DATASET_PROFILE_SQL = """
SELECT count(*)::BIGINT AS n_rows, 11::INTEGER AS n_cols,
       ['date', 'country', 'continent', 'new_cases', 'new_deaths', 'new_recovered', 'total_cases',
        'total_deaths', 'total_recovered', 'batch_id', 'ingested_at'] AS columns
FROM observations
"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM observations"""
    for c in COUNTERS)

CASE_DEATH_CORRELATION_SQL = DAYS_CTE + """
, d AS (SELECT country, day, sum(new_cases) AS cases, sum(new_deaths) AS deaths FROM obs
        WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT country, count(*)::BIGINT AS n_days,
       CASE WHEN count(*) >= 2 AND var_pop(cases) > 0 AND var_pop(deaths) > 0 THEN corr(cases, deaths) END
         AS correlation
FROM d WHERE cases IS NOT NULL AND deaths IS NOT NULL GROUP BY country
"""
