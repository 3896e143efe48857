"""Repeatable synthetic observations at any size, generated by one Spark job.

Row ``i`` draws its country and day from hashes of ``(seed, i)``, and the
three normal draws of its flows from hashes of ``(seed, country, day)``, so
the table depends only on the seed and ``n``: never on partitioning, task
order or retries, and repeated (country, day) pairs carry equal flows.
Hashing is ``xxhash64``, a JVM expression inside whole-stage code
generation; normal draws use the Box-Muller transform of two hashed
uniforms. Running totals reuse the skew-safe running sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions import report_day
from epiframe.operators.timeseries import RUNNING_TOTALS, running_sums
from epiframe.schema import FLOWS

CALENDAR_START = "2020-01-01"
CALENDAR_DAYS = 1461

# The epidemic curve: four Gaussian waves (centre day, width, height), listed
# in time order, plus a yearly season of amplitude 2000.
WAVES = [(100, 5000, 10000), (300, 8000, 20000), (600, 10000, 15000), (900, 12000, 8000)]
SEASON_AMPLITUDE = 2000.0

MAX_DAILY_CASES = 1_000_000

GENERATED_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("country", T.StringType()),
     T.StructField("continent", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in [*FLOWS, *RUNNING_TOTALS]])
_TWO_53 = float(2**53)


def uniform(*parts: Column) -> Column:
    """A uniform draw in (0, 1) fixed by the hashed parts."""
    return (F.pmod(F.xxhash64(*parts), F.lit(2**53)).cast("double") + 0.5) / _TWO_53


def normal(mean: float, sd: float, *parts: Column) -> Column:
    """A normal draw fixed by the hashed parts (Box-Muller on two keyed uniforms)."""
    u1 = uniform(*parts, F.lit("u1"))
    u2 = uniform(*parts, F.lit("u2"))
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return F.lit(mean) + F.lit(sd) * z


def wave_curve(t: Column, waves=WAVES, season: float = SEASON_AMPLITUDE) -> Column:
    """Sum of Gaussian waves h * exp(-(t - c)^2 / w) plus season * sin(2 pi t / 365)."""
    curve = F.lit(season) * F.sin(2.0 * math.pi * t / 365.0)
    for centre, width, height in waves:
        curve = curve + F.lit(float(height)) * F.exp(-F.pow(t - F.lit(float(centre)), 2) / F.lit(float(width)))
    return curve


def indexed_geography(geography: DataFrame) -> DataFrame:
    """Geography rows numbered 0..k-1 by country_id, for uniform draws by index.

    The dimension is tiny, so the window without partition runs on a
    handful of rows.
    """
    w = Window.orderBy("country_id")
    return geography.select("country_id", "country", "continent", "factor").withColumn(
        "_idx", F.row_number().over(w) - 1)


def generate_flows(spark: SparkSession, geography: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """``n`` rows of (date, country, continent, flows), without running totals."""
    geo = indexed_geography(geography)
    k = geo.count()
    if k == 0:
        raise ValueError("geography is empty")
    ids = spark.range(n)
    s = F.lit(seed).cast("long")
    drawn = ids.select(
        F.floor(uniform(s, F.col("id"), F.lit("country")) * k).cast("long").alias("_idx"),
        F.floor(uniform(s, F.col("id"), F.lit("day")) * CALENDAR_DAYS).cast("int").alias("t"))
    rows = drawn.join(geo, "_idx")
    t = F.col("t").cast("double")
    key = [s, F.col("country"), F.col("t")]
    curve = wave_curve(t)
    cases = F.least(F.greatest(curve * normal(1.0, 0.2, *key, F.lit("cases")) * F.col("factor"), F.lit(0.0)),
                    F.lit(float(MAX_DAILY_CASES))).cast("long")
    death_rate = F.greatest(F.lit(0.01), 0.05 - t / 5000.0)
    recovery_rate = F.least(F.lit(0.98), 0.7 + t / 4000.0)
    return (rows.withColumn("new_cases", cases)
                .withColumn("new_deaths", (F.col("new_cases") * death_rate
                                           * normal(1.0, 0.1, *key, F.lit("deaths"))).cast("long"))
                .withColumn("new_recovered", (F.col("new_cases") * recovery_rate
                                              * normal(1.0, 0.1, *key, F.lit("recovered"))).cast("long"))
                .select(F.date_add(F.lit(CALENDAR_START).cast("date"), F.col("t")).alias("date"),
                        "country", "continent", *FLOWS))


def generate_observations(spark: SparkSession, geography: DataFrame, n: int = 100_000,
                          seed: int = 42) -> DataFrame:
    """The nine-column observations table with running totals per country.

    Totals accumulate over the whole output in (date, flows) order; rows
    equal in all of these take consecutive totals.
    """
    flows = generate_flows(spark, geography, n, seed)
    out = running_sums(flows, "country", "date", [*FLOWS, "continent"], RUNNING_TOTALS)
    return out.select("date", "country", "continent", *FLOWS, *RUNNING_TOTALS)


def daily_world_cases(obs: DataFrame) -> DataFrame:
    """World cases per day as (t, cases), t counted from the calendar start; input to curve fits."""
    day = report_day(obs)
    return (obs.where(day.isNotNull())
               .groupBy(F.datediff(day, F.lit(CALENDAR_START).cast("date")).alias("t"))
               .agg(F.sum("new_cases").alias("cases")))
