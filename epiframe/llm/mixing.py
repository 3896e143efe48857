"""Draw a mix of whole documents that gives each source its target weight.

A source that should give 1.3 times its words takes every document once and a
further 0.3 of them. Which ones is settled by pivotal rounding: two documents
with fractional copies meet, one hands as much of its share to the other as
fits, in a random direction that keeps both expectations, and one of them is
then whole. Because shares are handed over in words, the source's total never
changes until one last document per source is rounded; one other then makes up
for most of what that adds or leaves out.

Documents meet in small groups spread over the cluster, and the one left over
from each group meets the others in the next round, until one is left per
source. A source with most of the rows only has more groups.

Null texts have no words and are never counted; a null source is a source of
its own. Rows equal in doc_id, source and text share their fate. The draw
depends on the rows and the seed alone, so reruns agree.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiframe.llm.line_quality import words_of
from epiframe.llm.rows import keyed
from epiframe.session import run_dir

GROUP_ROWS = 20_000
GROUPS_PER_MERGE = 256
SHARE_FIELDS = "source string, _id bigint, _hash bigint, words bigint, share double, bucket bigint"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source from columns source and source_size (one row per source).

    Sources, ordered by code point with null last, take the weights in turn and
    share ``total`` times all words. None gets more than ``most`` times its own
    words; the excess goes to the others by weight.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double")
    every = W.partitionBy(F.lit(0))
    by_room = every.orderBy("room", F.col("source").asc_nulls_last())
    wanted = F.sum("source_size").over(every) * total
    full_first = by_room.rowsBetween(W.unboundedPreceding, -1)
    onward = by_room.rowsBetween(W.currentRow, W.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most).withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("level", (wanted - F.coalesce(F.sum("cap").over(full_first), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("full", F.col("level") >= F.col("room"))
        .withColumn("level", (wanted - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every))
                    / F.nullif(F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(every), F.lit(0.0)))
        .select("source", "source_size",
                F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def settle(words: np.ndarray, share: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Pivotal rounding of ``share`` in [0, 1], keeping ``sum(words * share)``; at most one stays fractional."""
    out = share.copy()
    held = -1
    for k in range(len(out)):
        if not 1e-12 < out[k] < 1 - 1e-12:
            out[k] = round(out[k])
            continue
        if held < 0:
            held = k
            continue
        up = min(words[held] * (1 - out[held]), words[k] * out[k])
        down = min(words[held] * out[held], words[k] * (1 - out[k]))
        moved = up if draws[k] * (up + down) < down else -down
        out[held] += moved / words[held]
        out[k] -= moved / words[k]
        for j in (held, k):
            if abs(out[j] - round(out[j])) < 1e-9:
                out[j] = round(out[j])
        if 0 < out[k] < 1:
            held = k
        elif not 0 < out[held] < 1:
            held = -1
    return out


def close(words: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Round the last fractional share, and turn over the one document that best makes up for it."""
    out = share.copy()
    for k in np.flatnonzero((out > 0) & (out < 1)):
        owed = words[k] * (out[k] - round(out[k]))
        out[k] = round(out[k])
        change = np.where(out == 1, -words, words)
        best = np.argmin(np.abs(owed - change))
        if abs(owed - change[best]) < abs(owed):
            out[best] = 1 - out[best]
    return out


def _round_groups(shares: DataFrame, seed: int, last: bool) -> DataFrame:
    def work(group):
        group = group.sort_values(["_hash", "_id"], kind="stable")
        rng = np.random.default_rng([seed, len(group), int(group["_hash"].iloc[0]) & 0xFFFFFFFF])
        words, share = group["words"].to_numpy(float), group["share"].to_numpy(float)
        exact = share.max() == 0  # the source's target needs no fraction of any document
        share = settle(words, share, rng.random(len(group)))
        group["share"] = close(words, share) if last and not exact else share
        return group

    return shares.groupBy("source", "bucket").applyInPandas(work, SHARE_FIELDS)


def mix(docs: DataFrame, seed: int = 7, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5,
        most: float = 2.0) -> DataFrame:
    """Per document key: size, source_size, target and ``copies``, how often the mix takes it.

    Takes columns doc_id, source and text; returns one row per row of ``docs``
    with ``_id``, ``_hash``, doc_id and source.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "mix")
    sized = keyed(docs, "source", "text").select(
        "_id", "_hash", "doc_id", "source", F.size(words_of(F.col("text"))).cast("bigint").alias("size"))
    sized.write.parquet(f"{path}/sizes")
    sized = spark.read.parquet(f"{path}/sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, most)
    targets.write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets").withColumn(
        "ratio", F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)))
    ratios = targets.select(F.col("source").alias("of_source"), "source_size", "target", "ratio")
    same = F.col("source").eqNullSafe(F.col("of_source"))

    groups = max(1, math.ceil(sized.count() / GROUP_ROWS))
    units = (sized.filter("size > 0").groupBy("source", "_id", "_hash").agg(F.sum("size").alias("words"))
             .join(ratios, same)
             .select("source", "_id", "_hash", "words", (F.col("ratio") - F.floor("ratio")).alias("share"),
                     F.pmod(F.xxhash64("_id", "_hash"), F.lit(groups)).alias("bucket")))
    left = _round_groups(units, seed, groups == 1)
    settled = []
    for step in range(100):
        left.write.parquet(f"{path}/round{step}")
        done = spark.read.parquet(f"{path}/round{step}")
        settled.append(done.filter("share = 0 OR share = 1"))
        left = done.filter("share > 0 AND share < 1")
        if groups == 1:
            break
        groups = math.ceil(groups / GROUPS_PER_MERGE)
        left = _round_groups(left.withColumn("bucket", F.pmod("bucket", F.lit(groups))), seed + step + 1,
                             groups == 1)
    extra = settled[0]
    for part in settled[1:]:
        extra = extra.unionByName(part)
    extra = extra.filter("share = 1").select(F.col("_id").alias("i"), F.col("_hash").alias("h"), F.lit(1).alias("extra"))
    return (sized.join(ratios, same).join(extra, (F.col("_id") == F.col("i")) & (F.col("_hash") == F.col("h")), "left")
            .select("_id", "_hash", "doc_id", "source", "size", "source_size", "target",
                    (F.floor("ratio") + F.coalesce("extra", F.lit(0))).cast("bigint").alias("copies")))
