"""Connected components of a link table, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Columns node and label, the smallest node it is linked with in any number of steps.

    Takes columns a and b. Each round takes the smallest label among a node's
    neighbours and then the label of that label, so chains shrink by half or
    more. Only nodes with links appear. State is checkpointed each round.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("near"))).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("near")).alias("label")).checkpoint()
    while True:
        of_near = labels.select(F.col("node").alias("near"), F.col("label").alias("near_label"))
        heard = both.join(of_near, "near").groupBy("node").agg(F.min("near_label").alias("heard"))
        lower = (labels.join(heard, "node")
                 .select("node", F.col("label").alias("old"), F.least("label", "heard").alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = lower.join(jump, "label").select("node", "old", F.least("label", "further").alias("label")).checkpoint()
        labels = new.select("node", "label")
        if new.filter(F.col("old") != F.col("label")).isEmpty():
            return labels
