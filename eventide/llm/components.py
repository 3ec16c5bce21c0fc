"""Connected components of a table of links, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (columns ``a`` and ``b``).

    A component is named by its smallest node. In each round every node takes the smallest
    label among itself and its neighbours, then the label of that label's own node, so that
    long chains shrink by more than half. Links and labels stay distributed; each round ends
    in a stored table, and the driver only sees how many labels changed.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("beyond"))
        after = stored(nearer.join(jump, "step", "left").select(
            "node", "old", F.least("step", F.coalesce("beyond", "step")).alias("component")))
        labels = after.select("node", "component")
        if not after.where("old <> component").limit(1).count():
            return labels
