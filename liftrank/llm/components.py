"""Connected components of a large graph, by spreading least labels and jumping along them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its least node.

    Each round takes the least label among a node and its neighbours, then the label of that label,
    so long chains shorten by half.  Labels only fall, so equal sums mean that none has changed.
    """
    ways = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = ways.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")).checkpoint()
    total = None
    while total != (total := labels.agg(F.sum(F.col("component").cast("decimal(20,0)"))).first()[0]):
        heard = ways.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        least = heard.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = least.join(further, "component").select("node", F.least("component", "next").alias("component")).checkpoint()
    return labels
