"""Connected components of an undirected edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, the component
    being its smallest node.

    Each round gives every node the smallest label among itself and its
    neighbours, then the label of that label, so chains shorten by doubling.
    A hub with very many edges costs one partial minimum per task, and the
    joins on it are ones that adaptive execution can split.  Labels are
    checkpointed every round; an empty edge table gives an empty result.
    """
    both = (edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near"))))
    labels = both.groupBy("node").agg(
        F.least("node", F.min("near")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("node").alias("near"), "component"), "near")
                .groupBy("node").agg(F.min("component").alias("least")))
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"),
            F.least("component", "least").alias("up"))
        up = labels.select(F.col("node").alias("up"), F.col("component").alias("top"))
        new = hooked.join(up, "up").select("node", "old", "top").checkpoint()
        if new.filter("old != top").isEmpty():
            return labels
        labels = new.select("node", F.col("top").alias("component"))
