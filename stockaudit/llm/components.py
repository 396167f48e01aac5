"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.functions.joins import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``
    (``a``, ``b``). Each round takes the smallest label among the neighbours and
    then the label of that label, so long paths halve. Labels are checkpointed,
    and only a count of changes reaches the driver."""
    both = materialize(edges.union(edges.select("b", "a")).filter("a != b").distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("component")
    ))
    while True:
        offered = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("offer"))
        )
        nearer = labels.join(offered, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("near")
        )
        jumps = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = materialize(
            nearer.join(jumps, "near").select("node", "before", F.least("near", "far").alias("component"))
        )
        labels = moved.select("node", "component")
        if moved.filter("component != before").isEmpty():
            return labels
