"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credkit.sources.storage import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Nodes take the smallest label among their neighbours and that label's own
    label, until nothing changes; every round is a written table.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).where("a != b").distinct()
    both = checkpointed(both)
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("jump"))
        moved = (
            labels.join(near, F.col("node") == F.col("a"))
            .join(jump, F.col("component") == F.col("at"))
            .select("node", F.least("component", "near", "jump").alias("new"), "component")
        )
        moved = checkpointed(moved)
        labels = moved.select("node", F.col("new").alias("component"))
        if not moved.where("new < component").limit(1).count():
            return labels
