"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from toxlake.session import discard, freeze


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Every round each node takes the smallest label among itself and its
    neighbours, then the label of that label, so distances halve.  Labels are
    written to the shared folder after each round.  A node with very many
    edges costs one partial minimum per task.  Null ends are ignored.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = freeze(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = freeze(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        moved = freeze(step.join(jump, "label").select("node", "old", F.least("label", "further").alias("component")))
        changed = moved.where("component <> old").limit(1).count()
        discard(labels)
        labels = moved
        if not changed:
            discard(both)
            return moved.select("node", "component")
