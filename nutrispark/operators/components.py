"""Connected components by minimum-label propagation with pointer jumping over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrispark.sources.store import discard, materialize


def connected_components(nodes: DataFrame | None, edges: DataFrame, passes: int | None = None) -> DataFrame:
    """Label every node with the smallest node id reachable from it: ``id, component``.

    ``nodes(id)`` names nodes that may have no edge and then stand alone; without it only the
    ends of edges are labelled. ``edges(src, dst)`` are undirected. Each pass takes the smallest
    label among a node's neighbours and then the label of that label, so long chains shorten
    quickly; it runs until no label changes. Labels are written to the shared checkpoint folder
    after each pass, which cuts the lineage and survives the loss of an executor. After ``passes``
    passes it stops early: nodes with equal labels are then connected, but not all connected nodes have
    equal labels yet.
    """
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both = materialize(both, "edges")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                         .select("id", F.least("id", "low").alias("component")), "components")
    done = 0
    while done != passes:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("low")))
        nearest = labels.join(near, "id").select("id", "component", F.least("component", "low").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("component").alias("lower"))
        update = materialize(nearest.join(jump, "low").select(
            "id", F.col("lower").alias("component"), (F.col("lower") != F.col("component")).alias("changed")), "components")
        discard(labels)
        labels, done = update, done + 1
        if labels.where("changed").isEmpty():
            break
    discard(both)
    labels = labels.select("id", "component")
    if nodes is None:
        return labels
    return (nodes.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
