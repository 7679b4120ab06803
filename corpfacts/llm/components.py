"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpfacts.llm.jobs import stored


def _priority(node, step: int):
    """Order in which nodes absorb their neighbours: by id first, then at random."""
    return node if step == 0 else F.xxhash64(node, F.lit(step))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, longs).

    ``component`` is the smallest node that can be reached.  Each step merges every
    node into its neighbour of lowest priority and keeps the links between merged
    nodes, which shrinks the graph by a constant factor; links and labels stay in
    stored tables and never reach the driver.  Self-links and links with a null are
    ignored; without links the result is empty.
    """
    def between(first, second) -> DataFrame:
        return (joined.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
                .where("a < b").distinct())

    joined = links
    links, labels, step = stored(between(F.col("a"), F.col("b")), "links"), None, 0
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
        nearest = F.min(F.struct(_priority(F.col("other"), step).alias("order"), "other"))
        merged = stored(
            ends.groupBy("node").agg(nearest.alias("best"))
            .select("node", F.when(F.col("best.order") < _priority(F.col("node"), step),
                                   F.col("best.other")).otherwise(F.col("node")).alias("into")),
            "merged-nodes")
        if labels is None:
            labels = merged.withColumnRenamed("into", "component")
        else:
            labels = stored(
                labels.join(merged.toDF("component", "into"), "component", "left")
                .select("node", F.coalesce("into", "component").alias("component")),
                "component-labels")
        joined = (links.join(merged.toDF("a", "a_into"), "a")
                  .join(merged.toDF("b", "b_into"), "b"))
        links = stored(between(F.col("a_into"), F.col("b_into")), "links")
        step += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = stored(labels.groupBy("component").agg(F.min("node").alias("smallest")),
                      "component-names")
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
