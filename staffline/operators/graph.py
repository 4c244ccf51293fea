"""Connected components of records linked in pairs or through shared keys.

Each round points every node at its smallest neighbour, follows that pointer once more, and replaces
the links' ends by the nodes they now point at. Links inside one component vanish, so the graph
shrinks by a large factor a round, long chains included, and the rounds end when no link is left.

Hot nodes and keys are safe: minima are aggregated inside each task before the shuffle, and every
table joined back is written first, so both sides are shuffled for that join alone and adaptive
execution can split a key that many rows share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.workspace import spooled


def _followed(nodes: DataFrame, column: str, up: DataFrame) -> DataFrame:
    """Replace ``column`` by the node it points at, where it points anywhere."""
    step = up.select(F.col("node").alias("_from"), F.col("up").alias("_to"))
    return nodes.join(step, F.col(column) == F.col("_from"), "left").withColumn(
        column, F.coalesce("_to", column)).drop("_from", "_to")


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with the smallest node of its component.

    Returns (node, component), one row per linked node; NULL ends and self-links link nothing.
    """
    links = spooled(pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = spooled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).withColumn(
            "up", F.least("node", "up")), "components")
        up = spooled(_followed(up, "up", up), "components")
        labels = up if labels is None else spooled(_followed(labels, "up", up), "components")
        ends = _followed(_followed(links, "a", up), "b", up).filter("a <> b")
        links = spooled(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    return labels.select("node", F.col("up").alias("component"))


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node id in its component.

    ``edges`` holds (node, key) links; NULL keys link nothing. Nodes are expected to be
    listed with at least one edge; isolated nodes are the caller's to add. Returns
    (node, component).
    """
    links = spooled(edges.filter(F.col(key).isNotNull()).select(F.col(node).alias("b"), F.col(key).alias("key")).distinct(), "components")
    hubs = spooled(links.groupBy("key").agg(F.min("b").alias("a")), "components")
    labels = components_of_pairs(links.join(hubs, "key").select("a", "b"))
    return links.select(F.col("b").alias(node)).distinct().join(labels.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias("component"))
