"""Connected components of a graph held as an edge table.

Edges are rewired until each component is a star around its smallest node: in
turn, every node hands its larger neighbours, then its smaller ones, over to
the smallest node it knows. Paths halve with each round, and a table of edges
never grows. Each round is checkpointed to the shared folder, which cuts the
lineage and lets a lost executor be recovered from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchscope.sources.storage import shared_dir


def component_stars(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node with an edge to another one.

    ``component`` is the smallest node connected to it. Nodes may be of any type
    that sorts. Edges may be repeated and point either way; edges from a node to
    itself don't count.
    """
    shared_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        links = _smaller_handed_over(_larger_handed_over(links)).checkpoint()
    roots = links.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select("node", F.col("low").alias("component")).unionByName(roots)


def _larger_handed_over(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of all its neighbours and itself."""
    known = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = known.groupBy("node").agg(F.min("low").alias("least")).select(F.col("node").alias("low"), F.least("least", "node").alias("least"))
    return links.join(least, "low").select("node", F.col("least").alias("low")).distinct()


def _smaller_handed_over(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    others = links.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return others.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame, src: str = "src", dst: str = "dst", node: str = "node") -> DataFrame:
    """``(node, component)`` for every node, ``component`` being the smallest
    node connected to it. Nodes without edges are their own component.

    ``edges`` hold pairs of nodes (either direction); ``nodes`` hold every
    node once in column ``node``.
    """
    stars = component_stars(edges, src, dst)
    return nodes.select(F.col(node).alias("node")).join(stars, "node", "left").select(
        F.col("node").alias(node), F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
