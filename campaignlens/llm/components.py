"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  What remains
    is one star per component.  Each step is a minimum per node, combined
    before the shuffle, and a join whose large partitions Spark can split, so a
    node with very many links does not hold up one task.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct(), "edges")
    while not all_stars(edges):
        both = edges.union(edges.select("v", "u"))
        lowest = materialize(both.groupBy("u").agg(F.min("v").alias("low")).selectExpr(
            "u", "least(u, low) as low"), "lowest")
        edges = materialize(both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                            .distinct(), "edges")
        lowest = materialize(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        joined = edges.join(lowest, "u")
        edges = materialize(joined.select("u", "low").union(joined.where("v != low").select("v", "low"))
                            .toDF("u", "v").distinct(), "edges")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)


def all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge down to a node that has none."""
    roles = edges.selectExpr("u as node", "1 as down", "0 as up").union(edges.selectExpr("v", "0", "1"))
    return roles.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where(
        "down > 1 or down = 1 and up = 1").isEmpty()
