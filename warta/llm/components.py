"""Connected components of large graphs by alternating star contractions.

Every node links to the smallest node it knows, first among its larger
neighbours, then among its smaller ones.  Both steps keep the components and
need one aggregation and one join; the number of rounds grows with the
logarithm of the graph.  No neighbourhood is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.llm.common import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("m").alias("a"), "b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    return (edges.join(least, "b").where("a != m").select(F.col("m").alias("a"), F.col("a").alias("b"))
            .union(least.select(F.col("m").alias("a"), "b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b).

    ``component`` is the smallest node that can be reached.  Loops, repeated
    edges and either direction are fine; a null end drops the edge.
    """
    edges = checkpointed(edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    state = None
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        # A star's centre is never the outer end of another edge.
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct())
