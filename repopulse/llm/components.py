"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.tables import Workspace, narrow_side


def _lowest(edges: DataFrame, work: Workspace) -> DataFrame:
    """The lowest neighbour of each left node. Stored, so a node with very many edges can be split in the join."""
    return narrow_side(work.save(edges.groupBy("a").agg(F.min("b").alias("m"))))


def _large_star(edges: DataFrame, work: Workspace) -> DataFrame:
    """Link every higher neighbour of a node to the lowest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = _lowest(both, work).withColumn("m", F.least("a", "m"))
    return both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame, work: Workspace) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    lowest = _lowest(edges, work)
    moved = edges.join(lowest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether all edges form stars: one edge for each left node, and none from a centre."""
    centres = edges.select(F.col("b").alias("centre")).distinct()
    return edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).join(centres, F.col("a") == F.col("centre"), "left").filter("n > 1 or centre is not null").isEmpty()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node with an edge; the component is its lowest node.

    ``edges`` has columns a and b of one comparable type, in either order; self-links and
    repeats do no harm, rows with a null are no edges. Runs until only stars are left.
    """
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a").isNotNull() & F.col("b").isNotNull()).alias("whole"))
    edges = work.save(ends.filter("whole and a != b").select("a", "b").distinct())
    while not _settled(edges):
        edges = work.save(_small_star(work.save(_large_star(edges, work)), work))
    heads = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return work.save(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(heads))
