"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.llm.storage import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours, and itself, at its least neighbour."""
    if large:
        sides = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    moved = sides.join(least, "a")
    moved = moved.where("b > a") if large else moved
    own = least.select("a", F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(own).where("a <> b")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to exactly one centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("outer")).unionAll(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("outer")))
    roles = ends.groupBy("node").agg(F.sum("outer").alias("outer"), F.min("outer").alias("least"))
    return roles.where("outer > 1 OR (outer = 1 AND least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (a, b), both long.

    ``component`` is the smallest node reachable.  Alternating large-star and small-star
    steps shrink every component to a star within about log2(n) rounds; no step gathers a
    node's neighbours in one task.  Loops and repeated edges are allowed; an empty edge
    table gives an empty result.
    """
    current = edges.where("a <> b").select("a", "b")
    while True:
        current = saved(_star(_star(current, large=True), large=False).distinct(), "stars")
        if _only_stars(current):
            break
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
