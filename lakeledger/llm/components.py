"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.plans.store import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: bigint); component is its smallest node.

    Each round moves every node's larger neighbours to its smallest one, then its
    smaller ones, until each component is a star. Rounds grow with the logarithm of the
    longest path.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u <> v").distinct(), "component-edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        wide = wide.where("u <> v").distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(least, "u")
        near = near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(near.select("u", "m"))
        edges = stage(near.where("u <> v").distinct(), "component-edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def merge_components(known: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``known`` (node, component) after more links (a, b) between any nodes.

    Only links between components are followed, so the work depends on what is new.
    """
    of = lambda end: known.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("a_in", "a").alias("a"), F.coalesce("b_in", "b").alias("b"))
    moved = connected_components(between)
    to = moved.select(F.col("node").alias("component"), F.col("component").alias("to"))
    kept = known.join(to, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return stage(kept.union(moved.join(known, "node", "left_anti").select("node", "component")), "components")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, which has none itself, or is such a smallest node."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("down").alias("down"), F.sum("up").alias("up"))
    return sums.where("down > 1 or (down > 0 and up > 0)").isEmpty()
