"""Connected components of a graph that no task or driver holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.operators.sizing import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    near = edges.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return near.where("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node is tied to one node, which isn't tied on: then that is its component's smallest."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("centre"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("centre").alias("centre"))
    return nodes.where("tied > 1 OR (tied = 1 AND centre = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of `links` (columns a and b): the smallest node that it reaches.

    Alternates the two star steps of Kiveris et al. (2014) until every node
    is tied to its component's smallest.  A node with very many links is
    reduced by partial aggregation and joined in split partitions.  Links of
    a node to itself or to null are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        if _settled(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
