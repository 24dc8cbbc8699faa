"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Rounds of star contraction: every node first hands its larger neighbours to its
    smallest neighbour, then its smaller ones, until each component is a star around
    its smallest node.  Rounds grow with the logarithm of the largest component.  Links
    stay distributed and are checkpointed each round; only their count and a
    checksum reach the driver.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    state = None
    while True:
        # Both directions, so that each node sees all its neighbours.
        both = edges.union(edges.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node's link to its own smallest neighbour is handed over by that neighbour's side.
        large = large.where("a <> b").distinct()
        small = large.join(smallest(large), "a")
        edges = small.select("a", F.col("m").alias("b")).union(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
