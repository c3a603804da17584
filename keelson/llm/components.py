"""Connected components of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import written


def _towards_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with the least neighbour of each u, or u itself."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least.withColumn("m", F.least("m", "u")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), component being
    the least node reachable.

    Each round points every node's larger neighbours at its least neighbour,
    then every node's smaller ones; links shrink to stars within a number of
    rounds that follows the logarithm of the longest path. Only links move,
    never whole neighbour lists.
    """
    edges = written(links.filter("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _towards_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _towards_least(large)
        edges = written(small.select("u", F.col("m").alias("v")).union(
            small.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
