"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpointed


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node hangs on one root and no root hangs on another."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).union(
        edges.select("lo", F.lit(0), F.lit(1)))
    open_nodes = ends.groupBy("node").agg(F.sum("as_hi").alias("as_hi"), F.max("as_lo").alias("as_lo")).filter(
        "as_hi > 1 or (as_hi = 1 and as_lo = 1)")
    return open_nodes.isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node of ``links``; component is its least node.

    Each round hangs all larger neighbours of a node on the least node near it,
    then all smaller ones, until only stars remain. A hub costs one aggregate
    and a join that adaptive execution can split. Self-links and nulls are
    ignored; an empty link table gives an empty result. Every round is
    checkpointed, so a lost executor repeats one round at most.
    """
    a, b = F.col(left), F.col(right)
    edges = checkpointed(links.filter(a != b).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    while not _is_star_forest(edges):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = checkpointed(small.union(least).distinct())
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
