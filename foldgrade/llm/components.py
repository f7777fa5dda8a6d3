"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldgrade.session import stored


def fingerprint(edges: DataFrame) -> Row:
    """Number and combined hash of distinct links: equal for equal sets of links."""
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (columns a, b); a component is named by its smallest node.

    Every round links each node's neighbours to the smallest of them, first
    upwards and then downwards, until each component is a star; the rounds grow
    with the logarithm of a component's size."""
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .where("node != component").distinct(), "links")
    before = fingerprint(edges)
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        large = (both.join(least, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.least("least", "node").alias("component")).distinct())
        lower = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(lower, "node")
        after = stored(small.select("node", F.col("least").alias("component"))
                       .union(small.where("component != least").select("component", "least")).distinct(), "links")
        now = fingerprint(after)
        if now == before:
            return after
        edges, before = after, now
