"""Connected components of a table of links, as alternating star operations on edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(edges: DataFrame, at_larger: bool) -> DataFrame:
    """Point the neighbours of every node u at the least node m among them and u itself.

    ``at_larger`` moves the neighbours above u only, otherwise u and those below it.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    near = both if at_larger else both.where("v < u")
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = near.join(least, "u")
    if at_larger:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: node, root.

    ``links`` has the columns a and b. The number of rounds grows with the logarithm of the longest
    path; only counts and checksums reach the driver.
    """
    edges, state = links.select("a", "b").where("a <> b").distinct().checkpoint(), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        edges = _to_least(_to_least(edges, at_larger=True), at_larger=False).checkpoint()
