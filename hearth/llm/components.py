"""Connected components of a graph of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every linked node: columns node and root (the smallest node reachable).

    ``edges`` has two columns of one ordered type, in any direction; repeats and
    loops do no harm, edges with a null end are ignored.  Each round hangs every
    node's larger neighbours below its smallest neighbour, then flattens; the
    number of rounds grows with the logarithm of the longest chain.  Edges are
    written to the checkpoint folder after each round.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((a != b)).distinct().checkpoint()
    before = None
    while True:
        n = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if n == before:
            return _with_roots(links)
        before = n
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(least, "u")
        down = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = down.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()


def _with_roots(links: DataFrame) -> DataFrame:
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
