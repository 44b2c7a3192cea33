"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) for every node of the links (a, b).

    Rounds hang each node's larger neighbours, then its smaller ones, below the
    smallest neighbour, until the links form stars around the smallest nodes.  The
    number of rounds grows with the logarithm of the longest path.  Each round is
    checkpointed.  Links of a node to itself and repeated links change nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        larger = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = larger.unionByName(least.where("least < high").select("high", F.col("least").alias("low"))).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        smaller = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = smaller.unionByName(least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
