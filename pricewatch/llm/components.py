"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import shared_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Link every neighbour ``v`` of each ``u``, and ``u`` itself, to the smallest of them.

    The minimum is aggregated before it is joined back, so a node with very many
    neighbours is split over tasks.
    """
    least = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return pairs.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Alternates two steps until nothing changes: larger neighbours of a node move to
    its smallest neighbour, then so do the smaller ones. That takes about as many
    rounds as the logarithm of the longest path. Each round is checkpointed, so a
    lost executor never replays more than one.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = _to_smallest(large.where("u <> v").distinct())
        small = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            moved.select("u", F.col("m").alias("v")))
        edges = small.where("u <> v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.withColumn("root", F.col("node")))
