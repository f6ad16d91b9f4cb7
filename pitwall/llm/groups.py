"""Connected components of links between documents, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import cut


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every linked node but the roots.

    ``links`` has two columns of longs. Rounds of two steps hang each node's neighbours on the smallest
    one, first those above it and then those below, until nothing changes; long chains halve each round.
    Only counts reach the driver.
    """
    a, b = links.columns
    edges = cut(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        above = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = above.groupBy("node").agg(F.min("root").alias("least"))
        below = above.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = cut(below.union(least).distinct())
        if (now := _state(edges)) == before:
            break
        before = now
    return edges
