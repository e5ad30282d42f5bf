"""Connected components of a graph held in a DataFrame.

Edges are rewired towards the smallest id in sight until every component is a
star around its smallest id. Only edges move, never a whole component, and
each round ends in a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every end of the edges ``a``, ``b``.

    Repeated edges and loops are harmless; an empty input gives an empty result.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = edges.select(high, low).distinct().checkpoint()
    before = None
    while True:
        # Every neighbour above an id moves to the smallest neighbour of that id.
        both = stars.select(F.col("high").alias("id"), F.col("low").alias("other")).union(stars.select("low", "high"))
        smallest = both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("m"))
        moved = both.where(F.col("other") > F.col("id")).join(smallest, "id").select(F.col("other").alias("high"), F.col("m").alias("low"))
        moved = moved.distinct()
        # Every neighbour below an id, and the id, move to the smallest of them.
        smallest = moved.groupBy("high").agg(F.min("low").alias("m"))
        joined = moved.join(smallest, "high")
        stars = (joined.select(F.col("low").alias("high"), F.col("m").alias("low")).where(F.col("high") > F.col("low"))
                 .union(smallest.select("high", F.col("m").alias("low"))).distinct().checkpoint())
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_000_007)).first())
        if now == before:
            break
        before = now
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct()).distinct()
