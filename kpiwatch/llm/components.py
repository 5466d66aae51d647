"""Connected components of a link table, by alternating star steps.

Each step points nodes at the smallest neighbour seen so far.  A node's
neighbours are never gathered: their minimum is aggregated, which combines
before the shuffle, and joined back, which Spark splits where keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.tables import saved


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``); the root is the smallest node.

    Links may repeat or point to their own node; those with a null are left
    out.  Without links the result is empty.
    """
    ends = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    stars = saved(ends.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    before, state = None, _state(stars)
    while state != before:
        # Every larger neighbour of a node points at the node's smallest one.
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # A node and its smaller neighbours point at the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, state = state, _state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct())
