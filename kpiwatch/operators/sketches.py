"""Approximate distinct accounts per month, from sketches of month ranges.

The ranges form a binary tree over the months: a leaf is a month, and each
node covers the months of its two children.  A stay from ``s`` up to ``e`` is a
union of a few nodes (two a level at most), and a month lies in one node of
each level.  So every stay enters a few sketches, whatever its length, and
every month merges a few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.functions.dates import month_index
from kpiwatch.session import materialize

#: Levels above the months, which are numbered from year 0: room for 5,461 years.
LEVELS = 16


def covering_nodes(start: Column, end: Column) -> Column:
    """The nodes ``(level, node)`` whose months are those from ``start`` up to, but not including, ``end``."""
    nodes = []
    for level in range(LEVELS):
        size = 1 << level
        left, right = F.floor((start + size - 1) / size), F.floor(end / size)
        odd_left, odd_right = left % 2 == 1, right % 2 == 1
        node = lambda at: F.struct(F.lit(level).alias("level"), at.cast("long").alias("node"))
        nodes += [F.when(odd_left & (left < right), node(left)),
                  F.when(odd_right & (left + F.when(odd_left, 1).otherwise(0) < right), node(right - 1))]
    return F.filter(F.array(*nodes), lambda x: x.isNotNull())


def approximate_customers(spark: SparkSession, stays: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``month``, ``approx_active_customers`` and ``approx_new_customers`` from stays ``(account_id, s, e)``.

    A stay counts as active from ``s`` until before ``e`` (null: open), and as
    new in ``s``.  Months run from the first start to the last start or end.
    Account ids enter sketches where they are read; only the sketches, a few
    hundred of 16 KB each, are shuffled.  The error is about 0.8%.
    """
    first, end = month_index(F.col("s")), F.coalesce(month_index(F.col("e")), F.lit((1 << LEVELS) - 1))
    live = F.col("s").isNotNull() & (F.col("e").isNull() | (F.col("e") > F.col("s")))
    started = F.struct(F.lit(-1).alias("level"), first.cast("long").alias("node"))
    nodes = F.concat(F.array(started), F.when(live, covering_nodes(first, end)).otherwise(F.array().cast("array<struct<level int, node bigint>>")))
    sketches = materialize(stays.select("account_id", "s", "e", F.inline(nodes)).groupBy("level", "node").agg(
        F.hll_sketch_agg("account_id", lg_config_k).alias("sketch"), F.count("account_id").alias("accounts"),
        F.min("s").alias("lo"), F.greatest(F.max("s"), F.max("e")).alias("hi")))
    lo, hi = sketches.select(F.min("lo")).scalar(), sketches.select(F.max("hi")).scalar()
    months = spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    at = month_index(F.col("month")).cast("long")
    above = F.array(F.struct(F.lit(-1).alias("level"), at.alias("node")),
                    *[F.struct(F.lit(level).alias("level"), F.shiftright(at, level).alias("node")) for level in range(LEVELS)])
    merged = (months.select("month", F.inline(above)).join(sketches.where("accounts > 0"), ["level", "node"])
              .groupBy("month", (F.col("level") < 0).alias("new"))
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")))
    count = lambda which: F.coalesce(F.max(F.when(which, F.col("customers"))), F.lit(0)).cast("long")
    return months.join(merged, "month", "left").groupBy("month").agg(
        count(~F.col("new")).alias("approx_active_customers"), count(F.col("new")).alias("approx_new_customers"))
