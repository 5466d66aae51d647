"""Views over banded series: last-N cut and latest observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_VIEW = 18


def view_size(periods) -> int | None:
    """``None`` keeps everything ('all'); otherwise at least 1."""
    if periods is None or (isinstance(periods, str) and periods.strip().lower() == "all"):
        return None
    return max(1, int(periods))


def last_n(df: DataFrame, keys: list[str], order: str, periods=DEFAULT_VIEW) -> DataFrame:
    """Keep the ``periods`` latest rows of each series; bands must be computed before."""
    n = view_size(periods)
    if n is None:
        return df
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("__rk", F.row_number().over(w)).filter(F.col("__rk") <= n).drop("__rk")


def latest_observation(df: DataFrame, keys: list[str], order: str = "period",
                       value: str = "value") -> DataFrame:
    """Latest non-null point of each series and the one before it, or ``no_data``.

    One window over each series (non-null rows first, newest first) and a
    grouped pick on the same partitioning: a single shuffle.
    """
    v = F.col(value)
    w = Window.partitionBy(*keys).orderBy(v.isNull().asc(), F.col(order).desc())
    ranked = df.withColumn("__rk", F.when(v.isNotNull(), F.row_number().over(w)))
    g = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("__rk") == 1, F.col(order))).alias("latest_period"),
        F.max(F.when(F.col("__rk") == 1, v)).alias("latest_value"),
        F.max(F.when(F.col("__rk") == 2, F.col(order))).alias("previous_period"),
        F.max(F.when(F.col("__rk") == 2, v)).alias("previous_value"),
    )
    return g.select(*keys,
                    F.when(F.col("latest_period").isNull(), "no_data").otherwise("ok").alias("status"),
                    "latest_period", "latest_value", "previous_period", "previous_value")
