"""Dated level shifts: the best cut of a series into stretches with a level of their own."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.session import find_package

SHORTEST, PENALTY = 3, 3.0


def best_cuts(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Positions at which a new stretch begins, so that the total cost is the least possible.

    The cost is the squared distance of all values from the mean of their
    stretch, plus ``penalty * ln(n) * noise`` for each cut; ``noise`` is half
    the mean squared difference between neighbours.  Every stretch has at
    least ``shortest`` values.  The best cut of each beginning of the series is
    built from those of shorter ones.
    """
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return []
    scaled = values - values.mean()
    scaled = scaled / np.abs(scaled).max()  # the cuts do not depend on the scale, but overflow does
    per_cut = penalty * np.log(n) * (np.diff(scaled) ** 2).mean() / 2
    total, squares = (np.append(0, np.cumsum(x)) for x in (scaled, scaled ** 2))
    least, previous = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    least[0] = -per_cut
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        inside = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        cost = least[start] + np.maximum(inside, 0) + per_cut
        previous[end] = cost.argmin()
        least[end] = cost[previous[end]]
    cuts, at = [], int(previous[n])
    while at:
        cuts.append(at)
        at = int(previous[at])
    return cuts[::-1]


def level_shifts(series: DataFrame, keys: list[str], order: str = "period", value: str = "value") -> DataFrame:
    """``keys, month, level_before, level_after, change`` for every cut of every series; null values are passed over.

    A series is gathered into one row, so this is for series of periods, not of raw events.
    """
    find_package(series.sparkSession)
    rows = (series.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), F.col(value).cast("double").alias("value")))).alias("points")))

    @F.pandas_udf("array<struct<place int, level_before double, level_after double>>")
    def shifts(values: pd.Series) -> pd.Series:
        found = []
        for row in values:
            cuts = best_cuts(np.asarray(row, float))
            levels = [float(part.mean()) for part in np.split(np.asarray(row, float), cuts)]
            found.append([{"place": c, "level_before": a, "level_after": b} for c, a, b in zip(cuts, levels, levels[1:])])
        return pd.Series(found, dtype=object)

    return (rows.withColumn("shift", F.explode(shifts(F.col("points.value"))))
            .select(*keys, F.get(F.col("points.at"), F.col("shift.place")).alias("month"), "shift.level_before", "shift.level_after",
                    (F.col("shift.level_after") - F.col("shift.level_before")).alias("change")))
