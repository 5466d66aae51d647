"""Momentum, persistence and baseline-shift signals over series.

These signals count *finite rows* only: a gap pushes "previous" and "last
year" further back.  Instead of filtering and joining back, the series window
is partitioned by ``value IS NULL`` as well, so non-null rows see only each
other and NULL rows keep their place with NULL figures -- one shuffle, no
self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECENT_ROWS = 3
BASELINE_ROWS = 12
VALUES_NEEDED = RECENT_ROWS + BASELINE_ROWS
SEASONAL_LAG = 12


def finite_window(keys: list[str], order: str, value: str = "value") -> Window:
    return Window.partitionBy(*keys, F.col(value).isNull()).orderBy(order)


def direction_sign(direction: Column) -> Column:
    """-1 when lower is better, +1 otherwise."""
    return F.when(F.lower(F.trim(direction)) == "lower", F.lit(-1)).otherwise(F.lit(1))


def add_momentum(df: DataFrame, keys: list[str], order: str, value: str = "value",
                 seasonal_lag: int = SEASONAL_LAG) -> DataFrame:
    """``previous_change`` and ``seasonal_change``: differences with earlier finite values."""
    wf = finite_window(keys, order, value)
    v = F.col(value)
    return df.withColumns({
        "previous_change": v - F.lag(v, 1).over(wf),
        "seasonal_change": v - F.lag(v, seasonal_lag).over(wf),
    })


def add_streak(df: DataFrame, keys: list[str], order: str, value: str = "value",
               signal: str = "signal") -> DataFrame:
    """Consecutive out-of-band finite rows ending at each row (either side counts).

    NULL for a NULL value.  ``rn - (row number of the last in-band row)``.
    """
    wf = finite_window(keys, order, value)
    running = wf.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alert = F.col(signal).isin("above_band", "below_band")
    rn = F.row_number().over(wf)
    df = df.withColumn("__rn", rn)
    last_calm = F.max(F.when(~alert, F.col("__rn"))).over(running)
    return (df.withColumn("streak", F.when(F.col(value).isNotNull(),
                                           (F.col("__rn") - F.coalesce(last_calm, F.lit(0))).cast("int")))
            .drop("__rn"))


def add_baseline(df: DataFrame, keys: list[str], order: str, value: str = "value",
                 direction: str = "direction") -> DataFrame:
    """Baseline shift: the last 3 finite values against the 12 before them.

    Adds ``recent_average, baseline_average, shift, threshold,
    baseline_status, baseline_tone``.  Needs 15 finite rows; fewer gives
    ``insufficient_history`` with NULL figures; NULL rows get NULL everywhere.
    A shift is structural when ``|shift| > max(1.5 sd, 0.05 |baseline|, 1e-4)``;
    its status is ``positive`` when it is good for the business.
    """
    wf = finite_window(keys, order, value)
    recent_w = wf.rowsBetween(-(RECENT_ROWS - 1), Window.currentRow)
    base_w = wf.rowsBetween(-(VALUES_NEEDED - 1), -RECENT_ROWS)
    v = F.col(value)
    ready = v.isNotNull() & (F.row_number().over(wf) >= VALUES_NEEDED)
    df = df.withColumns({
        "recent_average": F.when(ready, F.avg(v).over(recent_w)),
        "baseline_average": F.when(ready, F.avg(v).over(base_w)),
        "__sd": F.when(ready, F.stddev_samp(v).over(base_w)),
    })
    shift = F.col("recent_average") - F.col("baseline_average")
    df = df.withColumn("shift", shift).withColumn(
        "threshold", F.when(ready, F.greatest(F.lit(1.5) * F.col("__sd"),
                                              F.lit(0.05) * F.abs(F.col("baseline_average")),
                                              F.lit(0.0001))))
    good = F.col("shift") * direction_sign(F.col(direction)) > 0
    status = (F.when(v.isNull(), F.lit(None))
              .when(F.col("shift").isNull(), "insufficient_history")
              .when(F.abs(F.col("shift")) <= F.col("threshold"), "none")
              .when(good, "positive").otherwise("negative"))
    tone = (F.when(status == "positive", "opportunity").when(status == "negative", "risk")
            .when(status.isNotNull(), "normal"))
    return df.withColumns({"baseline_status": status, "baseline_tone": tone}).drop("__sd")


def baseline_segments(df: DataFrame, keys: list[str], order: str, direction: str = "direction") -> DataFrame:
    """Adjacent rows (NULL rows included) that both have a shift: mean shift and whether it is favourable."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev_shift = F.lag("shift").over(w)
    prev_period = F.lag(order).over(w)
    out = df.withColumns({"__ps": prev_shift, "previous_period": prev_period})
    out = out.filter(F.col("shift").isNotNull() & F.col("__ps").isNotNull())
    mean_shift = (F.col("shift") + F.col("__ps")) / 2
    return out.select(*keys, order, "previous_period", mean_shift.alias("mean_shift"),
                      (mean_shift * direction_sign(F.col(direction)) > 0).alias("favourable"))
