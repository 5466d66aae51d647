"""Per-point signal timeline and per-series summary cards.

The timeline stacks every signal on a series: bands on all rows, momentum,
streak and baseline on finite rows.  The summary picks the latest finite
point of the viewed rows and reads it as verdicts, branch codes and a short
narrative.  Both work for any number of series at once (``keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.functions import stories, tones
from kpiwatch.functions.formats import format_signed_change, format_value
from kpiwatch.operators.bands import BOARD_MULTIPLIER, DEFAULT_WINDOW, add_signal_bands
from kpiwatch.operators.signals import SEASONAL_LAG, VALUES_NEEDED, add_baseline, add_momentum, add_streak
from kpiwatch.operators.views import last_n, view_size


def signal_frame(series: DataFrame, keys: list[str], order: str, value: str = "value",
                 window: int = DEFAULT_WINDOW, multiplier: float = BOARD_MULTIPLIER,
                 seasonal_lag: int = SEASONAL_LAG) -> DataFrame:
    """Bands, signal, momentum, streak and baseline for every row of every series.

    ``series`` needs ``keys..., order, value, direction``.
    """
    t = add_signal_bands(series, value, keys, order, window, multiplier)
    t = add_momentum(t, keys, order, value, seasonal_lag)
    t = add_streak(t, keys, order, value)
    return add_baseline(t, keys, order, value)


def caution_code(metric: Column, flag: Column) -> Column:
    """Data-caution code of a churn metric whose own flag is set."""
    return (F.when(flag & (metric == "customer_churn_rate"), "small_customer_base")
            .when(flag & (metric == "revenue_churn_rate"), "small_mrr_or_high_churn"))


def summarize(frame: DataFrame, keys: list[str], order: str, value: str = "value",
              view=None, caution_flag: str | None = None,
              period_name: str = "latest_month", also: tuple[str, ...] = ()) -> DataFrame:
    """One summary card per series from a ``signal_frame``.

    ``view`` keeps the last V rows (``None``/'all' = everything).  The streak
    and the previous change only look at viewed finite rows; the seasonal
    change and the baseline use all history up to the latest point.
    ``frame`` must also carry ``metric, direction, value_format`` and the
    optional boolean ``caution_flag`` column.  ``also`` names columns to add
    from the latest point.
    """
    viewed = last_n(frame, keys, order, view) if view_size(view) is not None else frame
    v = F.col(value)
    picked = ["signal", "previous_change", "seasonal_change", "streak", "baseline_status",
              "shift", "recent_average", "baseline_average"]
    flag = F.coalesce(F.col(caution_flag), F.lit(False)) if caution_flag else F.lit(False)
    metric_cols = [c for c in ("metric", "direction", "value_format", "metric_label_text")
                   if c not in keys]
    g = viewed.groupBy(*keys).agg(
        F.max_by(F.struct(F.col(order).alias("period"), v.alias("value"), flag.alias("flag"),
                          *[F.col(c) for c in dict.fromkeys([*picked, *also])]),
                 F.when(v.isNotNull(), F.col(order))).alias("L"),
        F.count(v).alias("n_view"),
        F.max(F.when(v.isNotNull(), flag)).alias("flagged_in_view"),
        *[F.first(c, ignorenulls=True).alias(c) for c in metric_cols],
    )
    ok = F.col("L.period").isNotNull()
    metric = F.col("metric")
    direction = F.col("direction")
    rng = tones.range_tone(F.col("L.signal"), direction)
    prev = F.when(F.col("n_view") >= 2, F.col("L.previous_change"))
    seas = F.col("L.seasonal_change")
    p_tone = tones.change_tone(prev, direction)
    s_tone = tones.change_tone(seas, direction)
    streak = F.when(ok, F.least(F.col("L.streak"), F.col("n_view").cast("int")))
    out = g.select(
        *keys, *[c for c in metric_cols if c in ("metric", "direction", "value_format", "metric_label_text")],
        F.when(ok, "ok").otherwise("no_data").alias("status"),
        F.col("L.period").alias(period_name),
        F.col("L.value").alias("latest_value"),
        F.when(ok, rng).alias("range_tone"),
        prev.alias("previous_change"),
        seas.alias("seasonal_change"),
        F.when(ok, tones.momentum_tone(p_tone, s_tone)).alias("momentum_tone"),
        streak.cast("int").alias("streak"),
        F.when(ok, tones.persistence_tone(streak, rng)).alias("persistence_tone"),
        F.col("L.baseline_status").alias("baseline_status"),
        F.col("L.shift").alias("baseline_shift"),
        F.when(ok, F.coalesce(caution_code(metric, F.col("L.flag")),
                              F.when(metric.isin(*stories.CHURN_METRICS)
                                     & F.coalesce(F.col("flagged_in_view"), F.lit(False)),
                                     "flagged_in_view"))).alias("caution"),
        F.when(ok, stories.range_code(metric, F.col("L.signal"), rng, F.col("L.value"))).alias("range_code"),
        F.when(ok, stories.momentum_code(p_tone, s_tone)).alias("momentum_code"),
        F.when(ok, stories.persistence_code(streak, rng)).alias("persistence_code"),
        F.when(ok, stories.baseline_code(metric, F.col("L.shift"), F.col("L.baseline_average"))).alias("baseline_code"),
        *[F.col(f"L.{c}").alias(c) for c in also],
        F.col("L.value").alias("_v"), F.col("L.recent_average").alias("_ra"),
        F.col("L.baseline_average").alias("_ba"),
    )
    fmt = F.coalesce(F.col("value_format"), F.lit("number"))
    label = F.col("metric_label_text") if "metric_label_text" in out.columns else None
    subject = stories.story_subject(metric, label)
    narrative = F.concat_ws(" ",
                            stories.range_sentence(F.col("range_code"), subject, format_value(F.col("_v"), fmt)),
                            stories.momentum_sentence(F.col("momentum_code"), subject),
                            stories.persistence_sentence(F.col("persistence_code"), subject, F.col("streak")),
                            stories.baseline_sentence(F.col("baseline_code"), subject,
                                                      format_value(F.col("_ra"), fmt),
                                                      format_value(F.col("_ba"), fmt),
                                                      format_signed_change(F.col("baseline_shift"), fmt), VALUES_NEEDED))
    no_data = F.concat(F.lit("No data for "), subject, F.lit(" in the selected view."))
    out = out.withColumn("narrative", F.when(F.col("status") == "ok", narrative).otherwise(no_data))
    return out.drop("_v", "_ra", "_ba")


SUMMARY_COLUMNS = [
    "metric", "status", "latest_month", "latest_value", "range_tone", "previous_change",
    "seasonal_change", "momentum_tone", "streak", "persistence_tone", "baseline_status",
    "baseline_shift", "caution", "range_code", "momentum_code", "persistence_code",
    "baseline_code", "narrative",
]
