"""Signal jobs on the KPI table: band runs, the board, timelines, summaries and events."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kpiwatch.functions.dates import month_distance
from kpiwatch.operators import events as ev
from kpiwatch.operators.common import null_safe_join
from kpiwatch.operators.bands import (
    BOARD_MULTIPLIER, DEFAULT_MULTIPLIER, DEFAULT_WINDOW, FREQUENCY_WINDOWS, PRESET_SCENARIOS,
    add_signal_bands, signal_counts, sweep_scenarios,
)
from kpiwatch.operators.kpis import KPI_COLUMNS, SIGNAL_METRICS, kpi_long_form, kpi_table
from kpiwatch.operators.summary import SUMMARY_COLUMNS, signal_frame, summarize
from kpiwatch.operators.views import last_n, view_size
from kpiwatch.plans import kpi_reports
from kpiwatch.plans.tenant_signals import scenario_normalize
from kpiwatch.session import materialize
from kpiwatch.sources.editions import current_edition, publish
from kpiwatch.sources.tables import read_table

BAND_COLUMNS = ["center", "upper", "lower", "signal"]
PRESETS = [(sid, k) for sid, _, k in PRESET_SCENARIOS]


def metric_band_run(spark: SparkSession, data_dir: str, metric: str = "mrr",
                    window: int = DEFAULT_WINDOW, multiplier: float = DEFAULT_MULTIPLIER) -> DataFrame:
    """KPI table plus rolling bands on one numeric KPI column (``<metric>_center_band`` ...).

    The band window runs over the month spine of the whole business, a
    calendar-sized series, so it is evaluated in one ordered partition.
    """
    kpis = kpi_reports.monthly_kpis(spark, data_dir)
    numeric = [f.name for f in kpis.schema.fields if isinstance(f.dataType, NumericType)]
    if metric not in numeric:
        raise ValueError(f"unknown metric {metric!r}; choose one of {numeric}")
    names = tuple(f"{metric}_{s}" for s in ("center_band", "upper_band", "lower_band", "signal"))
    out = add_signal_bands(kpis, metric, [], "month", window, multiplier, names=names)
    return out.select(*KPI_COLUMNS, *names)


def run_metric_band_run(spark: SparkSession, data_dir: str, out_dir: str, metric: str = "mrr",
                        window: int = DEFAULT_WINDOW, multiplier: float = DEFAULT_MULTIPLIER) -> DataFrame:
    """Write the banded table as CSV with a header and return the signal-class counts."""
    banded = metric_band_run(spark, data_dir, metric, window, multiplier)
    banded.write.mode("overwrite").option("header", True).csv(out_dir)
    back = spark.read.option("header", True).csv(out_dir)
    return signal_counts(back, [], f"{metric}_signal").orderBy("rank")


def kpi_signal_series(kpis: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The five KPI signals in long form ``(keys..., metric, month, value)``."""
    return kpi_long_form(kpis, SIGNAL_METRICS, keys)


def board_bands(kpis: DataFrame, keys: tuple[str, ...] = (), window: int = DEFAULT_WINDOW,
                scenarios: list[tuple[str, float]] = PRESETS) -> DataFrame:
    long = kpi_signal_series(kpis, keys)
    banded = sweep_scenarios(long, "value", [*keys, "metric"], "month", scenarios, window)
    return banded.select(*keys, "scenario_id", "metric", "month", "value", *BAND_COLUMNS)


def board_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five KPI signals under the three board scenarios (early signal, normal, flexible)."""
    return board_bands(kpi_reports.monthly_kpis(spark, data_dir))


def segment_scenario_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board's banded signals for every industry segment at once."""
    return board_bands(kpi_reports.segment_monthly_kpis(spark, data_dir), ("segment",))


def quarterly_signal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI signals at quarterly grain with the quarterly preset (4 rows per window)."""
    return board_bands(kpi_reports.quarterly_kpis(spark, data_dir), window=FREQUENCY_WINDOWS["quarterly"])


def wide_scenario_table(kpis: DataFrame, banded: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """KPI columns plus ``<metric>_center_band/_upper_band/_lower_band/_signal`` per scenario."""
    k = list(keys)
    aggs = []
    for m in SIGNAL_METRICS:
        for col, suffix in zip(BAND_COLUMNS, ("center_band", "upper_band", "lower_band", "signal")):
            aggs.append(F.max(F.when(F.col("metric") == m, F.col(col))).alias(f"{m}_{suffix}"))
    wide = banded.groupBy(*k, "scenario_id", "month").agg(*aggs)
    if k:
        return null_safe_join(kpis, wide, [*k, "month"], "inner")
    return kpis.join(wide, "month", "inner")


BOARD_TABLES = ("kpis", "scenarios", "records", "coverage")


def run_board_build(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Publish the board below ``out_dir`` and return the paths of its tables.

    ``kpis`` plain KPI CSV with a header; ``scenarios`` one wide CSV per
    scenario; ``records`` KPI rows as JSON lines; ``coverage`` the covered
    month range.  Readers find the last complete board with ``board_tables``.
    """
    kpis = materialize(kpi_reports.monthly_kpis(spark, data_dir))

    def write(edition: str) -> None:
        kpis.write.option("header", True).csv(f"{edition}/kpis")
        wide_scenario_table(kpis, board_bands(kpis)).write.partitionBy("scenario_id").option("header", True).csv(f"{edition}/scenarios")
        kpi_reports.json_records(kpis).select(F.col("record").alias("value")).write.text(f"{edition}/records")
        kpi_reports.coverage(kpis).write.option("header", True).csv(f"{edition}/coverage")

    edition = publish(spark, out_dir, write)
    return {name: f"{edition}/{name}" for name in BOARD_TABLES}


def board_tables(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Paths of the tables of the board published last below ``out_dir``."""
    edition = current_edition(spark, out_dir)
    return {name: f"{edition}/{name}" for name in BOARD_TABLES}


def run_segment_scenario_bands(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Publish one wide table per scenario, partitioned by segment, and return its path."""
    kpis = materialize(kpi_reports.segment_monthly_kpis(spark, data_dir))
    wide = wide_scenario_table(kpis, board_bands(kpis, ("segment",)), ("segment",))
    return publish(spark, out_dir, lambda edition: wide.write.partitionBy("scenario_id", "segment").parquet(edition))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_catalog").select(
        "metric", F.col("label").alias("metric_label_text"), "value_format", "direction")


def kpi_signal_long(kpis: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The five KPI signals as ``(keys..., metric, month, value, caution)`` in one pass.

    ``caution`` is the metric's own small-base flag (churn metrics only).
    """
    own_flag = {"customer_churn_rate": "customer_churn_caution", "revenue_churn_rate": "revenue_churn_caution"}
    points = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 (F.coalesce(F.col(own_flag[m]), F.lit(False)) if m in own_flag else F.lit(False)).alias("caution"))
        for m in SIGNAL_METRICS])
    return kpis.select(*keys, "month", F.inline(points))


def kpi_signal_frame(spark: SparkSession, data_dir: str, kpis: DataFrame,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """Every signal of every KPI series, with catalog metadata and the caution flag."""
    long = kpi_signal_long(kpis, keys).join(_catalog(spark, data_dir), "metric", "left")
    return signal_frame(long, [*keys, "metric"], "month", window=DEFAULT_WINDOW, multiplier=BOARD_MULTIPLIER)


def signal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KPI metric and month: bands, signal, momentum, baseline, latest event and caution."""
    kpis = materialize(kpi_reports.monthly_kpis(spark, data_dir))
    frame = kpi_signal_frame(spark, data_dir, kpis)
    events = ev.current_events(read_table(spark, data_dir, "business_events"))
    asof = ev.events_asof(kpis.select(F.col("month").alias("period")), events).withColumnRenamed("period", "month")
    out = frame.join(asof, "month", "left")
    return out.select(
        "metric", "month", "value", "center", "upper", "lower", "signal", "previous_change",
        "seasonal_change", "recent_average", "baseline_average", "shift", "baseline_status",
        "event_id", F.col("label").alias("event_label"),
        ev.explained(F.col("event_month"), F.col("month")).alias("explained"), "caution")


def segment_signal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI signal timeline of every industry segment, with events scoped to the segment.

    Events without a scope apply to every segment; scoped events only to
    the segment they name (case and outer spaces ignored).
    """
    kpis = materialize(kpi_reports.segment_monthly_kpis(spark, data_dir))
    frame = kpi_signal_frame(spark, data_dir, kpis, ("segment",))
    periods = kpis.select("segment", F.col("month").alias("period"))
    asof = ev.scoped_events_asof(periods, _events(spark, data_dir)).select(
        F.col("segment_key").alias("segment"), F.col("period").alias("month"), "event_id", "label", "event_month")
    out = null_safe_join(frame, asof, ["segment", "month"], "left")
    return out.select(
        "segment", "metric", "month", "value", "center", "upper", "lower", "signal", "previous_change",
        "seasonal_change", "recent_average", "baseline_average", "shift", "baseline_status",
        "event_id", F.col("label").alias("event_label"),
        ev.explained(F.col("event_month"), F.col("month")).alias("explained"), "caution")


def signal_summary(spark: SparkSession, data_dir: str, view=None) -> DataFrame:
    """The summary card of each KPI signal (latest value, verdicts, codes, caution, narrative)."""
    kpis = kpi_reports.monthly_kpis(spark, data_dir)
    frame = kpi_signal_frame(spark, data_dir, kpis)
    return summarize(frame, ["metric"], "month", view=view, caution_flag="caution").select(*SUMMARY_COLUMNS)


def user_scenario_summary(spark: SparkSession, data_dir: str, view=None) -> DataFrame:
    """The summary card of each KPI signal under each of the user's own band scenarios (at most eight)."""
    scenarios = user_scenarios(spark, data_dir)
    listed = F.from_json(F.lit(json.dumps(scenarios)), "array<struct<scenario_id string, label string, k double>>")
    long = kpi_signal_long(kpi_reports.monthly_kpis(spark, data_dir)).join(_catalog(spark, data_dir), "metric", "left")
    keys = ["scenario_id", "label", "k", "metric"]
    frame = signal_frame(long.select("*", F.inline(listed)), keys, "month", window=DEFAULT_WINDOW, multiplier=F.col("k"))
    cards = summarize(frame, keys, "month", view=view, caution_flag="caution", also=tuple(BAND_COLUMNS))
    shown = [c for c in SUMMARY_COLUMNS if c not in keys]
    return cards.select(*keys, *shown[:3], *BAND_COLUMNS, *shown[3:])


def user_scenarios(spark: SparkSession, data_dir: str) -> list[dict]:
    """The user's band scenarios (``scenario_id``, ``label``, ``k``), at most eight, as parameters of a plan."""
    rows = scenario_normalize(spark, data_dir).select("scenario_id", "label", "k").collect()
    return [row.asDict() for row in rows]


def run_user_scenario_board(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Publish one wide table per user scenario (KPI columns, then centre, upper, lower and signal of each metric); its path."""
    kpis = materialize(kpi_reports.monthly_kpis(spark, data_dir))
    scenarios = [(s["scenario_id"], s["k"]) for s in user_scenarios(spark, data_dir)]
    if not scenarios:
        raise ValueError(f"band_scenarios in {data_dir} has no scenario")
    wide = wide_scenario_table(kpis, board_bands(kpis, scenarios=scenarios))
    return publish(spark, out_dir, lambda edition: wide.write.partitionBy("scenario_id").parquet(edition))


def review_frame(spark: SparkSession, data_dir: str, gross_margin: float = 0.70, frequency: str = "quarterly") -> tuple[DataFrame, DataFrame]:
    """The KPI table, and every signal of the KPI metrics and lifetime value, under the user's own settings.

    ``frequency`` is ``monthly`` or ``quarterly``; it sets the grain of the
    table, the band window and the distance to the same period a year earlier.
    """
    if frequency not in REVIEW_GRAINS:
        raise ValueError(f"unknown frequency {frequency!r}; choose one of {sorted(REVIEW_GRAINS)}")
    grain, rows = REVIEW_GRAINS[frequency], FREQUENCY_WINDOWS[frequency]
    kpis = materialize(kpi_table(kpi_reports.account_churn_facts(spark, data_dir, grain), grain=grain, gross_margin=gross_margin))
    value = kpis.select("month", F.lit("ltv").alias("metric"), F.col("ltv").alias("value"), F.col("ltv_caution").alias("caution"))
    series = kpi_signal_long(kpis).unionByName(value).join(_catalog(spark, data_dir), "metric", "left")
    series = series.withColumn("direction", F.when(F.col("metric") == "ltv", "higher").otherwise(F.col("direction")))
    series = series.withColumn("value_format", F.when(F.col("metric") == "ltv", "currency").otherwise(F.col("value_format")))
    return kpis, signal_frame(series, ["metric"], "month", window=rows, multiplier=BOARD_MULTIPLIER, seasonal_lag=rows)


REVIEW_GRAINS = {"monthly": "month", "quarterly": "quarter"}


def quarterly_review(spark: SparkSession, data_dir: str, gross_margin: float = 0.70, periods=8) -> DataFrame:
    """The business review: value, band, momentum and baseline of each KPI and lifetime value for the last quarters.

    Everything is computed on the full history; ``periods`` only cuts the view.
    """
    _, frame = review_frame(spark, data_dir, gross_margin)
    return last_n(frame, ["metric"], "month", periods).select(
        "metric", F.col("month").alias("quarter"), "value", *BAND_COLUMNS, "previous_change", "seasonal_change", "baseline_status")


def run_review(spark: SparkSession, data_dir: str, out_dir: str, gross_margin: float = 0.70, frequency: str = "quarterly",
               periods=8) -> str:
    """Publish a review under the user's settings: ``kpis``, the ``timeline`` on view and a summary ``cards`` table."""
    kpis, frame = review_frame(spark, data_dir, gross_margin, frequency)
    frame = materialize(frame)

    def write(edition: str) -> None:
        kpis.write.parquet(f"{edition}/kpis")
        last_n(frame, ["metric"], "month", periods).write.parquet(f"{edition}/timeline")
        summarize(frame, ["metric"], "month", view=periods, caution_flag="caution").select(*SUMMARY_COLUMNS).write.parquet(f"{edition}/cards")

    return publish(spark, out_dir, write)


def segment_signal_summary(spark: SparkSession, data_dir: str, view=None) -> DataFrame:
    """Summary cards for every industry segment's own KPI series."""
    kpis = kpi_reports.segment_monthly_kpis(spark, data_dir)
    frame = kpi_signal_frame(spark, data_dir, kpis, ("segment",))
    return summarize(frame, ["segment", "metric"], "month", view=view,
                     caution_flag="caution").select("segment", *SUMMARY_COLUMNS)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.current_events(read_table(spark, data_dir, "business_events"))


def event_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current known business events after applying the add/remove log."""
    return _events(spark, data_dir)


def run_event_log_merge(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the current events table and return the rejected additions."""
    _events(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return ev.rejected_additions(read_table(spark, data_dir, "business_events"))


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known events in display order (month, then insertion order)."""
    return ev.event_timeline(_events(spark, data_dir))


def event_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each KPI month with the latest known event at or before it, however old."""
    kpis = kpi_reports.monthly_kpis(spark, data_dir)
    asof = ev.events_asof(kpis.select(F.col("month").alias("period")), _events(spark, data_dir))
    return asof.select(F.col("period").alias("month"), "event_id", "event_month", "label",
                       month_distance(F.col("event_month"), F.col("period")).alias("months_since"))


def event_explained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI alert points with the as-of event and whether it is recent enough to explain them."""
    kpis = materialize(kpi_reports.monthly_kpis(spark, data_dir))
    long = kpi_signal_series(kpis)
    banded = add_signal_bands(long, "value", ["metric"], "month", DEFAULT_WINDOW, BOARD_MULTIPLIER)
    alerts = banded.filter(F.col("signal").isin("above_band", "below_band"))
    asof = ev.events_asof(kpis.select(F.col("month").alias("period")), _events(spark, data_dir))
    out = alerts.join(asof.withColumnRenamed("period", "month"), "month", "left")
    return out.select("metric", "month", "value",
                      F.when(F.col("signal") == "above_band", "above").otherwise("below").alias("side"),
                      "event_id", ev.explained(F.col("event_month"), F.col("month")).alias("explained"))


def visible_events(spark: SparkSession, data_dir: str, view=None) -> DataFrame:
    """Known events whose month is one of the viewed KPI months (last V, default all)."""
    months = kpi_reports.monthly_kpis(spark, data_dir).select("month")
    if view_size(view) is not None:
        months = last_n(months, [], "month", view)
    return (_events(spark, data_dir).join(months, "month", "left_semi")
            .select("event_id", "month", "label"))


def month_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed calendar-month distance between every known event and every KPI month.

    The KPI months form a gap-free range, so each event is expanded over the
    range bounds (two scalar subqueries) instead of being paired by a join.
    """
    kpis = materialize(kpi_reports.monthly_kpis(spark, data_dir))
    lo = kpis.select(F.min("month")).scalar()
    hi = kpis.select(F.max("month")).scalar()
    events = _events(spark, data_dir)
    rows = events.select("event_id", F.col("month").alias("event_month"),
                         F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return rows.select("event_id", "month",
                       month_distance(F.col("event_month"), F.col("month")).alias("distance"))
