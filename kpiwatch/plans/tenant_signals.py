"""Signal jobs over the tenant metric feed: every tenant series at once.

A series is ``(tenant_id, metric)`` ordered by ``period``; windows count
rows and missing months are not filled.  Series are short (one row per
month) and there are many of them, so every window below is partitioned by
series and spreads evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.functions import stories, tones
from kpiwatch.functions.formats import format_compact, format_signed_change, format_value
from kpiwatch.functions.labels import metric_label, period_label, signal_label
from kpiwatch.operators import events as ev
from kpiwatch.operators.bands import (
    BOARD_MULTIPLIER, DEFAULT_MULTIPLIER, DEFAULT_WINDOW, PRESET_SCENARIOS, add_signal_bands, band_stats,
    signal_counts, sweep_scenarios,
)
from kpiwatch.operators.levels import level_shifts as find_level_shifts
from kpiwatch.operators.readings import current_readings, with_catalog
from kpiwatch.operators.signals import (
    RECENT_ROWS, VALUES_NEEDED, add_baseline, add_momentum, add_streak, baseline_segments, direction_sign,
)
from kpiwatch.operators.summary import signal_frame, summarize
from kpiwatch.operators.views import DEFAULT_VIEW, last_n, latest_observation as latest_obs
from kpiwatch.sources.editions import merge_edition
from kpiwatch.sources.tables import read_table

SERIES = ["tenant_id", "metric"]
BAND_OUT = ["center", "upper", "lower", "signal"]
MAX_SCENARIOS = 8
DEFAULT_K = 1.25


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value per tenant, metric and month, with restatements applied and counted."""
    return current_readings(read_table(spark, data_dir, "metric_readings"))


def run_readings_upsert(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Merge the feed into the readings published at ``target`` and return the current ones.

    The table keeps one row for each reading, so restatements are counted
    across feeds and a feed that comes again changes nothing.
    """
    feed = read_table(spark, data_dir, "metric_readings")
    return current_readings(merge_edition(spark, target, feed, lambda rows: rows.dropDuplicates(["reading_id"])))


def tenant_series(spark: SparkSession, data_dir: str, with_meta: bool = False) -> DataFrame:
    s = readings_upsert(spark, data_dir).select("tenant_id", "metric", "period", "segment", "value")
    if with_meta:
        s = with_catalog(s, read_table(spark, data_dir, "metric_catalog"))
    return s


def signal_bands(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW,
                 multiplier: float = DEFAULT_MULTIPLIER) -> DataFrame:
    """Rolling bands and signal of every tenant series (N = 12, k = 2.0 by default)."""
    s = tenant_series(spark, data_dir)
    return add_signal_bands(s, "value", SERIES, "period", window, multiplier).select(
        *SERIES, "period", "value", *BAND_OUT)


def _board_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_bands(spark, data_dir, DEFAULT_WINDOW, BOARD_MULTIPLIER)


def scenario_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-typed band scenarios made valid: index, id, label and multiplier.

    At most the first eight scenarios by position are kept (a top-k, not a
    full sort).  Blank labels become ``Scenario <n>``; an unreadable, zero or
    missing multiplier becomes 1.25; multipliers are floored at 0.1 and
    rounded to 2 decimals, half away from zero.
    """
    raw = read_table(spark, data_dir, "band_scenarios").orderBy("position").limit(MAX_SCENARIOS)
    idx = (F.row_number().over(Window.orderBy("position")) - 1).cast("int")
    label = F.trim(F.col("label"))
    label = F.when(label.isNull() | (label == ""), F.concat(F.lit("Scenario "), (F.col("scenario_index") + 1).cast("string"))) \
        .otherwise(label)
    k = F.trim(F.col("multiplier")).try_cast("double")
    usable = k.isNotNull() & ~F.isnan(k) & (F.abs(k) != F.lit(float("inf"))) & (k != 0)
    k = F.when(usable, k).otherwise(F.lit(DEFAULT_K))
    k = F.round(F.greatest(F.lit(0.1), k).try_cast("decimal(38,12)"), 2).cast("double")
    slug = F.regexp_replace(F.regexp_replace(F.lower(F.col("label")), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    slug = F.when(slug == "", "scenario").otherwise(slug)
    out = raw.withColumn("scenario_index", idx).withColumn("label", label)
    return out.select("scenario_index",
                      F.concat(slug, F.lit("_"), F.col("scenario_index").cast("string")).alias("scenario_id"),
                      "label", k.alias("k"))


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands of every tenant series under every normalised scenario (statistics computed once).

    The normalised scenario list holds at most eight rows by construction,
    so it is read as parameters and inlined into the plan.
    """
    scenarios = [(r["scenario_id"], r["k"]) for r in scenario_normalize(spark, data_dir).collect()]
    s = tenant_series(spark, data_dir)
    if not scenarios:
        return spark.createDataFrame([], "scenario_id string, tenant_id string, metric string, period date, "
                                         "value double, center double, upper double, lower double, signal string")
    out = sweep_scenarios(s, "value", SERIES, "period", scenarios, DEFAULT_WINDOW)
    return out.select("scenario_id", *SERIES, "period", "value", *BAND_OUT)


def band_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of each series in each signal class, ranked most frequent first."""
    return signal_counts(_board_bands(spark, data_dir), SERIES).select(*SERIES, "signal", "periods", "rank")


def band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows whose value left the band, with the side and the band edges."""
    b = _board_bands(spark, data_dir).filter(F.col("signal").isin("above_band", "below_band"))
    return b.select(*SERIES, "period", "value",
                    F.when(F.col("signal") == "above_band", "above").otherwise("below").alias("side"),
                    "upper", "lower")


def rebased_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands that restart at each applicable rebase event (a new regime warms up again).

    The regime start of a row is the latest rebase month at or before it,
    among global events and those scoped to the tenant's segment; it becomes
    part of the band window's partition key.
    """
    s = tenant_series(spark, data_dir)
    events = ev.current_events(read_table(spark, data_dir, "business_events")).filter(F.col("rebase"))
    s = ev.with_latest_event(s, events).withColumnRenamed("event_month", "regime_start")
    out = add_signal_bands(s, "value", [*SERIES, "regime_start"], "period", DEFAULT_WINDOW, BOARD_MULTIPLIER)
    return out.select(*SERIES, "period", "value", "regime_start", *BAND_OUT)


def last_n_view(spark: SparkSession, data_dir: str, periods=DEFAULT_VIEW) -> DataFrame:
    """The last N rows (default 18) of every banded series; bands use the full history."""
    return last_n(_board_bands(spark, data_dir), SERIES, "period", periods)


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null value of every series and the one before it, or ``no_data``."""
    return latest_obs(tenant_series(spark, data_dir), SERIES, "period", "value")


def momentum_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change against the previous finite value and against 12 finite values earlier."""
    return add_momentum(tenant_series(spark, data_dir), SERIES, "period").select(
        *SERIES, "period", "value", "previous_change", "seasonal_change")


def persistence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run of consecutive out-of-band finite points ending at each point."""
    return add_streak(_board_bands(spark, data_dir), SERIES, "period").select(
        *SERIES, "period", "value", "signal", "streak")


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_baseline(tenant_series(spark, data_dir, with_meta=True), SERIES, "period")


def baseline_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last three finite values against the twelve before them, judged by business direction."""
    b = _baseline(spark, data_dir).filter(F.col("value").isNotNull())
    return b.select(*SERIES, "period", "recent_average", "baseline_average", "shift", "threshold",
                    F.col("baseline_status").alias("status"), F.col("baseline_tone").alias("tone"))


def baseline_segments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent rows that both carry a shift, coloured favourable or not."""
    return baseline_segments(_baseline(spark, data_dir), SERIES, "period")


def baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural shifts, with the first period each series could be judged."""
    b = _baseline(spark, data_dir)
    w = Window.partitionBy(*SERIES)
    b = b.withColumn("first_ready_period", F.min(F.when(F.col("shift").isNotNull(), F.col("period"))).over(w))
    return (b.filter(F.col("baseline_status").isin("positive", "negative"))
            .select(*SERIES, "period", "shift", F.col("baseline_status").alias("status"),
                    F.col("baseline_tone").alias("tone"), "first_ready_period"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each tenant metric moved to a new normal level, by how much, and whether that is good for the business."""
    catalog = read_table(spark, data_dir, "metric_catalog").select("metric", "direction")
    found = find_level_shifts(tenant_series(spark, data_dir), SERIES).join(catalog, "metric", "left")
    tone = F.when(F.col("direction").isNotNull(),
                  F.when(F.col("change") * direction_sign(F.col("direction")) > 0, "opportunity").otherwise("risk"))
    return found.select(*SERIES, "month", "level_before", "level_after", "change", tone.alias("tone"))


def scenario_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of each preset scenario per metric, and how many onsets of a level shift they catch.

    An onset is the first of a run of finite points whose baseline has shifted
    to the same side.  It is caught by an alert at itself or at one of the two
    finite points before it; alerts near no onset are ``unconfirmed``.
    """
    s = band_stats(tenant_series(spark, data_dir), "value", SERIES, "period", DEFAULT_WINDOW)
    s = add_baseline(s.where("value IS NOT NULL").withColumn("direction", F.lit(None).cast("string")), SERIES, "period")
    w = Window.partitionBy(*SERIES).orderBy("period")
    side = F.when(F.abs("shift") > F.col("threshold"), F.signum("shift")).otherwise(0)
    s = s.withColumn("side", side).withColumn(
        "onset", (F.col("side") != 0) & (F.col("side") != F.coalesce(F.lag("side").over(w), F.lit(0))))
    near = F.max("onset").over(w.rowsBetween(0, RECENT_ROWS - 1))
    outside = lambda k: F.abs(F.col("value") - F.col("center")) > k * F.col("_dev")
    alert = {name: F.coalesce(outside(k), F.lit(False)) for name, _, k in PRESET_SCENARIOS}
    s = s.withColumns({"near": near, **alert})
    s = s.withColumns({f"recent_{name}": F.max(name).over(w.rowsBetween(1 - RECENT_ROWS, 0)) for name in alert})
    figures = F.array(*[F.struct(
        F.lit(name).alias("scenario_id"), F.col(f"{name}.alerts").alias("alerts"), F.col("onsets"),
        F.col(f"{name}.caught").alias("caught"), F.col(f"{name}.unconfirmed").alias("unconfirmed")) for name in alert])
    counts = s.groupBy("metric").agg(F.count_if("onset").alias("onsets"), *[F.struct(
        F.count_if(name).alias("alerts"), F.count_if(F.col("onset") & F.col(f"recent_{name}")).alias("caught"),
        F.count_if(F.col(name) & ~F.col("near")).alias("unconfirmed")).alias(name) for name in alert])
    return counts.select("metric", F.inline(figures)).select("scenario_id", "metric", "alerts", "onsets", "caught", "unconfirmed")


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many series of each metric shifted for better or worse after each known business event.

    A series is judged at its third finite point from the event's month on.
    Series are counted per metric, segment and month first, so the events
    meet counts and not series.
    """
    b = add_baseline(tenant_series(spark, data_dir, with_meta=True).where("value IS NOT NULL"), SERIES, "period")
    w = Window.partitionBy(*SERIES).orderBy("period")
    # A point is the third one for every event month after the point three rows back, up to the one two rows back.
    b = b.withColumns({"first": F.add_months(F.trunc(F.lag("period", 3).over(w), "month"), 1),
                       "last": F.trunc(F.lag("period", 2).over(w), "month")})
    judged = b.where(F.col("baseline_status").isin("positive", "negative", "none") & F.col("direction").isNotNull())
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    counts = (judged.where("first <= last").select("metric", F.lower(F.trim("segment")).alias("segment"), "baseline_status", months)
              .groupBy("metric", "segment", "month").agg(
                  F.count("*").alias("series"), *[F.count_if(F.col("baseline_status") == status).alias(name) for status, name in (
                      ("positive", "positive"), ("negative", "negative"), ("none", "unchanged"))]))
    events = ev.current_events(read_table(spark, data_dir, "business_events")).select("event_id", "month", "label", "scope")
    applies = F.col("scope").isNull() | F.lower(F.trim("scope")).eqNullSafe(F.col("segment"))
    return (events.join(counts, "month").where(applies).groupBy("event_id", "metric", "month", "label")
            .agg(*[F.sum(c).alias(c) for c in ("series", "positive", "negative", "unchanged")])
            .select("event_id", "metric", "month", "label", "series", "positive", "negative", "unchanged"))


def series_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes of each series: value/band range, largest momentum move, baseline range."""
    s = tenant_series(spark, data_dir, with_meta=True)
    f = signal_frame(s, SERIES, "period")
    return f.groupBy(*SERIES).agg(
        F.least(F.min("value"), F.min("upper"), F.min("lower")).alias("low"),
        F.greatest(F.max("value"), F.max("upper"), F.max("lower")).alias("high"),
        F.greatest(F.max(F.abs("previous_change")), F.max(F.abs("seasonal_change"))).alias("max_abs_change"),
        F.least(F.min("recent_average"), F.min("baseline_average")).alias("baseline_low"),
        F.greatest(F.max("recent_average"), F.max("baseline_average")).alias("baseline_high"),
    )


def _toned(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tenant_series(spark, data_dir, with_meta=True)
    b = add_signal_bands(s, "value", SERIES, "period", DEFAULT_WINDOW, BOARD_MULTIPLIER)
    return b.withColumn("tone", tones.range_tone(F.col("signal"), F.col("direction")))


def range_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band signal read as risk, opportunity or normal through the metric's direction."""
    return _toned(spark, data_dir).select(*SERIES, "period", "signal", "tone",
                                          tones.tone_label(F.col("tone")).alias("tone_label"))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = add_momentum(tenant_series(spark, data_dir, with_meta=True), SERIES, "period")
    d = F.col("direction")
    return s.withColumns({"previous_tone": tones.change_tone(F.col("previous_change"), d),
                          "seasonal_tone": tones.change_tone(F.col("seasonal_change"), d)})


def change_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tone of each momentum change through the metric's direction."""
    return _changes(spark, data_dir).select(*SERIES, "period", "previous_change", "seasonal_change",
                                            "previous_tone", "seasonal_tone")


def momentum_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """One early-warning verdict per point from the two change tones."""
    t = tones.momentum_tone(F.col("previous_tone"), F.col("seasonal_tone"))
    return _changes(spark, data_dir).select(*SERIES, "period", t.alias("momentum_tone"),
                                            tones.momentum_label(t).alias("momentum_label"))


def _streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_streak(_toned(spark, data_dir), SERIES, "period").filter(F.col("value").isNotNull())


def persistence_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence level of a band break and its tone while it lasts."""
    lvl = tones.persistence_level(F.col("streak"))
    return _streaks(spark, data_dir).select(
        *SERIES, "period", "streak", lvl.alias("level"),
        tones.persistence_tone(F.col("streak"), F.col("tone")).alias("persistence_tone"),
        tones.level_label(lvl).alias("level_label"))


def _subject():
    return stories.story_subject(F.col("metric"), F.col("metric_label_text"))


def range_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range narrative branch and sentence for each point."""
    t = _toned(spark, data_dir)
    code = stories.range_code(F.col("metric"), F.col("signal"), F.col("tone"), F.col("value"))
    fmt = F.coalesce(F.col("value_format"), F.lit("number"))
    return t.select(*SERIES, "period", code.alias("code"),
                    stories.range_sentence(code, _subject(), format_value(F.col("value"), fmt)).alias("sentence"))


def momentum_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum narrative branch and sentence for each finite point."""
    t = _changes(spark, data_dir).filter(F.col("value").isNotNull())
    code = stories.momentum_code(F.col("previous_tone"), F.col("seasonal_tone"))
    return t.select(*SERIES, "period", code.alias("code"),
                    stories.momentum_sentence(code, _subject()).alias("sentence"))


def persistence_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence narrative branch and sentence for each finite point."""
    t = _streaks(spark, data_dir)
    code = stories.persistence_code(F.col("streak"), F.col("tone"))
    return t.select(*SERIES, "period", "streak", code.alias("code"),
                    stories.persistence_sentence(code, _subject(), F.col("streak")).alias("sentence"))


def baseline_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline narrative branch and sentence for each finite point."""
    t = _baseline(spark, data_dir).filter(F.col("value").isNotNull())
    code = stories.baseline_code(F.col("metric"), F.col("shift"), F.col("baseline_average"))
    fmt = F.coalesce(F.col("value_format"), F.lit("number"))
    sentence = stories.baseline_sentence(code, _subject(), format_value(F.col("recent_average"), fmt),
                                         format_value(F.col("baseline_average"), fmt),
                                         format_signed_change(F.col("shift"), fmt), VALUES_NEEDED)
    return t.select(*SERIES, "period", code.alias("code"), sentence.alias("sentence"))


def format_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of every value in its metric's format."""
    s = tenant_series(spark, data_dir, with_meta=True)
    return s.select(*SERIES, "period", "value",
                    format_value(F.col("value"), F.col("value_format")).alias("value_text"))


def format_signed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of every previous-period change, with an explicit sign."""
    s = add_momentum(tenant_series(spark, data_dir, with_meta=True), SERIES, "period")
    return s.select(*SERIES, "period", "previous_change",
                    format_signed_change(F.col("previous_change"), F.col("value_format")).alias("change_text"))


def format_compact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact axis-style text of every value."""
    s = tenant_series(spark, data_dir)
    return s.select(*SERIES, "period", "value", format_compact(F.col("value")).alias("compact_text"))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels of the metric, the signal class and the period of every point."""
    b = _board_bands(spark, data_dir)
    return b.select(*SERIES, "period", metric_label(F.col("metric")).alias("metric_label"),
                    signal_label(F.col("signal")).alias("signal_label"),
                    period_label(F.col("period")).alias("period_label"))


def tenant_signal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period signal timeline of every tenant series, with events of the tenant's segment."""
    s = tenant_series(spark, data_dir, with_meta=True)
    f = signal_frame(s, SERIES, "period")
    events = ev.current_events(read_table(spark, data_dir, "business_events"))
    return ev.with_latest_event(f, events).select(
        *SERIES, "period", "value", "center", "upper", "lower", "signal", "previous_change",
        "seasonal_change", "recent_average", "baseline_average", "shift", "baseline_status",
        "event_id", F.col("label").alias("event_label"),
        ev.explained(F.col("event_month"), F.col("period")).alias("explained"),
        F.lit(False).alias("caution"))


def tenant_signal_summary(spark: SparkSession, data_dir: str, view=None) -> DataFrame:
    """Summary verdicts of every tenant series (no data cautions for tenant feeds)."""
    s = tenant_series(spark, data_dir, with_meta=True)
    f = signal_frame(s, SERIES, "period")
    out = summarize(f, SERIES, "period", view=view, caution_flag=None)
    return out.select(*SERIES, "status", "latest_month", "latest_value", "range_tone", "previous_change",
                      "seasonal_change", "momentum_tone", "streak", "persistence_tone", "baseline_status",
                      "baseline_shift", F.lit(None).cast("string").alias("caution"), "range_code",
                      "momentum_code", "persistence_code", "baseline_code", "narrative")
