"""Hand-worked band, streak, baseline, event, scenario and format cases."""

import random
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from kpiwatch.functions.formats import format_compact, format_signed_change, format_value
from kpiwatch.operators import events as ev
from kpiwatch.operators.bands import add_signal_bands, sweep_scenarios
from kpiwatch.operators.signals import add_baseline, add_streak
from kpiwatch.plans import tenant_signals


def _series(spark, values, direction="higher"):
    rows = [("t", "m", date(2020 + i // 12, i % 12 + 1, 1), v, direction) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "tenant_id string, metric string, period date, value double, direction string")


def _signals(spark, values, window=12, k=1.25):
    b = add_signal_bands(_series(spark, values), "value", ["tenant_id", "metric"], "period", window, k)
    return [r.signal for r in b.orderBy("period").collect()]


def test_constant_series_is_normal_once_warmed_up(spark):
    sig = _signals(spark, [0.1] * 10)
    assert sig[:5] == ["warming_up"] * 5 and sig[5:] == ["normal"] * 5


def test_null_value_after_warm_up_is_normal_with_bands(spark):
    b = add_signal_bands(_series(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None]), "value",
                         ["tenant_id", "metric"], "period", 12, 1.25)
    last = b.orderBy(F.col("period").desc()).first()
    assert last.signal == "normal" and last.center is not None


def _loop_bands(values, window, k):
    """Plain loop over the definition: the row and the window - 1 rows before it."""
    out = []
    for i, v in enumerate(values):
        w = [x for x in values[max(0, i - window + 1):i + 1] if x is not None]
        if len(w) < max(3, window // 2):
            out.append("warming_up")
            continue
        mean = w[0] if min(w) == max(w) else statistics.fmean(w)
        dev = 0.0 if min(w) == max(w) else statistics.stdev(w)
        if v is not None and v > mean + k * dev:
            out.append("above_band")
        elif v is not None and v < mean - k * dev:
            out.append("below_band")
        else:
            out.append("normal")
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bands_equal_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    values = [None if rng.random() < 0.15 else round(rng.gauss(0, 1), 3) for _ in range(40)]
    for window, k in [(4, 0.75), (12, 1.25), (6, 2.0)]:
        assert _signals(spark, values, window, k) == _loop_bands(values, window, k)


def test_window_below_three_is_rejected(spark):
    with pytest.raises(ValueError):
        add_signal_bands(_series(spark, [1.0]), "value", [], "period", 2, 1.0)


def test_larger_multiplier_never_adds_alerts(spark):
    values = [1, 3, 2, 5, 1, 8, 2, 9, 1, 0, 7, 3, 12, -4, 6]
    out = sweep_scenarios(_series(spark, [float(v) for v in values]), "value", ["tenant_id", "metric"],
                          "period", [("a", 0.5), ("b", 1.0), ("c", 2.0)])
    counts = {r.scenario_id: r.n for r in out.filter(F.col("signal").isin("above_band", "below_band"))
              .groupBy("scenario_id").agg(F.count("*").alias("n")).collect()}
    assert counts.get("a", 0) >= counts.get("b", 0) >= counts.get("c", 0)


def test_streak_counts_both_sides(spark):
    rows = [("t", "m", date(2024, i + 1, 1), 1.0, s) for i, s in
            enumerate(["normal", "above_band", "below_band", "above_band"])]
    df = spark.createDataFrame(rows, "tenant_id string, metric string, period date, value double, signal string")
    got = [r.streak for r in add_streak(df, ["tenant_id", "metric"], "period").orderBy("period").collect()]
    assert got == [0, 1, 2, 3]


def test_baseline_needs_fifteen_finite_points(spark):
    values = [1.0] * 12 + [5.0, 5.0, 5.0]
    b = add_baseline(_series(spark, values), ["tenant_id", "metric"], "period").orderBy("period").collect()
    assert b[13].baseline_status == "insufficient_history"
    assert b[14].baseline_status == "positive" and b[14].shift == pytest.approx(4.0)
    lower = add_baseline(_series(spark, values, "lower"), ["tenant_id", "metric"], "period")
    assert lower.orderBy(F.col("period").desc()).first().baseline_tone == "risk"


def test_event_tie_and_tolerance(spark):
    events = spark.createDataFrame(
        [("e1", date(2024, 3, 1), "first", 1), ("e2", date(2024, 3, 1), "second", 2),
         ("e0", date(2023, 1, 1), "old", 0)],
        "event_id string, month date, label string, seq long")
    periods = spark.createDataFrame([(date(2024, m, 1),) for m in (2, 3, 6, 7)], "period date")
    got = {r.period.month: (r.event_id, r.period, r.event_month)
           for r in ev.events_asof(periods, events).collect()}
    assert got[2][0] == "e0" and got[3][0] == "e2" and got[7][0] == "e2"
    flags = {r.m: r.x for r in ev.events_asof(periods, events).select(
        F.month("period").alias("m"), ev.explained(F.col("event_month"), F.col("period")).alias("x")).collect()}
    assert flags == {2: False, 3: True, 6: True, 7: False}


def test_event_log_add_remove_readd(spark):
    log = spark.createDataFrame([
        (1, "add", "a", date(2024, 1, 5), "A", True, None),
        (2, "remove", "a", None, None, None, None),
        (3, "add", "b", None, "no date", False, None),
        (4, "add", "c", date(2024, 2, 1), "  ", False, None),
        (5, "add", "a", date(2024, 4, 9), " A again ", None, "fintech"),
        (6, "remove", "ghost", None, None, None, None),
    ], "change_id long, action string, event_id string, event_date date, label string, rebase boolean, scope string")
    cur = ev.current_events(log).collect()
    assert [(r.event_id, r.month, r.label, r.rebase, r.seq) for r in cur] == [
        ("a", date(2024, 4, 1), "A again", False, 5)]
    assert sorted(r.event_id for r in ev.rejected_additions(log).collect()) == ["b", "c"]


def test_scenario_normalisation_rules(spark, odd_dir):
    rows = tenant_signals.scenario_normalize(spark, odd_dir).orderBy("scenario_index").collect()
    assert len(rows) <= 8
    first = rows[0]
    assert (first.scenario_id, first.k) == ("very_tight_0", 0.1)
    assert all(r.k >= 0.1 for r in rows)
    assert all(r.scenario_id.endswith(f"_{r.scenario_index}") for r in rows)


@pytest.mark.parametrize("value,fmt,text", [
    (1234.5, "currency", "$1,235"), (-40.0, "currency", "$-40"), (0.0425, "percent", "4.3%"),
    (1234567.5, "integer", "1,234,568"), (12.345, "number", "12.35"), (None, "percent", "n/a"),
    (-2.5, "integer", "-3"), (12345.678, "number", "12345.68"),
])
def test_format_value(spark, value, fmt, text):
    df = spark.createDataFrame([(value, fmt)], "v double, f string")
    assert df.select(format_value(F.col("v"), F.col("f"))).first()[0] == text


@pytest.mark.parametrize("value,text", [
    (2450000.0, "2.5M"), (-1250.0, "-1.3K"), (0.0425, "4.3%"), (0.0, "0"), (None, ""), (999.5, "1,000"),
])
def test_format_compact(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(format_compact(F.col("v"))).first()[0] == text


@pytest.mark.parametrize("value,fmt,text", [
    (-0.0125, "percent", "-1.3%"), (0.0, "percent", "0.0%"), (1500.0, "currency", "+$1,500"), (None, "number", "n/a"),
])
def test_format_signed_change(spark, value, fmt, text):
    df = spark.createDataFrame([(value, fmt)], "v double, f string")
    assert df.select(format_signed_change(F.col("v"), F.col("f"))).first()[0] == text
