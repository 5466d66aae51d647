"""Event arrays, block moments, sketches of month ranges, level shifts and the KPI cube, against plain forms.

All series and events are made up for the tests.
"""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiwatch.operators import events as ev
from kpiwatch.operators.bands import band_stats, min_history
from kpiwatch.operators.levels import best_cuts
from kpiwatch.operators.sketches import LEVELS, covering_nodes
from kpiwatch.plans import kpi_reports, tenant_signals

from tests.helpers import rows_of_spark


def month(i):
    return date(2020 + i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def segment_months(spark):
    return spark.createDataFrame([(s, month(i)) for s in (" Fintech", "fintech", "Media", None) for i in range(30)], "segment string, period date")


@pytest.fixture(scope="module")
def known_events(spark):
    rng = random.Random(4)
    rows = [(f"e{i}", month(rng.randint(0, 40)), "x", rng.choice([None, "FINTECH ", "media", "other"]), i) for i in range(40)]
    return spark.createDataFrame(rows, "event_id string, month date, label string, scope string, seq long")


def latest_events(series, events):
    rows = ev.with_latest_event(series, events).collect()
    return {(r.segment, r.period): (r.event_id, r.event_month) for r in rows}


def test_event_arrays_find_what_a_plain_search_finds(segment_months, known_events, monkeypatch):
    events = known_events.collect()
    expected = {}
    for r in segment_months.collect():
        mine = (r.segment or "").strip().lower()
        fits = [e for e in events if e.month <= r.period and (e.scope is None or e.scope.strip().lower() == mine)]
        best = max(fits, key=lambda e: (e.month, e.seq), default=None)
        expected[r.segment, r.period] = (best and best.event_id, best and best.month)
    assert latest_events(segment_months, known_events) == expected
    monkeypatch.setattr(ev, "MOST_INLINE", 3)  # a longer list is joined
    assert latest_events(segment_months, known_events) == expected


def test_rebased_bands_read_and_shuffle_the_feed_as_plain_bands_do(spark, odd_dir):
    plan = tenant_signals.rebased_bands(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan


@pytest.mark.parametrize("window", [30, 365])
def test_block_moments_equal_plain_frames(spark, window):
    rng = np.random.Generator(np.random.PCG64(window))
    values = np.concatenate([1e6 + rng.normal(size=500), np.full(400, 0.1), rng.normal(size=300) * 1e-3])
    rows = [(key, i, None if rng.random() < 0.1 else float(v)) for key in "ab" for i, v in enumerate(values[:None if key == "a" else 200])]
    df = spark.createDataFrame(rows, "key string, at int, value double")
    found = {(r.key, r.at): (r.center, r._dev) for r in band_stats(df, "value", ["key"], "at", window).collect()}
    for key in "ab":
        mine = [v for k, _, v in rows if k == key]
        for i in range(len(mine)):
            frame = np.array([v for v in mine[max(0, i - window + 1):i + 1] if v is not None])
            center, deviation = found[key, i]
            if len(frame) < min_history(window):
                assert center is None and deviation is None
            else:
                assert center == pytest.approx(frame.mean(), rel=1e-9)
                assert deviation == pytest.approx(0 if frame.min() == frame.max() else frame.std(ddof=1), rel=1e-9, abs=1e-9)


def test_a_stay_is_covered_by_few_nodes_without_overlap(spark):
    stays = [(s, e) for s in (24_240, 24_241, 24_255) for e in (s + 1, s + 2, s + 77, (1 << LEVELS) - 1)]
    found = spark.createDataFrame(stays, "s int, e int").select("s", "e", covering_nodes(F.col("s"), F.col("e")).alias("nodes")).collect()
    for s, e, nodes in found:
        months = [m for n in nodes for m in range(n.node << n.level, (n.node + 1) << n.level)]
        assert sorted(months) == list(range(s, e)) and len(nodes) <= 2 * LEVELS


def test_approximate_customers_are_exact_for_small_books(spark, odd_dir):
    exact = kpi_reports.monthly_kpis(spark, odd_dir).select("month", "active_customers", "new_customers")
    assert [tuple(r) for r in kpi_reports.active_customers_approx(spark, odd_dir).orderBy("month").collect()] == [
        tuple(r) for r in exact.orderBy("month").collect()]


def total_cost(values, cuts):
    noise = (np.diff(values) ** 2).mean() / 2
    return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + 3 * np.log(len(values)) * noise * len(cuts)


def test_cuts_have_the_least_cost_of_all():
    rng = np.random.Generator(np.random.PCG64(1))
    for n in (5, 6, 9, 13):
        for _ in range(20):
            values = rng.normal(size=n) + 4 * (np.arange(n) > rng.integers(0, n)) * rng.integers(0, 2)
            options = [c for k in range(n // 3) for c in combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip(c, c[1:]))] or [()]
            best = min(total_cost(values, list(c)) for c in options)
            assert total_cost(values, best_cuts(values)) == pytest.approx(best, rel=1e-9)
    assert best_cuts(np.full(40, 0.1)) == []


def test_planted_shifts_are_dated():
    rng = np.random.Generator(np.random.PCG64(2))
    values = np.repeat([5.0, 9.0, 7.0], [20, 15, 25]) + 0.3 * rng.normal(size=60)
    assert best_cuts(values) == [20, 35]
    assert best_cuts(1e-9 * values - 3) == best_cuts(1e200 * values) == [20, 35]


def test_level_shifts_name_their_month_and_tone(spark, odd_dir):
    series = {}
    for r in tenant_signals.tenant_series(spark, odd_dir).where("value IS NOT NULL").orderBy("period").collect():
        series.setdefault((r.tenant_id, r.metric), []).append((r.period, r.value))
    found = tenant_signals.level_shifts(spark, odd_dir).collect()
    assert len(found) > 20 and {r.tone for r in found} >= {"risk", "opportunity"}
    for r in found:
        points = series[r.tenant_id, r.metric]
        cuts = best_cuts(np.array([v for _, v in points]))
        at = [p for p, _ in points].index(r.month)
        assert at in cuts and r.change == pytest.approx(r.level_after - r.level_before)


def test_cube_totals_equal_separate_runs(spark, odd_dir):
    cube = kpi_reports.kpi_cube(spark, odd_dir).cache()
    whole = kpi_reports.monthly_kpis(spark, odd_dir)
    assert rows_of_spark(cube.where("dimensions = 'none'"), whole.columns) == rows_of_spark(whole, whole.columns)
    segments = kpi_reports.segment_monthly_kpis(spark, odd_dir).withColumnRenamed("segment", "industry")
    assert rows_of_spark(cube.where("dimensions = 'industry'"), segments.columns) == rows_of_spark(segments, segments.columns)
    assert cube.select("dimensions").distinct().count() == 8
    # One group of the finest level, computed from its own accounts alone.
    accounts = spark.read.parquet(f"{odd_dir}/accounts.parquet").where(
        "lower(trim(plan_tier)) = 'pro' AND referral_source IS NOT NULL").select("account_id", F.lower(F.trim("referral_source")).alias("source"))
    source = accounts.groupBy("source").count().orderBy(F.desc("count"), "source").first().source
    mine = accounts.where(F.col("source") == source)
    alone = kpi_reports.kpis_from_frames(spark.read.parquet(f"{odd_dir}/subscriptions.parquet").join(mine, "account_id", "left_semi"),
                                         spark.read.parquet(f"{odd_dir}/churn_events.parquet"))
    group = cube.where((F.col("dimensions") == "plan_tier+referral_source") & (F.col("plan_tier") == "pro") & (F.col("referral_source") == source))
    assert rows_of_spark(group, whole.columns) == rows_of_spark(alone, whole.columns)
