"""Account health, churn records, retention and causes of alerts equal their SQL and keep their laws; forecasts beat repetition."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from kpiwatch.plans import account_reports, kpi_reports, metric_forecasts


def test_usage_before_is_the_usage_of_four_weeks_earlier(spark, small_dir):
    now = account_reports.account_health(spark, small_dir).select("account_id", "previous_usage")
    then = account_reports.account_health(spark, small_dir, day="2026-12-03").select("account_id", "usage")
    assert sorted(now.collect()) == sorted(then.collect())


def test_reconciled_verdicts_are_published_and_counted(spark, small_dir, tmp_path):
    verdicts = {r.verdict: r for r in account_reports.run_churn_reconciliation(spark, small_dir, str(tmp_path)).collect()}
    assert set(verdicts) == {"open", "single", "agreed", "conflict"}
    terms = kpi_reports.current_subscriptions(spark, small_dir)
    assert sum(v.subscriptions for v in verdicts.values()) == terms.count()


def readings(spark, folder, series):
    """Save made-up readings, one list of values for each tenant."""
    rows = [(i * 1000 + t, f"t{i}", "retail", metric, date(2022 + t // 12, t % 12 + 1, 1), value)
            for i, (metric, values) in enumerate(series) for t, value in enumerate(values)]
    (spark.createDataFrame(rows, "reading_id long, tenant_id string, segment string, metric string, period date, value double")
     .withColumn("recorded_at", F.col("period").cast("timestamp")).write.parquet(f"{folder}/metric_readings.parquet"))
    return str(folder)


def test_forecasts_of_plain_series(spark, tmp_path):
    folder = readings(spark, tmp_path, [("flat", [5.0] * 18), ("short", [1.0] * 17), ("gaps", [7.0, None] * 18), ("waves", [1.0, 3.0] * 12)])
    found = metric_forecasts.metric_forecast(spark, folder).collect()
    by_metric = {m: sorted((r for r in found if r.metric == m), key=lambda r: r.period) for m in ("flat", "short", "gaps", "waves")}
    assert not by_metric["short"]
    assert [r.kind for r in by_metric["flat"]] == ["backtest"] * 6 + ["forecast"] * 6
    assert by_metric["flat"][6].period == date(2023, 7, 1)
    assert all(r.lower == r.forecast == r.upper == 5 for r in by_metric["flat"])
    assert by_metric["gaps"][6].period == date(2024, 12, 1)  # the last month has no value, so the forecast starts with it
    assert all(r.forecast == pytest.approx(2) and r.lower < 1.1 and r.upper > 2.9 for r in by_metric["waves"])


def test_a_backtest_ignores_the_months_that_it_predicts(spark, tmp_path):
    values = [float(10 + i % 5) for i in range(24)]
    for name, tail in (("calm", [10.0] * 6), ("wild", [1e6] * 6)):
        readings(spark, tmp_path / name, [("m", values + tail)])
    calm, wild = (sorted(metric_forecasts.metric_forecast(spark, str(tmp_path / name)).where("kind = 'backtest'").collect())
                  for name in ("calm", "wild"))
    assert calm == wild


def test_the_backtest_beats_repeating_the_last_value(spark, data_root, tmp_path):
    errors = metric_forecasts.run_metric_forecast(spark, f"{data_root}/sf0.01", str(tmp_path)).collect()
    total = lambda name: sum(e[name] * e["values"] for e in errors) / sum(e["values"] for e in errors)
    assert len(errors) == 10
    assert total("error") < 0.9 * total("error_of_repeating")
    assert 0.65 < total("within_range") < 0.92
