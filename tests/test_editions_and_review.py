"""Published boards stay readable, and the business review follows its settings."""

import pytest
from pyspark.sql import functions as F

from kpiwatch.operators.kpis import SIGNAL_METRICS
from kpiwatch.plans import kpi_reports, kpi_signals
from kpiwatch.sources.editions import current_edition, publish

from tests.helpers import rows_of_spark


def test_a_run_that_ends_early_leaves_the_last_board(spark, odd_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "board")
    with pytest.raises(FileNotFoundError):
        kpi_signals.board_tables(spark, out)
    first = kpi_signals.run_board_build(spark, odd_dir, out)
    rows = spark.read.option("header", True).csv(first["kpis"]).count()
    assert rows > 0 and kpi_signals.board_tables(spark, out) == first

    def fail(_):
        raise RuntimeError("the job is stopped")

    monkeypatch.setattr(kpi_reports, "json_records", fail)  # after two of four tables
    with pytest.raises(RuntimeError):
        kpi_signals.run_board_build(spark, odd_dir, out)
    assert kpi_signals.board_tables(spark, out) == first
    assert spark.read.option("header", True).csv(first["kpis"]).count() == rows
    monkeypatch.undo()
    second = kpi_signals.run_board_build(spark, odd_dir, out)
    assert second != first and kpi_signals.board_tables(spark, out) == second


def test_segment_bands_are_published_by_scenario_and_segment(spark, odd_dir, tmp_path):
    out = str(tmp_path / "segments")
    path = kpi_signals.run_segment_scenario_bands(spark, odd_dir, out)
    assert path == current_edition(spark, out)
    written = spark.read.parquet(path)
    assert written.count() == 3 * kpi_reports.segment_monthly_kpis(spark, odd_dir).count()
    assert {"scenario_id", "segment", "mrr_growth_rate_signal"} <= set(written.columns)


def test_publishing_again_replaces_the_name_in_one_step(spark, tmp_path):
    out = str(tmp_path / "numbers")
    for n in (3, 5):
        publish(spark, out, lambda edition: spark.range(n).write.parquet(edition))
        assert spark.read.parquet(current_edition(spark, out)).count() == n


def test_review_follows_margin_and_view(spark, odd_dir):
    short, whole = (kpi_signals.quarterly_review(spark, odd_dir, periods=p).cache() for p in (8, "all"))
    assert {r.metric: r["count"] for r in short.groupBy("metric").count().collect()} == dict.fromkeys([*SIGNAL_METRICS, "ltv"], 8)
    assert set(rows_of_spark(short, short.columns)) <= set(rows_of_spark(whole, whole.columns))
    other = kpi_signals.quarterly_review(spark, odd_dir, gross_margin=0.35, periods="all").cache()
    kpis = [c for c in whole.columns if c != "ltv"]
    assert rows_of_spark(other.where("metric != 'ltv'"), kpis) == rows_of_spark(whole.where("metric != 'ltv'"), kpis)
    value = {r.quarter: r.value for r in whole.where("metric = 'ltv' AND value IS NOT NULL").collect()}
    half = {r.quarter: r.value for r in other.where("metric = 'ltv' AND value IS NOT NULL").collect()}
    assert value.keys() == half.keys() and all(half[q] == pytest.approx(v / 2) for q, v in value.items())
    bands = kpi_signals.quarterly_signal_bands(spark, odd_dir).where("scenario_id = 'normal'")
    columns = ["metric", "value", "center", "upper", "lower"]
    assert rows_of_spark(bands, columns) == rows_of_spark(whole.where("metric != 'ltv'"), columns)


def test_review_writes_table_timeline_and_cards(spark, odd_dir, tmp_path):
    path = kpi_signals.run_review(spark, odd_dir, str(tmp_path / "review"), gross_margin=0.5, frequency="monthly", periods=6)
    kpis, timeline, cards = (spark.read.parquet(f"{path}/{name}") for name in ("kpis", "timeline", "cards"))
    want = kpi_reports.monthly_kpis(spark, odd_dir)
    assert kpis.count() == want.count() and timeline.count() == 36 and cards.count() == 6
    margin = kpis.join(want.select("month", F.col("ltv_raw").alias("usual")), "month").where("ltv_raw IS NOT NULL")
    assert margin.where("abs(ltv_raw / usual - 0.625) > 1e-9").isEmpty() and not margin.isEmpty()
    with pytest.raises(ValueError, match="frequency"):
        kpi_signals.review_frame(spark, odd_dir, frequency="hourly")
