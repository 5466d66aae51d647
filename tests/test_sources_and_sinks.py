"""CSV discovery and loading, and round trips of the writers."""

import json
import os

import pytest
from pyspark.sql import functions as F

from kpiwatch.plans import activity, kpi_reports, kpi_signals, tenant_signals
from kpiwatch.sources.files import find_exports, load_dataset
from kpiwatch.sources.editions import current_edition

from tests.helpers import rows_of_spark


def test_csv_export_round_trip_gives_same_kpis(spark, small_dir, tmp_path):
    subs = spark.read.parquet(os.path.join(small_dir, "subscriptions.parquet"))
    churn = spark.read.parquet(os.path.join(small_dir, "churn_events.parquet"))
    folder = str(tmp_path / "exports")
    # Headers are renamed the way spreadsheet exports often spell them.
    subs.select([F.col(c).alias(c.replace("_", " ").title()) for c in subs.columns]) \
        .coalesce(1).write.option("header", True).csv(f"{folder}/tmp_subs")
    churn.drop("feedback_text").coalesce(1).write.option("header", True).csv(f"{folder}/tmp_churn")
    for name, src in (("billing_subscriptions.csv", "tmp_subs"), ("billing_churn_events.csv", "tmp_churn")):
        part = [f for f in os.listdir(f"{folder}/{src}") if f.endswith(".csv")][0]
        os.link(f"{folder}/{src}/{part}", f"{folder}/{name}")
    assert find_exports(spark, folder, "churn_events") == [f"{folder}/billing_churn_events.csv"]
    data = load_dataset(spark, folder)
    got = kpi_reports.kpis_from_frames(data["subscriptions"], data["churn_events"])
    want = kpi_reports.monthly_kpis(spark, small_dir)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_every_export_file_counts_whatever_its_header(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Accounts and amounts are made up for the test.
    (folder / "subscriptions_1.csv").write_text('Subscription ID, MRR Amount ,account_id,start_date,end_date,note\n'
                                                's1,10.50,a1,2024-01-05,,"two\nlines, ""quoted"""\ns2,4.50,"",2024-02-01,,\n')
    (folder / "subscriptions_2.csv").write_text("customer_id,id,Monthly Fee,start_date,end_date\na2,s3,100,2024-02-10,\n,s4,1,2024-02-10,\n")
    (folder / "churn.csv").write_text("account,cancelled_at,churn_event_id\na1,2024-03-02,c1\n")
    found = load_dataset(spark, str(folder))["subscriptions"]
    assert {r.subscription_id: r.account_id for r in found.collect()} == {"s1": "a1", "s2": "", "s3": "a2", "s4": None}
    assert 'two\nlines, "quoted"' in {r.note for r in found.collect()}
    kpis = kpi_reports.export_folder_kpis(spark, str(folder)).orderBy("month").collect()
    assert [(k.mrr, k.active_customers) for k in kpis] == [(10.5, 1), (116.0, 3), (105.5, 2)]
    kpi_reports.run_export_folder_kpis(spark, str(folder), str(tmp_path / "out"))
    assert spark.read.option("header", True).csv(str(tmp_path / "out")).count() == 3
    with pytest.raises(FileNotFoundError, match="empty"):
        kpi_reports.export_folder_kpis(spark, str(tmp_path / "empty"))
    (folder / "subscription_churn.csv").write_text("id\n")
    with pytest.raises(ValueError, match="several tables"):
        load_dataset(spark, str(folder))


def test_metric_band_run_writes_csv_and_counts(spark, small_dir, tmp_path):
    out = str(tmp_path / "band_run")
    counts = kpi_signals.run_metric_band_run(spark, small_dir, out, metric="mrr")
    back = spark.read.option("header", True).csv(out)
    assert back.count() == kpi_reports.monthly_kpis(spark, small_dir).count()
    assert "mrr_signal" in back.columns
    c = counts.collect()
    assert sum(r.periods for r in c) == back.count()
    assert [r.periods for r in c] == sorted((r.periods for r in c), reverse=True)


def test_unknown_metric_and_short_window_are_rejected(spark, small_dir):
    with pytest.raises(ValueError):
        kpi_signals.metric_band_run(spark, small_dir, metric="nope")
    with pytest.raises(ValueError):
        kpi_signals.metric_band_run(spark, small_dir, metric="mrr", window=2)


def test_json_records_parse_back_to_kpi_rows(spark, small_dir, tmp_path):
    out = str(tmp_path / "json")
    kpi_reports.run_kpi_json_export(spark, small_dir, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    kpis = {r.month.isoformat(): r.asDict() for r in kpi_reports.monthly_kpis(spark, small_dir).collect()}
    assert len(lines) == len(kpis)
    for line in lines:
        rec = json.loads(line)
        assert len(rec) == 22
        row = kpis[rec["month"]]
        for key, value in rec.items():
            if key == "month":
                continue
            if row[key] is None:
                assert value is None
            elif isinstance(row[key], float):
                assert abs(value - row[key]) <= 1e-9 * max(1.0, abs(row[key]))
            else:
                assert value == row[key]


def test_board_build_outputs(spark, small_dir, tmp_path):
    paths = kpi_signals.run_board_build(spark, small_dir, str(tmp_path / "board"))
    scen = spark.read.option("header", True).csv(paths["scenarios"])
    assert sorted(r.scenario_id for r in scen.select("scenario_id").distinct().collect()) == [
        "early_signal", "flexible", "normal"]
    assert "revenue_churn_rate_signal" in scen.columns
    cov = spark.read.option("header", True).csv(paths["coverage"]).first()
    assert cov.first_label[:3].isalpha()


def test_current_state_upsert_is_rerun_safe(spark, small_dir, tmp_path):
    target = str(tmp_path / "current")
    first = activity.run_subscriptions_current(spark, small_dir, target)
    again = activity.run_subscriptions_current(spark, small_dir, target)
    cols = first.columns
    assert rows_of_spark(first, cols) == rows_of_spark(again, cols)
    assert rows_of_spark(spark.read.parquet(current_edition(spark, target)), cols) == rows_of_spark(
        activity.subscriptions_current(spark, small_dir), cols)


def test_readings_upsert_job_is_rerun_safe(spark, small_dir, tmp_path):
    target = str(tmp_path / "readings")
    a = tenant_signals.run_readings_upsert(spark, small_dir, target)
    b = tenant_signals.run_readings_upsert(spark, small_dir, target)
    assert rows_of_spark(a, a.columns) == rows_of_spark(b, a.columns)


def test_ingest_jobs_write_quarantine(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ingest")
    activity.run_subscriptions_ingest(spark, odd_dir, out)
    activity.run_churn_ingest(spark, odd_dir, out + "_churn")
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() > 0 and q.filter(F.size("issues") == 0).count() == 0
    assert spark.read.parquet(f"{out}_churn/quarantine").filter(~F.col("is_orphan")).count() == 0


def test_subscription_churn_kpis_replace_the_previous_table(spark, small_dir, odd_dir, tmp_path):
    target = str(tmp_path / "kpis")
    kpi_reports.run_monthly_kpis_subscription_churn(spark, odd_dir, target)
    written = kpi_reports.run_monthly_kpis_subscription_churn(spark, small_dir, target)
    expected = kpi_reports.monthly_kpis_subscription_churn(spark, small_dir)
    assert rows_of_spark(written, expected.columns) == rows_of_spark(expected, expected.columns)
