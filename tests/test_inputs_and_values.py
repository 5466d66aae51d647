"""Renamed and missing columns, folder tables, rounding, cards without data, and repeated feeds."""

import pytest
from pyspark.sql import functions as F

from kpiwatch.functions import formats
from kpiwatch.plans import activity, kpi_reports, tenant_signals
from kpiwatch.streaming import jobs

TABLES = ("subscriptions", "churn_events", "cancellations", "accounts")


def copy_tables(spark, source, target, change=lambda name, df: df, names=TABLES, files=1):
    for name in names:
        change(name, spark.read.parquet(f"{source}/{name}.parquet")).repartition(files).write.parquet(
            f"{target}/{name}.parquet")
    return str(target)


def test_a_renamed_amount_gives_the_same_kpis(spark, small_dir, tmp_path):
    renamed = copy_tables(spark, small_dir, tmp_path, lambda n, df: df.withColumnRenamed("mrr_amount", " Monthly Fee ($)")
                          .withColumnRenamed("Monthly Fee ($)", "monthly_fee") if n == "subscriptions" else df)
    want = kpi_reports.monthly_kpis(spark, small_dir).agg(F.sum("mrr")).first()[0]
    assert want > 0
    assert kpi_reports.monthly_kpis(spark, renamed).agg(F.sum("mrr")).first()[0] == pytest.approx(want)
    bound = {(r.table_name, r.role): r.column for r in kpi_reports.column_binding(spark, renamed).collect()}
    assert bound["subscriptions", "amount"] == "monthly_fee"


def test_a_missing_amount_fails_and_names_what_was_tried(spark, small_dir, tmp_path):
    without = copy_tables(spark, small_dir, tmp_path, lambda n, df: df.drop("mrr_amount"))
    with pytest.raises(KeyError, match="monthly_fee.*available"):
        activity.subscriptions_ingest(spark, without)


@pytest.mark.parametrize("job, table", [
    (jobs.subscriptions_stream_current, "subscriptions"), (jobs.readings_stream_upsert, "metric_readings"),
    (jobs.churn_stream_kpis, "churn_events"), (jobs.usage_stream_daily_totals, "feature_usage")])
def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path, job, table):
    folder = copy_tables(spark, small_dir, tmp_path, names={table, "subscriptions"}, files=3)
    as_rows = lambda df: sorted(map(str, df.collect()))
    whole = as_rows(job(spark, small_dir))
    assert whole and len(as_rows(job(spark, folder))) == len(whole)


def test_values_are_rounded_once(spark):
    df = spark.createDataFrame([(2_449_999.9, 0.0424999999)], "big double, small double")
    row = df.select(formats.format_compact(F.col("big")), formats.format_value(F.col("small"), F.lit("percent")),
                    formats.format_compact(F.lit(1250.0)), formats.format_value(F.lit(0.0425), F.lit("percent"))).first()
    assert tuple(row) == ("2.4M", "4.2%", "1.3K", "4.3%")


def test_restatements_add_up_over_feeds(spark, tmp_path):
    row = lambda i, value, day: (i, "tn_1", "retail", "nps", value, day)
    feeds = [[row(1, 5.0, "2024-01-02")], [row(2, 6.0, "2024-02-02"), row(1, 5.0, "2024-01-02")], [row(1, 5.0, "2024-01-02")]]
    seen = []
    for i, feed in enumerate(feeds):
        spark.createDataFrame(feed, "reading_id long, tenant_id string, segment string, "
                              "metric string, value double, recorded_at string").select(
            "reading_id", "tenant_id", "segment", "metric", F.to_date(F.lit("2024-01-01")).alias("period"), "value",
            F.to_timestamp("recorded_at").alias("recorded_at")).write.parquet(f"{tmp_path}/{i}/metric_readings.parquet")
        table = tenant_signals.run_readings_upsert(spark, f"{tmp_path}/{i}", f"{tmp_path}/current")
        seen.append([(r.value, r.restatements) for r in table.collect()])
    assert seen == [[(5.0, 0)], [(6.0, 1)], [(6.0, 1)]]
