"""Streaming jobs: out-of-order versions, re-sent copies, stop and restart."""

from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiwatch.operators.lifecycle import latest_versions
from kpiwatch.operators.readings import current_readings
from kpiwatch.sources.schemas import SCHEMAS
from kpiwatch.streaming import jobs, live_board, live_signals

from tests.helpers import rows_of_spark


def _sub(sid, acct, updated, amount, end=None):
    return (sid, acct, date(2024, 1, 1), end, "pro", 3, amount, None, False, False, False,
            end is not None, "monthly", True, updated)


def _write_parts(spark, folder, parts, table):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/part{i}")


def _copy_in(spark, src, dst, table):
    spark.read.schema(SCHEMAS[table]).parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_subscription_stream_survives_restart_and_late_versions(spark, tmp_path):
    t1, t2, t3 = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)
    parts = [
        [_sub("s1", "A", t2, "20.00"), _sub("s2", "B", t1, "10.00")],
        [_sub("s1", "A", t1, "5.00"), _sub("s2", "B", t1, "10.00"), _sub("s3", None, t1, "n/a")],
        [_sub("s2", "B", t3, "12.00", date(2024, 4, 1)), _sub("s1", "A", t2, "20.00")],
    ]
    staged = str(tmp_path / "staged")
    _write_parts(spark, staged, parts, "subscriptions")
    source, target, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i in range(2):
        _copy_in(spark, f"{staged}/part{i}", source, "subscriptions")
    jobs.stream_feed(spark, source, "subscriptions", target, ckpt, max_files=1)
    _copy_in(spark, f"{staged}/part2", source, "subscriptions")
    jobs.stream_feed(spark, source, "subscriptions", target, ckpt, max_files=1)
    got = latest_versions(spark.read.parquet(target))
    everything = spark.read.schema(SCHEMAS["subscriptions"]).parquet(f"{staged}/part*")
    cols = SCHEMAS["subscriptions"].fieldNames()
    assert rows_of_spark(got, cols) == rows_of_spark(latest_versions(everything), cols)
    assert {r.subscription_id: r.mrr_amount for r in got.collect()} == {"s1": "20.00", "s2": "12.00", "s3": "n/a"}


def test_readings_stream_counts_restatements_once(spark, tmp_path):
    def r(rid, tenant, period, value, rec):
        return (rid, tenant, "fintech", "nps", period, value, rec)
    p1, p2 = date(2024, 1, 1), date(2024, 2, 1)
    parts = [
        [r(1, "tn_a", p1, 1.0, datetime(2024, 1, 2)), r(2, "tn_a", p2, 2.0, datetime(2024, 2, 2))],
        [r(3, "tn_a", p1, 1.5, datetime(2024, 5, 1)), r(1, "tn_a", p1, 1.0, datetime(2024, 1, 2))],
        [r(2, "tn_a", p2, 2.0, datetime(2024, 2, 2)), r(4, "tn_a", p2, float("nan"), datetime(2024, 6, 1))],
    ]
    staged = str(tmp_path / "staged")
    _write_parts(spark, staged, parts, "metric_readings")
    source, target, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _copy_in(spark, f"{staged}/part0", source, "metric_readings")
    jobs.stream_feed(spark, source, "metric_readings", target, ckpt, max_files=1)
    for i in (1, 2):
        _copy_in(spark, f"{staged}/part{i}", source, "metric_readings")
    jobs.stream_feed(spark, source, "metric_readings", target, ckpt, max_files=1)
    got = current_readings(spark.read.parquet(target))
    batch = current_readings(spark.read.schema(SCHEMAS["metric_readings"]).parquet(f"{staged}/part*"))
    cols = ["tenant_id", "metric", "period", "segment", "value", "reading_id", "restatements"]
    assert rows_of_spark(got, cols) == rows_of_spark(batch, cols)
    assert sorted((r.period.month, r.value, r.restatements) for r in got.collect()) == [(1, 1.5, 1), (2, None, 1)]


def test_usage_stream_counts_late_rows(spark, tmp_path):
    def u(uid, sub, day, name, count, logged):
        return (uid, sub, day, name, count, 10, 1, False, logged)
    d1, d2 = date(2024, 3, 1), date(2024, 3, 2)
    parts = [
        [u(1, "S-1", d1, "Smart Digest", 2, datetime(2024, 3, 1)), u(2, "S-2", d1, "smart_digest", None, datetime(2024, 3, 1))],
        [u(3, "S-1", d2, None, 5, datetime(2024, 3, 3)), u(1, "S-1", d1, "Smart Digest", 2, datetime(2024, 3, 1))],
        [u(4, "S-1", d1, "SMART_DIGEST", 4, datetime(2024, 4, 9))],
    ]
    staged = str(tmp_path / "staged")
    _write_parts(spark, staged, parts, "feature_usage")
    source, target, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i in range(3):
        _copy_in(spark, f"{staged}/part{i}", source, "feature_usage")
        jobs.stream_usage(spark, source, target, ckpt, max_files=1)
    got = {(r.usage_date.day, r.feature): (r.events, r.usage_count, r.errors, r.subscriptions)
           for r in jobs.usage_totals(spark.read.parquet(target)).collect()}
    assert got == {(1, "smart_digest"): (3, 6, 3, 2), (2, None): (1, 5, 1, 1)}


def test_churn_stream_kpis_equal_batch(spark, small_dir):
    from kpiwatch.plans import kpi_reports
    streamed = jobs.churn_stream_kpis(spark, small_dir)
    batch = kpi_reports.monthly_kpis(spark, small_dir)
    assert rows_of_spark(streamed, batch.columns) == rows_of_spark(batch, batch.columns)
    assert streamed.filter(F.col("mrr").isNull()).count() == 0


def feed_in_parts(spark, folder, data_dir, table, order, parts=3):
    """The table's rows, dealt into folders in the given order: the oldest do not come first."""
    rows = spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
    rows.withColumn("part", F.ntile(parts).over(Window.orderBy(F.expr(order)))).write.partitionBy("part").parquet(folder)
    return [f"{folder}/part={i}" for i in range(1, parts + 1)]


def test_live_board_follows_late_changes_of_both_feeds(spark, odd_dir, tmp_path):
    from kpiwatch.plans import kpi_reports
    subscriptions = feed_in_parts(spark, str(tmp_path / "s"), odd_dir, "subscriptions", "-unix_micros(updated_at)")
    churn = feed_in_parts(spark, str(tmp_path / "c"), odd_dir, "churn_events", "xxhash64(churn_event_id)")
    sources, target = [str(tmp_path / "subscriptions"), str(tmp_path / "churn")], str(tmp_path / "board")
    for i in range(3):  # each time a new run, which goes on from the checkpoints
        _copy_in(spark, subscriptions[i], sources[0], "subscriptions")
        if i != 1:
            _copy_in(spark, churn[i], sources[1], "churn_events")
        live_board.stream_board(spark, *sources, target)
    _copy_in(spark, churn[1], sources[1], "churn_events")
    _copy_in(spark, churn[0], sources[1], "churn_events")  # sent again
    live_board.stream_board(spark, *sources, target)
    got, want = live_board.current_kpis(spark, target), kpi_reports.monthly_kpis(spark, odd_dir)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)
    board = live_board.current_board(spark, target)
    assert board.count() == 3 * want.count() and len(board.columns) == 43


def test_a_subscription_that_moves_leaves_nothing_behind(spark, tmp_path):
    """The older version arrives first, then one with another account, dates and amount."""
    source, churn, target = (str(tmp_path / n) for n in ("subscriptions", "churn", "board"))
    old, new = _sub("s1", "A", datetime(2024, 1, 1), "5.00"), list(_sub("s1", "B", datetime(2024, 2, 1), "7.00"))
    new[2] = date(2024, 3, 1)
    spark.createDataFrame([], SCHEMAS["churn_events"]).write.parquet(churn)
    for rows, month, mrr in (([old], date(2024, 1, 1), 5.0), ([tuple(new)], date(2024, 3, 1), 7.0)):
        spark.createDataFrame(rows, SCHEMAS["subscriptions"]).write.mode("append").parquet(source)
        live_board.stream_board(spark, source, churn, target)
        assert [(r.month, r.mrr, r.active_customers) for r in live_board.current_kpis(spark, target).collect()] == [(month, mrr, 1)]


def test_a_repeated_batch_adds_what_a_failure_left_out(spark, odd_dir, tmp_path):
    """Some accounts' figures were logged before the failure, others were not."""
    from kpiwatch.plans import kpi_reports
    whole, target = str(tmp_path / "whole"), str(tmp_path / "board")
    sources = [f"{odd_dir}/{table}.parquet" for table in ("subscriptions", "churn_events")]
    feeds = [str(tmp_path / n) for n in ("subscriptions", "churn")]
    for source, feed, table in zip(sources, feeds, ("subscriptions", "churn_events")):
        _copy_in(spark, source, feed, table)
    live_board.stream_board(spark, *feeds, whole)
    logged = spark.read.parquet(f"{whole}/figures")
    logged.where(F.xxhash64("account_id", "month") % 3 == 0).write.parquet(f"{target}/figures")
    live_board.stream_board(spark, *feeds, target)
    got, want = live_board.current_kpis(spark, target), kpi_reports.monthly_kpis(spark, odd_dir)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


@pytest.mark.parametrize("order", ["-unix_micros(recorded_at)", "xxhash64(reading_id)"], ids=["newest first", "mixed"])
def test_live_signals_correct_later_months_and_log_changes_once(spark, odd_dir, tmp_path, order):
    from kpiwatch.plans import tenant_signals
    parts = feed_in_parts(spark, str(tmp_path / "parts"), odd_dir, "metric_readings", order)
    source, log, checkpoint = (str(tmp_path / n) for n in ("source", "log", "checkpoint"))
    for part in [*parts, parts[0]]:
        _copy_in(spark, part, source, "metric_readings")
        live_signals.stream_signals(spark, source, log, checkpoint)
    logged = spark.read.parquet(log)
    got, want = live_signals.current_signals(logged), tenant_signals.persistence_streaks(spark, odd_dir)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)
    # A signal is logged only when it differs from the one logged before, so the copies sent last added nothing.
    before = F.lag(F.struct(*live_signals.SIGNAL)).over(Window.partitionBy("tenant_id", "metric", "period").orderBy("revision"))
    assert logged.withColumn("before", before).where(F.struct(*live_signals.SIGNAL).eqNullSafe(F.col("before"))).isEmpty()
    assert logged.count() > got.count()
