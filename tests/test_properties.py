"""Properties: the interval plan equals the naive SQL on random dirty books, and stated laws hold."""

import os
from datetime import date, datetime, timedelta

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpiwatch.functions.tones import range_tone
from kpiwatch.plans import kpi_reports, tenant_signals
from kpiwatch.plans.kpi_reference_sql import MONTHLY_KPIS_SQL
from kpiwatch.sources.schemas import SCHEMAS

from tests.helpers import rows_of_spark, rows_of_sql

BASE = date(2023, 1, 1)
day = st.integers(min_value=0, max_value=400)
maybe_day = st.one_of(st.none(), day)
account = st.one_of(st.none(), st.sampled_from(["A-1", "A-2", "A-3", "A-4"]))
amount = st.one_of(st.none(), st.sampled_from(["10.00", "-5.50", "0", "n/a", " 99.99 ", ""]))

subscription = st.tuples(st.sampled_from([f"S-{i}" for i in range(8)]), account, maybe_day, maybe_day,
                         amount, st.integers(min_value=0, max_value=3))
churn_event = st.tuples(st.sampled_from([f"C-{i}" for i in range(6)]), st.sampled_from(["A-1", "A-2", "A-3", "A-9"]), day)


def _d(n):
    return None if n is None else BASE + timedelta(days=n)


def _frames(subs, churn):
    s_rows = [{"subscription_id": sid, "account_id": acct, "start_date": _d(sd), "end_date": _d(ed),
               "plan_tier": None, "seats": None, "mrr_amount": amt, "arr_amount": None, "is_trial": False,
               "upgrade_flag": False, "downgrade_flag": False, "churn_flag": ed is not None,
               "billing_frequency": "monthly", "auto_renew_flag": True,
               "updated_at": datetime(2024, 1, 1) + timedelta(hours=ver)} for sid, acct, sd, ed, amt, ver in subs]
    seen = {}
    for cid, acct, cd in churn:
        seen.setdefault(cid, (cid, acct, _d(cd)))
    c_rows = [{"churn_event_id": cid, "account_id": acct, "churn_date": cd, "reason_code": None,
               "refund_amount_usd": None, "preceding_upgrade_flag": False, "preceding_downgrade_flag": False,
               "is_reactivation": False, "feedback_text": None, "reported_at": datetime(2024, 6, 1)}
              for cid, acct, cd in seen.values()]
    return s_rows, c_rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(subscription, min_size=0, max_size=10), st.lists(churn_event, max_size=6))
def test_interval_plan_equals_naive_sql(spark, subs, churn):
    # Versions of one subscription must differ in updated_at; keep the first per (id, version).
    uniq = {}
    for row in subs:
        uniq.setdefault((row[0], row[5]), row)
    s_rows, c_rows = _frames(list(uniq.values()), churn)
    sdf = spark.createDataFrame(s_rows, SCHEMAS["subscriptions"]) if s_rows else \
        spark.createDataFrame([], SCHEMAS["subscriptions"])
    cdf = spark.createDataFrame(c_rows, SCHEMAS["churn_events"]) if c_rows else \
        spark.createDataFrame([], SCHEMAS["churn_events"])
    got = kpi_reports.kpis_from_frames(sdf.repartition(3), cdf)
    con = duckdb.connect()
    s_pd = pd.DataFrame(s_rows, columns=SCHEMAS["subscriptions"].fieldNames())
    c_pd = pd.DataFrame(c_rows, columns=SCHEMAS["churn_events"].fieldNames())
    for col in ("start_date", "end_date"):
        s_pd[col] = pd.to_datetime(s_pd[col]).dt.date
    c_pd["churn_date"] = pd.to_datetime(c_pd["churn_date"]).dt.date
    con.register("subscriptions_df", s_pd)
    con.register("churn_df", c_pd)
    con.execute("CREATE VIEW subscriptions AS SELECT * REPLACE (CAST(start_date AS DATE) AS start_date, "
                "CAST(end_date AS DATE) AS end_date, CAST(mrr_amount AS VARCHAR) AS mrr_amount) FROM subscriptions_df")
    con.execute("CREATE VIEW churn_events AS SELECT * REPLACE (CAST(churn_date AS DATE) AS churn_date, "
                "CAST(account_id AS VARCHAR) AS account_id, CAST(churn_event_id AS VARCHAR) AS churn_event_id) FROM churn_df")
    assert rows_of_spark(got, got.columns) == rows_of_sql(con, MONTHLY_KPIS_SQL, got.columns)


def test_one_segment_equals_a_separate_run(spark, odd_dir):
    seg_rows = kpi_reports.segment_monthly_kpis(spark, odd_dir)
    segment = seg_rows.filter(F.col("segment").isNotNull()).select("segment").first().segment
    accounts = spark.read.parquet(os.path.join(odd_dir, "accounts.parquet")).filter(
        F.lower(F.trim("industry")) == segment).select("account_id")
    subs = spark.read.parquet(os.path.join(odd_dir, "subscriptions.parquet")).join(accounts, "account_id", "left_semi")
    churn = spark.read.parquet(os.path.join(odd_dir, "churn_events.parquet"))
    alone = kpi_reports.kpis_from_frames(subs, churn)
    mine = seg_rows.filter(F.col("segment") == segment).drop("segment")
    assert rows_of_spark(mine, alone.columns) == rows_of_spark(alone, alone.columns)


def test_view_never_changes_a_band(spark, odd_dir):
    view = tenant_signals.last_n_view(spark, odd_dir, 5)
    full = tenant_signals.signal_bands(spark, odd_dir, multiplier=1.25)
    kept = full.join(view.select("tenant_id", "metric", "period"), ["tenant_id", "metric", "period"], "left_semi")
    assert rows_of_spark(view, view.columns) == rows_of_spark(kept, view.columns)
    assert view.groupBy("tenant_id", "metric").count().filter("count > 5").count() == 0


def test_flipping_direction_swaps_risk_and_opportunity(spark):
    df = spark.createDataFrame([(s,) for s in ("above_band", "below_band", "normal", "warming_up")], "s string")
    hi = [r[0] for r in df.select(range_tone(F.col("s"), F.lit("higher"))).collect()]
    lo = [r[0] for r in df.select(range_tone(F.col("s"), F.lit("lower"))).collect()]
    swap = {"risk": "opportunity", "opportunity": "risk", "normal": "normal"}
    assert [swap[t] for t in hi] == lo and hi[2:] == ["normal", "normal"]


def test_rebase_restarts_the_bands(spark, tmp_path):
    folder = str(tmp_path / "tables")
    periods = [date(2022 + i // 12, i % 12 + 1, 1) for i in range(24)]
    readings = [(i, "tn_a", " FinTech ", "nps", p, float(i % 3), datetime(2025, 1, 1)) for i, p in enumerate(periods)]
    readings += [(100 + i, "tn_b", "edtech", "nps", p, float(i % 3), datetime(2025, 1, 1)) for i, p in enumerate(periods)]
    spark.createDataFrame(readings, SCHEMAS["metric_readings"]).write.parquet(f"{folder}/metric_readings.parquet")
    log = [(1, "add", "ev_r", date(2023, 1, 20), "Repricing", True, "fintech", datetime(2023, 1, 1))]
    spark.createDataFrame(log, SCHEMAS["business_events"]).write.parquet(f"{folder}/business_events.parquet")
    out = {(r.tenant_id, r.period): r for r in tenant_signals.rebased_bands(spark, folder).collect()}
    a = out[("tn_a", date(2023, 1, 1))]
    assert a.regime_start == date(2023, 1, 1) and a.signal == "warming_up"
    assert out[("tn_a", date(2023, 6, 1))].signal != "warming_up"
    assert out[("tn_b", date(2023, 1, 1))].regime_start is None
    assert out[("tn_b", date(2023, 1, 1))].signal != "warming_up"


def test_segment_timeline_bands_equal_segment_board(spark, odd_dir):
    from kpiwatch.plans import kpi_signals
    tl = kpi_signals.segment_signal_timeline(spark, odd_dir)
    board = kpi_signals.segment_scenario_bands(spark, odd_dir).filter(F.col("scenario_id") == "normal").drop("scenario_id")
    cols = ["segment", "metric", "month", "value", "center", "upper", "lower", "signal"]
    assert rows_of_spark(tl, cols) == rows_of_spark(board, cols)
    scoped = tl.filter(F.col("event_id") == "ev_campaign").select("segment").distinct().collect()
    assert all(r.segment == "edtech" for r in scoped)


def test_churn_reason_mix_equals_brute_force(spark, odd_dir):
    from kpiwatch.plans import activity
    from tests.helpers import duck
    got = activity.churn_reason_mix(spark, odd_dir)
    sql = """
    WITH c AS (SELECT DISTINCT * FROM churn_events),
    g AS (SELECT CAST(date_trunc('month', churn_date) AS DATE) AS churn_month, lower(trim(reason_code)) AS reason_code,
                 count(*) AS events, count(DISTINCT account_id) AS accounts, sum(refund_amount_usd) AS refunds_usd,
                 CAST(sum(CAST(is_reactivation AS INTEGER)) AS BIGINT) AS reactivation_events
          FROM c GROUP BY ALL)
    SELECT *, events / sum(events) OVER (PARTITION BY churn_month) AS share FROM g"""
    assert rows_of_spark(got, got.columns) == rows_of_sql(duck(odd_dir), sql, got.columns)


def test_single_segment_board_and_summary_equal_whole_business(spark, small_dir, tmp_path):
    from kpiwatch.plans import kpi_signals
    folder = str(tmp_path / "one_segment")
    os.makedirs(folder)
    for name in ("churn_events", "metric_catalog", "business_events"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    accounts = spark.read.parquet(os.path.join(small_dir, "accounts.parquet")).withColumn("industry", F.lit(" Retail "))
    accounts.write.parquet(os.path.join(folder, "accounts.parquet"))
    # Keep only subscriptions of known accounts, so the whole book falls in one segment.
    subs = spark.read.parquet(os.path.join(small_dir, "subscriptions.parquet"))
    subs.join(accounts.select("account_id"), "account_id", "left_semi").write.parquet(
        os.path.join(folder, "subscriptions.parquet"))
    board = kpi_signals.segment_scenario_bands(spark, folder)
    whole = kpi_signals.board_build(spark, folder)
    assert {r.segment for r in board.select("segment").distinct().collect()} == {"retail"}
    assert rows_of_spark(board.drop("segment"), whole.columns) == rows_of_spark(whole, whole.columns)
    cards = kpi_signals.segment_signal_summary(spark, folder).drop("segment")
    base = kpi_signals.signal_summary(spark, folder)
    assert rows_of_spark(cards, base.columns) == rows_of_spark(base, base.columns)
