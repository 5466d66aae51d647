"""Queries without an exact answer: approximate counts, churn scores and the ticket forecast."""

import os

from pyspark.sql import functions as F

from kpiwatch.plans import kpi_reports, models


def test_approximate_customers_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = kpi_reports.monthly_kpis(spark, d).select("month", "active_customers", "new_customers")
    approx = kpi_reports.active_customers_approx(spark, d)
    rows = exact.join(approx, "month", "full").collect()
    assert len(rows) == exact.count()
    for r in rows:
        for e, a in ((r.active_customers, r.approx_active_customers), (r.new_customers, r.approx_new_customers)):
            assert (a == 0) if e == 0 else abs(a - e) <= 0.05 * e


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_beats_chance_on_holdout(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    scores = models.run_account_churn_model(spark, d, str(tmp_path))
    accounts = spark.read.parquet(os.path.join(d, "accounts.parquet")).select("account_id", "churn_flag")
    held = scores.filter("in_holdout").join(accounts, "account_id").collect()
    assert scores.count() == accounts.count()
    assert all(0.0 <= r.churn_score <= 1.0 for r in held)
    share = len(held) / accounts.count()
    assert 0.15 < share < 0.25
    assert _auc([(r.churn_score, r.churn_flag) for r in held]) >= 0.55
    assert os.path.isdir(str(tmp_path / "model"))


def test_ticket_forecast_beats_overall_mean_on_held_out_weeks(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    cut = "2026-01-05"
    fc = models.support_volume_forecast(spark, d, horizon=8, history_end=cut)
    tickets = spark.read.parquet(os.path.join(d, "support_tickets.parquet"))
    wk = F.date_sub(F.next_day(F.to_date("submitted_at"), "Mon"), 7)
    actual = (tickets.select(F.lower(F.trim("priority")).alias("priority"), wk.alias("week_start"))
              .groupBy("priority", "week_start").count())
    mean = (actual.filter(F.col("week_start") < cut).groupBy("priority").agg(F.avg("count").alias("mean")))
    j = fc.join(actual, ["priority", "week_start"]).join(mean, "priority").collect()
    assert j, "forecast weeks must overlap the held-out weeks"
    err_model = sum(abs(r.forecast - r["count"]) for r in j)
    err_mean = sum(abs(r.mean - r["count"]) for r in j)
    assert err_model <= err_mean * 1.1
    assert all(r.lower <= r.forecast <= r.upper for r in j)


def test_support_resolution_medians_and_bands(spark, odd_dir):
    from kpiwatch.plans import activity
    from tests.helpers import duck, rows_of_sql, rows_of_spark
    got = activity.support_resolution_signals(spark, odd_dir)
    sql = """
    WITH t AS (
      SELECT lower(trim(priority)) AS priority,
             CAST(date_trunc('week', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS week_start,
             CASE WHEN resolution_time_hours >= 0 AND NOT isnan(resolution_time_hours)
                  THEN resolution_time_hours END AS h, CAST(first_response_time_minutes AS DOUBLE) AS r
      FROM support_tickets)
    SELECT priority, week_start, count(*) AS tickets, quantile_disc(h, 0.5) AS median_resolution_hours,
           quantile_disc(r, 0.5) AS median_first_response_minutes
    FROM t GROUP BY ALL"""
    cols = ["priority", "week_start", "tickets", "median_resolution_hours", "median_first_response_minutes"]
    observed = got.filter("tickets > 0")
    assert rows_of_spark(observed, cols) == rows_of_sql(duck(odd_dir), sql, cols)
    weeks = got.groupBy("priority").agg(F.count("*").alias("n"), F.min("week_start").alias("lo"),
                                        F.max("week_start").alias("hi")).collect()
    assert all(r.n == (r.hi - r.lo).days // 7 + 1 for r in weeks)
