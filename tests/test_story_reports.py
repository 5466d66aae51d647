"""Sentences and display texts of whole reports, worked out by hand on small tables made up for the tests."""

from datetime import date, datetime

import pytest

from kpiwatch.plans import kpi_reports, tenant_signals

USERS = [1000.0] * 15 + [1300.0]
CATALOG = [("active_users", "Active users", "", "integer", "higher"), ("customer_churn_rate", "Account churn", "", "percent", "lower"),
           ("expansion_mrr", "Expansion revenue", "", "currency", "higher")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A steady series that ends with a jump, and two short ones with gaps, rounding and a very large value."""
    target = str(tmp_path_factory.mktemp("stories"))
    series = {"active_users": USERS, "customer_churn_rate": [0.04, 0.0425, None], "expansion_mrr": [-40.4, 1234.5, 1e27]}
    rows = [(i, "tn_1", "retail", metric, date(2023 + i // 12, i % 12 + 1, 1), value, datetime(2025, 1, 1))
            for metric, values in series.items() for i, value in enumerate(values)]
    spark.createDataFrame(rows, "reading_id long, tenant_id string, segment string, metric string, period date, "
                                "value double, recorded_at timestamp").selectExpr(
        "hash(metric) * 100L + reading_id AS reading_id", "tenant_id", "segment", "metric", "period", "value",
        "recorded_at").write.parquet(f"{target}/metric_readings.parquet")
    spark.createDataFrame(CATALOG, "metric string, label string, description string, value_format string, "
                                   "direction string").write.parquet(f"{target}/metric_catalog.parquet")
    return target


def texts(report, metric, column):
    return [r[column] for r in report.where(report["metric"] == metric).orderBy("period").collect()]


@pytest.mark.parametrize("report, first, last", [
    (tenant_signals.range_story, "Too few periods so far to set a usual band for Active users.",
     "Active users is 1,300, outside its usual band."),
    (tenant_signals.momentum_story, "There is no earlier value yet to compare Active users with.",
     "Active users improved against both the previous period and the same period last year."),
    (tenant_signals.persistence_story, "Active users is not outside its band at the latest point.",
     "Active users has just left its band without a risk reading; one period so far."),
    (tenant_signals.baseline_story, "Active users gets a baseline from its value number 15 on.",
     "Active users went from 1,000 to 1,100 on average, a change of +100."),
])
def test_stories_of_a_jump(spark, folder, report, first, last):
    found = texts(report(spark, folder), "active_users", "sentence")
    assert len(found) == len(USERS) and (found[0], found[-1]) == (first, last)


@pytest.mark.parametrize("report, column, churn, revenue", [
    (tenant_signals.format_value_report, "value_text", ["4.0%", "4.3%", "n/a"],
     ["$-40", "$1,235", "$1" + ",000" * 9]),
    (tenant_signals.format_signed_change_report, "change_text", ["n/a", "+0.3%", "n/a"],
     ["n/a", "+$1,275", "+$1" + ",000" * 9]),
    (tenant_signals.format_compact_report, "compact_text", ["4.0%", "4.3%", ""], ["-40", "1.2K", "1" + "000" * 7 + ".0M"]),
])
def test_display_texts(spark, folder, report, column, churn, revenue):
    found = report(spark, folder)
    assert texts(found, "customer_churn_rate", column) == churn
    assert texts(found, "expansion_mrr", column) == revenue


def test_caution_messages_follow_the_size_of_the_base(spark, tmp_path):
    # 25 accounts of 1,000 a month; 10 of them end in February, so March starts with 15 customers and 15,000.
    subscriptions = [(f"s{i}", f"a{i}", date(2024, 1, 1), date(2024, 2, 10) if i < 10 else None, 1000.0) for i in range(25)]
    spark.createDataFrame(subscriptions, "subscription_id string, account_id string, start_date date, end_date date, "
                                         "mrr_amount double").write.parquet(f"{tmp_path}/subscriptions.parquet")
    churn = [("c1", "a20", date(2024, 4, 5))]
    spark.createDataFrame(churn, "churn_event_id string, account_id string, churn_date date").write.parquet(
        f"{tmp_path}/churn_events.parquet")
    found = {(r["metric"], r["month"].month): (r["code"], r["message"])
             for r in kpi_reports.caution_message(spark, str(tmp_path)).collect()}
    assert found["customer_churn_rate", 2] == (None, None)
    assert found["customer_churn_rate", 4][0] == "small_customer_base"
    assert found["customer_churn_rate", 4][1].startswith("Fewer than 20 customers")
    assert found["revenue_churn_rate", 4] == (None, None)
