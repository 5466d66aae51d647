"""Hand-worked KPI cases: churn fan-out, late churn, churn before start, bad amounts."""

from datetime import date

import pytest

from kpiwatch.operators.kpis import kpi_table
from kpiwatch.operators.lifecycle import lifecycle_facts, subscription_terms
from kpiwatch.sources.headers import bound_churn, bound_subscriptions, normalize_headers, normalize_name

SUBS = [
    ("s1", "A", date(2024, 1, 15), None, "100"),
    ("s2", "A", date(2024, 2, 1), date(2024, 3, 20), "50"),
    ("s3", "B", date(2024, 1, 5), None, "200"),
    ("s4", "C", date(2024, 3, 10), None, "70"),
    ("s5", "D", date(2024, 2, 3), date(2024, 2, 25), "30"),
    ("s6", "E", date(2024, 1, 9), date(2024, 2, 10), "40"),
    ("s7", "F", date(2024, 4, 2), None, "abc"),
]
CHURN = [
    ("c1", "B", date(2024, 3, 5)), ("c2", "B", date(2024, 5, 7)), ("c3", "C", date(2024, 2, 14)),
    ("c4", "E", date(2024, 4, 1)), ("c5", "Z", date(2024, 9, 1)),
]
SUB_SCHEMA = "subscription_id string, account_id string, start_date date, end_date date, mrr_amount string"
CHURN_SCHEMA = "churn_event_id string, account_id string, churn_date date"


def _kpis(spark, subs, churn):
    terms = subscription_terms(bound_subscriptions(spark.createDataFrame(subs, SUB_SCHEMA)))
    ch, kind = bound_churn(spark.createDataFrame(churn, CHURN_SCHEMA))
    return kpi_table(lifecycle_facts(terms, ch, kind)).orderBy("month").collect()


def test_hand_worked_lifecycle_case(spark):
    rows = _kpis(spark, SUBS, CHURN)
    got = [(r.month.isoformat()[:7], r.mrr, r.starting_mrr, r.churned_mrr, r.active_customers,
            r.starting_customers, r.churned_customers, r.new_customers) for r in rows]
    assert got == [
        ("2024-01", 540.0, 0.0, 0.0, 3, 0, 0, 3),
        ("2024-02", 590.0, 540.0, 100.0, 3, 3, 2, 2),
        ("2024-03", 340.0, 590.0, 250.0, 3, 3, 2, 1),
        ("2024-04", 300.0, 340.0, 40.0, 3, 3, 1, 1),
        ("2024-05", 100.0, 300.0, 200.0, 2, 3, 1, 0),
    ]


def test_empty_subscriptions_give_no_rows_with_schema(spark):
    terms = subscription_terms(bound_subscriptions(spark.createDataFrame([], SUB_SCHEMA)))
    ch, kind = bound_churn(spark.createDataFrame(CHURN, CHURN_SCHEMA))
    t = kpi_table(lifecycle_facts(terms, ch, kind))
    assert t.count() == 0
    assert t.columns[:3] == ["month", "mrr", "arr"]


def test_growth_from_zero_is_null_and_to_zero_is_minus_one(spark):
    subs = [("s1", "A", date(2024, 2, 1), date(2024, 3, 1), "100"),
            ("s0", "B", date(2024, 1, 1), date(2024, 1, 1), "5")]
    rows = _kpis(spark, subs, [])
    growth = [r.mrr_growth_rate for r in rows]
    assert growth == [None, None, -1.0]
    assert rows[0].arpu is None and rows[2].arpu is None


def test_churn_feed_without_key_uses_end_dates(spark):
    terms = subscription_terms(bound_subscriptions(spark.createDataFrame(SUBS, SUB_SCHEMA)))
    keyless = spark.createDataFrame([(date(2024, 1, 1),)], "date date")
    ch, kind = bound_churn(keyless)
    assert kind == "none"
    rows = kpi_table(lifecycle_facts(terms, ch, kind)).orderBy("month").collect()
    assert rows[0].mrr == 100.0 + 200.0 + 40.0 and rows[1].churned_mrr == 30.0 + 40.0


def test_header_normalisation_and_alias_priority(spark):
    assert normalize_name(" MRR Amount ($) ") == "mrr_amount"
    df = spark.createDataFrame([("s", "a", date(2024, 1, 1), "1", "2")],
                               "ID string, Customer_ID string, `Created At` date, mrr string, price string")
    b = bound_subscriptions(df)
    assert b.columns == ["subscription_id", "account_id", "start_date", "end_date", "amount_raw"]
    assert b.collect()[0].amount_raw == "1"


def test_missing_role_lists_tried_and_available(spark):
    df = spark.createDataFrame([("s", "a")], "subscription_id string, account_id string")
    with pytest.raises(KeyError, match="tried"):
        bound_subscriptions(df)


def test_colliding_headers_fail(spark):
    df = spark.createDataFrame([("a", "b")], "`MRR Amount` string, mrr_amount string")
    with pytest.raises(ValueError, match="normalise"):
        normalize_headers(df)


def test_column_binding_report(spark, small_dir):
    from kpiwatch.plans import kpi_reports
    got = {(r.table_name, r.role): r.column for r in kpi_reports.column_binding(spark, small_dir).collect()}
    assert got[("subscriptions", "amount")] == "mrr_amount"
    assert got[("subscriptions", "end")] == "end_date"
    assert got[("churn_events", "churn_subscription")] is None
    assert got[("churn_events", "churn_account")] == "account_id"
    assert got[("cancellations", "churn_subscription")] == "subscription_id"
    assert got[("cancellations", "churn_date")] == "cancelled_at"
    assert len(got) == 11
