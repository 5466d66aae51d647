"""Declared schemas of the input tables.

Reading with a declared schema (instead of inference) keeps the jobs stable
when a file is missing a column's statistics, and lets the Parquet reader
prune columns and push filters without sampling the data first.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(18, 2)

SCHEMAS: dict[str, StructType] = {
    "accounts": _schema(
        ("account_id", StringType()), ("account_name", StringType()),
        ("industry", StringType()), ("country", StringType()),
        ("signup_date", DateType()), ("referral_source", StringType()),
        ("plan_tier", StringType()), ("seats", IntegerType()),
        ("is_trial", BooleanType()), ("churn_flag", BooleanType()),
    ),
    "subscriptions": _schema(
        ("subscription_id", StringType()), ("account_id", StringType()),
        ("start_date", DateType()), ("end_date", DateType()),
        ("plan_tier", StringType()), ("seats", IntegerType()),
        ("mrr_amount", StringType()), ("arr_amount", MONEY),
        ("is_trial", BooleanType()), ("upgrade_flag", BooleanType()),
        ("downgrade_flag", BooleanType()), ("churn_flag", BooleanType()),
        ("billing_frequency", StringType()), ("auto_renew_flag", BooleanType()),
        ("updated_at", TimestampType()),
    ),
    "churn_events": _schema(
        ("churn_event_id", StringType()), ("account_id", StringType()),
        ("churn_date", DateType()), ("reason_code", StringType()),
        ("refund_amount_usd", MONEY), ("preceding_upgrade_flag", BooleanType()),
        ("preceding_downgrade_flag", BooleanType()), ("is_reactivation", BooleanType()),
        ("feedback_text", StringType()), ("reported_at", TimestampType()),
    ),
    "cancellations": _schema(
        ("cancellation_id", LongType()), ("subscription_id", StringType()),
        ("cancelled_at", TimestampType()), ("source", StringType()),
        ("reason", StringType()),
    ),
    "feature_usage": _schema(
        ("usage_id", LongType()), ("subscription_id", StringType()),
        ("usage_date", DateType()), ("feature_name", StringType()),
        ("usage_count", IntegerType()), ("usage_duration_secs", IntegerType()),
        ("error_count", IntegerType()), ("is_beta_feature", BooleanType()),
        ("logged_at", TimestampType()),
    ),
    "support_tickets": _schema(
        ("ticket_id", LongType()), ("account_id", StringType()),
        ("submitted_at", TimestampType()), ("closed_at", TimestampType()),
        ("resolution_time_hours", DoubleType()), ("priority", StringType()),
        ("first_response_time_minutes", IntegerType()),
        ("satisfaction_score", IntegerType()), ("escalation_flag", BooleanType()),
    ),
    "metric_readings": _schema(
        ("reading_id", LongType()), ("tenant_id", StringType()),
        ("segment", StringType()), ("metric", StringType()),
        ("period", DateType()), ("value", DoubleType()),
        ("recorded_at", TimestampType()),
    ),
    "business_events": _schema(
        ("change_id", LongType()), ("action", StringType()),
        ("event_id", StringType()), ("event_date", DateType()),
        ("label", StringType()), ("rebase", BooleanType()),
        ("scope", StringType()), ("logged_at", TimestampType()),
    ),
    "band_scenarios": _schema(
        ("position", IntegerType()), ("label", StringType()),
        ("multiplier", StringType()),
    ),
    "metric_catalog": _schema(
        ("metric", StringType()), ("label", StringType()),
        ("description", StringType()), ("value_format", StringType()),
        ("direction", StringType()),
    ),
}
