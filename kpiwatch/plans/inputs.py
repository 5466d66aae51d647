"""Loading and binding the KPI inputs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.operators.lifecycle import latest_versions, subscription_terms
from kpiwatch.sources.headers import bound_churn, bound_subscriptions
from kpiwatch.sources.tables import read_table


def current_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound subscription roles, reduced to the latest version of each subscription."""
    return latest_versions(bound_subscriptions(read_table(spark, data_dir, "subscriptions")))


def subscription_terms_of(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    return subscription_terms(current_subscriptions(spark, data_dir), grain)


def account_churn(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The account churn feed, bound: ``(churn_key, churn_date, churn_event_id)`` and its key kind."""
    return bound_churn(read_table(spark, data_dir, "churn_events"))


def subscription_cancellations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return bound_churn(read_table(spark, data_dir, "cancellations"))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(account_id, segment)``: the account's industry, trimmed and lower-cased."""
    return read_table(spark, data_dir, "accounts").select(
        "account_id", F.lower(F.trim(F.col("industry"))).alias("segment"))
