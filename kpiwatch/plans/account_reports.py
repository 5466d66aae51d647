"""Account reports: health as of a day, records of churn that disagree, upgrades, and waiting times for support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.functions.dates import month_distance, utc_date
from kpiwatch.operators.lifecycle import amount_decimal, latest_versions
from kpiwatch.plans.inputs import current_subscriptions
from kpiwatch.sources.editions import publish
from kpiwatch.sources.tables import read_table

TIERS = ("basic", "pro", "enterprise")  # lowest first


def tier_rank(tier: Column) -> Column:
    """Position of a plan tier, NULL for an unknown one; case and outer spaces do not matter."""
    name = F.lower(F.trim(tier))
    return F.coalesce(*[F.when(name == t, i) for i, t in enumerate(TIERS)])


def upgrade_funnel_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that signed up, subscribed and reached a higher tier, per industry and initial tier.

    Subscriptions are reduced to one row per account before the join.
    """
    subs = latest_versions(read_table(spark, data_dir, "subscriptions").select(
        "subscription_id", "updated_at", "account_id", "plan_tier", "upgrade_flag"))
    reached = subs.groupBy("account_id").agg(F.max(tier_rank(F.col("plan_tier"))).alias("highest"),
                                             F.max("upgrade_flag").alias("upgraded"), F.lit(True).alias("subscribed"))
    funnel = (read_table(spark, data_dir, "accounts").select("account_id", "industry", "plan_tier").join(reached, "account_id", "left")
              .groupBy(F.lower(F.trim("industry")).alias("industry"), F.lower(F.trim("plan_tier")).alias("initial_tier"))
              .agg(F.count("*").alias("accounts"), F.count("subscribed").alias("subscribed"),
                   F.count_if(F.col("highest") > tier_rank(F.col("plan_tier"))).alias("higher_tier"),
                   F.count_if("upgraded").alias("upgraded_mid_cycle")))
    return funnel.withColumn("upgrade_rate", F.when(F.col("subscribed") > 0, F.col("higher_tier") / F.col("subscribed")))


def support_latency_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of first response and resolution times, per plan tier and seat band.

    Percentiles are times that occur: the least one that the share of tickets
    does not exceed.  Equal times are counted before they are ranked, so a
    large plan does not bring its tickets together.  Missing, negative and
    infinite times are left out; tickets of unknown accounts are one group.
    """
    band = F.when(F.col("seats") < 1, 0).otherwise(F.rpad(F.lit("1"), F.length(F.col("seats").cast("string")), "0").cast("int"))
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", F.lower(F.trim("plan_tier")).alias("plan_tier"), band.alias("seat_band"))
    time = lambda name, c: F.struct(F.lit(name).alias("kind"), F.col(c).cast("double").alias("time"))
    times = F.array(time("response", "first_response_time_minutes"), time("resolution", "resolution_time_hours"))
    group = ["plan_tier", "seat_band", "kind"]
    usable = (F.col("time") >= 0) & (F.col("time") < float("inf"))
    counts = (read_table(spark, data_dir, "support_tickets").join(accounts, "account_id", "left")
              .select("plan_tier", "seat_band", F.inline(times)).withColumn("time", F.when(usable, F.col("time")))
              .groupBy(*group, "time").agg(F.count("*").alias("tickets")))
    timed = F.when(F.col("time").isNotNull(), F.col("tickets"))
    counts = counts.withColumns({"reached": F.sum(timed).over(Window.partitionBy(*group).orderBy("time")),
                                 "all": F.sum(timed).over(Window.partitionBy(*group))})
    least = lambda kind, percent: F.min(F.when((F.col("kind") == kind) & (F.col("reached") * 100 >= F.col("all") * percent), F.col("time")))
    return counts.groupBy("plan_tier", "seat_band").agg(
        F.sum(F.when(F.col("kind") == "response", F.col("tickets"))).alias("tickets"),
        *[least("response", p).cast("int").alias(f"response_p{p}") for p in (50, 90)],
        *[least("resolution", p).alias(f"resolution_p{p}") for p in (50, 90)])


def account_health(spark: SparkSession, data_dir: str, day: str = "2026-12-31", days: int = 28) -> DataFrame:
    """Revenue, product use, errors, support load and last churn of every account, as of the end of ``day`` (UTC).

    Recent figures cover the ``days`` days that end with it, ``previous_usage``
    the as many before.  Usage is summed per subscription before it meets
    the accounts, so a busy subscription stays cheap.
    """
    today = F.lit(day).cast("date")
    recent = lambda d: d.between(F.date_sub(today, days - 1), today)
    usage = (read_table(spark, data_dir, "feature_usage")
             .select("usage_id", "subscription_id", "usage_date", "usage_count", "error_count")
             .where(F.col("usage_date").between(F.date_sub(today, 2 * days - 1), today)).distinct()
             .groupBy("subscription_id").agg(
                 F.sum(F.when(recent(F.col("usage_date")), F.col("usage_count"))).alias("usage"),
                 F.sum(F.when(~recent(F.col("usage_date")), F.col("usage_count"))).alias("previous_usage"),
                 F.sum(F.when(recent(F.col("usage_date")), F.col("error_count"))).alias("errors")))
    subs = current_subscriptions(spark, data_dir)
    active = (F.col("start_date") <= today) & (F.col("end_date").isNull() | (F.col("end_date") > today))
    books = (subs.select("subscription_id", "account_id", active.alias("active"), amount_decimal(subs, "amount_raw").alias("amount"))
             .join(usage, "subscription_id", "left").groupBy("account_id").agg(
                 F.count_if("active").alias("active_subscriptions"), F.sum(F.when(F.col("active"), F.col("amount"))).alias("mrr"),
                 *[F.sum(c).alias(c) for c in ("usage", "previous_usage", "errors")]))
    churned = (read_table(spark, data_dir, "churn_events").where(F.col("churn_date") <= today)
               .groupBy("account_id").agg(F.max("churn_date").alias("last_churn_date")))
    submitted, closed = utc_date(F.col("submitted_at")), utc_date(F.col("closed_at"))
    support = (read_table(spark, data_dir, "support_tickets").select("ticket_id", "account_id", "submitted_at", "closed_at").distinct()
               .where(submitted <= today).groupBy("account_id").agg(
                   F.count_if(recent(submitted)).alias("tickets"),
                   F.count_if(closed.isNull() | (closed > today)).alias("open_tickets")))
    accounts = read_table(spark, data_dir, "accounts").select("account_id").distinct()
    joined = accounts.join(books, "account_id", "left").join(churned, "account_id", "left").join(support, "account_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return joined.select("account_id", count("active_subscriptions"), F.coalesce("mrr", F.lit(0)).cast("decimal(38,2)").alias("mrr"),
                         "last_churn_date", *[count(c) for c in ("usage", "previous_usage", "errors", "tickets", "open_tickets")])


def churn_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each subscription ended by the books, by its account's churn and by its cancellation, and whether they agree.

    An account's churn dates are reduced to distinct days first: the list that
    meets its subscriptions is no longer than the calendar.
    """
    subs = current_subscriptions(spark, data_dir)
    left = (read_table(spark, data_dir, "churn_events").where("account_id IS NOT NULL AND churn_date IS NOT NULL")
            .groupBy("account_id").agg(F.collect_set("churn_date").alias("churn_dates")))
    cancelled = (read_table(spark, data_dir, "cancellations").groupBy("subscription_id")
                 .agg(F.trunc(utc_date(F.min("cancelled_at")), "month").alias("cancellation_end")))
    from_start = F.filter("churn_dates", lambda d: F.col("start_date").isNull() | (d >= F.col("start_date")))
    ends = subs.join(cancelled, "subscription_id", "left").join(left, "account_id", "left").select(
        "subscription_id", "account_id", amount_decimal(subs, "amount_raw").alias("mrr"),
        F.trunc("end_date", "month").alias("books_end"), F.trunc(F.array_min(from_start), "month").alias("account_end"), "cancellation_end")
    known = F.array_compact(F.array("books_end", "account_end", "cancellation_end"))
    apart = month_distance(F.array_min(known), F.array_max(known))
    verdict = (F.when(F.size(known) == 0, "open").when(F.size(known) == 1, "single")
               .when(apart == 0, "agreed").otherwise("conflict"))
    return ends.select("*", verdict.alias("verdict"), apart.alias("months_apart"))


def run_churn_reconciliation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the reconciliation in ``out_dir`` and return subscriptions and revenue per verdict."""
    edition = publish(spark, out_dir, churn_reconciliation(spark, data_dir).write.parquet)
    return spark.read.parquet(edition).groupBy("verdict").agg(
        F.count("*").alias("subscriptions"), F.sum("mrr").alias("mrr"))
