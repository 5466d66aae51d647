"""Ingest, current-state and product/support activity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.functions.dates import utc_date, week_start
from kpiwatch.operators.bands import FREQUENCY_WINDOWS, add_signal_bands
from kpiwatch.operators.common import null_safe_join
from kpiwatch.operators.kpis import period_deltas, period_spine
from kpiwatch.operators.lifecycle import latest_versions
from kpiwatch.operators.signals import add_momentum
from kpiwatch.plans import kpi_reports, kpi_signals
from kpiwatch.sources.headers import SUBSCRIPTION_ROLES, bind_roles, normalize_headers
from kpiwatch.session import materialize
from kpiwatch.sources.editions import merge_edition
from kpiwatch.sources.tables import read_table

USAGE_MULTIPLIER = 1.25


def feature_key(name):
    """Feature names trimmed, lower-cased, spaces as underscores."""
    return F.regexp_replace(F.lower(F.trim(name)), " ", "_")


def subscriptions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every subscription: its version with the greatest ``updated_at``."""
    return latest_versions(read_table(spark, data_dir, "subscriptions"))


def run_subscriptions_current(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Merge the export into the current-state table published at ``target``; an export that comes again changes nothing."""
    return merge_edition(spark, target, read_table(spark, data_dir, "subscriptions"), latest_versions)


def subscriptions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscriptions with a sorted list of row problems (every version kept).

    Headers are normalised and roles bound by alias first, so a renamed
    column is found and a missing one fails naming the names tried.
    """
    raw = normalize_headers(read_table(spark, data_dir, "subscriptions"))
    b = bind_roles(raw, SUBSCRIPTION_ROLES)
    typed = raw.select(
        F.col(b["subscription"]).alias("subscription_id"), F.col(b["account"]).alias("account_id"),
        F.col(b["start"]).alias("start_date"),
        (F.col(b["end"]) if b["end"] else F.lit(None).cast("date")).alias("end_date"),
        F.trim(F.col(b["amount"]).cast("string")).try_cast("decimal(18,2)").alias("mrr"),
        F.col("updated_at"),
    ).distinct()
    accounts = read_table(spark, data_dir, "accounts").select(
        F.col("account_id").alias("_known"))
    j = typed.join(accounts, typed["account_id"] == accounts["_known"], "left")
    issue = [
        F.when(F.col("mrr").isNull(), F.lit("bad_amount")),
        F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
        F.when(F.col("account_id").isNull(), F.lit("missing_account")),
        F.when(F.col("start_date").isNull(), F.lit("missing_start")),
        F.when(F.col("account_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_account")),
    ]
    issues = F.array_sort(F.filter(F.array(*issue), lambda x: x.isNotNull()))
    return j.select("subscription_id", "account_id", "start_date", "end_date", "mrr", "updated_at",
                    issues.alias("issues"))


def run_subscriptions_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed table and the quarantine of flagged rows (which still count in KPIs)."""
    t = subscriptions_ingest(spark, data_dir)
    t.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/subscriptions")
    t.filter(F.size("issues") > 0).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/quarantine")


def churn_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned churn feed: copies dropped, reasons and feedback normalised, lateness, orphans."""
    churn = read_table(spark, data_dir, "churn_events")
    one = latest_versions(churn, "churn_event_id", "reported_at")
    accounts = read_table(spark, data_dir, "accounts").select(F.col("account_id").alias("_known"))
    j = one.join(accounts, one["account_id"] == accounts["_known"], "left")
    feedback = F.regexp_replace(F.col("feedback_text"), r"(?U)^\s+|\s+$", "")
    return j.select(
        "churn_event_id", "account_id", "churn_date",
        F.trunc("churn_date", "month").alias("churn_month"),
        F.lower(F.trim(F.col("reason_code"))).alias("reason_code"),
        "refund_amount_usd", "is_reactivation",
        F.when(feedback != "", feedback).alias("feedback_text"),
        "reported_at",
        F.datediff(utc_date(F.col("reported_at")), F.col("churn_date")).cast("int").alias("days_late"),
        F.col("_known").isNull().alias("is_orphan"))


def churn_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn by normalised reason: events, accounts, refunds and share of the month's events.

    Built on the cleaned feed (copies dropped, reasons trimmed and
    lower-cased; a missing reason is its own group), to explain the months
    the churn bands flag.
    """
    c = churn_ingest(spark, data_dir)
    g = c.groupBy("churn_month", "reason_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("refund_amount_usd").cast("decimal(38,2)").alias("refunds_usd"),
        F.sum(F.col("is_reactivation").cast("int")).cast("long").alias("reactivation_events"))
    month_total = F.sum("events").over(Window.partitionBy("churn_month"))
    return g.withColumn("share", F.col("events") / month_total)


def run_churn_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cleaned churn table and the orphan events' quarantine."""
    t = churn_ingest(spark, data_dir)
    t.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/churn_events")
    t.filter("is_orphan").write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/quarantine")


def _usage(spark: SparkSession, data_dir: str, columns: list[str], where=None) -> DataFrame:
    """Feature usage with exact copies (same ``usage_id``) collapsed.

    Only ``columns`` of the rows that satisfy ``where`` travel through the
    de-duplication shuffle of this, the largest table; copies are identical,
    so any row of an id will do.
    """
    u = read_table(spark, data_dir, "feature_usage")
    u = u if where is None else u.where(where)
    return u.select("usage_id", *[c for c in columns if c != "usage_id"]).dropDuplicates(["usage_id"])


def _every_period(found: DataFrame, key: str, period: str, days: int) -> DataFrame:
    """Add the periods that a key lacks between its first and last one, with NULL values.

    Each row is repeated up to the key's next period, so ``found`` is computed once.
    """
    following = F.lead(period).over(Window.partitionBy(key).orderBy(period))
    spread = (found.withColumn("_until", F.coalesce(F.date_sub(following, days), F.col(period)))
              .withColumn("_at", F.explode(F.sequence(period, "_until", F.expr(f"INTERVAL {days} DAYS")))))
    values = [F.when(F.col("_at") == F.col(period), F.col(c)).alias(c) for c in found.columns if c not in (key, period)]
    return spread.select(key, F.col("_at").alias(period), *values)


def usage_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage per feature (days without usage are 0), watched with the daily preset."""
    u = _usage(spark, data_dir, ["feature_name", "usage_date", "usage_count"]).filter(F.col("feature_name").isNotNull())
    daily = (u.groupBy(feature_key(F.col("feature_name")).alias("feature"), "usage_date")
             .agg(F.sum(F.coalesce(F.col("usage_count"), F.lit(0))).cast("long").alias("value")))
    series = _every_period(daily, "feature", "usage_date", 1).fillna(0, ["value"])
    out = add_signal_bands(series, "value", ["feature"], "usage_date", FREQUENCY_WINDOWS["daily"], USAGE_MULTIPLIER)
    return out.select("feature", "usage_date", "value", "center", "upper", "lower", "signal")


def feature_error_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily errors per usage row of each feature, watched with the daily preset; NULL on days without usage."""
    u = _usage(spark, data_dir, ["feature_name", "usage_date", "error_count"], F.col("feature_name").isNotNull())
    daily = (u.groupBy(feature_key(F.col("feature_name")).alias("feature"), "usage_date")
             .agg((F.sum("error_count") / F.count("*")).alias("value")))
    series = _every_period(daily, "feature", "usage_date", 1)
    out = add_signal_bands(series, "value", ["feature"], "usage_date", FREQUENCY_WINDOWS["daily"], USAGE_MULTIPLIER)
    return out.select("feature", "usage_date", "value", "center", "upper", "lower", "signal")


def seasonal_momentum_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage by day, support volume by week and KPIs by quarter, each against its last value and a year earlier.

    A year is as many finite rows as the frequency has periods.
    """
    quarterly = kpi_signals.quarterly_signal_bands(spark, data_dir).where("scenario_id = 'normal'")
    groups = [("daily", usage_daily_signals(spark, data_dir), "feature", "usage_date"),
              ("weekly", support_weekly_signals(spark, data_dir), "priority", "week_start"),
              ("quarterly", quarterly, "metric", "month")]
    found = [add_momentum(rows.select(F.lit(frequency).alias("frequency"), F.col(series).alias("series"), F.col(period).alias("period"),
                                      F.col("value").cast("double").alias("value"), "signal"),
                          ["series"], "period", seasonal_lag=FREQUENCY_WINDOWS[frequency])
             for frequency, rows, series, period in groups]
    return found[0].unionByName(found[1]).unionByName(found[2])


def support_weekly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ticket volume per priority (empty weeks are 0), watched with the weekly preset."""
    t = read_table(spark, data_dir, "support_tickets")
    wk = week_start(utc_date(F.col("submitted_at")))
    weekly = (t.groupBy(F.lower(F.trim(F.col("priority"))).alias("priority"), wk.alias("week_start"))
              .agg(F.count(F.lit(1)).alias("value")))
    series = _every_period(weekly, "priority", "week_start", 7).fillna(0, ["value"])
    out = add_signal_bands(series, "value", ["priority"], "week_start", FREQUENCY_WINDOWS["weekly"], USAGE_MULTIPLIER)
    return out.select("priority", "week_start", "value", "center", "upper", "lower", "signal")


def support_resolution_signals(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Weekly median resolution and first-response times per priority, watched with the weekly preset.

    Medians use ``percentile_approx`` (a bounded-memory sketch merged
    map-side; exact for groups smaller than ``accuracy``), because a
    priority-week grows with the data.  Resolution times that are missing or
    negative (closed before submitted) are not timings and are left out of
    the median; every ticket still counts in ``tickets``.  Weeks without a
    timed ticket have a NULL median, which still takes its slot in the band
    window.
    """
    t = read_table(spark, data_dir, "support_tickets")
    hours = F.col("resolution_time_hours")
    timed = F.when(hours.isNotNull() & ~F.isnan(hours) & (hours >= 0), hours)
    weekly = (t.groupBy(F.lower(F.trim(F.col("priority"))).alias("priority"),
                        week_start(utc_date(F.col("submitted_at"))).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("tickets"),
                   F.percentile_approx(timed, 0.5, accuracy).alias("median_resolution_hours"),
                   F.percentile_approx(F.col("first_response_time_minutes").cast("double"), 0.5, accuracy)
                   .alias("median_first_response_minutes")))
    series = _every_period(weekly, "priority", "week_start", 7).fillna(0, ["tickets"])
    out = add_signal_bands(series, "median_resolution_hours", ["priority"], "week_start",
                           FREQUENCY_WINDOWS["weekly"], USAGE_MULTIPLIER)
    return out.select("priority", "week_start", "tickets", "median_resolution_hours",
                      "median_first_response_minutes", "center", "upper", "lower", "signal")


def beta_feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly beta-feature adoption: subscriptions using it and their share of active users."""
    month = F.trunc("usage_date", "month").alias("month")
    # Copies do not change the number of distinct subscriptions; only the counts of beta rows need them dropped.
    active = (read_table(spark, data_dir, "feature_usage").select("subscription_id", month)
              .groupBy("month").agg(F.count_distinct("subscription_id").alias("_active")))
    beta = (_usage(spark, data_dir, ["subscription_id", "usage_date", "feature_name", "usage_count"],
                   F.col("is_beta_feature") & F.col("feature_name").isNotNull())
            .withColumn("month", month).groupBy(feature_key(F.col("feature_name")).alias("feature"), "month")
            .agg(F.count_distinct("subscription_id").alias("subscriptions"),
                 F.sum("usage_count").cast("long").alias("usage_count")))
    return (beta.join(active, "month", "left")
            .select("feature", "month", "subscriptions", "usage_count",
                    (F.col("subscriptions") / F.col("_active")).alias("share")))


def revenue_cohorts_by_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and retention of signup cohorts (referral channel x signup month), month by month.

    Lifecycle facts (already aggregated per ``(account, s, e)``) are tagged
    with the account's cohort and turned into signed MRR and active-account
    deltas per cohort and month -- the same interval plan as the KPI table --
    so no account is ever expanded to months.  Running sums run over the KPI
    month range of each cohort; rows before the cohort month are cut after.
    """
    facts = materialize(kpi_reports.account_churn_facts(spark, data_dir))
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", F.lower(F.trim(F.col("referral_source"))).alias("referral_source"),
        F.trunc("signup_date", "month").alias("cohort_month"))
    kpi_spine = period_spine(facts)
    lo = kpi_spine.select(F.min("month")).scalar()
    hi = kpi_spine.select(F.max("month")).scalar()
    keys = ["referral_source", "cohort_month"]
    deltas = period_deltas(facts.join(accounts, "account_id", "inner"), tuple(keys))
    sizes = accounts.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_accounts"))
    spine = (sizes.filter(F.col("cohort_month") <= hi)
             .select(*keys, "cohort_accounts",
                     F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    joined = null_safe_join(spine, deltas, [*keys, "month"], "left")
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = joined.select(
        *keys, "month", "cohort_accounts",
        F.sum(F.coalesce("d_active", F.lit(0))).over(w).cast("long").alias("active_accounts"),
        F.sum(F.coalesce("d_mrr", F.lit(0).cast("decimal(38,2)"))).over(w).cast("decimal(38,2)").alias("mrr"))
    return (running.filter(F.col("month") >= F.col("cohort_month"))
            .select(*keys, "month", "cohort_accounts", "active_accounts", "mrr"))
