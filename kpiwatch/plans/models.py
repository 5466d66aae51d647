"""Predictive jobs: account churn scoring and support volume forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.functions.dates import utc_date, week_start
from kpiwatch.operators.lifecycle import amount_decimal, latest_versions
from kpiwatch.session import materialize
from kpiwatch.sources.tables import read_table

HOLDOUT_PERCENT = 20
FORECAST_WEEKS = 8


def holdout_flag(account_id) -> F.Column:
    """A fixed 20% of accounts, chosen by a hash of the id (stable across runs and engines)."""
    return F.pmod(F.xxhash64(account_id), F.lit(100)) < HOLDOUT_PERCENT


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account with subscription, support and usage features.

    Usage, the largest table, is reduced per subscription first (map-side),
    then mapped to accounts through the compact subscription -> account
    table, so a hot subscription never becomes a hot join key.
    """
    accounts = read_table(spark, data_dir, "accounts")
    subs = latest_versions(read_table(spark, data_dir, "subscriptions"))
    sub_feats = subs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_subscriptions"),
        F.sum(amount_decimal(subs, "mrr_amount")).cast("double").alias("mrr_total"),
        F.avg(F.col("end_date").isNotNull().cast("double")).alias("ended_share"),
        F.avg(F.col("auto_renew_flag").cast("double")).alias("auto_renew_share"),
        F.avg(F.col("downgrade_flag").cast("double")).alias("downgrade_share"),
        F.avg(F.col("upgrade_flag").cast("double")).alias("upgrade_share"),
        F.avg(F.col("is_trial").cast("double")).alias("trial_share"),
    )
    tickets = read_table(spark, data_dir, "support_tickets").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.avg(F.col("escalation_flag").cast("double")).alias("escalation_share"),
        F.avg("satisfaction_score").alias("satisfaction"),
        F.avg("resolution_time_hours").alias("resolution_hours"),
    )
    usage = read_table(spark, data_dir, "feature_usage")
    per_sub = usage.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("u_rows"), F.sum("usage_count").alias("u_count"),
        F.sum("error_count").alias("u_errors"), F.max("usage_date").alias("u_last"))
    sub_map = subs.select("subscription_id", "account_id").filter(F.col("account_id").isNotNull())
    usage_feats = per_sub.join(sub_map, "subscription_id").groupBy("account_id").agg(
        F.sum("u_rows").alias("usage_rows"), F.sum("u_count").alias("usage_count"),
        F.sum("u_errors").alias("usage_errors"), F.max("u_last").alias("u_last"))
    feats = (accounts.select("account_id", "seats", "is_trial", "signup_date", "churn_flag",
                             F.lower(F.trim("plan_tier")).alias("plan"))
             .join(sub_feats, "account_id", "left")
             .join(tickets, "account_id", "left")
             .join(usage_feats, "account_id", "left"))
    return feats.select(
        "account_id", "churn_flag", holdout_flag(F.col("account_id")).alias("in_holdout"),
        F.col("seats").cast("double").alias("seats"),
        F.col("is_trial").cast("double").alias("is_trial"),
        (F.col("plan") == "enterprise").cast("double").alias("plan_enterprise"),
        (F.col("plan") == "pro").cast("double").alias("plan_pro"),
        F.year("signup_date").cast("double").alias("signup_year"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in (
            "n_subscriptions", "mrr_total", "ended_share", "auto_renew_share", "downgrade_share",
            "upgrade_share", "trial_share", "n_tickets", "escalation_share", "usage_rows",
            "usage_count", "usage_errors")],
        F.coalesce(F.col("satisfaction"), F.lit(3.0)).alias("satisfaction"),
        F.coalesce(F.col("resolution_hours"), F.lit(0.0)).alias("resolution_hours"),
        F.coalesce(F.datediff("u_last", "signup_date").cast("double"), F.lit(-1.0)).alias("days_of_usage"),
    )


FEATURES = ["seats", "is_trial", "plan_enterprise", "plan_pro", "signup_year", "n_subscriptions",
            "mrr_total", "ended_share", "auto_renew_share", "downgrade_share", "upgrade_share",
            "trial_share", "n_tickets", "escalation_share", "usage_rows", "usage_count", "usage_errors",
            "satisfaction", "resolution_hours", "days_of_usage"]


def train_churn_model(features: DataFrame):
    """Gradient-boosted trees on the training accounts (holdout labels are never seen)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    train = (features.filter(~F.col("in_holdout") & F.col("churn_flag").isNotNull())
             .withColumn("label", F.col("churn_flag").cast("double")))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
    ])
    return pipe.fit(train)


def account_churn_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Churn score in [0, 1] for every account, from a model trained on non-holdout accounts."""
    from pyspark.ml.functions import vector_to_array
    feats = account_features(spark, data_dir)
    feats = materialize(feats)  # used for fitting and for scoring
    model = train_churn_model(feats)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(feats)
    return scored.select("account_id", vector_to_array("probability")[1].alias("churn_score"), "in_holdout")


def run_account_churn_model(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the trained model (``model``) and every account's score (``scores``) below ``out_dir``."""
    out = out_dir.rstrip("/")
    account_churn_model(spark, data_dir, f"{out}/model").write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def support_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = FORECAST_WEEKS,
                            history_end: str | None = None) -> DataFrame:
    """Weekly ticket volume forecast per priority for the next ``horizon`` weeks.

    Per priority (trimmed, lower-cased; NULL is its own group), a linear trend
    is fitted by least squares (``regr_slope`` / ``regr_intercept``) over all
    complete weeks since its first ticket (empty weeks count as 0), and the
    forecast band is +/- 1.28 residual standard deviations (about 80%).
    ``history_end`` cuts the history for back-testing.
    """
    from kpiwatch.operators.common import null_safe_join
    t = read_table(spark, data_dir, "support_tickets")
    day = utc_date(F.col("submitted_at"))
    weekly = t.select(F.lower(F.trim("priority")).alias("priority"), day.alias("day"), week_start(day).alias("week_start"))
    if history_end:
        weekly = weekly.filter(F.col("day") < F.lit(history_end).cast("date"))
    weekly = weekly.groupBy("priority", "week_start").agg(F.count(F.lit(1)).alias("tickets"), F.max("day").alias("day"))
    # A week is complete when the feed reaches its last day.
    weekly = weekly.withColumn("newest", F.max("day").over(Window.partitionBy())).where(
        F.date_add("week_start", 6) <= F.col("newest"))
    last = F.date_sub(F.date_trunc("week", F.date_add("newest", 1)).cast("date"), 7)
    bounds = weekly.groupBy("priority").agg(F.min("week_start").alias("lo"), F.max(last).alias("hi"))
    weeks = bounds.select("priority", "hi", F.explode(F.sequence(
        "lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    hist = (null_safe_join(weeks, weekly, ["priority", "week_start"], "left")
            .withColumn("y", F.coalesce("tickets", F.lit(0)).cast("double"))
            .withColumn("x", (F.datediff("week_start", "hi") / 7).cast("double")))
    fit = hist.groupBy("priority").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean"), F.max("week_start").alias("last_week"))
    fit = fit.withColumns({"slope": F.coalesce("slope", F.lit(0.0)),
                           "intercept": F.coalesce("intercept", F.col("mean"))})
    resid = (null_safe_join(hist, fit, ["priority"], "inner")
             .groupBy("priority").agg(F.stddev_samp(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))
                                      .alias("sd")))
    model = null_safe_join(fit, resid, ["priority"], "left")
    ahead = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    yhat = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h"))
    sd = F.coalesce(F.col("sd"), F.lit(0.0))
    return ahead.select(
        "priority", F.date_add("last_week", F.col("h") * 7).alias("week_start"), F.col("h").alias("weeks_ahead"),
        yhat.alias("forecast"), F.greatest(F.lit(0.0), yhat - 1.28 * sd).alias("lower"), (yhat + 1.28 * sd).alias("upper"))
