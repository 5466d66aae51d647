"""KPI table jobs: the monthly KPI table and its variants, views and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.functions.labels import month_year_label
from kpiwatch.operators import lifecycle as lc
from kpiwatch.operators.kpis import KPI_COLUMNS, SIGNAL_METRICS, kpi_from_deltas, kpi_long_form, kpi_table, period_deltas
from kpiwatch.operators.sketches import approximate_customers
from kpiwatch.plans.inputs import (
    account_churn, account_segments, current_subscriptions, subscription_cancellations,
)
from kpiwatch.sources.files import load_dataset
from kpiwatch.sources.headers import (
    CHURN_ROLES, SUBSCRIPTION_ROLES, binding_rows, bound_churn, bound_subscriptions,
)
from kpiwatch.sources.tables import read_table


def kpis_from_frames(subscriptions: DataFrame, churn: DataFrame | None = None,
                     gross_margin: float = 0.80, grain: str = "month") -> DataFrame:
    """The KPI table from any subscription and churn DataFrames (CSV, Parquet, tables).

    Headers are normalised and roles bound by alias; the churn feed is
    joined by subscription id when it has one, else by account, else only
    end dates count.  Versioned exports (an ``updated_at`` column) are
    reduced to their latest version first.
    """
    subs = lc.latest_versions(bound_subscriptions(subscriptions))
    terms = lc.subscription_terms(subs, grain)
    if churn is None:
        return kpi_table(lc.lifecycle_facts(terms, None, "none", grain), grain=grain, gross_margin=gross_margin)
    bound, kind = bound_churn(churn)
    return kpi_table(lc.lifecycle_facts(terms, bound, kind, grain), grain=grain, gross_margin=gross_margin)


def export_folder_kpis(spark: SparkSession, export_dir: str) -> DataFrame:
    """The monthly KPI table from a folder of CSV exports of subscriptions and churn events."""
    exports = load_dataset(spark, export_dir)
    return kpis_from_frames(exports["subscriptions"], exports["churn_events"])


def run_export_folder_kpis(spark: SparkSession, export_dir: str, out_dir: str) -> None:
    """Write the KPI table of an export folder as CSV with a header, replacing the previous one."""
    write_table(export_folder_kpis(spark, export_dir), out_dir, "csv", header=True)


def account_churn_facts(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    terms = lc.subscription_terms(current_subscriptions(spark, data_dir), grain)
    churn, kind = account_churn(spark, data_dir)
    return lc.lifecycle_facts(terms, churn, kind, grain)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly MRR, customer, churn and lifetime-value KPIs for the whole business.

    Subscriptions are reduced to their latest version and joined to account
    churn events; each distinct churn event of an account repeats the
    account's subscriptions (so revenue is multiplied, by definition).
    """
    return kpi_table(account_churn_facts(spark, data_dir))


def monthly_kpis_subscription_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table with churn recorded per subscription (the cancellations feed)."""
    terms = lc.subscription_terms(current_subscriptions(spark, data_dir))
    churn, kind = subscription_cancellations(spark, data_dir)
    return kpi_table(lc.lifecycle_facts(terms, churn, kind))


def monthly_kpis_without_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table when no keyed churn feed exists: subscriptions end at their own end date."""
    terms = lc.subscription_terms(current_subscriptions(spark, data_dir))
    return kpi_table(lc.lifecycle_facts(terms, None, "none"))


def monthly_kpis_matched_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected KPI table: each subscription matched to at most one churn event."""
    subs = current_subscriptions(spark, data_dir)
    dated = subs.select("account_id", "start_date", "end_date",
                        lc.amount_decimal(subs, "amount_raw").alias("amount"))
    churn, _ = account_churn(spark, data_dir)
    return kpi_table(lc.matched_churn_facts(dated, churn))


def segment_facts(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    """Lifecycle facts with the account's industry segment as a key.

    The segment is attached after the facts are aggregated per account and
    period pair, so the join with accounts sees a compact table.
    """
    facts = account_churn_facts(spark, data_dir, grain)
    return facts.join(account_segments(spark, data_dir), "account_id", "left")


def segment_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table of every industry segment at once (NULL segment included)."""
    return kpi_table(segment_facts(spark, data_dir), keys=("segment",))


def quarterly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table at calendar-quarter grain."""
    return kpi_table(account_churn_facts(spark, data_dir, "quarter"), grain="quarter")


def kpi_growth_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth rates with missing values carried forward (ARPU in months without customers)."""
    t = kpi_table(account_churn_facts(spark, data_dir), fill_growth=True)
    return t.select("month", "mrr_growth_rate", "arpu_growth_rate", "active_customer_growth_rate")


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active and new customers per month, for books too large to count exactly.

    Account ids go into sketches straight after the churn join; they are
    neither grouped nor shuffled again.
    """
    terms = lc.subscription_terms(current_subscriptions(spark, data_dir))
    churn, _ = account_churn(spark, data_dir)
    return approximate_customers(spark, lc.account_stays(terms, churn))


#: Columns by which the KPI cube divides the accounts, in the order in which its ``dimensions`` names them.
CUBE = ("industry", "plan_tier", "referral_source")


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI table for every combination of industry, plan tier and referral source, with all subtotals.

    An account has one value of each, so all monthly changes are counted once
    at the finest level, and the subtotals add them up: distinct accounts too.
    ``dimensions`` names the columns that divide a row's group, or ``none``.
    """
    accounts = read_table(spark, data_dir, "accounts").select("account_id", *[F.lower(F.trim(c)).alias(c) for c in CUBE])
    facts = account_churn_facts(spark, data_dir).join(accounts, "account_id", "left")
    finest = period_deltas(facts, CUBE)
    subsets = [[c for i, c in enumerate(CUBE) if mask >> i & 1] for mask in range(2 ** len(CUBE))]
    groups = F.array(*[F.struct(F.lit("+".join(kept) or "none").alias("dimensions"),
                                *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(f"_{c}") for c in CUBE]) for kept in subsets])
    measures = [c for c in finest.columns if c not in (*CUBE, "month", "has_start")]
    rows = finest.select("month", "has_start", *measures, F.inline(groups))
    keys = ("dimensions", *CUBE)
    deltas = (rows.groupBy("dimensions", *[F.col(f"_{c}").alias(c) for c in CUBE], "month")
              .agg(*[F.sum(m).alias(m) for m in measures], F.max("has_start").alias("has_start")))
    return kpi_from_deltas(deltas, keys)


def lifecycle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level lifecycle table: current subscriptions x their account's churn events."""
    terms = lc.subscription_terms(current_subscriptions(spark, data_dir))
    churn, kind = account_churn(spark, data_dir)
    return lc.lifecycle_rows(terms, churn, kind)


def subscription_month_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lifecycle row expanded to every month in which it is active."""
    return lc.month_memberships(lifecycle_rows(spark, data_dir))


def lifecycle_snapshot(spark: SparkSession, data_dir: str, month: str = "2024-06-01") -> DataFrame:
    """Status flags of every lifecycle row at one month (default June 2024)."""
    return lc.lifecycle_snapshot(lifecycle_rows(spark, data_dir), month)


def metric_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five KPI signals as ``(metric, month, value)`` rows with catalog metadata."""
    long = kpi_long_form(monthly_kpis(spark, data_dir), SIGNAL_METRICS)
    cat = read_table(spark, data_dir, "metric_catalog").select("metric", "label", "value_format", "direction")
    return long.join(cat, "metric", "left").select(
        "metric", "month", "value", "label", "value_format", "direction")


def caution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months flagged with a small-base caution, per churn metric: count, first and last."""
    t = monthly_kpis(spark, data_dir)
    pairs = [("customer_churn_rate", "customer_churn_caution"),
             ("revenue_churn_rate", "revenue_churn_caution")]
    aggs = []
    for metric, flag in pairs:
        hit = F.col(metric).isNotNull() & F.col(flag)
        aggs += [F.count(F.when(hit, 1)).alias(f"{metric}__n"),
                 F.min(F.when(hit, F.col("month"))).alias(f"{metric}__lo"),
                 F.max(F.when(hit, F.col("month"))).alias(f"{metric}__hi")]
    one = t.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}__n").alias("flagged_periods"),
                              F.col(f"{m}__lo").alias("first_flagged"), F.col(f"{m}__hi").alias("last_flagged"))
                     for m, _ in pairs])
    return one.select(F.inline(rows))


def caution_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per churn metric and month: the data-caution code and a warning sentence."""
    t = monthly_kpis(spark, data_dir)
    rows = F.array(
        F.struct(F.lit("customer_churn_rate").alias("metric"),
                 F.when(F.col("customer_churn_caution"), "small_customer_base").alias("code")),
        F.struct(F.lit("revenue_churn_rate").alias("metric"),
                 F.when(F.col("revenue_churn_caution"), "small_mrr_or_high_churn").alias("code")),
    )
    out = t.select("month", F.inline(rows))
    message = (F.when(F.col("code") == "small_customer_base",
                      "Fewer than 20 customers at the start of the month: the customer churn rate is unreliable.")
               .when(F.col("code") == "small_mrr_or_high_churn",
                     "Starting MRR below 10,000 or revenue churn above 100%: the revenue churn rate is unreliable."))
    return out.select("metric", "month", "code", message.alias("message"))


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last KPI month with ``Jan 2023`` style labels (one row, NULLs when empty)."""
    return coverage(monthly_kpis(spark, data_dir))


def coverage(t: DataFrame) -> DataFrame:
    """First and last month of a KPI table with their display labels."""
    one = t.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    return one.select("first_month", "last_month",
                      month_year_label(F.col("first_month")).alias("first_label"),
                      month_year_label(F.col("last_month")).alias("last_label"))


def kpi_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each KPI row as a JSON record, NULLs written as ``null`` and months as ``yyyy-MM-dd``."""
    return json_records(monthly_kpis(spark, data_dir))


def json_records(t: DataFrame) -> DataFrame:
    """``(month, record)`` with the KPI row as a JSON object."""
    record = F.to_json(F.struct(*[F.date_format("month", "yyyy-MM-dd").alias("month")]
                                + [F.col(c) for c in KPI_COLUMNS[1:]]),
                       {"ignoreNullFields": "false"})
    return t.select("month", record.alias("record"))


def column_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each input's columns were bound to the KPI roles, one row per table and role."""
    rows = (binding_rows("subscriptions", read_table(spark, data_dir, "subscriptions"), SUBSCRIPTION_ROLES)
            + binding_rows("churn_events", read_table(spark, data_dir, "churn_events"), CHURN_ROLES)
            + binding_rows("cancellations", read_table(spark, data_dir, "cancellations"), CHURN_ROLES))
    return spark.createDataFrame(rows, "table_name string, role string, column string")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Write a result, replacing what the path held."""
    df.write.mode("overwrite").options(**options).format(fmt).save(path)


def run_monthly_kpis(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the KPI table and write it to ``out_dir`` (Parquet), replacing the previous one."""
    t = monthly_kpis(spark, data_dir)
    write_table(t, out_dir)
    return spark.read.parquet(out_dir)


def run_monthly_kpis_subscription_churn(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the KPI table with churn recorded per subscription to ``out_dir``, replacing the previous one."""
    write_table(monthly_kpis_subscription_churn(spark, data_dir), out_dir)
    return spark.read.parquet(out_dir)


def run_kpi_json_export(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the KPI records as a JSON file set, replacing the previous export."""
    kpi_json_export(spark, data_dir).select(F.col("record").alias("value")).write.mode("overwrite").text(out_dir)
