"""The KPI board that follows both the subscription export and the churn feed.

Every monthly figure is a sum over accounts, so a change of one account is a
few signed amounts in a few months.  Three streams, each with its own
checkpoint, turn the feeds into such amounts:

* subscriptions: the terms of every version are logged;
* churn events are logged as they come;
* accounts: those that new rows of the two logs name are worked out anew, and
  what has changed in their monthly figures is logged.

The board is the sum of the last log, whatever the order in which rows came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.operators.kpis import KPI_COLUMNS, SIGNAL_METRICS, kpi_from_deltas, signed_points
from kpiwatch.operators.lifecycle import latest_versions, lifecycle_facts, subscription_terms
from kpiwatch.plans.kpi_signals import board_bands, wide_scenario_table
from kpiwatch.session import materialize
from kpiwatch.sources.headers import bound_churn, bound_subscriptions
from kpiwatch.streaming.feeds import append_to_log, file_stream, table_files, work_folder

TERMS = "subscription_id string, version long, account_id string, s date, end_p date, amount decimal(18,2)"
CHURN = "churn_event_id string, churn_key string, churn_date date"
MEASURES = {"d_mrr": "decimal(38,2)", "churned_mrr": "decimal(38,2)", "d_active": "long", "churned_customers": "long",
            "new_customers": "long", "n_points": "long", "starts": "long"}
FIGURES = "account_id string, month date, " + ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())


def stream_terms(spark: SparkSession, source: str, target: str, max_files: int | None = None, file_glob: str | None = None) -> None:
    """Log the terms of every subscription version."""
    versions = bound_subscriptions(file_stream(spark, source, "subscriptions", max_files, file_glob))
    terms = subscription_terms(versions.withColumn("version", F.unix_micros("updated_at")), keys=("version",))
    append_to_log(terms, f"{target}/terms", f"{target}/checkpoints/terms")


def write_terms(terms: DataFrame, target: str) -> None:
    """Log fixed subscription terms, for a board whose subscriptions do not change."""
    terms.withColumn("version", F.lit(0).cast("long")).write.parquet(f"{target}/terms")


def stream_churn(spark: SparkSession, source: str, target: str, max_files: int | None = None, file_glob: str | None = None) -> None:
    """Log the churn events; copies are counted once when the log is read."""
    churn, _ = bound_churn(file_stream(spark, source, "churn_events", max_files, file_glob))
    append_to_log(churn.where("churn_key IS NOT NULL").select(*_names(CHURN)), f"{target}/churn", f"{target}/checkpoints/churn")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _of(rows: DataFrame, keys: DataFrame, key: str, own: str | None = None) -> DataFrame:
    """Those ``rows`` whose ``key`` (there called ``own``) is among ``keys``; null is a key like any other."""
    return rows.join(keys.select(F.col(key).alias("__key")), F.col(own or key).eqNullSafe(F.col("__key")), "left_semi")


def account_figures(terms: DataFrame, churn: DataFrame) -> DataFrame:
    """Each account's part in the ``MEASURES`` of each month, from current terms and churn events."""
    points = signed_points(lifecycle_facts(terms, churn, "account"), ("account_id",))
    any_of = lambda condition: F.max(F.when(condition, 1).otherwise(0))
    figures = {"d_mrr": F.sum("d_mrr"), "churned_mrr": F.sum("churned_mrr"), "d_active": F.sum("d_active"),
               "churned_customers": any_of(F.col("churn_acct").isNotNull()), "new_customers": any_of(F.col("new_acct").isNotNull()),
               "n_points": F.sum("is_point"), "starts": any_of(F.col("is_start"))}
    return points.groupBy("account_id", "month").agg(*[
        F.coalesce(figures[name], F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items()])


def stream_figures(spark: SparkSession, target: str) -> None:
    """Log how the new rows of both logs alter the monthly figures of the accounts they concern.

    A change is the difference between an account's figures now and the sum
    of those logged before.  So a batch that is repeated after a failure only
    adds what was still missing.
    """
    log = f"{target}/figures"
    spark.createDataFrame([], FIGURES).write.mode("ignore").parquet(log)

    def log_changes(batch: DataFrame, _: int) -> None:
        terms, churn, logged = (spark.read.schema(schema).parquet(f"{target}/{name}") for name, schema in (
            ("terms", TERMS), ("churn", CHURN), ("figures", FIGURES)))
        if logged.isEmpty():  # all accounts are new
            account_figures(latest_versions(terms, version="version"), churn).write.mode("append").parquet(log)
            return
        named = materialize(batch.distinct())
        # A subscription may have left an account that only its earlier versions name.
        before = _of(terms, named.where("subscription_id IS NOT NULL").select("subscription_id").distinct(), "subscription_id")
        accounts = materialize(named.select("account_id").union(before.select("account_id")).distinct())
        subscriptions = _of(terms, accounts, "account_id").select("subscription_id").distinct()
        current = latest_versions(_of(terms, subscriptions, "subscription_id"), version="version")
        now = account_figures(_of(current, accounts, "account_id"), _of(churn, accounts, "account_id", "churn_key"))
        past = _of(logged, accounts, "account_id").select("account_id", "month", *[(-F.col(m)).alias(m) for m in MEASURES])
        changes = now.unionByName(past).groupBy("account_id", "month").agg(
            *[F.sum(name).cast(kind).alias(name) for name, kind in MEASURES.items()])
        changes.where(" OR ".join(f"{m} != 0" for m in MEASURES)).write.mode("append").parquet(log)

    terms, churn = (spark.readStream.schema(schema).parquet(f"{target}/{name}") for name, schema in (("terms", TERMS), ("churn", CHURN)))
    rows = terms.select("account_id", "subscription_id").union(churn.select("churn_key", F.lit(None).cast("string")))
    query = (rows.writeStream.option("checkpointLocation", f"{target}/checkpoints/figures").foreachBatch(log_changes)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_board(spark: SparkSession, subscriptions: str, churn_events: str, target: str, max_files: int | None = None,
                 globs: tuple[str | None, str | None] = (None, None)) -> None:
    """Bring the logs below ``target`` up to date with both feeds; a later run goes on where this one ended."""
    stream_terms(spark, subscriptions, target, max_files, globs[0])
    stream_churn(spark, churn_events, target, max_files, globs[1])
    stream_figures(spark, target)


def current_kpis(spark: SparkSession, target: str) -> DataFrame:
    """The monthly KPI table from the logs below ``target``."""
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in MEASURES.items()]
    months = spark.read.schema(FIGURES).parquet(f"{target}/figures").groupBy("month").agg(*sums)
    return kpi_from_deltas(months.withColumn("has_start", F.col("starts") > 0))


def current_board(spark: SparkSession, target: str) -> DataFrame:
    """The KPI table with the bands of the five signals, once for each board scenario, from the logs below ``target``."""
    kpis = materialize(current_kpis(spark, target))
    bands = [f"{m}_{part}" for m in SIGNAL_METRICS for part in ("center_band", "upper_band", "lower_band", "signal")]
    return wide_scenario_table(kpis, board_bands(kpis)).select("scenario_id", *KPI_COLUMNS, *bands)


def live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds of ``data_dir`` and return the board."""
    work = work_folder(spark, "live_board")
    (subscriptions, first), (churn, second) = (table_files(spark, data_dir, t) for t in ("subscriptions", "churn_events"))
    stream_board(spark, subscriptions, churn, work, globs=(first, second))
    return current_board(spark, work)
