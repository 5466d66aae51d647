"""Current subscriptions, readings, KPIs and usage totals that follow their feeds.

Each feed is appended to a log once, whatever happens to the job on the way,
and the current table is read from its log: the newest version or reading of
each key counts, however late another one arrives, and copies change nothing.
Neither a batch nor a restart rewrites what earlier ones have logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.operators.lifecycle import latest_versions
from kpiwatch.operators.readings import current_readings
from kpiwatch.plans.inputs import subscription_terms_of
from kpiwatch.sources.schemas import SCHEMAS
from kpiwatch.streaming.feeds import append_to_log, file_stream, table_files, work_folder
from kpiwatch.streaming.live_board import current_kpis, stream_churn, stream_figures, write_terms


def stream_feed(spark: SparkSession, source: str, table: str, log: str, checkpoint: str, max_files: int | None = None,
                file_glob: str | None = None) -> None:
    """Append the rows of ``table`` that are new in ``source`` to its log."""
    append_to_log(file_stream(spark, source, table, max_files, file_glob), log, checkpoint)


def _streamed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    work = work_folder(spark, table)
    source, file_name = table_files(spark, data_dir, table)
    stream_feed(spark, source, table, f"{work}/log", f"{work}/checkpoint", file_glob=file_name)
    return spark.read.schema(SCHEMAS[table]).parquet(f"{work}/log")


def subscriptions_stream_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the subscription export of ``data_dir`` and return the current state of every subscription."""
    return latest_versions(_streamed(spark, data_dir, "subscriptions"))


def readings_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings feed of ``data_dir`` and return the current readings, restatements applied and counted."""
    return current_readings(_streamed(spark, data_dir, "metric_readings"))


def churn_stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the churn feed of ``data_dir`` against its subscriptions and return the monthly KPI table."""
    work = work_folder(spark, "churn_kpis")
    source, file_name = table_files(spark, data_dir, "churn_events")
    write_terms(subscription_terms_of(spark, data_dir), work)
    stream_churn(spark, source, work, file_glob=file_name)
    stream_figures(spark, work)
    return current_kpis(spark, work)


def stream_usage(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None,
                 file_glob: str | None = None) -> None:
    """Reduce new product usage to sums per day, feature and subscription, in a partition for each batch.

    Copies are dropped by the id of the usage row, which the stream remembers.
    A repeated batch replaces its own partition only.
    """
    def reduce(batch: DataFrame, batch_id: int) -> None:
        feature = F.regexp_replace(F.lower(F.trim("feature_name")), " ", "_").alias("feature")
        sums = [F.sum(c).cast("long").alias(name) for c, name in (
            ("usage_count", "usage_count"), ("usage_duration_secs", "duration_secs"), ("error_count", "errors"))]
        (batch.groupBy("usage_date", feature, "subscription_id").agg(F.count("*").alias("events"), *sums)
         .write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))

    once = file_stream(spark, source, "feature_usage", max_files, file_glob).dropDuplicates(["usage_id"])
    query = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(reduce).trigger(availableNow=True).start()
    query.awaitTermination()


def usage_totals(partial: DataFrame) -> DataFrame:
    """Daily totals per feature from the sums of all batches."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("events", "usage_count", "duration_secs", "errors")]
    return partial.groupBy("usage_date", "feature").agg(*sums, F.count_distinct("subscription_id").alias("subscriptions"))


def usage_stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the usage feed of ``data_dir`` and return the daily totals, rows logged days late included."""
    work = work_folder(spark, "usage_totals")
    source, file_name = table_files(spark, data_dir, "feature_usage")
    stream_usage(spark, source, f"{work}/sums", f"{work}/checkpoint", file_glob=file_name)
    return usage_totals(spark.read.parquet(f"{work}/sums"))
