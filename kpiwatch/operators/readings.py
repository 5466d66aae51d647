"""Tenant metric feed: restatement-aware merge into current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.operators.common import finite

READING_KEY = ["tenant_id", "metric", "period"]


def current_readings(readings: DataFrame) -> DataFrame:
    """One row per (tenant, metric, period): the latest reading, with its restatement count.

    Latest = greatest ``recorded_at``, then greatest ``reading_id``.  Exact
    copies share a ``reading_id`` and count once.  The ``max_by`` and the
    distinct count are both map-side combinable.
    """
    order = F.struct("recorded_at", "reading_id")
    latest = F.max_by(F.struct("recorded_at", "reading_id", "segment", "value"), order)
    return (readings.groupBy(*READING_KEY)
            .agg(latest.alias("_r"), F.count_distinct("reading_id").alias("_n"))
            .select(*READING_KEY,
                    F.col("_r.segment").alias("segment"),
                    finite(F.col("_r.value")).alias("value"),
                    F.col("_r.recorded_at").alias("recorded_at"),
                    F.col("_r.reading_id").alias("reading_id"),
                    (F.col("_n") - 1).cast("int").alias("restatements")))


def with_catalog(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``label, value_format, direction`` of each metric.

    A plain left join: adaptive execution measures the catalog at run time
    and broadcasts it when it is below the broadcast threshold.
    """
    cat = catalog.select("metric", F.col("label").alias("metric_label_text"),
                         "value_format", "direction")
    return series.join(cat, "metric", "left")
