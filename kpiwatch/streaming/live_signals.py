"""Band signals that follow the readings feed: every new or corrected signal is logged once.

The state of a series is its newest reading for each month.  A reading that is
new, late or restated changes its own month and those later ones whose window
or streak it reaches; exactly these go to the log.  The log is a plain
append-only table, so its newest revision of each month is the current state.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from statistics import fmean

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.operators.bands import BOARD_MULTIPLIER, DEFAULT_WINDOW, min_history
from kpiwatch.operators.common import finite
from kpiwatch.session import find_package
from kpiwatch.streaming.feeds import append_to_log, file_stream, table_files, work_folder

SERIES = ["tenant_id", "metric"]
SIGNAL = ["value", "center", "upper", "lower", "signal", "streak"]
LOG = ("tenant_id string, metric string, period date, value double, center double, upper double, lower double, "
       "signal string, streak int, revision long")


def signals_of(values: list[float | None], window: int = DEFAULT_WINDOW, k: float = BOARD_MULTIPLIER) -> list[tuple]:
    """``SIGNAL`` of each value of a series in order; ``None`` takes its place in the window but has no streak."""
    found, streak = [], 0
    for i, value in enumerate(values):
        frame = [v for v in values[max(0, i - window + 1):i + 1] if v is not None]
        center = upper = lower = None
        signal = "warming_up"
        if len(frame) >= min_history(window):
            flat = min(frame) == max(frame)
            center = frame[0] if flat else fmean(frame)
            spread = 0.0 if flat else k * math.sqrt(math.fsum((v - center) ** 2 for v in frame) / (len(frame) - 1))
            upper, lower = center + spread, center - spread
            signal = "normal" if value is None or lower <= value <= upper else "above_band" if value > upper else "below_band"
        if value is not None:
            streak = streak + 1 if signal in ("above_band", "below_band") else 0
        found.append((value, center, upper, lower, signal, None if value is None else streak))
    return found


def _signals_by_month(readings: dict[str, list]) -> dict[str, tuple]:
    months = sorted(readings)
    return dict(zip(months, signals_of([readings[m][2] for m in months])))


def _update_series(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Merge new readings into the state of one series and give back the signals that differ from before."""
    revision, stored = state.get if state.exists else (0, "{}")
    readings: dict[str, list] = json.loads(stored)  # month to recording time, reading id and value
    before = None
    for batch in batches:
        value = batch["value"].astype(object).where(batch["value"].notna(), None)
        for month, *reading in zip(batch["month"], batch["recorded"].tolist(), batch["reading_id"].tolist(), value):
            if month not in readings or reading[:2] > readings[month][:2]:
                before = _signals_by_month(readings) if before is None else before
                readings[month] = reading
    if before is None:
        return
    state.update((revision + 1, json.dumps(readings)))
    changed = [(*key, date, *signal, revision + 1) for date, signal in _signals_by_month(readings).items() if before.get(date) != signal]
    if changed:
        rows = pd.DataFrame(changed, columns=[*SERIES, "period", *SIGNAL, "revision"])
        rows["period"] = pd.to_datetime(rows["period"]).dt.date
        yield rows.astype({"streak": "Int32", **{c: float for c in SIGNAL[:4]}})


def stream_signals(spark: SparkSession, source: str, log: str, checkpoint: str, max_files: int | None = None,
                   file_glob: str | None = None) -> None:
    """Bring the signal log up to date with the readings in ``source``; a later run goes on where this one ended."""
    find_package(spark)
    feed = file_stream(spark, source, "metric_readings", max_files, file_glob).select(
        *SERIES, F.date_format("period", "yyyy-MM-dd").alias("month"), finite(F.col("value")).alias("value"),
        F.unix_micros("recorded_at").alias("recorded"), "reading_id")
    changes = feed.groupBy(*SERIES).applyInPandasWithState(_update_series, LOG, "revision long, readings string", "append", "NoTimeout")
    append_to_log(changes, log, checkpoint)


def current_signals(log: DataFrame) -> DataFrame:
    """The newest revision of each month of each series."""
    return (log.groupBy(*SERIES, "period").agg(F.max_by(F.struct(*SIGNAL), "revision").alias("latest"))
            .select(*SERIES, "period", "latest.*"))


def live_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings feed of ``data_dir`` and return the signals of every tenant series."""
    work = work_folder(spark, "live_signals")
    source, file_name = table_files(spark, data_dir, "metric_readings")
    stream_signals(spark, source, f"{work}/log", f"{work}/checkpoint", file_glob=file_name)
    return current_signals(spark.read.schema(LOG).parquet(f"{work}/log"))
