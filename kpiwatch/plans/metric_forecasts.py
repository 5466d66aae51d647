"""Forecasts of every tenant metric, and how well the same method did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwatch.plans.tenant_signals import SERIES, tenant_series
from kpiwatch.sources.editions import publish

MONTHS_AHEAD = 6
LEAST_VALUES = 18
WINDOWS = (3, 6, 12)    # values whose mean may serve as the forecast
NORMAL_80 = 1.2816      # standard deviations on each side that hold 80% of a normal distribution


def metric_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next six months of every tenant metric with a range for 80% of outcomes, and the same for the last six known months.

    The forecast is the mean of a series' latest 3, 6 or 12 values, whichever
    came closest to the values one to six steps later in the history of that
    series.  Those errors also give the width of the range.  Rows of kind
    ``backtest`` use nothing of the months that they predict.
    """
    w = Window.partitionBy(*SERIES).orderBy("period")
    every = Window.partitionBy(*SERIES)
    s = tenant_series(spark, data_dir).where("value IS NOT NULL").select(
        *SERIES, "period", "value", F.row_number().over(w).alias("n"), F.max("period").over(every).alias("last"),
        F.count("*").over(every).alias("values")).where(F.col("values") >= LEAST_VALUES)
    means = F.struct(*[F.when(F.col("n") >= k, F.avg("value").over(w.rowsBetween(1 - k, 0))).alias(f"m{k}") for k in WINDOWS])
    s = s.withColumn("means", means)
    s = s.withColumn("earlier", F.array(*[F.lag("means", h).over(w) for h in range(1, MONTHS_AHEAD + 1)]))
    off = lambda k: lambda means: F.pow(F.col("value") - means[f"m{k}"], 2)
    squares = {k: F.transform("earlier", off(k)) for k in WINDOWS}
    add = lambda total, x: total + F.coalesce(x, F.lit(0.0))
    s = s.select(*SERIES, "period", "last", "means", *[
        F.struct(F.aggregate(errors, F.lit(0.0), add).alias("sum"), F.size(F.array_compact(errors)).alias("n")).alias(f"e{k}")
        for k, errors in squares.items()])

    def view(kind: str, end) -> F.Column:
        """The best mean as of the month ``end``, and the spread of its errors until then."""
        known = F.col("period") <= end
        latest = F.max_by("means", F.when(known, F.col("period")))
        total = lambda k, part: F.sum(F.when(known, F.col(f"e{k}.{part}")))
        tried = F.array(*[F.struct(F.sqrt(F.try_divide(total(k, "sum"), total(k, "n"))).alias("spread"), latest[f"m{k}"].alias("mean"))
                          for k in WINDOWS])
        best = F.array_min(F.filter(tried, lambda t: t.spread.isNotNull()))
        return F.struct(F.lit(kind).alias("kind"), F.max(end).alias("end"), best.alias("best"))

    views = s.groupBy(*SERIES).agg(F.array(
        view("forecast", F.col("last")), view("backtest", F.add_months("last", -MONTHS_AHEAD))).alias("views"))
    ahead = F.sequence(F.add_months("end", 1), F.add_months("end", MONTHS_AHEAD), F.expr("INTERVAL 1 MONTH"))
    reach = NORMAL_80 * F.col("best.spread")
    return views.select(*SERIES, F.inline("views")).select(*SERIES, "kind", "best", F.explode(ahead).alias("period")).select(
        *SERIES, "period", "kind", F.col("best.mean").alias("forecast"),
        (F.col("best.mean") - reach).alias("lower"), (F.col("best.mean") + reach).alias("upper"))


def backtest_errors(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per metric: the mean backtest error, that of repeating the last value, and the share of values within range.

    Errors are in sample deviations of the series before the predicted
    months; series that never varied until then are left out.
    """
    tested = forecasts.where("kind = 'backtest'").select(*SERIES, "period", "forecast", "lower", "upper")
    rows = series.where("value IS NOT NULL").select(*SERIES, "period", "value").join(tested, [*SERIES, "period"], "left")
    every = Window.partitionBy(*SERIES)
    before = F.col("period") <= F.add_months(F.max("period").over(every), -MONTHS_AHEAD)
    rows = rows.withColumn("before", before)
    known = F.when(F.col("before"), F.col("value"))
    rows = rows.withColumns({"deviation": F.stddev_samp(known).over(every),
                             "repeated": F.max_by(known, F.when(F.col("before"), F.col("period"))).over(every)})
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("value")) / F.col("deviation"))
    return rows.where("forecast IS NOT NULL AND deviation > 0").groupBy("metric").agg(
        F.count("*").alias("values"), error("forecast").alias("error"), error("repeated").alias("error_of_repeating"),
        F.avg(F.col("value").between(F.col("lower"), F.col("upper")).cast("int")).alias("within_range"))


def run_metric_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the forecasts in ``out_dir`` and return the backtest error per metric."""
    edition = publish(spark, out_dir, metric_forecast(spark, data_dir).write.parquet)
    return backtest_errors(tenant_series(spark, data_dir), spark.read.parquet(edition))
