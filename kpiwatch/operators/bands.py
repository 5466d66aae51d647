"""Rolling signal bands and the band signal.

For every series (``keys``, ordered by ``order``) the band of a row looks at
the row and the ``N - 1`` rows before it: centre = mean, deviation = sample
standard deviation of the non-null values, present only when at least
``max(3, N // 2)`` of them are non-null.  A window of equal values has
deviation exactly 0 (floating-point means of equal values are not always
equal to the value, which would raise false alerts).  ``upper/lower =
centre +/- k * deviation``.  The signal is ``warming_up`` without a centre,
``above_band`` / ``below_band`` on a strict break, else ``normal`` (a NULL
value with enough history is ``normal``).

The rolling statistics do not depend on ``k``, so scenario sweeps compute
them once and derive each scenario's bands afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Frequency presets: rows per window (and seasonal lag) for each grain.
FREQUENCY_WINDOWS = {"daily": 365, "weekly": 52, "monthly": 12, "quarterly": 4}

# Board scenarios: (id, label, multiplier k), in display order.
PRESET_SCENARIOS = [
    ("early_signal", "Early signal", 0.75),
    ("normal", "Normal", 1.25),
    ("flexible", "Flexible", 1.5),
]

DEFAULT_WINDOW = 12
#: Rows from which on a frame costs more than the two extra sorts of block moments.
LONG_WINDOW = 24
DEFAULT_MULTIPLIER = 2.0
BOARD_MULTIPLIER = 1.25


def min_history(window: int) -> int:
    """Non-null values a window needs before it yields a band."""
    return max(3, window // 2)


def check_window(window: int) -> None:
    if window < 3:
        raise ValueError(f"band window must be at least 3 rows, got {window}")


def band_stats(df: DataFrame, value: str, keys: list[str], order: str,
               window: int = DEFAULT_WINDOW, center: str = "center",
               deviation: str = "_dev") -> DataFrame:
    """Add the rolling centre and deviation columns (independent of ``k``).

    Integer-valued series (counts, e.g. the daily preset's 365-row window)
    use exact prefix sums, other series with a long window moments of blocks;
    both cost O(rows) whatever the window.  Short frames are aggregated directly.
    """
    check_window(window)
    if isinstance(df.schema[value].dataType, IntegralType):
        return _integral_band_stats(df, value, keys, order, window, center, deviation)
    if window > LONG_WINDOW:
        return _block_band_stats(df, value, keys, order, window, center, deviation)
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(window - 1), Window.currentRow)
    v = F.col(value)
    n = F.count(v).over(w)
    lo, hi = F.min(v).over(w), F.max(v).over(w)
    ready = n >= min_history(window)
    flat = lo == hi
    return df.withColumns({
        center: F.when(ready, F.when(flat, lo).otherwise(F.avg(v).over(w))),
        deviation: F.when(ready, F.when(flat, F.lit(0.0)).otherwise(F.stddev_samp(v).over(w))),
    })


def _block_band_stats(df: DataFrame, value: str, keys: list[str], order: str, window: int,
                      center: str, deviation: str) -> DataFrame:
    """Rolling mean and sample deviation from moments of blocks that are as long as the window.

    A frame is the end of one block and the beginning of the next.  For every
    row, one running aggregate describes its block up to the row and another,
    in reverse order, the block from the row on.  Each holds count, mean,
    squared distance from the mean, and extremes; two of them merge without
    going back to the values, and nothing is subtracted from a long sum.
    """
    series = Window.partitionBy(*keys).orderBy(order)
    df = df.withColumn("__block", F.floor((F.row_number().over(series) - 1) / window))
    so_far = Window.unboundedPreceding, Window.currentRow
    blocks = Window.partitionBy(*keys, "__block")
    v = F.col(value).cast("double")

    def moments(w: Window) -> Column:
        return F.struct(F.count(v).over(w).alias("n"), F.avg(v).over(w).alias("mean"), F.var_pop(v).over(w).alias("var"),
                        F.min(v).over(w).alias("lo"), F.max(v).over(w).alias("hi"))

    df = df.withColumns({"__head": moments(blocks.orderBy(order).rowsBetween(*so_far)),
                         "__tail": moments(blocks.orderBy(F.desc(order)).rowsBetween(*so_far))})
    # The frame starts window - 1 rows earlier; in the same block, the head covers it alone.
    start = F.lag(F.struct("__block", "__tail"), window - 1).over(series)
    df = df.withColumn("__start", start)
    earlier = F.when(F.col("__start.__block") < F.col("__block"), F.col("__start.__tail"))
    df = df.withColumn("__tail", earlier)
    part = lambda side, c, default=0.0: F.coalesce(F.col(f"{side}.{c}"), F.lit(default))
    n1, n2 = part("__tail", "n", 0), F.col("__head.n")
    n, gap = n1 + n2, part("__head", "mean") - part("__tail", "mean")
    mean = F.try_divide(n1 * part("__tail", "mean") + n2 * part("__head", "mean"), n)
    squares = n1 * part("__tail", "var") + n2 * part("__head", "var") + F.try_divide(gap * gap * n1 * n2, n)
    lo, hi = F.least("__tail.lo", "__head.lo"), F.greatest("__tail.hi", "__head.hi")
    ready, flat = n >= min_history(window), lo == hi
    return df.withColumns({
        center: F.when(ready, F.when(flat, lo).otherwise(mean)),
        deviation: F.when(ready, F.when(flat, F.lit(0.0)).otherwise(F.sqrt(F.try_divide(squares, n - 1)))),
    }).drop("__block", "__head", "__tail", "__start")


def _integral_band_stats(df: DataFrame, value: str, keys: list[str], order: str, window: int,
                         center: str, deviation: str) -> DataFrame:
    """Rolling mean and sample deviation of an integer series from exact running sums.

    Running count, sum and sum of squares (as exact decimals) minus their
    values ``window`` rows earlier give each frame's figures without
    revisiting the frame.  The variance ``(n * sumsq - sum^2) / (n (n - 1))``
    is computed exactly, so a flat frame has deviation exactly 0.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value).cast("decimal(38,0)")
    cols = {"__c": F.count(v).over(running), "__s": F.sum(v).over(running),
            "__q": F.sum(v * v).over(running)}
    out = df.withColumns(cols)
    zero = F.lit(0).cast("decimal(38,0)")
    n = F.col("__c") - F.coalesce(F.lag("__c", window).over(w), F.lit(0))
    total = F.coalesce(F.col("__s"), zero) - F.coalesce(F.lag("__s", window).over(w), zero)
    squares = F.coalesce(F.col("__q"), zero) - F.coalesce(F.lag("__q", window).over(w), zero)
    out = out.withColumns({"__n": n, "__t": total, "__sq": squares})
    ready = F.col("__n") >= min_history(window)
    spread = (F.col("__n") * F.col("__sq") - F.col("__t") * F.col("__t")).cast("double")
    var = spread / (F.col("__n") * (F.col("__n") - 1)).cast("double")
    return out.withColumns({
        center: F.when(ready, F.col("__t").cast("double") / F.col("__n").cast("double")),
        deviation: F.when(ready, F.when(spread <= 0, F.lit(0.0)).otherwise(F.sqrt(var))),
    }).drop("__c", "__s", "__q", "__n", "__t", "__sq")


def band_signal(value: Column, upper: Column, lower: Column, center: Column) -> Column:
    return (F.when(center.isNull(), "warming_up")
            .when(value > upper, "above_band")
            .when(value < lower, "below_band")
            .otherwise("normal"))


def apply_multiplier(df: DataFrame, value: str, k, center: str = "center",
                     deviation: str = "_dev", upper: str = "upper", lower: str = "lower",
                     signal: str = "signal") -> DataFrame:
    """Turn centre and deviation into bands and a signal for multiplier ``k``."""
    kc = k if isinstance(k, Column) else F.lit(float(k))
    up = F.col(center) + kc * F.col(deviation)
    lo = F.col(center) - kc * F.col(deviation)
    return (df.withColumns({upper: up, lower: lo})
            .withColumn(signal, band_signal(F.col(value), F.col(upper), F.col(lower), F.col(center))))


def add_signal_bands(df: DataFrame, value: str, keys: list[str], order: str,
                     window: int = DEFAULT_WINDOW, multiplier: float = DEFAULT_MULTIPLIER,
                     names: tuple[str, str, str, str] = ("center", "upper", "lower", "signal")) -> DataFrame:
    """Rolling bands and signal for one multiplier; adds the four ``names`` columns."""
    center, upper, lower, signal = names
    out = band_stats(df, value, keys, order, window, center=center, deviation="__dev")
    out = apply_multiplier(out, value, multiplier, center=center, deviation="__dev",
                           upper=upper, lower=lower, signal=signal)
    return out.drop("__dev")


def scenario_array(scenarios: list[tuple[str, float]]) -> Column:
    """A literal array of ``struct(scenario_id, k)`` for a bounded scenario list."""
    return F.array(*[F.struct(F.lit(sid).alias("scenario_id"), F.lit(float(k)).alias("k"))
                     for sid, k in scenarios])


def sweep_scenarios(df: DataFrame, value: str, keys: list[str], order: str,
                    scenarios: list[tuple[str, float]], window: int = DEFAULT_WINDOW) -> DataFrame:
    """Bands for every scenario: statistics once, then one row per scenario.

    ``scenarios`` is a short list of ``(scenario_id, k)`` (at most a handful
    of user presets), inlined as a literal array so no join is needed.
    """
    stats = band_stats(df, value, keys, order, window, center="center", deviation="__dev")
    exploded = (stats.withColumn("__sc", F.explode(scenario_array(scenarios)))
                .withColumn("scenario_id", F.col("__sc.scenario_id")))
    out = apply_multiplier(exploded, value, F.col("__sc.k"), center="center", deviation="__dev")
    return out.drop("__sc", "__dev")


def signal_counts(banded: DataFrame, keys: list[str], signal: str = "signal") -> DataFrame:
    """Rows per signal class of each series, ranked most frequent first (ties by name)."""
    counts = banded.groupBy(*keys, signal).agg(F.count(F.lit(1)).alias("periods"))
    w = Window.partitionBy(*keys).orderBy(F.col("periods").desc(), F.col(signal).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))
