"""Monthly (or quarterly) KPI table from aggregated lifecycle facts.

The classic way to compute these KPIs scans every lifecycle row for every
month (months x rows).  Here each fact emits a handful of signed *deltas*
at the periods where it starts or stops counting, the deltas are summed per
period, and running sums over the short period spine give the stock figures:

* MRR: ``+amount`` at ``s`` and ``-amount`` at ``e`` for live rows (``s``
  set and ``e`` open or after ``s``), summed as decimals so an emptied book
  is exactly 0;
* active customers: each account's live intervals are merged (a running
  max of the inactive period over the account's intervals ordered by start),
  the disjoint pieces emit ``+1`` / ``-1``, and their running sum is the exact
  distinct count;
* churned / new customers and churned MRR are plain grouped figures at ``e``
  and ``s`` over all facts;
* starting figures are the previous period's active ones, because
  ``s < m <= e`` is the same as being active at ``m - 1``.

After the delta aggregation only ``keys x periods`` rows remain, so the
per-key windows are small even when the input is huge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.dates import FAR_PERIOD, GRAIN_MONTHS

KPI_COLUMNS = [
    "month", "mrr", "arr", "active_customers", "starting_customers", "new_customers",
    "net_customer_adds", "arpu", "customer_churn_rate", "revenue_churn_rate", "ltv_raw",
    "churned_customers", "starting_mrr", "churned_mrr", "mrr_growth_rate",
    "arpu_growth_rate", "active_customer_growth_rate", "customer_churn_caution",
    "revenue_churn_caution", "customer_churn_rate_smoothed_6p", "ltv", "ltv_caution",
]

# The five KPI columns watched as signals, in display order.
SIGNAL_METRICS = [
    "mrr_growth_rate", "arpu_growth_rate", "active_customer_growth_rate",
    "customer_churn_rate", "revenue_churn_rate",
]

DEFAULT_GROSS_MARGIN = 0.80
MIN_STARTING_CUSTOMERS = 20
MIN_STARTING_MRR = 10000
SMOOTHING_PERIODS = 6
SMOOTHING_MIN_VALUES = 3


def _ratio(num, den):
    """num / den as doubles; NULL on a zero or NULL denominator."""
    den = den.cast("double")
    return F.when(den != 0, num.cast("double") / den)


def period_spine(facts: DataFrame, keys: tuple[str, ...] = (), grain: str = "month") -> DataFrame:
    """Gap-free periods per key, from the least ``s`` to the greatest ``s`` or ``e``."""
    k = list(keys)
    bounds = (facts.groupBy(*k)
              .agg(F.min("s").alias("lo"), F.greatest(F.max("s"), F.max("e")).alias("hi"))
              .filter(F.col("lo").isNotNull()))
    step = F.expr(f"INTERVAL {GRAIN_MONTHS[grain]} MONTH")
    return bounds.select(*k, F.explode(F.sequence("lo", "hi", step)).alias("month"))


def signed_points(facts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """What every fact adds to or takes from the figures of its periods, with ``keys`` and ``month``.

    One window pass over the facts of each account (ordered by ``s, e``)
    finds ``pe``, the furthest inactive period of the account's earlier live
    intervals; then every fact emits, in a single ``explode``:

    * at ``s``: ``+amount`` if live, and its account as a *new* account;
    * at ``e``: ``-amount`` if live, ``amount`` as churned MRR, and its
      account as a *churned* account;
    * for a live interval reaching past ``pe``: ``+1`` active at
      ``greatest(s, pe)`` and ``-1`` at ``e`` -- the disjoint pieces of the
      account's merged intervals.

    Facts are already collapsed per ``(account, s, e)``, so even the hottest
    account (or the NULL-account group) holds at most months x months rows in
    the window.
    """
    k = list(keys)
    s, e, amount, acct = F.col("s"), F.col("e"), F.col("amount"), F.col("account_id")
    live = s.isNotNull() & (e.isNull() | (e > s))
    far = F.lit(FAR_PERIOD).cast("date")
    e_far = F.coalesce(e, far)
    counted = live & acct.isNotNull()
    prior = (Window.partitionBy(*k, "account_id").orderBy("s", "e")
             .rowsBetween(Window.unboundedPreceding, -1))
    t = facts.withColumn("__pe", F.max(F.when(counted, e_far)).over(prior))
    pe = F.col("__pe")
    piece = counted & (pe.isNull() | (e_far > pe))
    dec = "decimal(38,2)"
    none_dec = F.lit(None).cast(dec)
    none_str = F.lit(None).cast("string")
    none_int = F.lit(None).cast("int")

    def point(month, d_mrr, churned, churn_acct, new_acct, d_active, is_start, is_point):
        return F.struct(month.alias("month"), d_mrr.cast(dec).alias("d_mrr"), churned.cast(dec).alias("churned_mrr"),
                        churn_acct.alias("churn_acct"), new_acct.alias("new_acct"),
                        d_active.alias("d_active"), F.lit(is_start).alias("is_start"),
                        F.lit(is_point).alias("is_point"))

    events = F.array(
        point(s, F.when(live, amount), none_dec, none_str, acct, none_int, True, 1),
        point(e, F.when(live, -amount), amount, acct, none_str, none_int, False, 1),
        point(F.when(piece, F.greatest(s, pe)), none_dec, none_dec, none_str, none_str, F.lit(1), False, 0),
        point(F.when(piece & e.isNotNull(), e), none_dec, none_dec, none_str, none_str, F.lit(-1), False, 0),
    )
    return (t.select(*k, F.explode(events).alias("p")).select(*k, "p.*")
            .filter(F.col("month").isNotNull()))


def period_deltas(facts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per ``(keys, period)``: MRR and active-customer deltas, churned and new figures (see ``signed_points``).

    The result also flags the periods where some fact starts (``has_start``),
    which is all the period spine needs.
    """
    return signed_points(facts, keys).groupBy(*keys, "month").agg(
        F.sum("d_mrr").alias("d_mrr"),
        F.sum("d_active").alias("d_active"),
        F.sum("churned_mrr").alias("churned_mrr"),
        F.count_distinct("churn_acct").alias("churned_customers"),
        F.count_distinct("new_acct").alias("new_customers"),
        F.max("is_start").alias("has_start"),
        F.sum("is_point").cast("long").alias("n_points"),
    )


def fill_spine(deltas: DataFrame, keys: tuple[str, ...] = (), grain: str = "month") -> DataFrame:
    """Gap-free periods from the first start to the last start or inactive period.

    Each delta row is expanded to the periods up to the next delta row
    (``lead``), so empty periods appear with zero deltas -- no join with a
    separate calendar.  Periods before the first start (churn dated before
    any subscription began) fall off.
    """
    k = list(keys)
    step_months = GRAIN_MONTHS[grain]
    if "n_points" in deltas.columns:
        # Months no start or inactive period refers to any more (after incremental updates) drop out.
        deltas = deltas.filter(F.col("n_points") > 0)
    wk = Window.partitionBy(*k).orderBy("month")
    nxt = F.lead("month").over(wk)
    t = deltas.withColumn("__next", nxt).withColumn(
        "__fill", F.explode(F.sequence(F.col("month"),
                                       F.coalesce(F.add_months(F.col("__next"), -step_months), F.col("month")),
                                       F.expr(f"INTERVAL {step_months} MONTH"))))
    own = F.col("__fill") == F.col("month")
    t = t.select(*k, F.col("__fill").alias("month"),
                 *[F.when(own, F.col(c)).alias(c) for c in
                   ("d_mrr", "d_active", "churned_mrr", "churned_customers", "new_customers", "has_start")])
    lo = F.min(F.when(F.col("has_start"), F.col("month"))).over(Window.partitionBy(*k))
    return t.withColumn("__lo", lo).filter(F.col("month") >= F.col("__lo")).drop("__lo", "has_start")


def kpi_table(facts: DataFrame, keys: tuple[str, ...] = (), grain: str = "month",
              gross_margin: float = DEFAULT_GROSS_MARGIN, fill_growth: bool = False) -> DataFrame:
    """The 22-column KPI table (after ``keys``) from lifecycle facts.

    ``fill_growth`` carries the last known MRR, ARPU and active customers
    forward before taking growth rates (only ARPU can be missing).
    """
    return kpi_from_deltas(period_deltas(facts, keys), keys, grain, gross_margin, fill_growth)


def kpi_from_deltas(deltas: DataFrame, keys: tuple[str, ...] = (), grain: str = "month",
                    gross_margin: float = DEFAULT_GROSS_MARGIN, fill_growth: bool = False) -> DataFrame:
    """The KPI table from per-period deltas (see ``period_deltas``); used by incremental jobs too."""
    k = list(keys)
    base = fill_spine(deltas, keys, grain)
    zero_dec = F.lit(0).cast("decimal(38,2)")
    base = base.select(
        *k, "month",
        F.coalesce("d_mrr", zero_dec).alias("d_mrr"),
        F.coalesce("d_active", F.lit(0)).cast("long").alias("d_active"),
        F.coalesce("churned_mrr", zero_dec).alias("churned_mrr_dec"),
        F.coalesce("churned_customers", F.lit(0)).cast("long").alias("churned_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
    )
    wk = Window.partitionBy(*k).orderBy("month")
    running = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Stage 1: stock figures as running sums of the deltas.
    t = base.select(*k, "month", "churned_mrr_dec", "churned_customers", "new_customers",
                    F.sum("d_mrr").over(running).alias("mrr_dec"),
                    F.sum("d_active").over(running).cast("long").alias("active_customers"))
    # Stage 2: starting figures (previous period's stock) and the ratios.
    starting_mrr = F.coalesce(F.lag("mrr_dec").over(wk), zero_dec)
    starting_customers = F.coalesce(F.lag("active_customers").over(wk), F.lit(0)).cast("long")
    t = t.select(*k, "month", "mrr_dec", "active_customers", "churned_mrr_dec", "churned_customers",
                 "new_customers", starting_mrr.alias("starting_mrr_dec"),
                 starting_customers.alias("starting_customers"))
    rate = _ratio(F.col("churned_customers"), F.col("starting_customers"))
    arpu = _ratio(F.col("mrr_dec"), F.col("active_customers"))
    t = t.select(
        *k, "month",
        F.col("mrr_dec").cast("double").alias("mrr"),
        (F.col("mrr_dec") * 12).cast("double").alias("arr"),
        "active_customers", "starting_customers", "new_customers",
        (F.col("new_customers") - F.col("churned_customers")).alias("net_customer_adds"),
        arpu.alias("arpu"),
        rate.alias("customer_churn_rate"),
        _ratio(F.col("churned_mrr_dec"), F.col("starting_mrr_dec")).alias("revenue_churn_rate"),
        F.when(rate > 0, arpu * gross_margin / rate).alias("ltv_raw"),
        "churned_customers",
        F.col("starting_mrr_dec").cast("double").alias("starting_mrr"),
        F.col("churned_mrr_dec").cast("double").alias("churned_mrr"),
    )
    # Stage 3: growth against the previous period, smoothed churn, lifetime value and cautions.
    def level(c: str):
        return F.last(F.col(c), ignorenulls=True).over(running) if fill_growth else F.col(c)

    if fill_growth:
        t = t.select("*", *[level(c).alias(f"_f_{c}") for c in ("mrr", "arpu", "active_customers")])
        src = {c: f"_f_{c}" for c in ("mrr", "arpu", "active_customers")}
    else:
        src = {c: c for c in ("mrr", "arpu", "active_customers")}
    smooth_w = wk.rowsBetween(-(SMOOTHING_PERIODS - 1), Window.currentRow)
    rate = F.col("customer_churn_rate")
    smoothed = F.when(F.count(rate).over(smooth_w) >= SMOOTHING_MIN_VALUES, F.avg(rate).over(smooth_w))
    t = t.select(
        "*",
        (_ratio(F.col(src["mrr"]), F.lag(src["mrr"]).over(wk)) - 1).alias("mrr_growth_rate"),
        (_ratio(F.col(src["arpu"]), F.lag(src["arpu"]).over(wk)) - 1).alias("arpu_growth_rate"),
        (_ratio(F.col(src["active_customers"]), F.lag(src["active_customers"]).over(wk)) - 1)
        .alias("active_customer_growth_rate"),
        smoothed.alias("customer_churn_rate_smoothed_6p"),
    )
    smoothed = F.col("customer_churn_rate_smoothed_6p")
    customer_caution = F.col("starting_customers") < MIN_STARTING_CUSTOMERS
    t = t.select(
        "*",
        customer_caution.alias("customer_churn_caution"),
        ((F.col("starting_mrr") < MIN_STARTING_MRR)
         | F.coalesce(F.col("revenue_churn_rate") > 1, F.lit(False))).alias("revenue_churn_caution"),
        F.when(smoothed > 0, F.col("arpu") * gross_margin / smoothed).alias("ltv"),
        (customer_caution | smoothed.isNull()).alias("ltv_caution"),
    )
    return t.select(*k, *KPI_COLUMNS)


def kpi_long_form(kpis: DataFrame, metrics: list[str] = SIGNAL_METRICS,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(keys..., metric, month)`` with the metric's value."""
    return kpis.unpivot([*keys, "month"], metrics, "metric", "value").select(
        *keys, "metric", "month", F.col("value").cast("double").alias("value"))
