"""Subscription lifecycle: current versions, churn matching and lifecycle rows.

A *lifecycle row* is a subscription with a start period ``s`` and an
inactive period ``e`` (the period from which it no longer counts as active)
and a monthly amount.  How ``e`` is found depends on the churn feed:

* account churn: each distinct churn event of the subscription's account
  yields one row with ``e`` = the event's period, even when later than the
  subscription's own end.  An account with k events therefore carries each
  subscription k times, which multiplies revenue on purpose (this is how the
  KPI definitions have always counted it; see ``matched_churn_facts`` for the
  corrected variant);
* subscription churn (cancellations): one row per cancellation of the
  subscription;
* no keyed churn: ``e`` = the subscription's end period.

For the KPI tables the rows are never materialised one by one.  They are
*facts* aggregated to ``(keys..., account_id, s, e)`` with a weighted amount:
subscriptions are first summed per ``(account, s, end)`` and churn events
counted per ``(account, period)``, so the join fan-out is bounded by the
number of distinct periods of an account, not by its number of rows.  A hot
account holding a large share of the subscriptions stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kpiwatch.functions.dates import as_date, period_start


def latest_versions(df: DataFrame, key: str = "subscription_id",
                    version: str = "updated_at") -> DataFrame:
    """Keep, for each key, the row with the greatest ``version``.

    Written as a grouped ``max_by`` so Spark combines map-side before the
    shuffle; exact copies collapse for free.  A frame without the version
    column is returned unchanged (every row is current).
    """
    if version not in df.columns:
        return df
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.col(version)).alias("_row"))
            .select("_row.*"))


def amount_decimal(df: DataFrame, col: str, scale: int = 2) -> F.Column:
    """The amount as ``decimal(18, scale)``; unreadable or missing becomes 0."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, StringType):
        c = F.trim(c)
    return F.coalesce(c.try_cast(f"decimal(18,{scale})"), F.lit(0).cast(f"decimal(18,{scale})"))


def subscription_terms(subs: DataFrame, grain: str = "month", keys: tuple[str, ...] = ()) -> DataFrame:
    """Typed terms of bound, current subscriptions.

    Output: ``keys..., subscription_id, account_id, s, end_p, amount``.
    """
    st = subs.schema
    return subs.select(
        *keys,
        F.col("subscription_id").cast("string").alias("subscription_id"),
        F.col("account_id").cast("string").alias("account_id"),
        period_start(as_date(F.col("start_date"), st["start_date"].dataType), grain).alias("s"),
        period_start(as_date(F.col("end_date"), st["end_date"].dataType), grain).alias("end_p"),
        amount_decimal(subs, "amount_raw").alias("amount"),
    )


def churn_periods(churn: DataFrame, grain: str = "month") -> DataFrame:
    """Churn feed reduced to ``(churn_key, c, n)``: distinct events per key and period."""
    d = period_start(as_date(F.col("churn_date"), churn.schema["churn_date"].dataType), grain)
    n = (F.count_distinct("churn_event_id") if "churn_event_id" in churn.columns else F.count(F.lit(1)))
    return (churn.filter(F.col("churn_key").isNotNull())
            .groupBy("churn_key", d.alias("c")).agg(n.alias("n")))


def lifecycle_facts(terms: DataFrame, churn: DataFrame | None, kind: str,
                    grain: str = "month", keys: tuple[str, ...] = ()) -> DataFrame:
    """Aggregated lifecycle rows ``(keys..., account_id, s, e, amount)``.

    ``amount`` is the summed amount of all lifecycle rows sharing the same
    account, start and inactive period (repeats included).
    """
    k = list(keys)
    if kind == "account" and churn is not None:
        left = (terms.groupBy(*k, "account_id", "s", "end_p")
                .agg(F.sum("amount").alias("amount")))
        cp = churn_periods(churn, grain)
        joined = left.join(cp, left["account_id"] == cp["churn_key"], "left")
    elif kind == "subscription" and churn is not None:
        cp = churn_periods(churn, grain)
        joined = terms.join(cp, terms["subscription_id"] == cp["churn_key"], "left")
    else:
        joined = terms.withColumn("c", F.lit(None).cast("date")).withColumn("n", F.lit(None).cast("long"))
    e = F.coalesce(F.col("c"), F.col("end_p"))
    weight = F.coalesce(F.col("n"), F.lit(1)).cast("decimal(20,0)")
    return (joined.groupBy(*k, "account_id", "s", e.alias("e"))
            .agg(F.sum(F.col("amount") * weight).cast("decimal(38,2)").alias("amount")))


def account_stays(terms: DataFrame, churn: DataFrame) -> DataFrame:
    """``(account_id, s, e)`` of every lifecycle row with account churn, repeats included and nothing grouped by account."""
    periods = churn_periods(churn).select("churn_key", "c")
    return terms.join(periods, terms["account_id"] == periods["churn_key"], "left").select(
        "account_id", "s", F.coalesce("c", "end_p").alias("e"))


def matched_churn_facts(terms_dates: DataFrame, churn: DataFrame, grain: str = "month",
                        keys: tuple[str, ...] = ()) -> DataFrame:
    """Corrected lifecycle: at most one churn event per subscription.

    A subscription's churn is the earliest churn date of its account on or
    after its start date; ``e`` is the earlier of that churn's period and the
    end period.  ``terms_dates`` carries ``keys..., account_id, start_date,
    end_date, amount``.

    The forward as-of lookup is a window over the union of each account's
    distinct start dates and distinct churn dates, ordered by date with the
    subscription first on ties (a churn on the start day counts).  Both sides
    are reduced to distinct dates per account before the shuffle, so the work
    for an account is bounded by its number of distinct dates.
    """
    k = list(keys)
    subs = (terms_dates.groupBy(*k, "account_id", "start_date", "end_date")
            .agg(F.sum("amount").alias("amount")))
    churn_dates = (churn.filter(F.col("churn_key").isNotNull() & F.col("churn_date").isNotNull())
                   .select(F.col("churn_key").alias("account_id"),
                           as_date(F.col("churn_date"), churn.schema["churn_date"].dataType).alias("d"))
                   .distinct())
    starts = (subs.filter(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
              .select("account_id", F.col("start_date").alias("d")).distinct())
    marks = (starts.select("account_id", "d", F.lit(0).alias("kind"), F.lit(None).cast("date").alias("cd"))
             .unionByName(churn_dates.select("account_id", "d", F.lit(1).alias("kind"), F.col("d").alias("cd"))))
    w = (Window.partitionBy("account_id").orderBy("d", "kind")
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nxt = (marks.withColumn("next_churn", F.min("cd").over(w))
           .filter(F.col("kind") == 0)
           .select("account_id", F.col("d").alias("start_date"), "next_churn"))
    joined = subs.join(nxt, ["account_id", "start_date"], "left")
    cp = period_start(F.col("next_churn"), grain)
    ep = period_start(F.col("end_date"), grain)
    e = F.when(cp.isNull(), ep).when(ep.isNull(), cp).otherwise(F.least(cp, ep))
    return (joined.groupBy(*k, "account_id", period_start(F.col("start_date"), grain).alias("s"), e.alias("e"))
            .agg(F.sum("amount").cast("decimal(38,2)").alias("amount")))


def lifecycle_rows(terms: DataFrame, churn: DataFrame | None, kind: str,
                   grain: str = "month") -> DataFrame:
    """Row-level lifecycle table: one row per subscription and matching churn event.

    Columns ``subscription_id, account_id, start_period, inactive_period, amount``.
    Churn is counted per ``(key, period)`` first and each subscription is
    repeated ``n`` times by a generator after the join, which keeps the
    shuffled churn side small.
    """
    if kind in ("account", "subscription") and churn is not None:
        cp = churn_periods(churn, grain)
        key = "account_id" if kind == "account" else "subscription_id"
        joined = terms.join(cp, terms[key] == cp["churn_key"], "left")
        joined = joined.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("n"), F.lit(1)).cast("int"))))
    else:
        joined = terms.withColumn("c", F.lit(None).cast("date"))
    return joined.select(
        "subscription_id", "account_id",
        F.col("s").alias("start_period"),
        F.coalesce(F.col("c"), F.col("end_p")).alias("inactive_period"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
    )


def month_memberships(rows: DataFrame, grain: str = "month") -> DataFrame:
    """Expand each live lifecycle row to every period in which it is active.

    The last period of an open row is the last period of the whole table
    (greatest start or inactive period), taken as a scalar subquery.
    """
    step = 3 if grain == "quarter" else 1
    hi = rows.select(F.greatest(F.max("start_period"), F.max("inactive_period")).alias("hi")).scalar()
    live = rows.filter(F.col("start_period").isNotNull()
                       & (F.col("inactive_period").isNull() | (F.col("inactive_period") > F.col("start_period"))))
    last = F.coalesce(F.add_months(F.col("inactive_period"), -step), hi)
    return live.select(
        "subscription_id", "account_id",
        F.explode(F.sequence(F.col("start_period"), last, F.expr(f"INTERVAL {step} MONTH"))).alias("month"),
        "amount",
    )


def lifecycle_snapshot(rows: DataFrame, month: str) -> DataFrame:
    """Active / starting / churned / new status of every lifecycle row at one month."""
    m = F.lit(month).cast("date")
    s, e = F.col("start_period"), F.col("inactive_period")

    def open_or(cond):
        return F.coalesce(e.isNull() | cond, F.lit(False))

    return rows.select(
        "subscription_id", "account_id", "start_period", "inactive_period",
        (F.coalesce(s <= m, F.lit(False)) & open_or(e > m)).alias("is_active"),
        (F.coalesce(s < m, F.lit(False)) & open_or(e >= m)).alias("is_starting"),
        F.coalesce(e == m, F.lit(False)).alias("is_churned"),
        F.coalesce(s == m, F.lit(False)).alias("is_new"),
    )
