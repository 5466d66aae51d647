"""Known business events: the event log, as-of lookups and timelines.

The event table is maintained from an append log of ``add`` / ``remove``
changes.  The final state of an id is decided by its last *effective*
change (rejected additions have no effect), which a grouped ``max_by`` finds
without replaying the log row by row.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.functions.dates import month_distance, period_start
from kpiwatch.operators.common import null_safe_join

EXPLAIN_MONTHS = 3

#: Events up to this number are looked up in arrays that are part of the plan; more are joined.
MOST_INLINE = 5000


def _accepted_add():
    label = F.trim(F.col("label"))
    return ((F.lower(F.trim(F.col("action"))) == "add") & F.col("event_date").isNotNull()
            & label.isNotNull() & (label != ""))


def _is_remove():
    return F.lower(F.trim(F.col("action"))) == "remove"


def current_events(log: DataFrame) -> DataFrame:
    """Current events ``(event_id, month, label, rebase, scope, seq)`` after applying the log."""
    effective = log.filter(_accepted_add() | _is_remove())
    last = (effective.groupBy("event_id")
            .agg(F.max_by(F.struct("change_id", "action", "event_date", "label", "rebase", "scope"),
                          F.col("change_id")).alias("_c"))
            .select("event_id", "_c.*"))
    return (last.filter(F.lower(F.trim(F.col("action"))) == "add")
            .select("event_id",
                    period_start(F.col("event_date")).alias("month"),
                    F.trim(F.col("label")).alias("label"),
                    F.coalesce(F.col("rebase"), F.lit(False)).alias("rebase"),
                    F.col("scope"),
                    F.col("change_id").cast("long").alias("seq")))


def rejected_additions(log: DataFrame) -> DataFrame:
    """Additions the log could not apply (no date, or a blank label), with the reason."""
    is_add = F.lower(F.trim(F.col("action"))) == "add"
    label = F.trim(F.col("label"))
    reason = (F.when(F.col("event_date").isNull(), "missing_date")
              .when(label.isNull() | (label == ""), "blank_label"))
    return (log.filter(is_add & ~_accepted_add())
            .select("change_id", "event_id", "event_date", "label", reason.alias("reason")))


def latest_per_month(events: DataFrame, keys: list[str] = ()) -> DataFrame:
    """One event per (keys, month): the one added last (greatest ``seq``)."""
    return (events.groupBy(*keys, "month")
            .agg(F.max_by(F.struct("seq", "event_id", "label"), F.col("seq")).alias("ev")))


def events_asof(periods: DataFrame, events: DataFrame, keys: list[str] = ()) -> DataFrame:
    """For each ``(keys..., period)`` the latest event with month <= period (ties: greatest seq).

    Backward as-of join without a range join: events (one per month) and the
    periods are unioned, sorted with an event before a period of the same
    month, and ``last(..., ignorenulls)`` carries the event forward.  The
    frame holds distinct periods and event months only, a calendar-sized set.
    Output: ``keys..., period, event_id, event_month, label, seq``.
    """
    marks = periods.select(*keys, "period").distinct().select(
        *keys, "period", F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<seq:bigint,event_id:string,label:string,month:date>").alias("ev"))
    evs = latest_per_month(events, keys).select(
        *keys, F.col("month").alias("period"), F.lit(0).alias("_kind"),
        F.struct("ev.seq", "ev.event_id", "ev.label", F.col("month").alias("month")).alias("ev"))
    w = (Window.partitionBy(*keys).orderBy("period", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marks.unionByName(evs)
            .withColumn("_last", F.last("ev", ignorenulls=True).over(w))
            .filter(F.col("_kind") == 1)
            .select(*keys, "period",
                    F.col("_last.event_id").alias("event_id"),
                    F.col("_last.month").alias("event_month"),
                    F.col("_last.label").alias("label"),
                    F.col("_last.seq").alias("seq")))


def scoped_events_asof(periods: DataFrame, events: DataFrame) -> DataFrame:
    """As-of events for ``(segment, period)`` rows: global events and those scoped to the segment.

    Scope matching ignores case and outer spaces.  The global as-of and the
    per-segment as-of are computed separately (no segment x event pairs) and
    the later one wins, ties to the greatest ``seq``.
    """
    seg = F.lower(F.trim(F.col("segment")))
    p = periods.select(seg.alias("_seg"), "period").distinct()
    glob = events_asof(p.select("period").distinct(), events.filter(F.col("scope").isNull()))
    scoped_events = (events.filter(F.col("scope").isNotNull())
                     .withColumn("_seg", F.lower(F.trim(F.col("scope")))))
    scoped = events_asof(p, scoped_events, ["_seg"])
    g = glob.select("period", F.struct(F.col("event_month"), F.col("seq"), F.col("event_id"),
                                       F.col("label")).alias("_g"))
    s = scoped.select("_seg", "period", F.struct(F.col("event_month"), F.col("seq"), F.col("event_id"),
                                                 F.col("label")).alias("_s"))
    both = p.join(g, "period", "left").join(s, ["_seg", "period"], "left")
    best = (F.when(F.col("_s.event_id").isNull(), F.col("_g"))
            .when(F.col("_g.event_id").isNull(), F.col("_s"))
            .otherwise(F.greatest(F.col("_g"), F.col("_s"))))
    return both.select(F.col("_seg").alias("segment_key"), "period", best.alias("_b")).select(
        "segment_key", "period", F.col("_b.event_id").alias("event_id"),
        F.col("_b.event_month").alias("event_month"), F.col("_b.label").alias("label"))


def event_arrays(events: list[dict]) -> tuple[list[dict], dict[str, list[dict]]]:
    """Events sorted by month, one a month: those for everybody, and for each scope those that apply to it.

    In a month with several events the one added last counts.
    """
    def monthly(rows: list[dict]) -> list[dict]:
        return list({r["event_month"]: r for r in sorted(rows, key=lambda r: (r["event_month"], r["seq"]))}.values())

    common = [e for e in events if e["scope"] is None]
    scopes = {e["scope"] for e in events} - {None}
    return monthly(common), {s: monthly([*common, *(e for e in events if e["scope"] == s)]) for s in scopes}


def with_latest_event(series: DataFrame, events: DataFrame, segment: str = "segment", period: str = "period") -> DataFrame:
    """Add ``event_id, event_month, label`` of the latest event at or before each row's period.

    Events without a scope apply to every row, others where the scope equals
    the segment (case and outer spaces do not count).  The events are a short
    list kept by hand: up to ``MOST_INLINE`` of them become sorted arrays in the
    plan, so the series are neither read again nor shuffled; a longer list is
    joined by segment and period.
    """
    named = events.select("event_id", F.col("month").alias("event_month"), "label", F.lower(F.trim("scope")).alias("scope"), "seq")
    listed = named.select("event_id", F.date_format("event_month", "yyyy-MM-dd").alias("event_month"), "label", "scope", "seq")
    found = [row.asDict() for row in listed.limit(MOST_INLINE + 1).collect()]
    if len(found) > MOST_INLINE:
        keyed = series.withColumn("segment_key", F.lower(F.trim(F.col(segment))))
        asof = scoped_events_asof(series.select(F.col(segment).alias("segment"), F.col(period).alias("period")), events).drop("seq")
        return null_safe_join(keyed, asof.withColumnRenamed("period", period), ["segment_key", period], "left").drop("segment_key")
    common, scoped = event_arrays(found)
    kind = "array<struct<event_id string, event_month date, label string>>"
    for_all = F.from_json(F.lit(json.dumps(common)), kind)
    by_scope = F.from_json(F.lit(json.dumps(scoped)), f"map<string, {kind}>")
    applicable = F.coalesce(F.try_element_at(by_scope, F.lower(F.trim(F.col(segment)))), for_all) if scoped else for_all
    latest = F.try_element_at(F.filter(applicable, lambda e: e.event_month <= F.col(period)), F.lit(-1))
    return series.withColumn("__event", latest).select(
        "*", "__event.event_id", "__event.event_month", "__event.label").drop("__event")


def explained(event_month, period):
    """An event explains a point when it is 0 to ``EXPLAIN_MONTHS`` months old."""
    d = month_distance(event_month, period)
    return F.coalesce(d.between(0, EXPLAIN_MONTHS), F.lit(False))


def event_timeline(events: DataFrame) -> DataFrame:
    """Events in display order: by month, ties in insertion order, with a 1-based position.

    The ordering window has no partition key; the event table is a small
    user-maintained list, so a single ordered partition is the right plan.
    """
    w = Window.orderBy("month", "seq")
    return events.select(F.row_number().over(w).cast("int").alias("position"),
                         "event_id", "month", "label", "seq")
