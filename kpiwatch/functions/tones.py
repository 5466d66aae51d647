"""Business readings of signals: risk, opportunity or normal.

Whether a move is good depends on the metric's direction: for growth rates
higher is better, for churn rates lower is better.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TONE_LABELS = {"normal": "Normal", "risk": "Risk", "opportunity": "Opportunity"}
MOMENTUM_LABELS = {"risk": "Early risk", "opportunity": "Early opportunity", "normal": "No early signal"}
LEVEL_LABELS = {"none": "No repeated signal", "single": "Single-period signal", "repeated": "Repeated signal"}


def _lower_is_better(direction: Column) -> Column:
    return F.coalesce(F.lower(F.trim(direction)) == "lower", F.lit(False))


def _label(c: Column, labels: dict[str, str]) -> Column:
    expr = None
    for key, text in labels.items():
        expr = (F.when(c == key, text) if expr is None else expr.when(c == key, text))
    return expr


def range_tone(signal: Column, direction: Column) -> Column:
    """Above the band is an opportunity when higher is better, a risk otherwise; below the reverse."""
    low = _lower_is_better(direction)
    return (F.when(signal == "above_band", F.when(low, "risk").otherwise("opportunity"))
            .when(signal == "below_band", F.when(low, "opportunity").otherwise("risk"))
            .otherwise("normal"))


def tone_label(tone: Column) -> Column:
    return _label(tone, TONE_LABELS)


def change_tone(change: Column, direction: Column) -> Column:
    """NULL for no change figure, ``normal`` for exactly 0, else by sign and direction."""
    low = _lower_is_better(direction)
    up = change > 0
    return (F.when(change.isNull(), F.lit(None).cast("string"))
            .when(change == 0, "normal")
            .when(up != low, "opportunity")
            .otherwise("risk"))


def momentum_tone(previous_tone: Column, seasonal_tone: Column) -> Column:
    """Any risk wins, then any opportunity, else normal (also when both are unknown)."""
    return (F.when((previous_tone == "risk") | (seasonal_tone == "risk"), "risk")
            .when((previous_tone == "opportunity") | (seasonal_tone == "opportunity"), "opportunity")
            .otherwise("normal"))


def momentum_label(tone: Column) -> Column:
    return _label(tone, MOMENTUM_LABELS)


def persistence_level(streak: Column) -> Column:
    return F.when(streak == 0, "none").when(streak == 1, "single").when(streak >= 2, "repeated")


def persistence_tone(streak: Column, tone: Column) -> Column:
    return F.when(streak == 0, "normal").when(streak.isNotNull(), tone)


def level_label(level: Column) -> Column:
    return _label(level, LEVEL_LABELS)
