"""Header normalisation and role binding for loosely named exports.

Billing and churn exports come with headers such as ``" MRR Amount ($) "``.
Every job first normalises the names, then binds each *role* (subscription
id, account, start date, amount, ...) to the first alias present.  Binding
only renames columns, so it costs nothing at run time and keeps Parquet
column pruning intact.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    """Trim, lower-case, turn each run outside ``[a-z0-9]`` into ``_``, strip outer ``_``."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; fail when two names collide."""
    seen: dict[str, str] = {}
    for name in df.columns:
        key = normalize_name(name)
        if key in seen:
            raise ValueError(
                f"columns {seen[key]!r} and {name!r} both normalise to {key!r}")
        seen[key] = name
    return df.toDF(*[normalize_name(c) for c in df.columns])


# Role aliases, highest priority first, as the KPI builder accepts them.
SUBSCRIPTION_ID = ("subscription_id", "id", "sub_id")
ACCOUNT_ID = ("account_id", "customer_id", "account", "tenant_id")
START_DATE = ("start_date", "subscription_start", "created_at", "signup_date")
AMOUNT = ("mrr", "mrr_amount", "monthly_recurring_revenue", "monthly_fee", "price")
END_DATE = ("end_date",)
CHURN_SUBSCRIPTION_ID = ("subscription_id", "sub_id")
CHURN_DATE = ("churn_date", "cancelled_at", "canceled_at", "event_date", "date")


@dataclass(frozen=True)
class Role:
    name: str
    aliases: tuple[str, ...]
    required: bool


SUBSCRIPTION_ROLES = (
    Role("subscription", SUBSCRIPTION_ID, True),
    Role("account", ACCOUNT_ID, True),
    Role("start", START_DATE, True),
    Role("amount", AMOUNT, True),
    Role("end", END_DATE, False),
)

CHURN_ROLES = (
    Role("churn_subscription", CHURN_SUBSCRIPTION_ID, False),
    Role("churn_account", ACCOUNT_ID, False),
    Role("churn_date", CHURN_DATE, True),
)


def find_column(columns: list[str], aliases: tuple[str, ...], role: str,
                required: bool = True) -> str | None:
    """Return the first alias present in ``columns``.

    A missing required role raises with the names tried and those available.
    """
    for alias in aliases:
        if alias in columns:
            return alias
    if required:
        raise KeyError(
            f"no column for role {role!r}: tried {list(aliases)}, "
            f"available {sorted(columns)}")
    return None


def bind_roles(df: DataFrame, roles: tuple[Role, ...]) -> dict[str, str | None]:
    """Map each role to the column that plays it in (normalised) ``df``."""
    columns = df.columns
    return {r.name: find_column(columns, r.aliases, r.name, r.required) for r in roles}


def bound_subscriptions(df: DataFrame) -> DataFrame:
    """Normalise headers and expose the subscription roles under fixed names.

    Output columns: ``subscription_id, account_id, start_date, end_date,
    amount_raw`` plus ``updated_at`` when the export carries versions.
    """
    df = normalize_headers(df)
    b = bind_roles(df, SUBSCRIPTION_ROLES)
    cols = [
        F.col(b["subscription"]).alias("subscription_id"),
        F.col(b["account"]).alias("account_id"),
        F.col(b["start"]).alias("start_date"),
        (F.col(b["end"]) if b["end"] else F.lit(None).cast("date")).alias("end_date"),
        F.col(b["amount"]).cast("string").alias("amount_raw"),
    ]
    if "updated_at" in df.columns:
        cols.append(F.col("updated_at"))
    return df.select(*cols)


def bound_churn(df: DataFrame) -> tuple[DataFrame, str]:
    """Normalise headers of a churn feed and bind its key and date.

    Returns the frame with ``churn_key, churn_date`` (plus ``churn_event_id``
    when present, used to count distinct events) and the kind of key:
    ``"subscription"`` when the feed has a subscription id (it wins),
    ``"account"`` when it only has an account, ``"none"`` otherwise.
    """
    df = normalize_headers(df)
    b = bind_roles(df, CHURN_ROLES)
    if b["churn_subscription"]:
        kind, key = "subscription", F.col(b["churn_subscription"])
    elif b["churn_account"]:
        kind, key = "account", F.col(b["churn_account"])
    else:
        kind, key = "none", F.lit(None).cast("string")
    cols = [key.cast("string").alias("churn_key"), F.col(b["churn_date"]).alias("churn_date")]
    for id_col in ("churn_event_id", "cancellation_id"):
        if id_col in df.columns:
            cols.append(F.col(id_col).cast("string").alias("churn_event_id"))
            break
    return df.select(*cols), kind


def binding_rows(table_name: str, df: DataFrame, roles: tuple[Role, ...]) -> list[tuple]:
    """``(table_name, role, column)`` rows describing how ``df`` was bound."""
    bound = bind_roles(normalize_headers(df), roles)
    return [(table_name, role.name, bound[role.name]) for role in roles]
