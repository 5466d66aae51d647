"""Small DataFrame utilities shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on columns that may hold NULL keys (a NULL segment is its own group).

    The right side's copies of the key columns are dropped, like ``join(on=...)``.
    """
    if not on:
        raise ValueError("null_safe_join needs at least one key column")
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in on])
    out = left.join(r, cond, how)
    if how in ("right", "right_outer"):
        out = out.select(*[F.col(f"__r_{c}").alias(c) if c in on else F.col(c)
                           for c in left.columns], *[c for c in r.columns if not c.startswith("__r_")
                                                      and c not in left.columns])
        return out
    return out.drop(*[f"__r_{c}" for c in on])


def finite(c: Column) -> Column:
    """NULL for NaN and +/-Infinity, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
