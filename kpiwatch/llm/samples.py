"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learnable(doc_id: str, folds: int, held_out: int) -> Column:
    """False for rows of the held-out fold: the checksum of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds != held_out, F.lit(True))


def labelled_sample(rows: DataFrame, label: str, doc_id: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by a hash of their id, so that reruns agree.

    Labels with fewer rows keep all of them.  Only one count for each label
    reaches the driver.
    """
    share = {str(value): min(1.0, most / n) for value, n in rows.groupBy(label).count().collect() if value is not None}
    if not share:
        return rows.limit(0)
    bound = F.try_element_at(F.create_map(*[F.lit(x) for kv in share.items() for x in kv]), F.col(label).cast("string"))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 30)) < bound * (1 << 30))
