"""Helpers shared by the text operators: saved steps, sorted-key lookups, streams of groups."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.session import checkpoint_dir, find_package
from kpiwatch.sources import tables


ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession, most_rows: int = 2000) -> None:
    """Make the package known to Spark's Python workers and hand them at most ``most_rows`` texts at once.

    Texts are long: both the executor and its workers hold several copies of
    each batch, and Spark's usual 10,000 rows take much of a small executor.
    A smaller setting of the session stays.
    """
    find_package(spark)
    rows = int(spark.conf.get(ROWS_AT_ONCE))
    if rows <= 0 or rows > most_rows:
        spark.conf.set(ROWS_AT_ONCE, most_rows)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``, for operators whose Python code runs in Spark's workers."""
    find_package(spark)
    return tables.read_table(spark, data_dir, name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps, also after the loss of an executor,
    read shared files instead of repeating the work.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_at_most(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, found in two short searches."""
    if not bounds:
        return F.lit(0)
    width = max(1, int(len(bounds) ** 0.5))
    blocks = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    heads = F.from_json(F.lit(json.dumps([b[0] for b in blocks])), "array<bigint>")
    reached = F.size(F.filter(heads, lambda x: x <= value))
    block = F.get(F.from_json(F.lit(json.dumps(blocks)), "array<array<bigint>>"), reached - 1)
    return F.when(reached == 0, 0).otherwise((reached - 1) * width + F.size(F.filter(block, lambda x: x <= value)))


def skewed_lookup(rows: DataFrame, table: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` with the columns of ``table`` (one row a ``key``) for their key; rows without a match drop out.

    ``uses`` is the column of ``table`` that says how many rows ask for a key,
    and is left out of the result.  Keys asked for by over a thousandth of all
    rows, fewer than 1000 of them, are broadcast, so no task receives all rows
    of a frequent key.
    """
    limit = (table.agg(F.sum(uses)).first()[0] or 0) / 1000
    frequent = table.where(F.col(uses) > limit).drop(uses)
    rare = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(table.where(F.col(uses) <= limit).drop(uses), key)
    return rows.join(F.broadcast(frequent), key).unionByName(rare)


def groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Whole groups of equal ``keys`` from batches of rows that are sorted by those keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        k = batch[keys]
        cuts = [0, *((k != k.shift()).any(axis=1).to_numpy().nonzero()[0][1:]), len(batch)]
        if held and not (held[-1][keys].iloc[-1] == k.iloc[0]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        for start, stop in zip(cuts[:-2], cuts[1:-1]):
            held.append(batch.iloc[start:stop])
            yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0].reset_index(drop=True)
            held = []
        held.append(batch.iloc[cuts[-2]:])
    if held:
        yield pd.concat(held, ignore_index=True)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The same rows, cut so that no group of equal ``keys`` is spread over two batches; rows are sorted by those keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        differs = (batch[keys] != batch[keys].iloc[-1]).any(axis=1).to_numpy().nonzero()[0]
        cut = differs[-1] + 1 if len(differs) else 0
        if cut or (held and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            done = [*held, batch.iloc[:cut]] if cut else held
            yield pd.concat(done, ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)
