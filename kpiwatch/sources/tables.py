"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.sources.headers import normalize_headers
from kpiwatch.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: the file's own columns, names normalised, in their declared types.

    Columns that the file lacks are not made up, so a renamed column can be
    bound by its alias and a missing one fails where it is needed.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if name not in SCHEMAS:
        return df
    declared = {f.name: f.dataType for f in SCHEMAS[name]}
    df = normalize_headers(df)
    return df.select([F.col(f.name) if declared.get(f.name, f.dataType) == f.dataType
                      else F.col(f.name).cast(declared[f.name]).alias(f.name) for f in df.schema])
