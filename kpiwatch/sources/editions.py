"""Outputs of several tables that change all at once.

Each run writes a new edition into a folder of its own and then names it in
the file ``_current``, which is replaced in one step; Spark's readers do not
take a file of such a name for data.  Readers ask for the current edition; a
run that ends early changes nothing for them.  Earlier editions stay until
somebody removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, *parts: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(p.rstrip("/") for p in parts))


def publish(spark: SparkSession, out_dir: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill the folder of a new edition, make it the current one and return its path."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    name = f"edition-{uuid.uuid4().hex}"
    edition = f"{out_dir.rstrip('/')}/{name}"
    write(edition)
    draft, current = _path(spark, out_dir, f"_{name}"), _path(spark, out_dir, "_current")
    fs = draft.getFileSystem(conf)
    out = fs.create(draft, False)
    out.write(bytearray(name, "utf-8"))
    out.close()
    renames = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(renames, 1)
    how[0] = renames.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(draft), fs.makeQualified(current), how)
    return edition


def _named(spark: SparkSession, out_dir: str) -> str | None:
    """Name of the current edition; folders published first by an earlier version have it in ``current``."""
    for pointer in (_path(spark, out_dir, "_current"), _path(spark, out_dir, "current")):
        fs = pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(pointer):
            file = fs.open(pointer)
            name = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
            file.close()
            return name.strip()
    return None


def is_published(spark: SparkSession, out_dir: str) -> bool:
    return _named(spark, out_dir) is not None


def current_edition(spark: SparkSession, out_dir: str) -> str:
    """Folder of the edition that was published last."""
    name = _named(spark, out_dir)
    if name is None:
        raise FileNotFoundError(f"nothing has been published in {out_dir}")
    return f"{out_dir.rstrip('/')}/{name}"


def merge_edition(spark: SparkSession, out_dir: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Publish ``merge`` of new rows and the Parquet table published before, and return the new table."""
    if is_published(spark, out_dir):
        rows = spark.read.parquet(current_edition(spark, out_dir)).unionByName(rows)
    return spark.read.parquet(publish(spark, out_dir, lambda edition: merge(rows).write.parquet(edition)))
