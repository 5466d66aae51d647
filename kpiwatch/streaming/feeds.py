"""Reading tables as file streams, and append-only logs of what a stream makes of them.

A log is written by Spark's own file sink, so a batch that is repeated after a
failure appears in it once.  Progress and state are in the checkpoint folder;
with many keys, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider, which keeps state outside the memory of the executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.session import checkpoint_dir
from kpiwatch.sources.schemas import SCHEMAS
from kpiwatch.sources.tables import table_path


def file_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """File stream over the Parquet files of folder ``source`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def table_files(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Folder to stream ``<table>.parquet`` from, and the file name to pick in it if the table is a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (str(path), None) if fs.getFileStatus(path).isDirectory() else (data_dir, path.getName())


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's logs and checkpoints, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def append_to_log(changes: DataFrame, log: str, checkpoint: str) -> None:
    """Append what the stream has until now to the Parquet table ``log``, and stop."""
    query = (changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(log))
    query.awaitTermination()
