"""CSV exports: all files of a table in a folder, with freely spelled headers, as one typed table."""

from __future__ import annotations

import fnmatch
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.sources.headers import CHURN_ROLES, SUBSCRIPTION_ROLES, Role, bind_roles, normalize_headers
from kpiwatch.sources.schemas import SCHEMAS

#: Word in the file names, and roles, of each table that exports may hold.
EXPORTS: dict[str, tuple[str, tuple[Role, ...]]] = {
    "subscriptions": ("subscription", SUBSCRIPTION_ROLES),
    "churn_events": ("churn", CHURN_ROLES),
}


def find_exports(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Paths of all CSV files, or folders of part files, whose name has the table's word.

    Fails without a file, and for a name that also has another table's word.
    Only names are listed, through the cluster's file system.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(path)) if fs.exists(path) else []
    named = lambda word: {n for n in names if fnmatch.fnmatch(n.lower(), f"*{word}*.csv")}
    word = EXPORTS[table][0]
    found, others = named(word), set().union(*(named(w) for t, (w, _) in EXPORTS.items() if t != table))
    if found & others:
        raise ValueError(f"file names in {data_dir} fit several tables: {sorted(found & others)}")
    if not found:
        raise FileNotFoundError(f"no *{word}*.csv file in {data_dir}")
    return [f"{data_dir.rstrip('/')}/{n}" for n in sorted(found)]


def with_declared_names(df: DataFrame, table: str, roles: tuple[Role, ...]) -> DataFrame:
    """Rename the column bound to each role to its declared name, so that files with other aliases fit together."""
    df = normalize_headers(df)
    declared = SCHEMAS[table].names
    names = {next((a for a in role.aliases if a in declared), role.aliases[0]): bind_roles(df, (role,))[role.name] for role in roles}
    names = {name: column for name, column in names.items() if column}
    rest = [c for c in df.columns if c not in names and c not in names.values()]
    return df.select(*[F.col(column).alias(name) for name, column in names.items()], *rest)


def load_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """All files of a table's export, in its declared types; values that do not fit their type are NULL.

    Every file is read by its own header.  Quoted texts may hold line breaks,
    so a file is one task: large exports should come as several files.
    """
    # Only an empty field without quotes is NULL; no field equals this value.
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("nullValue", "\u0000")
    files = [with_declared_names(reader.csv(path), table, EXPORTS[table][1]) for path in find_exports(spark, data_dir, table)]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), files)
    types = {f.name: f.dataType for f in SCHEMAS[table]}
    return whole.select([F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in whole.columns])


def load_dataset(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The subscription and churn exports of a folder, keyed by table name."""
    return {table: load_export(spark, data_dir, table) for table in EXPORTS}
