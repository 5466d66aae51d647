"""Comparison helpers: run DuckDB SQL over a data folder and compare with a Spark result."""

import glob
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return _cell(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_cell(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_cell(r[i]) for i in idx) for r in cur.fetchall()), key=_key)


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    a = rows_of_spark(spark_df, columns)
    b = rows_of_sql(con, sql, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:2]}"
