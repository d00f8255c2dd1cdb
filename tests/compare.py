"""Helpers comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def table_root(scale: str) -> str:
    """Folder of one data scale (``sf0.001``, ``sf0.01``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    keep = [c for c in s_cols if c not in ignore]
    assert keep == [c for c in d_cols if c not in ignore], (s_cols, d_cols)
    si = [s_cols.index(c) for c in keep]
    di = [d_cols.index(c) for c in keep]
    left = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    right = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_duck = list((right - left).elements())[:5]
    assert left == right, f"spark-only {only_spark} duckdb-only {only_duck}"
    return sum(left.values())
