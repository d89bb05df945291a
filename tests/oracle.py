"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(x):
        if isinstance(x, bool) or x is None:
            return str(x)
        if isinstance(x, (int, float)):
            return f"{float(x):.3f}"
        return str(x)[:19] if hasattr(x, "isoformat") else str(x)
    return tuple(one(x) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if type(a) is not type(b) else a == b
    return a == b


def assert_matches(spark_df, folder: str, sql: str, tol: float = 1e-6):
    """Same rows in any order; floats within ``tol``."""
    left = spark_df.toPandas()
    right = duckdb_result(folder, sql)
    cols = list(left.columns)
    assert list(right.columns) == cols, (list(right.columns), cols)
    a = sorted(_rows(left, cols), key=_key)
    b = sorted(_rows(right, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
