"""Run reference SQL with DuckDB over a folder of Parquet tables and compare results as bags."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).date().isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def bag(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_bag(df) -> Counter:
    return bag([r.asDict() for r in df.collect()], df.columns)


def sql_bag(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    rows = [dict(zip(names, r)) for r in rel.fetchall()]
    return bag(rows, columns)
