"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (dt.datetime, dt.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values, digits: int):
    return sorted((tuple(_norm(v, digits) for v in r) for r in values), key=_key)


def assert_same(df, sql: str, data_dir: str, digits: int = 6) -> None:
    """Same column names and the same multiset of rows (floats to ``digits`` places)."""
    rel = duck(data_dir).sql(sql)
    assert df.columns == rel.columns, (df.columns, rel.columns)
    got = rows_of(df.collect(), digits)
    want = rows_of(rel.fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
