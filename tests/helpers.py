"""Comparison helpers shared by the tests."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb


def norm_value(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(norm_value(x) for x in r) for r in df.collect())


def duck_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, collections.Counter(tuple(norm_value(x) for x in r) for r in res.fetchall())


def assert_same_rows(df, con, sql: str):
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    if got != expected:
        extra = list((got - expected).elements())[:3]
        missing = list((expected - got).elements())[:3]
        raise AssertionError(f"{sum(got.values())} vs {sum(expected.values())} rows; extra={extra} missing={missing}")
