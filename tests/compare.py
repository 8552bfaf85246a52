"""Comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("service_calls", "fire_incidents", "call_refresh", "unit_postings")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_rows, duck_rows, ordered: bool = False):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a, b = normalize(a), normalize(b)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, float(v), rel_tol=1e-6, abs_tol=1e-6), (x, y)
            elif isinstance(v, float) and isinstance(u, int):
                assert math.isclose(float(u), v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
