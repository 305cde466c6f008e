"""Helpers to compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tests.conftest import TABLES


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b, tol):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def _sort_key(row):
    return tuple((str(type(v[1]).__name__), "" if v[1] is None else str(v[1])) for v in row)


def assert_same(spark_df, base: str, sql: str, tol: float = 1e-9, ordered: bool = False):
    cols, expected = duckdb_rows(base, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got.sort(key=_sort_key)
        exp.sort(key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        ok = all(_close(a, b, tol) for a, b in zip(g, e))
        assert ok, f"row {i} differs:\n spark  {g}\n duckdb {e}"
