"""Run a job and its DuckDB statement over the same tables and compare the results."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "toArray"):
        return _close(tuple(float(x) for x in a.toArray()), b, rel)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    """The DataFrame and the statement give the same columns and the same multiset of rows."""
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    # Match rows greedily after sorting on a rounded key, then check with a relative tolerance.
    key = lambda r: tuple((x is None, repr(_norm(x, 6))) for x in r)
    got_sorted = sorted(got, key=key)
    exp_sorted = sorted(expected, key=key)
    bad = [
        (g, e)
        for g, e in zip(got_sorted, exp_sorted)
        if not all(_close(a, b, rel) for a, b in zip(g, e))
    ]
    if bad:
        # Fall back to an order-free multiset check on rounded values.
        assert Counter(tuple(_norm(x, 6) for x in r) for r in got) == Counter(
            tuple(_norm(x, 6) for x in r) for r in expected
        ), bad[:5]
