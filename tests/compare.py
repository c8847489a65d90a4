"""Helpers to compare a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from civiclake.sources.tables import SOURCES


def _norm(v):
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for x in row:
        if x is None:
            key.append((0, ""))
        elif isinstance(x, float):
            key.append((1, "nan" if math.isnan(x) else f"{x:.3f}"))
        else:
            key.append((1, f"{type(x).__name__}:{x}"))
    return tuple(key)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, expected) -> tuple[bool, object]:
    a, b = normalise(got), normalise(expected)
    if len(a) != len(b):
        return False, (len(a), len(b))
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same_value(p, q) for p, q in zip(x, y)):
            return False, (x, y)
    return True, None


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, sql: str, root: str):
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (list(df.columns), cols)
    ok, detail = same_rows(got, expected)
    assert ok, detail
