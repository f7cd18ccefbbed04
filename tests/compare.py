"""Comparing a Spark result with the result of DuckDB SQL over the same tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def _canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def canonical(rows):
    out = [tuple(_canon(v) for v in r) for r in rows]
    out.sort(key=_key)
    return out


def spark_rows(df):
    return canonical([tuple(r) for r in df.collect()])


def duckdb_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_frame(root: str, sql: str):
    con = duckdb_connection(root)
    try:
        return canonical(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {x} != {y}\n{a}\n{e}"
            elif isinstance(y, float) and isinstance(x, int):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {x} != {y}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, root: str, sql: str, **tol):
    assert_same_rows(spark_rows(df), duckdb_frame(root, sql), **tol)
