"""Compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from pitlane.schemas import TABLES

TOLERANCE = 1e-9


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``root`` as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        else:
            key.append((2, str(v)))
    return tuple(key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if (isinstance(a, float) or isinstance(b, float)) and a != "nan" and b != "nan":
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= TOLERANCE * max(1.0, abs(a), abs(b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, label: str = "") -> int:
    """Same columns (in order) and the same rows, floats to a relative 1e-9,
    NaN equal to NaN. Returns the row count."""
    cols, a = spark_rows(spark_df)
    ref_cols, b = duckdb_rows(con, sql)
    assert list(cols) == list(ref_cols), f"{label}: columns {cols} != {ref_cols}"
    a.sort(key=_sort_key)
    b.sort(key=_sort_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows != {len(b)} reference rows"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v), f"{label}: row {i} column {cols[c]}: {u!r} != {v!r}\n{x}\n{y}"
    return len(a)
