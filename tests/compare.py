"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("observations", "archives", "raw_lines", "listing_pages", "average_shards", "hourly_runs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(df, con, sql: str, columns=None, digits: int = 6):
    """Assert the DataFrame and the SQL give the same multiset of rows."""
    columns = list(columns or df.columns)
    got = sorted((_norm(r, digits) for r in spark_rows(df, columns)), key=_key)
    rel = con.sql(sql)
    want_df = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    want = sorted((_norm(tuple(r[i] for i in idx), digits) for r in want_df), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _float_close(g, w, digits), f"{g} != {w}"


def _float_close(a, b, digits):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 10 ** (-digits) * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_float_close(x, y, digits) for x, y in zip(a, b))
    return a == b
