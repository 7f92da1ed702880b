"""Fragments for writing reference SQL (DuckDB dialect) over the landed tables.

The reference queries beside each job restate its rules in plain SQL so tests
can check the Spark plan against an independent engine.
"""

from __future__ import annotations

from isobar.functions.scalars import NUMERIC_PATTERN

_BODY = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def num(c: str) -> str:
    """SQL for the number a cell reads as, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({c}, '{NUMERIC_PATTERN}') "
        f"THEN CAST(regexp_extract({c}, '{_BODY}', 1) AS DOUBLE) END)"
    )


def ts(c: str = "DATE") -> str:
    """SQL for the strict timestamp of a DATE cell (errors on bad input)."""
    return f"strptime(coalesce({c}, ''), '%Y-%m-%dT%H:%M:%S')"


def month(c: str = "DATE") -> str:
    return f"strftime({ts(c)}, '%Y-%m')"


def day(c: str = "DATE") -> str:
    return f"strftime({ts(c)}, '%Y-%m-%d')"


# Non-header observation rows with their location key.
OBS = (
    "obs AS (SELECT *, coalesce(LATITUDE, '') AS lat, coalesce(LONGITUDE, '') AS lon "
    "FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE')"
)


def monthly_means_sql(fields: list[str]) -> str:
    cols = ", ".join(f"avg({num(f)}) AS {f}" for f in fields)
    return f"WITH {OBS} SELECT {month()} AS month, lat, lon, {cols} FROM obs GROUP BY ALL"


def station_means_sql(fields: list[str], with_months: bool) -> str:
    inner = monthly_means_sql(fields)
    cols = ", ".join(f"avg({f}) AS {f}" for f in fields)
    n = "count(*) AS n_months, " if with_months else ""
    return f"SELECT lat, lon, {n}{cols} FROM ({inner}) m GROUP BY lat, lon"


def heatmap_sql(points_sql: str) -> str:
    """Heat-map layer over a query yielding ``field, lat, lon, value``."""
    return (
        f"WITH p AS (SELECT * FROM ({points_sql}) q WHERE value IS NOT NULL), "
        "r AS (SELECT field, min(value) AS lo, max(value) AS hi FROM p GROUP BY field) "
        f"SELECT p.field, lat, lon, {num('lon')} AS x, {num('lat')} AS y, value, lo, hi, "
        "CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS intensity "
        "FROM p JOIN r USING (field)"
    )


def unpivot_sql(source_sql: str, fields: list[str]) -> str:
    parts = [f"SELECT '{f}' AS field, lat, lon, {f} AS value FROM ({source_sql}) s" for f in fields]
    return " UNION ALL ".join(parts)
