"""Grouped operators: monthly means, long-run station means, series and layers.

Means are built from Spark's ``avg``, which runs a partial aggregate on every
map task before the exchange, so a location holding a large share of all rows
costs one small partial row per task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.scalars import to_number

LOCATION = ("lat", "lon")


def _fields(df: DataFrame, fields: Sequence[str] | None, exclude: Sequence[str]) -> list[str]:
    return list(fields) if fields is not None else [c for c in df.columns if c not in exclude]


def monthly_means(readings: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Mean of each field per ``(month, lat, lon)`` over the cells that read as numbers.

    A missing cell drops out of its own field only; a group with no numeric
    cell in a field keeps a NULL mean. Repeated rows count each time.
    """
    fields = _fields(readings, fields, ("month", "lat", "lon"))
    return readings.groupBy("month", "lat", "lon").agg(
        *[F.avg(to_number(f)).alias(f) for f in fields]
    )


def station_means(monthly: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Unweighted mean of each location's monthly means, months with NULL skipped.

    Every month (year included) carries equal weight whatever its reading
    count; ``n_months`` counts the location's months, NULL or not.
    """
    fields = _fields(monthly, fields, ("month", "lat", "lon"))
    return monthly.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_months"), *[F.avg(f).alias(f) for f in fields]
    )


def station_series(readings: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Per location, every ``(DATE, <fields>)`` reading sorted by DATE then values.

    The sort runs in two stages so a location with a very large share of the
    rows is not sorted by one task: readings are first sorted within
    ``(location, DATE prefix)`` chunks in parallel, then the sorted chunks are
    concatenated in chunk order. Text order is prefix-monotone, so the result
    equals one global sort.
    """
    fields = _fields(readings, fields, ("lat", "lon", "DATE"))
    item = F.struct(F.coalesce(F.col("DATE"), F.lit("")).alias("DATE"), *[F.col(f) for f in fields])
    chunks = (
        readings.withColumn("_chunk", F.substring(F.coalesce(F.col("DATE"), F.lit("")), 1, 7))
        .groupBy(*LOCATION, "_chunk")
        .agg(F.array_sort(F.collect_list(item)).alias("_items"))
    )
    return chunks.groupBy(*LOCATION).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_chunk", "_items"))), lambda c: c["_items"]
            )
        ).alias("readings")
    ).select(*LOCATION, F.size("readings").cast("bigint").alias("n"), "readings")


def station_monthly_series(monthly: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Per location, its ``(month, <means>)`` records sorted by month, NULL means kept."""
    fields = _fields(monthly, fields, ("month", "lat", "lon"))
    return monthly.groupBy(*LOCATION).agg(
        F.array_sort(F.collect_list(F.struct("month", *fields))).alias("months")
    )


def field_points(means: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One ``(field, lat, lon, value)`` row per location and field, NULL values kept."""
    fields = _fields(means, fields, ("lat", "lon", "n_months"))
    return means.unpivot(list(LOCATION), fields, "field", "value").select(
        "field", "lat", "lon", F.col("value").cast("double").alias("value")
    )


def field_layers(points: DataFrame) -> DataFrame:
    """One row per field listing every location's point, sorted by lat then lon."""
    return (
        points.groupBy("field")
        .agg(F.array_sort(F.collect_list(F.struct("lat", "lon", "value"))).alias("points"))
        .select("field", F.size("points").cast("bigint").alias("n"), "points")
    )
