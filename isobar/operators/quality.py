"""Data-quality profiles of observation records.

Whole-record comparisons shuffle a SHA-256 fingerprint of the 125 cells, not
the record, and every grouped result is built from partial aggregates, so a
station with a large share of the rows is combined on the map side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.scalars import is_numeric, row_fingerprint, to_number
from isobar.schema import HOURLY_FIELDS


def station_coordinate_variants(located: DataFrame) -> DataFrame:
    """Stations reported under two or more distinct ``(lat, lon)`` string pairs."""
    return (
        located.groupBy("STATION")
        .agg(F.array_sort(F.collect_set(F.struct("lat", "lon"))).alias("pairs"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("pairs") >= 2)
        .select("STATION", F.size("pairs").cast("bigint").alias("n_pairs"), "pairs", "rows")
    )


def shared_locations(located: DataFrame) -> DataFrame:
    """Locations used by two or more distinct stations."""
    return (
        located.groupBy("lat", "lon")
        .agg(F.array_sort(F.collect_set("STATION")).alias("stations"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("stations") >= 2)
        .select("lat", "lon", F.size("stations").cast("bigint").alias("n_stations"), "stations", "rows")
    )


def _hourly_cells(obs: DataFrame, fields=HOURLY_FIELDS) -> DataFrame:
    return obs.select(*fields).unpivot([], list(fields), "field", "cell")


def non_numeric_cell_profile(obs: DataFrame, fields=HOURLY_FIELDS) -> DataFrame:
    """Non-numeric token shapes per hourly field, digits masked as 9, with their share.

    Numeric cells are grouped under one placeholder so the field total comes
    from the same aggregate; the share divides by the field's row count.
    """
    c = F.col("cell")
    token = (
        F.when(c.isNull(), F.lit("<null>"))
        .when(c == "", F.lit("<empty>"))
        .when(is_numeric(c), F.lit(None).cast("string"))
        .otherwise(F.regexp_replace(c, "[0-9]", "9"))
    )
    counts = _hourly_cells(obs, fields).groupBy("field", token.alias("token")).agg(F.count(F.lit(1)).alias("cells"))
    total = F.sum("cells").over(Window.partitionBy("field"))
    return (
        counts.withColumn("share", F.col("cells") / total)
        .where(F.col("token").isNotNull())
        .select("field", "token", "cells", "share")
    )


def numeric_cells(obs: DataFrame, fields=HOURLY_FIELDS) -> DataFrame:
    """Every distinct raw hourly cell (NULL excluded) with the number it reads as and its count."""
    return (
        _hourly_cells(obs, fields)
        .where(F.col("cell").isNotNull())
        .groupBy(F.col("cell").alias("raw"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("raw", to_number("raw").alias("value"), "count")
    )


def duplicate_observation_rows(obs: DataFrame) -> DataFrame:
    """Per station, records that occur more than once identically in every column."""
    fp = row_fingerprint(list(obs.columns))
    copies = obs.groupBy("STATION", fp.alias("_fp")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return copies.groupBy("STATION").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("_n") - 1).cast("bigint").alias("extra")
    )


def report_type_counts(obs: DataFrame, month: F.Column) -> DataFrame:
    """Row count per month and REPORT_TYPE exactly as stored."""
    return obs.groupBy(month.alias("month"), "REPORT_TYPE").agg(F.count(F.lit(1)).alias("rows"))


def station_directory(obs: DataFrame) -> DataFrame:
    """Each station's latest name, elevation and coordinates, with its span of records."""
    latest = F.max(F.struct("DATE", "LATITUDE", "LONGITUDE", "NAME", "ELEVATION"))
    return obs.groupBy("STATION").agg(
        latest.alias("_l"),
        F.min("DATE").alias("first_date"),
        F.max("DATE").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "STATION",
        F.col("_l.NAME").alias("name"),
        F.col("_l.ELEVATION").alias("elevation"),
        F.col("_l.LATITUDE").alias("lat"),
        F.col("_l.LONGITUDE").alias("lon"),
        "first_date",
        "last_date",
        "rows",
    )
