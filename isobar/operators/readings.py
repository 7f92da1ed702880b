"""Row-level operators over observation records: header removal and projections.

Each is a plain ``DataFrame -> DataFrame`` function that composes with
``df.transform``. Column selection happens here, early, so the parquet or CSV
scan below reads only the columns a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.scalars import lat_key, lcd_timestamp, lon_key, month_key, not_header, raw_cell
from isobar.schema import DEFAULT_REQUEST, resolve_fields


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose LATITUDE is exactly 'LATITUDE'; every other row stays as is.

    Header lines can sit anywhere in a file (one per station-year file is
    typical), so this is a row filter rather than a ``header=True`` read. NULL
    LATITUDE is not a header.
    """
    return df.where(not_header("LATITUDE"))


def select_fields(df: DataFrame, requests: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` plus the hourly columns any request selects, in schema order."""
    fields = resolve_fields(requests, df.columns)
    return df.select(*keep, *[f for f in fields if f not in keep])


def station_readings(df: DataFrame, requests: Sequence[str] = DEFAULT_REQUEST) -> DataFrame:
    """Each non-header record as ``lat, lon, DATE, <fields>`` with raw strings.

    NULL coordinates and cells are read as empty strings; nothing is parsed.
    """
    fields = resolve_fields(requests, df.columns)
    return drop_header_rows(df).select(
        lat_key().alias("lat"),
        lon_key().alias("lon"),
        F.col("DATE"),
        *[raw_cell(f).alias(f) for f in fields],
    )


def monthly_readings(df: DataFrame, requests: Sequence[str] = DEFAULT_REQUEST) -> DataFrame:
    """Each non-header record as ``month, lat, lon, <fields>``; a bad DATE fails the job."""
    fields = resolve_fields(requests, df.columns)
    return drop_header_rows(df).select(
        month_key("DATE").alias("month"),
        lat_key().alias("lat"),
        lon_key().alias("lon"),
        *[raw_cell(f).alias(f) for f in fields],
    )


def split_bad_dates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, bad)``: records whose DATE is a valid LCD time, and the rest.

    For inputs known to carry broken timestamps (downloaded files), where one
    bad record should be set aside and reported instead of failing a job.
    """
    ok = lcd_timestamp("DATE").isNotNull()
    return df.where(ok), df.where(~ok | F.col("DATE").isNull())
