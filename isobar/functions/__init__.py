"""Scalar column functions: numeric coercion, strict timestamps, location keys."""

from isobar.functions.scalars import (
    NUMERIC_PATTERN,
    canonical_timestamp,
    day_key,
    haversine_km,
    hour_of,
    is_numeric,
    lat_key,
    lcd_timestamp,
    lon_key,
    month_key,
    not_header,
    raw_cell,
    row_fingerprint,
    strict_timestamp,
    to_number,
)

__all__ = [
    "NUMERIC_PATTERN",
    "canonical_timestamp",
    "day_key",
    "haversine_km",
    "hour_of",
    "is_numeric",
    "lat_key",
    "lcd_timestamp",
    "lon_key",
    "month_key",
    "not_header",
    "raw_cell",
    "row_fingerprint",
    "strict_timestamp",
    "to_number",
]
