"""Column expressions shared by every job.

All of them are built from native Spark functions, so they run inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell reads as a number only when it matches this pattern; anything else
# (blanks, flags such as 45s, trace marks, NaN, inf, hex or underscores) is missing.
NUMERIC_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NUMERIC_BODY = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Strict reading of an LCD timestamp, year-month-dayThour:minute:second, with
# unpadded fields allowed (a four-digit year, month 1-12, day 1-31, hour 0-23,
# minute and second 0-59). Calendar validity is checked separately.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
    r"[Tt](2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\z"
)

_CANONICAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

HEADER_VALUE = "LATITUDE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Lenient string-to-double: the number a cell reads as, else NULL."""
    body = F.regexp_extract(_col(c), _NUMERIC_BODY, 1)
    return F.nullif(body, F.lit("")).cast("double")


def is_numeric(c: Column | str) -> Column:
    """True when the cell reads as a number (NULL cells give false)."""
    return F.coalesce(_col(c).rlike(NUMERIC_PATTERN), F.lit(False))


def lcd_timestamp(c: Column | str) -> Column:
    """The TIMESTAMP_NTZ a DATE cell denotes, or NULL when it is not a valid time.

    No time zone is involved, so a wall-clock time inside a daylight-saving
    gap keeps its month and hour. The common zero-padded form is read with
    fixed-position substrings; other spellings go through the full pattern.
    """
    s = _col(c)

    def part(start: int, length: int, kind: str = "int") -> Column:
        return F.substring(s, start, length).cast(kind)

    fast = F.when(
        F.substring(s, 18, 2) < "60",
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2, "decimal(8,6)")),
    )
    parts = F.split(F.trim(s), "[-Tt:]")
    slow = F.when(
        s.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(
            parts.getItem(0).cast("int"),
            parts.getItem(1).cast("int"),
            parts.getItem(2).cast("int"),
            parts.getItem(3).cast("int"),
            parts.getItem(4).cast("int"),
            parts.getItem(5).cast("decimal(8,6)"),
        ),
    )
    return F.when(s.rlike(_CANONICAL), fast).otherwise(slow)


def strict_timestamp(c: Column | str) -> Column:
    """Like :func:`lcd_timestamp`, but a DATE that is not a valid time fails the job.

    A NULL DATE is read as the empty string and fails as well.
    """
    s = F.coalesce(_col(c), F.lit(""))
    failure = F.raise_error(F.concat(F.lit("invalid LCD DATE: '"), s, F.lit("'")))
    return F.coalesce(lcd_timestamp(s), failure.cast("timestamp_ntz"))


def month_key(c: Column | str) -> Column:
    """``yyyy-MM`` label of a DATE cell, read strictly (bad dates fail the job)."""
    return F.date_format(strict_timestamp(c), "yyyy-MM")


def day_key(c: Column | str) -> Column:
    """``yyyy-MM-dd`` label of a DATE cell, read strictly."""
    return F.date_format(strict_timestamp(c), "yyyy-MM-dd")


def hour_of(c: Column | str) -> Column:
    """Hour of day (0-23) of a DATE cell, read strictly."""
    return F.hour(strict_timestamp(c))


def canonical_timestamp(c: Column | str) -> Column:
    """TIMESTAMP_NTZ of a DATE written exactly as ``yyyy-MM-ddTHH:mm:ss``, else NULL."""
    s = _col(c)
    return F.when(s.rlike(_CANONICAL), lcd_timestamp(s))


def lat_key(c: Column | str = "LATITUDE") -> Column:
    """Location latitude: the exact string, NULL read as empty."""
    return F.coalesce(_col(c), F.lit(""))


def lon_key(c: Column | str = "LONGITUDE") -> Column:
    """Location longitude: the exact string, NULL read as empty."""
    return F.coalesce(_col(c), F.lit(""))


def not_header(c: Column | str = "LATITUDE") -> Column:
    """False only for header rows, whose LATITUDE cell is the literal column name."""
    return ~_col(c).eqNullSafe(F.lit(HEADER_VALUE))


def raw_cell(c: Column | str) -> Column:
    """A raw cell with NULL read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 of an unambiguous JSON encoding of the given cells (NULL kept distinct).

    Used to compare whole 125-column records while shuffling 32 bytes per row
    instead of the record itself.
    """
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in columns])), 256)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
