"""Time-ordered operators per station: hourly gap filling.

A station can hold a large share of all rows, so nothing here partitions by
station alone. Rows are split into (station, time bucket) partitions and each
bucket also receives a copy of the neighbouring rows it can need (a halo as
wide as the largest look-around), so the work spreads over many tasks while
the result equals one ordered pass over the whole station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.scalars import lcd_timestamp, row_fingerprint, to_number
from isobar.operators.readings import drop_header_rows
from isobar.schema import DRY_BULB


def epoch_seconds(ts: F.Column) -> F.Column:
    """Whole seconds since 1970-01-01T00:00:00 of a TIMESTAMP_NTZ, with no time zone applied.

    Built from the calendar day and the clock fields, which never consult the
    session time zone (a wall-clock time inside a daylight-saving gap stays
    as written).
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def time_buckets(rows: DataFrame, t: str, width: int, before: int, after: int) -> DataFrame:
    """Assign rows to fixed time buckets and copy them into neighbouring buckets as halo.

    ``t`` holds epoch seconds. Each row gets its home bucket ``_b`` with
    ``_halo`` false; a row within ``after`` seconds of its bucket's start is
    also copied to the previous bucket, and one within ``before`` seconds of
    the end to the next one (``_halo`` true). A window over ``(key, _b)``
    ordered by ``t`` then sees every row within ``before`` seconds behind and
    ``after`` seconds ahead of each home row.
    """
    if max(before, after) > width:
        raise ValueError("the halo cannot be wider than a bucket")
    home = F.floor(F.col(t) / width)
    offset = F.col(t) - home * width
    copies = F.array(
        F.struct(home.alias("b"), F.lit(False).alias("h")),
        F.when(offset < after, F.struct((home - 1).alias("b"), F.lit(True).alias("h"))),
        F.when(offset >= width - before, F.struct((home + 1).alias("b"), F.lit(True).alias("h"))),
    )
    return rows.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_c")).select(
        *rows.columns, F.col("_c.b").alias("_b"), F.col("_c.h").alias("_halo")
    )


def hourly_gap_fill(
    obs: DataFrame,
    max_gap_hours: float = 6.0,
    report_type: str = "FM-15",
    bucket_hours: float = 24.0,
) -> DataFrame:
    """Fill missing routine dry-bulb readings by linear interpolation in time.

    Only non-header rows of ``report_type`` (spaces trimmed) with a valid DATE
    count, and exact repeated records count once. Per ``(STATION, DATE)``,
    ``observed`` is the mean numeric reading (NULL if none); ``filled`` is
    ``observed`` when present, else the straight line between the nearest
    earlier and later observed values of the station, each at most
    ``max_gap_hours`` away, else NULL.
    """
    gap = int(max_gap_hours * 3600)
    width = int(bucket_hours * 3600)
    if gap > width:
        raise ValueError("bucket_hours must be at least max_gap_hours")
    rows = drop_header_rows(obs).where(F.trim(F.col("REPORT_TYPE")) == report_type)
    rows = rows.select(
        "STATION",
        "DATE",
        epoch_seconds(lcd_timestamp("DATE")).alias("_t"),
        to_number(DRY_BULB).alias("_v"),
        row_fingerprint(list(obs.columns)).alias("_fp"),
    ).where(F.col("_t").isNotNull())
    home = F.floor(F.col("_t") / width)
    offset = F.col("_t") - home * width
    copies = F.array(
        F.struct(home.alias("bucket"), F.lit(False).alias("halo")),
        F.when(offset < gap, F.struct((home - 1).alias("bucket"), F.lit(True).alias("halo"))),
        F.when(offset >= width - gap, F.struct((home + 1).alias("bucket"), F.lit(True).alias("halo"))),
    )
    spread = (
        rows.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_c"))
        .select("STATION", "DATE", "_t", "_v", "_fp", F.col("_c.bucket").alias("_b"), F.col("_c.halo").alias("_halo"))
        .repartition("STATION", "_b")
    )
    distinct_rows = spread.dropDuplicates(["STATION", "_b", "DATE", "_fp"])
    points = distinct_rows.groupBy("STATION", "_b", "DATE", "_halo").agg(
        F.first("_t").alias("_t"), F.avg("_v").alias("observed")
    )
    w = Window.partitionBy("STATION", "_b").orderBy("_t")
    obs_pt = F.when(F.col("observed").isNotNull(), F.struct(F.col("_t").alias("t"), F.col("observed").alias("v")))
    prev = F.last(obs_pt, ignorenulls=True).over(w.rangeBetween(-gap, -1))
    nxt = F.first(obs_pt, ignorenulls=True).over(w.rangeBetween(1, gap))
    framed = points.select("STATION", "DATE", "_t", "_halo", "observed", prev.alias("_p"), nxt.alias("_n"))
    interp = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * (F.col("_t") - F.col("_p.t")) / (
        F.col("_n.t") - F.col("_p.t")
    )
    return framed.where(~F.col("_halo")).select(
        "STATION", "DATE", "observed", F.coalesce(F.col("observed"), interp).alias("filled")
    )
