"""Reproducible sampling of listing entries with replacement.

``df.sample`` returns an approximate fraction, but the fetch needs exactly
``n`` draws per listing. Each draw's position is a seeded hash of
``seed:url:draw`` modulo the listing's entry count, then an equi-join picks
the entry; no Python and no driver-side loop is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw_position(seed: int, url: F.Column, draw: F.Column, k: F.Column) -> F.Column:
    """Position picked by one draw: the first 8 hex digits of md5('seed:url:draw') modulo ``k``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), url, draw.cast("string")))
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), k).cast("int")


def sample_files(entries: DataFrame, n: int = 10, seed: int = 0, key: str = "url") -> DataFrame:
    """Exactly ``n`` draws, uniformly with replacement, from each listing's entries.

    ``entries`` holds ``key``, ``pos`` (0-based) and ``name``; a listing with
    no entries gives no rows. Output: ``key, draw, pos, name`` plus the other
    entry columns.
    """
    counts = entries.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    draws = counts.select(key, "_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("draw")).select(
        key, F.col("draw").cast("int").alias("draw"), draw_position(seed, F.col(key), F.col("draw"), F.col("_k")).alias("pos")
    )
    return draws.join(entries, [key, "pos"])
