"""Heat maps for the web: tiles for every zoom level, and lines of equal value."""

from __future__ import annotations

import sys
from math import hypot, pi

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ZOOM = 12
LATITUDES, LONGITUDES = 180, 360


def zoom_tiles(layer: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Summarise the points of heat-map layers by map tile, for zoom levels 0 to ``max_zoom``.

    A zoom level has 2**zoom by 2**zoom tiles in the web map projection, tile (0, 0) in the north-west.
    Points are first added up on the finest tiles; each coarser tile is the sum of the four below it, so one
    more shuffle serves all levels. Points need ``x`` from -180 to below 180 and ``y`` within 85 degrees.
    """
    points = layer.where("x >= -180 AND x < 180 AND y BETWEEN -85 AND 85")
    size, y = 1 << max_zoom, F.radians("y")
    down = (1 - F.ln(F.tan(y) + 1 / F.cos(y)) / pi) / 2
    finest = points.groupBy("field", F.floor(size * (F.col("x") + 180) / 360).alias("x"), F.floor(size * down).alias("y"), "lo", "hi").agg(
        F.count("*").alias("points"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    width = F.lit(2).cast("double") ** (max_zoom - F.col("zoom"))
    tiles = levels.groupBy("field", "zoom", F.floor(F.col("x") / width).alias("tile_x"), F.floor(F.col("y") / width).alias("tile_y"), "lo", "hi").agg(
        F.sum("points").alias("points"), (F.sum("total") / F.sum("points")).alias("value"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    span = F.col("hi") - F.col("lo")
    intensity = F.when(span == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("lo")) / span)
    return tiles.select("field", "zoom", "tile_x", "tile_y", "points", "value", "low", "high", intensity.alias("intensity"))


def _lines(squares: pd.DataFrame) -> pd.DataFrame:
    """Join what crosses each square into lines. The sides between centres are named by their lower end and direction."""
    level = float(squares["level"].iloc[0])
    points: dict[tuple, tuple[float, float]] = {}
    links: dict[tuple, list[tuple]] = {}
    for i, j, *values in squares[["i", "j", "sw", "se", "nw", "ne"]].itertuples(index=False):
        corners = ((i, j), (i, j + 1), (i + 1, j), (i + 1, j + 1))
        sides = {}
        for name, a, b in (("s", 0, 1), ("n", 2, 3), ("w", 0, 2), ("e", 1, 3)):
            if (values[a] >= level) != (values[b] >= level):
                (lat, lon), part = corners[a], (level - values[a]) / (values[b] - values[a])
                side = sides[name] = (lat, lon, name in "we")
                points[side] = (lat + part * (name in "we"), lon + part * (name in "sn"))
        if len(sides) == 2:
            pairs = [tuple(sides.values())]
        else:
            warm = sum(values) < 4 * level
            pairs = [(sides[a], sides[b]) for v, a, b in zip(values, "ssnn", "wewe") if (v >= level) == warm]
        for a, b in pairs:
            links.setdefault(a, []).append(b)
            links.setdefault(b, []).append(a)
    rows, used = [], set()
    for start in sorted(links, key=lambda s: (len(links[s]), s)):  # open lines first, from an end
        if start in used:
            continue
        line, at = [], start
        while at is not None:
            used.add(at)
            line.append(at)
            at = next((n for n in links[at] if n not in used), None)
        closed = len(links[start]) == 2
        path = [(points[s][0] - LATITUDES / 2 + 0.5, points[s][1] - LONGITUDES / 2 + 0.5) for s in line]
        ends = zip(path, path[1:] + path[:1] * closed)
        length = sum(hypot(b[0] - a[0], b[1] - a[1]) for a, b in ends)
        rows.append((level, closed, len(line), length, [{"lat": lat, "lon": lon} for lat, lon in path]))
    return pd.DataFrame(rows, columns=["level", "closed", "crossings", "length", "path"])


def contour_lines(surface: DataFrame, step: float = 5.0) -> DataFrame:
    """Unbroken lines where a one-degree surface crosses the multiples of ``step``.

    ``surface`` has ``cell_lat``, ``cell_lon`` and ``value`` of cell centres; longitude 180 is an
    edge. A centre is warm if its value is at least the level. Lines cross between a warm and a cold neighbour
    at the linearly interpolated point. Where all four sides of a square of centres are crossed, the lines cut off each
    cold centre if the four values average at least the level, else each warm one. A line is
    closed or ends at the edge of the surface.

    A level's lines are put together in one task: the grid has 180 by 360 cells however much data it
    was made from, so a level has at most 130,000 crossings. Returns ``level, closed, crossings,
    length`` (degrees) and ``path``, a closed one without its first point repeated.
    """
    cells = surface.select(
        F.round(F.col("cell_lat") + LATITUDES / 2 - 0.5).cast("int").alias("i"), F.round(F.col("cell_lon") + LONGITUDES / 2 - 0.5).cast("int").alias("j"), "value"
    )
    corners = ("sw", "se", "nw", "ne")
    places = F.array(*(F.struct((F.col("i") - k // 2).alias("i"), (F.col("j") - k % 2).alias("j"), F.lit(c).alias("corner")) for k, c in enumerate(corners)))
    squares = cells.select("value", F.inline(places)).groupBy("i", "j").agg(*(F.max(F.when(F.col("corner") == c, F.col("value"))).alias(c) for c in corners))
    squares = squares.dropna()
    low, high = F.floor(F.least(*corners) / step) + 1, F.floor(F.greatest(*corners) / step)
    crossed = squares.where(low <= high).withColumn("k", F.explode(F.sequence(low, high))).withColumn("level", F.col("k") * F.lit(step))
    return crossed.groupBy("level").applyInPandas(_lines, "level double, closed boolean, crossings bigint, length double, path array<struct<lat: double, lon: double>>")
