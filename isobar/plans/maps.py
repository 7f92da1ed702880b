"""Jobs that draw heat maps from the observation records: web map tiles and contour lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import aggregates as agg
from isobar.operators import geo, maps
from isobar.operators import readings as rd
from isobar.plans.climate import ALL_FIELDS, HEATMAP_LAYER_ALL_FIELDS_SQL
from isobar.schema import DRY_BULB
from isobar.session import fresh_output_dir
from isobar.sources.tables import observations


def _layer(spark: SparkSession, tables_dir: str, fields: list[str], out: str) -> DataFrame:
    """Heat-map layers of ``fields``. Records whose DATE is no valid time go to ``out/bad_dates``."""
    valid, bad = rd.split_bad_dates(rd.drop_header_rows(observations(spark, tables_dir)))
    bad.select("STATION", "DATE", "LATITUDE", "LONGITUDE", "REPORT_TYPE").write.json(f"{out}/bad_dates")
    monthly = agg.monthly_means(rd.monthly_readings(valid, fields), fields)
    return geo.heatmap_layer(agg.field_points(agg.station_means(monthly, fields), fields))


def heatmap_tiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Map tiles of all hourly fields for zoom levels 0 to 12, written to ``out/tiles`` by zoom level."""
    out = out or fresh_output_dir(spark, "heatmap-tiles")
    tiles = maps.zoom_tiles(_layer(spark, tables_dir, ALL_FIELDS, out))
    tiles.write.partitionBy("zoom").parquet(f"{out}/tiles")
    return spark.read.schema(tiles.schema).parquet(f"{out}/tiles").select(*tiles.columns)


HEATMAP_TILES_SQL = f"""
WITH points AS (
  SELECT *, (1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2 AS down
  FROM ({HEATMAP_LAYER_ALL_FIELDS_SQL}) l WHERE x >= -180 AND x < 180 AND y BETWEEN -85 AND 85
), tiles AS (
  SELECT field, CAST(z AS INTEGER) AS zoom, CAST(floor(pow(2, z) * (x + 180) / 360) AS BIGINT) AS tile_x,
    CAST(floor(pow(2, z) * down) AS BIGINT) AS tile_y, count(*) AS points, avg(value) AS value, min(value) AS low,
    max(value) AS high, lo, hi
  FROM points, range(13) r(z) GROUP BY ALL
)
SELECT field, zoom, tile_x, tile_y, points, value, low, high, CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS intensity
FROM tiles
"""


def heatmap_contours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of equal dry-bulb temperature, every 5 degrees, over a surface that all locations shape."""
    layer = _layer(spark, tables_dir, [DRY_BULB], fresh_output_dir(spark, "heatmap-contours"))
    surface = geo.heat_grid_interpolation(layer, radius_km=geo.EARTH_RADIUS_KM * 3.2)
    return maps.contour_lines(surface.withColumn("value", F.round("value", 6)))
