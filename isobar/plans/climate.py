"""Climate summaries over the observation table: monthly, long-run and map layers.

Every job is ``(spark, tables_dir) -> DataFrame`` and reads
``observations.parquet`` below ``tables_dir``. Reference SQL constants (DuckDB
dialect, tables registered as views under their names) restate each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.scalars import day_key, hour_of, lat_key, lon_key, strict_timestamp, to_number
from isobar.operators import aggregates as agg
from isobar.operators import geo
from isobar.operators import readings as rd
from isobar.plans import sqltext as q
from isobar.schema import DEFAULT_REQUEST, DRY_BULB, resolve_fields
from isobar.sources.tables import observations

TEMPERATURE_FIELDS = resolve_fields(["temperature"])
WIND_FIELDS = resolve_fields(["wind"])
PRESSURE_FIELDS = resolve_fields(["pressure"])
ALL_FIELDS = resolve_fields([""])
LAYER_FIELDS = resolve_fields(["drybulb", "windspeed"])


def _monthly(spark: SparkSession, tables_dir: str, requests) -> DataFrame:
    obs = observations(spark, tables_dir)
    return agg.monthly_means(rd.monthly_readings(obs, requests), resolve_fields(requests))


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header observations with their ``lat``/``lon`` location key."""
    obs = rd.drop_header_rows(observations(spark, tables_dir))
    return obs.withColumn("lat", lat_key()).withColumn("lon", lon_key())


# -- monthly means -----------------------------------------------------------

def monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dry-bulb temperature per calendar month and location."""
    return _monthly(spark, tables_dir, DEFAULT_REQUEST)


MONTHLY_MEANS_SQL = q.monthly_means_sql([DRY_BULB])


def monthly_temperature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of the dew-point, dry-bulb and wet-bulb temperatures."""
    return _monthly(spark, tables_dir, ["temperature"])


MONTHLY_TEMPERATURE_MEANS_SQL = q.monthly_means_sql(TEMPERATURE_FIELDS)


def monthly_wind_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of wind direction, gust speed and wind speed."""
    return _monthly(spark, tables_dir, ["wind"])


MONTHLY_WIND_MEANS_SQL = q.monthly_means_sql(WIND_FIELDS)


def monthly_pressure_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of the four pressure fields."""
    return _monthly(spark, tables_dir, ["pressure"])


MONTHLY_PRESSURE_MEANS_SQL = q.monthly_means_sql(PRESSURE_FIELDS)


def monthly_means_all_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of all 16 hourly fields; text-coded fields give NULL means."""
    return _monthly(spark, tables_dir, [""])


MONTHLY_MEANS_ALL_FIELDS_SQL = q.monthly_means_sql(ALL_FIELDS)


# -- long-run means and layers ---------------------------------------------

def station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's unweighted mean of monthly dry-bulb means."""
    return agg.station_means(monthly_means(spark, tables_dir), [DRY_BULB])


STATION_MEANS_SQL = q.station_means_sql([DRY_BULB], with_months=True)


def station_means_all_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's unweighted mean of monthly means for all 16 hourly fields."""
    return agg.station_means(monthly_means_all_fields(spark, tables_dir), ALL_FIELDS).drop("n_months")


STATION_MEANS_ALL_FIELDS_SQL = q.station_means_sql(ALL_FIELDS, with_months=False)


def _layer_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.station_means(_monthly(spark, tables_dir, ["drybulb", "windspeed"]), LAYER_FIELDS)


def field_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (field, location) of long-run means for dry bulb and wind speed."""
    return agg.field_points(_layer_means(spark, tables_dir), LAYER_FIELDS)


FIELD_POINTS_SQL = q.unpivot_sql(q.station_means_sql(LAYER_FIELDS, with_months=False), LAYER_FIELDS)


def field_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field with every location's long-run mean as a sorted point list."""
    return agg.field_layers(field_points(spark, tables_dir))


def heatmap_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-bulb heat-map points with their position on the colour scale."""
    means = station_means(spark, tables_dir)
    return geo.heatmap_layer(agg.field_points(means, [DRY_BULB]))


HEATMAP_LAYER_SQL = q.heatmap_sql(q.unpivot_sql(q.station_means_sql([DRY_BULB], with_months=False), [DRY_BULB]))


def heatmap_layer_all_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-map layers for all 16 hourly fields, each on its own colour scale."""
    means = station_means_all_fields(spark, tables_dir)
    return geo.heatmap_layer(agg.field_points(means, ALL_FIELDS))


HEATMAP_LAYER_ALL_FIELDS_SQL = q.heatmap_sql(
    q.unpivot_sql(q.station_means_sql(ALL_FIELDS, with_months=False), ALL_FIELDS)
)


def geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct location with its numeric map position (x longitude, y latitude)."""
    locs = _located(spark, tables_dir).select("lat", "lon").distinct()
    return geo.geo_points(locs).select("lat", "lon", "x", "y")


GEO_POINTS_SQL = (
    f"WITH {q.OBS}, l AS (SELECT DISTINCT lat, lon FROM obs) "
    f"SELECT lat, lon, {q.num('lon')} AS x, {q.num('lat')} AS y FROM l"
)


def heat_grid_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse-distance-weighted dry-bulb means on a one-degree grid (500 km reach)."""
    return geo.heat_grid_interpolation(heatmap_layer(spark, tables_dir))


HEAT_GRID_INTERPOLATION_SQL = (
    f"WITH layer AS ({HEATMAP_LAYER_SQL}), pts AS (SELECT x, y, value FROM layer "
    "WHERE x IS NOT NULL AND y IS NOT NULL), "
    "cells AS (SELECT -89.5 + i AS cell_lat, -179.5 + j AS cell_lon FROM range(180) a(i), range(360) b(j)), "
    "d AS (SELECT cell_lat, cell_lon, value, 2 * 6371.0 * asin(least(1.0, sqrt("
    "pow(sin(radians(y - cell_lat) / 2), 2) + cos(radians(cell_lat)) * cos(radians(y)) * "
    "pow(sin(radians(x - cell_lon) / 2), 2)))) AS dist FROM cells, pts) "
    "SELECT cell_lat, cell_lon, CASE WHEN count(*) FILTER (WHERE dist < 1) > 0 "
    "THEN avg(value) FILTER (WHERE dist < 1) "
    "ELSE sum(value / (dist * dist)) / sum(1 / (dist * dist)) END AS value, "
    "CASE WHEN count(*) FILTER (WHERE dist < 1) > 0 THEN count(*) FILTER (WHERE dist < 1) "
    "ELSE count(*) END AS n FROM d WHERE dist <= 500 GROUP BY cell_lat, cell_lon"
)


def nearby_station_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of locations linked through neighbours within 25 km."""
    return geo.nearby_station_groups(geo_points(spark, tables_dir), radius_km=25.0)


# -- other monthly and daily summaries --------------------------------------

def monthly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest dry-bulb reading per month and location, with the numeric count."""
    r = rd.monthly_readings(observations(spark, tables_dir))
    v = to_number(DRY_BULB)
    return r.groupBy("month", "lat", "lon").agg(
        F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")
    )


MONTHLY_EXTREMES_SQL = (
    f"WITH {q.OBS} SELECT {q.month()} AS month, lat, lon, min({q.num(DRY_BULB)}) AS lo, "
    f"max({q.num(DRY_BULB)}) AS hi, count({q.num(DRY_BULB)}) AS n FROM obs GROUP BY ALL"
)


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dry-bulb temperature per calendar day and location."""
    obs = _located(spark, tables_dir)
    return obs.groupBy(day_key("DATE").alias("day"), "lat", "lon").agg(
        F.avg(to_number(DRY_BULB)).alias(DRY_BULB)
    )


DAILY_MEANS_SQL = (
    f"WITH {q.OBS} SELECT {q.day()} AS day, lat, lon, avg({q.num(DRY_BULB)}) AS {DRY_BULB} "
    "FROM obs GROUP BY ALL"
)


def monthly_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total liquid precipitation per month and location, trace reports counted apart."""
    obs = _located(spark, tables_dir)
    c = F.col("HourlyPrecipitation")
    return obs.groupBy(F.date_format(strict_timestamp("DATE"), "yyyy-MM").alias("month"), "lat", "lon").agg(
        F.sum(to_number(c)).alias("total"),
        F.count(F.when(F.trim(c) == "T", 1)).alias("trace"),
        F.count(F.when(c != "", 1)).alias("reports"),
    )


MONTHLY_PRECIPITATION_TOTALS_SQL = (
    f"WITH {q.OBS} SELECT {q.month()} AS month, lat, lon, sum({q.num('HourlyPrecipitation')}) AS total, "
    "count(*) FILTER (WHERE trim(HourlyPrecipitation) = 'T') AS trace, "
    "count(*) FILTER (WHERE HourlyPrecipitation <> '') AS reports FROM obs GROUP BY ALL"
)


def monthly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monthly mean next to its location's mean of monthly means, and the difference.

    The location mean is a window average over the monthly rows, so no
    second aggregate has to be joined back.
    """
    m = monthly_means(spark, tables_dir).withColumnRenamed(DRY_BULB, "mean")
    station_mean = F.avg("mean").over(Window.partitionBy("lat", "lon"))
    return m.select(
        "month", "lat", "lon", "mean", station_mean.alias("station_mean")
    ).withColumn("departure", F.col("mean") - F.col("station_mean"))


MONTHLY_DEPARTURES_SQL = (
    f"WITH m AS ({MONTHLY_MEANS_SQL}) SELECT month, lat, lon, {DRY_BULB} AS mean, "
    f"avg({DRY_BULB}) OVER (PARTITION BY lat, lon) AS station_mean, "
    f"{DRY_BULB} - avg({DRY_BULB}) OVER (PARTITION BY lat, lon) AS departure FROM m"
)


def warmest_locations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` warmest locations of each month by monthly mean (a top-k report)."""
    m = monthly_means(spark, tables_dir).where(F.col(DRY_BULB).isNotNull())
    w = Window.partitionBy("month").orderBy(F.col(DRY_BULB).desc(), "lat", "lon")
    return (
        m.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "lat", "lon", F.col(DRY_BULB).alias("mean"))
    )


WARMEST_LOCATIONS_SQL = (
    f"SELECT month, rank, lat, lon, mean FROM (SELECT month, lat, lon, {DRY_BULB} AS mean, "
    f"CAST(row_number() OVER (PARTITION BY month ORDER BY {DRY_BULB} DESC, lat, lon) AS INTEGER) AS rank "
    f"FROM ({MONTHLY_MEANS_SQL}) m WHERE {DRY_BULB} IS NOT NULL) r WHERE rank <= 10"
)


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and calendar month, the mean of that month's means across years."""
    m = monthly_means(spark, tables_dir)
    return m.groupBy("lat", "lon", F.substring("month", 6, 2).cast("int").alias("calendar_month")).agg(
        F.avg(DRY_BULB).alias("value"), F.count(F.lit(1)).alias("years")
    )


SEASONAL_PROFILE_SQL = (
    f"SELECT lat, lon, CAST(substr(month, 6, 2) AS INTEGER) AS calendar_month, avg({DRY_BULB}) AS value, "
    f"count(*) AS years FROM ({MONTHLY_MEANS_SQL}) m GROUP BY ALL"
)


def diurnal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dry-bulb temperature per location and hour of day."""
    obs = _located(spark, tables_dir)
    v = to_number(DRY_BULB)
    return obs.groupBy("lat", "lon", hour_of("DATE").alias("hour")).agg(
        F.avg(v).alias("mean"), F.count(v).alias("n")
    )


DIURNAL_PROFILE_SQL = (
    f"WITH {q.OBS} SELECT lat, lon, CAST(hour({q.ts()}) AS INTEGER) AS hour, avg({q.num(DRY_BULB)}) AS mean, "
    f"count({q.num(DRY_BULB)}) AS n FROM obs GROUP BY ALL"
)


def degree_days(spark: SparkSession, tables_dir: str, base_f: float = 65.0) -> DataFrame:
    """Heating and cooling degree days per month and location from daily means."""
    d = daily_means(spark, tables_dir)
    mean = F.col(DRY_BULB)
    return d.groupBy(F.substring("day", 1, 7).alias("month"), "lat", "lon").agg(
        F.coalesce(F.sum(F.greatest(F.lit(0.0), F.lit(base_f) - mean)), F.lit(0.0)).alias("hdd"),
        F.coalesce(F.sum(F.greatest(F.lit(0.0), mean - F.lit(base_f))), F.lit(0.0)).alias("cdd"),
        F.count(mean).alias("days"),
    )


DEGREE_DAYS_SQL = (
    f"SELECT substr(day, 1, 7) AS month, lat, lon, coalesce(sum(greatest(0.0, 65 - {DRY_BULB})), 0.0) AS hdd, "
    f"coalesce(sum(greatest(0.0, {DRY_BULB} - 65)), 0.0) AS cdd, count({DRY_BULB}) AS days "
    f"FROM ({DAILY_MEANS_SQL}) d GROUP BY ALL"
)


def pooled_location_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all numeric dry-bulb readings per location, pooled across months."""
    obs = _located(spark, tables_dir)
    v = to_number(DRY_BULB)
    return obs.groupBy("lat", "lon").agg(F.count(v).alias("n_numeric"), F.avg(v).alias("pooled_mean"))


POOLED_LOCATION_MEANS_SQL = (
    f"WITH {q.OBS} SELECT lat, lon, count({q.num(DRY_BULB)}) AS n_numeric, "
    f"avg({q.num(DRY_BULB)}) AS pooled_mean FROM obs GROUP BY ALL"
)


def location_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, numeric readings and distinct reporting hours per month and location."""
    obs = _located(spark, tables_dir)
    t = strict_timestamp("DATE")
    v = to_number(DRY_BULB)
    return obs.groupBy(F.date_format(t, "yyyy-MM").alias("month"), "lat", "lon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("numeric"),
        F.countDistinct(F.when(v.isNotNull(), F.dayofmonth(t) * 24 + F.hour(t))).alias("hours"),
    )


LOCATION_MONTH_COVERAGE_SQL = (
    f"WITH {q.OBS} SELECT {q.month()} AS month, lat, lon, count(*) AS rows, count({q.num(DRY_BULB)}) AS numeric, "
    f"count(DISTINCT CASE WHEN {q.num(DRY_BULB)} IS NOT NULL THEN strftime({q.ts()}, '%Y-%m-%d %H') END) AS hours "
    "FROM obs GROUP BY ALL"
)


def daily_summary_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary temperature against the mean of the day's hourly readings, per station."""
    obs = rd.drop_header_rows(observations(spark, tables_dir))
    is_sod = F.trim(F.col("REPORT_TYPE")) == "SOD"
    reported = F.avg(F.when(is_sod, to_number("DailyAverageDryBulbTemperature")))
    hourly = F.avg(F.when(~is_sod | F.col("REPORT_TYPE").isNull(), to_number(DRY_BULB)))
    return (
        obs.groupBy("STATION", F.substring("DATE", 1, 10).alias("day"))
        .agg(reported.alias("reported"), hourly.alias("hourly_mean"))
        .where(F.col("reported").isNotNull())
        .withColumn("diff", F.col("reported") - F.col("hourly_mean"))
    )


DAILY_SUMMARY_CONSISTENCY_SQL = (
    "WITH o AS (SELECT * FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'), "
    "g AS (SELECT STATION, substr(DATE, 1, 10) AS day, "
    f"avg(CASE WHEN trim(REPORT_TYPE) = 'SOD' THEN {q.num('DailyAverageDryBulbTemperature')} END) AS reported, "
    f"avg(CASE WHEN trim(REPORT_TYPE) IS DISTINCT FROM 'SOD' THEN {q.num(DRY_BULB)} END) AS hourly_mean "
    "FROM o GROUP BY ALL) SELECT STATION, day, reported, hourly_mean, reported - hourly_mean AS diff "
    "FROM g WHERE reported IS NOT NULL"
)


def precipitation_trace_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-empty precipitation reports that are trace amounts, per location and year."""
    obs = _located(spark, tables_dir)
    c = F.col("HourlyPrecipitation")
    return (
        obs.where(c != "")
        .groupBy(F.substring("DATE", 1, 4).alias("year"), "lat", "lon")
        .agg(F.count(F.lit(1)).alias("reports"), F.count(F.when(F.trim(c) == "T", 1)).alias("trace"))
        .withColumn("share", F.col("trace") / F.col("reports"))
    )


PRECIPITATION_TRACE_SHARE_SQL = (
    f"WITH {q.OBS} SELECT substr(DATE, 1, 4) AS year, lat, lon, count(*) AS reports, "
    "count(*) FILTER (WHERE trim(HourlyPrecipitation) = 'T') AS trace, "
    "count(*) FILTER (WHERE trim(HourlyPrecipitation) = 'T') / count(*) AS share "
    "FROM obs WHERE HourlyPrecipitation <> '' GROUP BY ALL"
)


# -- projections and series ---------------------------------------------------

def station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-header observation as location, DATE and its raw dry-bulb cell."""
    return rd.station_readings(observations(spark, tables_dir))


STATION_READINGS_SQL = (
    f"WITH {q.OBS} SELECT lat, lon, DATE, coalesce({DRY_BULB}, '') AS {DRY_BULB} FROM obs"
)


def monthly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-header observation as month, location and its raw dry-bulb cell."""
    return rd.monthly_readings(observations(spark, tables_dir))


MONTHLY_READINGS_SQL = (
    f"WITH {q.OBS} SELECT {q.month()} AS month, lat, lon, coalesce({DRY_BULB}, '') AS {DRY_BULB} FROM obs"
)


def station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, every raw dry-bulb reading with its DATE, sorted, repeats kept."""
    return agg.station_series(station_readings(spark, tables_dir), [DRY_BULB])


def station_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, its monthly dry-bulb means in month order."""
    return agg.station_monthly_series(monthly_means(spark, tables_dir), [DRY_BULB])


def month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct DATE of non-header rows with its yyyy-MM month."""
    dates = rd.drop_header_rows(observations(spark, tables_dir)).select("DATE").distinct()
    return dates.select("DATE", F.date_format(strict_timestamp("DATE"), "yyyy-MM").alias("month"))


MONTH_LABELS_SQL = (
    "SELECT DATE, " + q.month() + " AS month FROM (SELECT DISTINCT DATE FROM observations "
    "WHERE LATITUDE IS DISTINCT FROM 'LATITUDE') d"
)
