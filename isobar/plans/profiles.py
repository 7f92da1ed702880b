"""Profiles of the observation table: data quality, coded fields, sketches and gap filling.

Every job is ``(spark, tables_dir) -> DataFrame`` over ``observations.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.scalars import lat_key, lon_key, month_key, to_number
from isobar.operators import codes, quality, timeseries
from isobar.operators import readings as rd
from isobar.plans import sqltext as q
from isobar.schema import DRY_BULB, HOURLY_FIELDS, LCD_COLUMNS, field_positions
from isobar.sources.tables import observations


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.drop_header_rows(observations(spark, tables_dir))


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(spark, tables_dir).withColumn("lat", lat_key()).withColumn("lon", lon_key())


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 125 columns of every non-header record, unchanged."""
    return _rows(spark, tables_dir)


DROP_HEADER_ROWS_SQL = "SELECT * FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'"


def resolve_fields(spark: SparkSession, tables_dir: str, requests=("temperature", "bulb")) -> DataFrame:
    """The hourly columns of the observation table a request selects, with their positions."""
    columns = observations(spark, tables_dir).columns
    rows = field_positions(list(requests), columns)
    return spark.createDataFrame(rows, "field string, position int")


def station_coordinate_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reported under more than one coordinate string pair."""
    return quality.station_coordinate_variants(_located(spark, tables_dir))


def shared_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate string pairs used by more than one station."""
    return quality.shared_locations(_located(spark, tables_dir))


def non_numeric_cell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token shapes of non-numeric hourly cells, with their count and share per field."""
    return quality.non_numeric_cell_profile(_rows(spark, tables_dir))


def _cells_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS field, {f} AS cell FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'"
        for f in HOURLY_FIELDS
    )


NON_NUMERIC_CELL_PROFILE_SQL = (
    f"WITH c AS ({_cells_sql()}), t AS (SELECT field, CASE WHEN cell IS NULL THEN '<null>' "
    f"WHEN cell = '' THEN '<empty>' WHEN {q.num('cell')} IS NOT NULL THEN NULL "
    "ELSE regexp_replace(cell, '[0-9]', '9', 'g') END AS token FROM c), "
    "g AS (SELECT field, token, count(*) AS cells FROM t GROUP BY ALL) "
    "SELECT field, token, cells, cells / sum(cells) OVER (PARTITION BY field) AS share FROM g "
    "QUALIFY token IS NOT NULL"
)


def numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw hourly cell value with the number it reads as."""
    return quality.numeric_cells(_rows(spark, tables_dir))


NUMERIC_CELLS_SQL = (
    f"WITH c AS ({_cells_sql()}) SELECT cell AS raw, {q.num('cell')} AS value, count(*) AS count "
    "FROM c WHERE cell IS NOT NULL GROUP BY cell"
)


def duplicate_observation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, records repeated identically in all 125 fields."""
    return quality.duplicate_observation_rows(_rows(spark, tables_dir))


DUPLICATE_OBSERVATION_ROWS_SQL = (
    "WITH g AS (SELECT STATION, count(*) AS n FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE' "
    f"GROUP BY {', '.join(LCD_COLUMNS)} HAVING count(*) > 1) "
    "SELECT STATION, count(*) AS groups, sum(n - 1) AS extra FROM g GROUP BY STATION"
)


def report_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count per month and report type, trailing spaces kept."""
    return quality.report_type_counts(_rows(spark, tables_dir), month_key("DATE"))


REPORT_TYPE_COUNTS_SQL = (
    f"SELECT {q.month()} AS month, REPORT_TYPE, count(*) AS rows FROM observations "
    "WHERE LATITUDE IS DISTINCT FROM 'LATITUDE' GROUP BY ALL"
)


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latest name, elevation and coordinates and its span of records."""
    return quality.station_directory(_rows(spark, tables_dir))


STATION_DIRECTORY_SQL = (
    "WITH o AS (SELECT * FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'), "
    "l AS (SELECT STATION, NAME AS name, ELEVATION AS elevation, LATITUDE AS lat, LONGITUDE AS lon FROM o "
    "QUALIFY row_number() OVER (PARTITION BY STATION ORDER BY DATE DESC NULLS LAST, LATITUDE DESC NULLS LAST, "
    "LONGITUDE DESC NULLS LAST, NAME DESC NULLS LAST, ELEVATION DESC NULLS LAST) = 1) "
    "SELECT l.*, first_date, last_date, rows FROM l JOIN (SELECT STATION, min(DATE) AS first_date, "
    "max(DATE) AS last_date, count(*) AS rows FROM o GROUP BY STATION) s USING (STATION)"
)


def wind_direction_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind directions per location in 16 compass sectors, calm (-1) and variable (-2) apart."""
    return codes.wind_direction_distribution(_located(spark, tables_dir))


WIND_DIRECTION_DISTRIBUTION_SQL = (
    f"WITH {q.OBS}, s AS (SELECT lat, lon, CASE WHEN trim(HourlyWindDirection) = 'VRB' THEN -2 "
    f"WHEN {q.num('HourlyWindDirection')} = 0 THEN -1 "
    f"WHEN {q.num('HourlyWindDirection')} BETWEEN 1 AND 360 THEN "
    f"CAST(floor((({q.num('HourlyWindDirection')} + 11.25) % 360) / 22.5) AS INTEGER) END AS sector FROM obs) "
    "SELECT lat, lon, sector, count(*) AS count FROM s WHERE sector IS NOT NULL GROUP BY ALL"
)


def sky_cover_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud layers parsed from sky-condition reports: cover code, eighths and height."""
    return codes.sky_cover_layers(_rows(spark, tables_dir))


SKY_COVER_LAYERS_SQL = (
    "WITH o AS (SELECT row_number() OVER () AS rid, STATION, DATE, REPORT_TYPE, "
    "string_split_regex(trim(coalesce(HourlySkyConditions, '')), '\\s+') AS toks FROM observations "
    "WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'), "
    "x AS (SELECT rid, STATION, DATE, REPORT_TYPE, i, toks[i] AS tok, "
    "CASE WHEN i < len(toks) THEN toks[i + 1] END AS nxt FROM o, range(1, len(toks) + 1) r(i)) "
    "SELECT STATION, DATE, REPORT_TYPE, CAST(row_number() OVER (PARTITION BY rid ORDER BY i) AS INTEGER) AS layer, "
    "split_part(tok, ':', 1) AS cover, CAST(split_part(tok, ':', 2) AS INTEGER) AS oktas, "
    "CASE WHEN regexp_matches(nxt, '^[0-9]+$') THEN TRY_CAST(nxt AS INTEGER) END AS height_hundreds_ft "
    "FROM x WHERE regexp_matches(tok, '^[A-Za-z]+:[0-9]{2}$')"
)


def approx_top_weather_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent present-weather codes over all hourly reports."""
    return codes.top_weather_codes(_rows(spark, tables_dir), k=20)


def approx_locations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting locations per month (1% target error)."""
    r = _located(spark, tables_dir)
    return r.groupBy(month_key("DATE").alias("month")).agg(
        F.approx_count_distinct(F.struct("lat", "lon"), rsd=0.01).alias("locations")
    )


APPROX_LOCATIONS_PER_MONTH_SQL = (
    f"WITH {q.OBS} SELECT {q.month()} AS month, count(DISTINCT (lat, lon)) AS locations FROM obs GROUP BY ALL"
)


def approx_monthly_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of hourly dry-bulb readings per month from mergeable quantile sketches."""
    r = _rows(spark, tables_dir)
    v = to_number(DRY_BULB)
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], 10000)
    return (
        r.groupBy(month_key("DATE").alias("month"))
        .agg(qs.alias("_q"), F.count(v).alias("_n"))
        .where(F.col("_n") > 0)
        .select("month", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])
    )


def approx_station_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median hourly dry-bulb reading per location from mergeable quantile sketches."""
    r = _located(spark, tables_dir)
    v = to_number(DRY_BULB)
    return (
        r.groupBy("lat", "lon")
        .agg(F.percentile_approx(v, 0.5, 10000).alias("median"))
        .where(F.col("median").isNotNull())
    )


def hourly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routine dry-bulb readings per station with gaps of up to 6 hours interpolated."""
    return timeseries.hourly_gap_fill(observations(spark, tables_dir))


HOURLY_GAP_FILL_SQL = (
    "WITH o AS (SELECT DISTINCT * FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE' "
    "AND trim(REPORT_TYPE) = 'FM-15'), "
    "v AS (SELECT *, try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS t FROM o), "
    f"p AS (SELECT STATION, DATE, any_value(epoch(t)) AS s, avg({q.num(DRY_BULB)}) AS observed "
    "FROM v WHERE t IS NOT NULL GROUP BY STATION, DATE), "
    "w AS (SELECT *, "
    "(SELECT arg_max(struct_pack(s := b.s, v := b.observed), b.s) FROM p b WHERE b.STATION = a.STATION "
    "AND b.observed IS NOT NULL AND b.s < a.s AND b.s >= a.s - 21600) AS pr, "
    "(SELECT arg_min(struct_pack(s := b.s, v := b.observed), b.s) FROM p b WHERE b.STATION = a.STATION "
    "AND b.observed IS NOT NULL AND b.s > a.s AND b.s <= a.s + 21600) AS nx FROM p a) "
    "SELECT STATION, DATE, observed, coalesce(observed, pr.v + (nx.v - pr.v) * (s - pr.s) / (nx.s - pr.s)) "
    "AS filled FROM w"
)
