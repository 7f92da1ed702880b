"""Weather reports over the landed tables: storms and monthly climate summaries, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.operators import weather
from isobar.plans.sqltext import num
from isobar.sources.tables import observations, read_table

_REAL_DATE = (
    "regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') IS NOT NULL"
)


def storm_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storms of the stations that report every hour: start, end, total and heaviest hour."""
    return weather.storm_events(read_table(spark, tables_dir, "hourly_runs"))


STORM_EVENTS_SQL = (
    f"WITH w AS (SELECT STATION, DATE, max({num('HourlyPrecipitation')}) AS amount FROM hourly_runs "
    f"WHERE trim(REPORT_TYPE, ' ') = 'FM-15' AND {_REAL_DATE} GROUP BY ALL HAVING amount > 0), "
    "g AS (SELECT *, CASE WHEN strptime(DATE, '%Y-%m-%dT%H:%M:%S') - lag(strptime(DATE, '%Y-%m-%dT%H:%M:%S')) "
    "OVER (PARTITION BY STATION ORDER BY DATE) <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS s FROM w), "
    "k AS (SELECT *, sum(s) OVER (PARTITION BY STATION ORDER BY DATE) AS storm FROM g) "
    "SELECT STATION, min(DATE) AS first_date, max(DATE) AS last_date, count(*) AS wet_reports, "
    "sum(amount) AS total, max(amount) AS peak FROM k GROUP BY STATION, storm"
)


def monthly_climate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly highs, lows and rain of every station from its daily summaries."""
    return weather.monthly_climate_report(observations(spark, tables_dir))


MONTHLY_CLIMATE_REPORT_SQL = (
    f"WITH o AS (SELECT *, trim(REPORT_TYPE, ' ') AS kind FROM observations WHERE {_REAL_DATE}), "
    f"d AS (SELECT STATION, DATE[:10] AS day, avg({num('DailyMaximumDryBulbTemperature')}) AS high, "
    f"avg({num('DailyMinimumDryBulbTemperature')}) AS low, avg({num('DailyPrecipitation')}) AS rain "
    "FROM o WHERE kind = 'SOD' GROUP BY ALL), "
    f"r AS (SELECT STATION, DATE[:7] AS month, avg({num('MonthlyMeanTemperature')}) AS reported_mean "
    "FROM o WHERE kind = 'SOM' GROUP BY ALL), "
    "m AS (SELECT STATION, day[:7] AS month, count(*) AS days, avg(high) AS mean_high, avg(low) AS mean_low, "
    "count(*) FILTER (high > 90) AS days_above_90, count(*) FILTER (low < 32) AS days_below_32, sum(rain) AS precipitation "
    "FROM d GROUP BY ALL) SELECT m.*, reported_mean FROM m LEFT JOIN r USING (STATION, month)"
)
