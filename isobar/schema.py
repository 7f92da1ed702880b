"""The fixed LCD record layout and field resolution.

Local Climatological Data (LCD) station files carry 125 positional columns.
Every cell is kept as a string: coordinates in particular are compared as the
exact text written in the file, so no schema inference is ever used.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import types as T

# The 125 LCD column names, in file order (identity, 16 hourly, sunrise/sunset,
# 20 daily, 34 monthly, 10 normals and degree-day codes, 24 short-duration,
# remarks, 11 backup-equipment columns).
LCD_COLUMNS: tuple[str, ...] = tuple(
    """
    STATION DATE LATITUDE LONGITUDE ELEVATION NAME REPORT_TYPE SOURCE
    HourlyAltimeterSetting HourlyDewPointTemperature HourlyDryBulbTemperature
    HourlyPrecipitation HourlyPresentWeatherType HourlyPressureChange
    HourlyPressureTendency HourlyRelativeHumidity HourlySkyConditions
    HourlySeaLevelPressure HourlyStationPressure HourlyVisibility
    HourlyWetBulbTemperature HourlyWindDirection HourlyWindGustSpeed HourlyWindSpeed
    Sunrise Sunset
    DailyAverageDewPointTemperature DailyAverageDryBulbTemperature
    DailyAverageRelativeHumidity DailyAverageSeaLevelPressure
    DailyAverageStationPressure DailyAverageWetBulbTemperature DailyAverageWindSpeed
    DailyCoolingDegreeDays DailyDepartureFromNormalAverageTemperature
    DailyHeatingDegreeDays DailyMaximumDryBulbTemperature DailyMinimumDryBulbTemperature
    DailyPeakWindDirection DailyPeakWindSpeed DailyPrecipitation DailySnowDepth
    DailySnowfall DailySustainedWindDirection DailySustainedWindSpeed DailyWeather
    MonthlyAverageRH MonthlyDaysWithGT001Precip MonthlyDaysWithGT010Precip
    MonthlyDaysWithGT32Temp MonthlyDaysWithGT90Temp MonthlyDaysWithLT0Temp
    MonthlyDaysWithLT32Temp MonthlyDepartureFromNormalAverageTemperature
    MonthlyDepartureFromNormalCoolingDegreeDays MonthlyDepartureFromNormalHeatingDegreeDays
    MonthlyDepartureFromNormalMaximumTemperature MonthlyDepartureFromNormalMinimumTemperature
    MonthlyDepartureFromNormalPrecipitation MonthlyDewpointTemperature MonthlyGreatestPrecip
    MonthlyGreatestPrecipDate MonthlyGreatestSnowDepth MonthlyGreatestSnowDepthDate
    MonthlyGreatestSnowfall MonthlyGreatestSnowfallDate MonthlyMaxSeaLevelPressureValue
    MonthlyMaxSeaLevelPressureValueDate MonthlyMaxSeaLevelPressureValueTime
    MonthlyMaximumTemperature MonthlyMeanTemperature MonthlyMinSeaLevelPressureValue
    MonthlyMinSeaLevelPressureValueDate MonthlyMinSeaLevelPressureValueTime
    MonthlyMinimumTemperature MonthlySeaLevelPressure MonthlyStationPressure
    MonthlyTotalLiquidPrecipitation MonthlyTotalSnowfall MonthlyWetBulb
    AWND CDSD CLDD DSNW HDSD HTDD DYTS DYHF NormalsCoolingDegreeDay NormalsHeatingDegreeDay
    ShortDurationEndDate005 ShortDurationEndDate010 ShortDurationEndDate015
    ShortDurationEndDate020 ShortDurationEndDate030 ShortDurationEndDate045
    ShortDurationEndDate060 ShortDurationEndDate080 ShortDurationEndDate100
    ShortDurationEndDate120 ShortDurationEndDate150 ShortDurationEndDate180
    ShortDurationPrecipitationValue005 ShortDurationPrecipitationValue010
    ShortDurationPrecipitationValue015 ShortDurationPrecipitationValue020
    ShortDurationPrecipitationValue030 ShortDurationPrecipitationValue045
    ShortDurationPrecipitationValue060 ShortDurationPrecipitationValue080
    ShortDurationPrecipitationValue100 ShortDurationPrecipitationValue120
    ShortDurationPrecipitationValue150 ShortDurationPrecipitationValue180
    REM BackupDirection BackupDistance BackupDistanceUnit BackupElements BackupElevation
    BackupEquipment BackupLatitude BackupLongitude BackupName WindEquipmentChangeDate
    """.split()
)

LCD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in LCD_COLUMNS])

HOURLY_FIELDS: tuple[str, ...] = tuple(c for c in LCD_COLUMNS if "hourly" in c.lower())

# The request the daily analysis always makes; only the dry-bulb column is an
# hourly column, so it resolves to one field.
DEFAULT_REQUEST: tuple[str, ...] = ("LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature")

DRY_BULB = "HourlyDryBulbTemperature"


def resolve_fields(requests: Iterable[str], columns: Sequence[str] = LCD_COLUMNS) -> list[str]:
    """Hourly columns whose name contains any request, case ignored, in schema order.

    Each column is selected at most once, requests that match nothing are
    ignored, and the empty string selects every hourly column. Raises
    ``ValueError`` when nothing is selected.
    """
    wanted = [r.lower() for r in requests]
    chosen = [
        c for c in columns if "hourly" in c.lower() and any(r in c.lower() for r in wanted)
    ]
    if not chosen:
        raise ValueError(f"no hourly field matches the request {list(requests)!r}")
    return chosen


def field_positions(requests: Iterable[str], columns: Sequence[str] = LCD_COLUMNS) -> list[tuple[str, int]]:
    """``(field, 0-based column position)`` for every field a request selects."""
    index = {c: i for i, c in enumerate(columns)}
    return [(f, index[f]) for f in resolve_fields(requests, columns)]
