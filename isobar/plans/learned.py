"""Model-based and iterative jobs over the observation table.

Each returns a DataFrame from ``(spark, tables_dir)``; model quality figures
come from held-out rows and are attached as columns of a one-row metrics
frame by the ``*_metrics`` variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.operators import codes, geo, models
from isobar.operators import readings as rd
from isobar.plans import climate
from isobar.schema import DRY_BULB
from isobar.sources.tables import observations, read_table


def remark_decoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind, visibility, sky, temperature and pressure groups decoded from every REM text."""
    return codes.remark_decoding(rd.drop_header_rows(observations(spark, tables_dir)))


def temperature_imputation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-bulb readings with model predictions, missing readings filled."""
    return models.temperature_imputation(observations(spark, tables_dir))


def temperature_imputation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the imputation model against predicting the mean."""
    return models.temperature_imputation_metrics(observations(spark, tables_dir))


def reading_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-bulb readings scored against their station-season-hour history."""
    return models.reading_anomalies(observations(spark, tables_dir))


def precipitation_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each station's next report shows measurable precipitation."""
    return models.precipitation_nowcast(observations(spark, tables_dir))[0]


HELD_OUT_SINCE = "2023-11-01T00:00:00"
"""Reports from here on test the models over the hourly runs; earlier ones train them."""


def precipitation_nowcast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC, accuracy and base rate of the nowcast, beside the AUC of expecting no change."""
    return models.precipitation_nowcast_metrics(read_table(spark, tables_dir, "hourly_runs"), HELD_OUT_SINCE)


def day_ahead_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures forecast 24 hours ahead for the stations that report every hour."""
    return models.day_ahead_forecast(read_table(spark, tables_dir, "hourly_runs"), HELD_OUT_SINCE)


def station_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate types of locations from k-means over their 12-month temperature profiles."""
    return models.climate_clusters(climate.seasonal_profile(spark, tables_dir), k=4)


def spatial_outlier_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means screened against neighbours within 1000 km until no outlier remains."""
    return geo.spatial_outlier_screening(climate.monthly_means(spark, tables_dir), DRY_BULB)
