"""Access to the landed parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 125-column, all-string observation records."""
    return read_table(spark, tables_dir, "observations")
