"""A table of current records, kept up to date as archives deliver and correct them."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.scalars import canonical_timestamp
from isobar.operators.readings import drop_header_rows
from isobar.plans.archive_jobs import archive_records
from isobar.schema import DRY_BULB, LCD_COLUMNS
from isobar.session import fresh_output_dir
from isobar.sources import archives as arc
from isobar.sources.tables import read_table
from isobar.streaming.arrivals import latest_version

KEY = ["STATION", "DATE", "REPORT_TYPE"]
SOURCE = ["landed_at", "archive", "entry", "line_no"]
"""Where a record came from. Of several with one key, the one with the greatest source is current."""


def _current(records: DataFrame, deliveries: F.Column) -> DataFrame:
    """The record with the greatest source of every key."""
    rest = [c for c in LCD_COLUMNS if c not in KEY]
    kept = records.groupBy(*KEY).agg(F.max_by(F.struct(*SOURCE, *rest), F.struct(*SOURCE)).alias("r"), deliveries.alias("deliveries"))
    return kept.select(*KEY, "r.*", "deliveries")


def current_records(spark: SparkSession, store: str) -> DataFrame:
    """The merged table: all 125 fields of each current record, its source, and ``deliveries``."""
    months = latest_version(spark, f"{store}/manifest").where("month IS NOT NULL").select("month", "version").collect()
    fields = ", ".join(f"`{c}` string" for c in KEY) + ", landed_at timestamp_ntz, archive string, entry int, line_no bigint, "
    schema = fields + ", ".join(f"`{c}` string" for c in LCD_COLUMNS if c not in KEY) + ", deliveries bigint"
    paths = [f"{store}/records/v={m['version']}/month={m['month']}" for m in months]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_archives(spark: SparkSession, archives: DataFrame, store: str) -> DataFrame:
    """Bring the records of ``archives`` (``archive, landed_at, content``) into the table at ``store``.

    One record is current for each station, time and report type, compared exactly: the one
    delivered last, that is from the archive that landed last, then the greater archive name, the later
    entry and the later line. ``deliveries`` counts the archives that hold the key. Since
    this order doesn't depend on when an archive is merged, any order and any steps give one result.

    Only months that new records fall in are written again. Each run writes new folders, and its last act is a
    new manifest that names the current folder of every month and all archives merged so far. A run
    that breaks off thus changes nothing, and an archive named in the manifest isn't merged again.
    One run at a time may write to a store. Records with fewer than 125 fields or a DATE that isn't a real
    ``yyyy-MM-ddTHH:mm:ss`` time go to ``store/quarantine`` with the reason, and archives that
    can't be read to ``store/unreadable``; the latter are tried again when they come again.
    """
    version, stage = time.time_ns() // 1_000_000, fresh_output_dir(spark, "merge-archives")
    manifest = latest_version(spark, f"{store}/manifest")
    manifest = spark.createDataFrame([], "month string, version bigint, archive string") if manifest is None else manifest
    new = archives.join(manifest.where("archive IS NOT NULL").select("archive"), "archive", "left_anti")

    arc.unpack_archives(new).write.parquet(f"{stage}/unpacked")
    unpacked = spark.read.parquet(f"{stage}/unpacked")
    errors = arc.unpack_errors(unpacked)
    errors.write.json(f"{store}/unreadable/v={version}")
    landed = new.select("archive", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    reason = F.when(F.col(LCD_COLUMNS[-1]).isNull(), "fewer than 125 fields").when(canonical_timestamp("DATE").isNull(), "DATE is not a time")
    parsed = drop_header_rows(archive_records(arc.unpacked_lines(unpacked))).join(landed, "archive")
    parsed.withColumn("reason", reason).write.parquet(f"{stage}/parsed")
    parsed = spark.read.parquet(f"{stage}/parsed")
    parsed.where("reason IS NOT NULL").select("reason", *SOURCE, "member", *LCD_COLUMNS).write.json(f"{store}/quarantine/v={version}")

    records = _current(parsed.where("reason IS NULL"), F.count_distinct("archive")).withColumn("month", F.substring("DATE", 1, 7))
    records.write.parquet(f"{stage}/records")
    records = spark.read.parquet(f"{stage}/records")
    touched = records.select("month").distinct()
    old = manifest.where("month IS NOT NULL").join(touched, "month", "left_semi").select("month", "version").collect()
    if old:
        before = spark.read.schema(records.drop("month").schema).parquet(*(f"{store}/records/v={m['version']}/month={m['month']}" for m in old))
        records = _current(records.drop("month").unionByName(before), F.sum("deliveries")).withColumn("month", F.substring("DATE", 1, 7))
    records.hint("rebalance", "month").write.partitionBy("month").parquet(f"{store}/records/v={version}")

    same = manifest.join(touched, "month", "left_anti")
    months = touched.select("month", F.lit(version).alias("version"), F.lit(None).cast("string").alias("archive"))
    merged = new.select("archive").join(errors, "archive", "left_anti").select(F.lit(None).cast("string").alias("month"), F.lit(version).alias("version"), "archive")
    same.select("month", "version", "archive").unionByName(months).unionByName(merged).write.parquet(f"{store}/manifest/v={version}")
    return current_records(spark, store)


def merge_observation_corrections(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge all landed archives into one current record for each station, time and report type."""
    store = store or fresh_output_dir(spark, "current-records")
    merged = merge_archives(spark, read_table(spark, tables_dir, "archives"), store)
    return merged.select(*KEY, "archive", DRY_BULB, "deliveries")
