"""Jobs over landed zip archives: unpacking, inventory, and the daily series and map runs.

Archives are decompressed once per job: their member lines are written as a
parquet table in the job's output folder (a cut in the lineage, so a lost
executor never re-runs decompression for later stages), and everything after
that is native DataFrame work. Outputs default to a fresh folder below
``spark.checkpoint.dir``; results are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.scalars import canonical_timestamp, lat_key, lon_key, month_key, to_number
from isobar.operators import aggregates as agg
from isobar.operators import geo
from isobar.operators import readings as rd
from isobar.operators.timeseries import epoch_seconds
from isobar.schema import DEFAULT_REQUEST, DRY_BULB
from isobar.session import fresh_output_dir, path_exists
from isobar.sources import archives as arc
from isobar.sources import listings as ls
from isobar.sources import results as res
from isobar.sources.quoted import archive_records as quoted_archive_records
from isobar.sources.records import parse_records
from isobar.sources.tables import observations, read_table


def precise_seconds(ts: F.Column) -> F.Column:
    """Seconds since the epoch of a TIMESTAMP_NTZ, fraction included, with no time zone applied."""
    return epoch_seconds(ts) + F.date_format(ts, "SSSSSS").cast("double") / 1e6


def land_archive_lines(spark: SparkSession, archives: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Unpack top-level CSV members once into ``out/lines`` and report bad archives in ``out/unreadable``.

    Returns ``(lines, unreadable)`` read back from what was written.
    """
    unpacked = arc.unpack_archives(archives)
    unpacked.write.mode("overwrite").parquet(f"{out}/unpacked")
    landed = spark.read.parquet(f"{out}/unpacked")
    errors = arc.unpack_errors(landed)
    errors.write.mode("overwrite").json(f"{out}/unreadable")
    return arc.unpacked_lines(landed), spark.read.schema("archive string, error string").json(f"{out}/unreadable")


def archive_records(lines: DataFrame) -> DataFrame:
    """LCD records of unpacked member lines, with ``archive``, ``entry``, ``member`` and ``line_no``."""
    return parse_records(lines, line="line", keep=["archive", "entry", "member", "line_no"])


SERIES_FIELDS = ("DATE", "LATITUDE", "LONGITUDE", DRY_BULB)
"""What the series and map jobs read of each record."""


def land_archive_records(spark: SparkSession, lines: DataFrame, out: str, fields: tuple[str, ...] = SERIES_FIELDS) -> DataFrame:
    """Parse unpacked lines once and land ``fields`` of the records as parquet in ``out/records``.

    Later filters and aggregates then read plain columns; over the unparsed
    lines every reference to a field would re-run the CSV parser. Archive, entry,
    member and line number say where each record came from.
    """
    records = archive_records(lines).select("archive", "entry", "member", "line_no", *fields)
    records.write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def _records(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    lines, _ = land_archive_lines(spark, read_table(spark, tables_dir, "archives"), out)
    return land_archive_records(spark, lines, out)


def unpack_archives(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every line of every top-level CSV member of the landed archives.

    Archives that are not readable are reported in ``out/unreadable``.
    """
    out = out or fresh_output_dir(spark, "unpack_archives")
    lines, _ = land_archive_lines(spark, read_table(spark, tables_dir, "archives"), out)
    return lines.select("archive", "member", "entry", "line_no", "line")


def unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that are not readable zip files, with their landing time and the reason.

    An archive is readable if all its entries extract in full with their stored checksums.
    """
    archives = read_table(spark, tables_dir, "archives")
    errors = arc.unpack_errors(arc.unpack_archives(archives)).withColumnRenamed("error", "reason")
    landed = archives.select("archive", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    return landed.join(errors, "archive")


def archive_member_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive entry with size, line and record counts; unreadable archives flagged."""
    return arc.archive_member_inventory(read_table(spark, tables_dir, "archives"))


def dedup_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One kept copy per station-file name: the one from the latest-landed archive."""
    archives = read_table(spark, tables_dir, "archives")
    inv = arc.archive_member_inventory(archives).where(F.col("readable") & F.col("is_csv"))
    inv = inv.join(archives.select("archive", "landed_at"), "archive")
    order = F.struct("landed_at", "archive", "entry")
    return inv.groupBy("member").agg(
        F.max_by(F.struct("archive", "bytes"), order).alias("_k"), F.count(F.lit(1)).alias("copies")
    ).select("member", F.col("_k.archive").alias("archive"), "copies", F.col("_k.bytes").alias("size"))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station file in an archive: its newest record time and how long before landing it was."""
    archives = read_table(spark, tables_dir, "archives")
    out = fresh_output_dir(spark, "arrival_lateness")
    lines, _ = land_archive_lines(spark, archives, out)
    recs = rd.drop_header_rows(land_archive_records(spark, lines, out))
    stats = recs.groupBy("archive", "entry").agg(
        F.max(canonical_timestamp("DATE")).alias("newest"), F.count(F.lit(1)).alias("records")
    )
    members = arc.unpacked_members(spark.read.parquet(f"{out}/unpacked"))
    landed = archives.select("archive", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    lag = (precise_seconds(F.col("landed_at")) - precise_seconds(F.col("newest"))) / F.lit(3600.0)
    return (
        members.join(landed, "archive")
        .join(stats, ["archive", "entry"], "left")
        .select(
            "archive",
            F.col("entry").cast("int"),
            "member",
            "landed_at",
            "newest",
            lag.alias("lag_hours"),
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        )
    )


def station_series_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Unpack archives, and write per location every raw dry-bulb reading as JSON Lines shards.

    Returns the series read back from ``out/station_series``.
    """
    out = out or fresh_output_dir(spark, "station_series_job")
    series = agg.station_series(rd.station_readings(_records(spark, tables_dir, out)), [DRY_BULB]).drop("n")
    res.write_results(series, f"{out}/station_series")
    return res.read_results(spark, f"{out}/station_series", res.station_series_schema())


def _monthly_from(records: DataFrame, out: str) -> DataFrame:
    """Monthly dry-bulb means of archive records; records with a broken DATE go to ``out/bad_dates``.

    Downloaded files carry impossible or malformed timestamps, so here a bad
    DATE is set aside and reported rather than failing the whole run.
    """
    valid, bad = rd.split_bad_dates(rd.drop_header_rows(records))
    bad.write.mode("overwrite").json(f"{out}/bad_dates")
    return agg.monthly_means(rd.monthly_readings(valid, DEFAULT_REQUEST), [DRY_BULB])


def monthly_series_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """From archives, write per location its monthly dry-bulb means as JSON Lines shards."""
    out = out or fresh_output_dir(spark, "monthly_series_job")
    series = agg.station_monthly_series(_monthly_from(_records(spark, tables_dir, out), out), [DRY_BULB])
    res.write_results(series, f"{out}/monthly_series")
    return res.read_results(spark, f"{out}/monthly_series", res.monthly_series_schema())


def heatmap_from_series(spark: SparkSession, series_path: str, out: str, fields=(DRY_BULB,)) -> DataFrame:
    """Read monthly series shards with their schema, and write and return the heat-map layer."""
    series = res.read_results(spark, series_path, res.monthly_series_schema(fields))
    monthly = series.select("lat", "lon", F.inline("months"))
    means = agg.station_means(monthly, list(fields))
    layer = geo.heatmap_layer(agg.field_points(means, list(fields)))
    res.write_results(layer, f"{out}/heatmap_layer")
    return res.read_results(spark, f"{out}/heatmap_layer", layer.schema)


def heatmap_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Monthly series built from the observation table, written, then mapped from the shards."""
    out = out or fresh_output_dir(spark, "heatmap_job")
    monthly = agg.monthly_means(rd.monthly_readings(observations(spark, tables_dir)), [DRY_BULB])
    res.write_results(agg.station_monthly_series(monthly, [DRY_BULB]), f"{out}/monthly_series")
    return heatmap_from_series(spark, f"{out}/monthly_series", out)


def archive_to_heatmap_run(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole daily run: archives to raw series, monthly series and the heat-map layer.

    Records are parsed once and landed as parquet; the three outputs are
    written under ``out`` and kept. Returns the layer as written.
    """
    out = out or fresh_output_dir(spark, "archive_to_heatmap_run")
    landed = rd.drop_header_rows(_records(spark, tables_dir, out))
    raw = agg.station_series(rd.station_readings(landed), [DRY_BULB]).drop("n")
    res.write_results(raw, f"{out}/station_series")
    monthly = _monthly_from(landed, out)
    res.write_results(agg.station_monthly_series(monthly, [DRY_BULB]), f"{out}/monthly_series")
    return heatmap_from_series(spark, f"{out}/monthly_series", out)


def heatmap_backfill(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The heat map of every archive ever landed, each from that archive's records alone.

    A member name stored twice keeps its last entry, as extraction would. Unreadable
    archives are reported in ``out/unreadable``, records with a broken DATE in
    ``out/bad_dates``. Layers are written to ``out/layers``, one folder per archive, so
    a later archive adds a folder and changes none.
    """
    out = out or fresh_output_dir(spark, "heatmap_backfill")
    archives = read_table(spark, tables_dir, "archives")
    lines, _ = land_archive_lines(spark, archives, out)
    last = arc.unpacked_members(spark.read.parquet(f"{out}/unpacked")).groupBy("archive", "member").agg(F.max("entry").alias("entry"))
    records = land_archive_records(spark, lines.join(last, ["archive", "member", "entry"], "left_semi"), out)
    valid, bad = rd.split_bad_dates(rd.drop_header_rows(records))
    bad.write.mode("overwrite").json(f"{out}/bad_dates")
    monthly = valid.groupBy("archive", month_key("DATE").alias("month"), lat_key().alias("lat"), lon_key().alias("lon")).agg(F.avg(to_number(DRY_BULB)).alias("mean"))
    points = monthly.groupBy("archive", "lat", "lon").agg(F.avg("mean").alias("value")).where("value IS NOT NULL")
    scale = points.groupBy("archive").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    landed = archives.select("archive", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    span = F.col("hi") - F.col("lo")
    layers = geo.geo_points(points.join(scale.join(landed, "archive"), "archive")).select(
        "archive", "landed_at", F.lit(DRY_BULB).alias("field"), "lat", "lon", "x", "y", "value", "lo", "hi",
        F.when(span == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("lo")) / span).alias("intensity"),
    )
    layers.write.mode("overwrite").partitionBy("archive").parquet(f"{out}/layers")
    return spark.read.schema(layers.schema).parquet(f"{out}/layers").select(*layers.columns)


def file_delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files that the listings offer against those that archives delivered.

    A file is ``missing`` if listed but never delivered, ``unlisted`` if delivered but not
    listed, ``stale`` if the listing shows a later change than the last delivery, else ``current``.
    """
    listed = ls.listed_files(read_table(spark, tables_dir, "listing_pages")).groupBy("name").agg(F.max("modified").alias("modified"), F.lit(True).alias("_listed"))
    archives = read_table(spark, tables_dir, "archives")
    members = arc.archive_member_inventory(archives).where("readable AND is_csv").select("archive", F.col("member").alias("name")).distinct()
    landed = archives.select("archive", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    delivered = members.join(landed, "archive").groupBy("name").agg(F.max("landed_at").alias("last_landed"), F.count(F.lit(1)).alias("_n"))
    status = (
        F.when(F.col("_n").isNull(), "missing").when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("modified") > F.col("last_landed"), "stale").otherwise("current")
    )
    return listed.join(delivered, "name", "full").select("name", "modified", "last_landed", F.coalesce("_n", F.lit(0)).cast("bigint").alias("deliveries"), status.alias("status"))


def results_round_trip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Monthly series from the observation table written as JSON Lines and read back."""
    out = out or fresh_output_dir(spark, "results_round_trip")
    monthly = agg.monthly_means(rd.monthly_readings(observations(spark, tables_dir)), [DRY_BULB])
    res.write_results(agg.station_monthly_series(monthly, [DRY_BULB]), f"{out}/monthly_series")
    return res.read_results(spark, f"{out}/monthly_series", res.monthly_series_schema())


def legacy_averages_import(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Tuple-format average shards read back into per-location lists; bad lines quarantined."""
    out = out or fresh_output_dir(spark, "legacy_averages_import")
    parsed = res.parse_average_lines(read_table(spark, tables_dir, "average_shards"))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    landed = spark.read.parquet(f"{out}/parsed")
    landed.where(~F.col("ok")).select("shard", "line_no", "line").write.mode("overwrite").json(f"{out}/rejects")
    return landed.where(F.col("ok")).select("shard", "line_no", "lat", "lon", "means", "n_months")


def land_observation_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land non-header records once as parquet partitioned by month, all 125 fields kept."""
    out = out or fresh_output_dir(spark, "land_observation_table")
    obs = rd.drop_header_rows(observations(spark, tables_dir))
    landed = obs.select(month_key("DATE").alias("month"), *obs.columns)
    # Rebalancing lets adaptive execution split a month holding many rows into
    # several files and merge small ones, instead of one task per month.
    landed.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{out}/observations")
    table = spark.read.parquet(f"{out}/observations")
    return table.select("month", *obs.columns)


STORE_BUCKETS = 64


def upsert_station_files(spark: SparkSession, archives: DataFrame, store: str, buckets: int = STORE_BUCKETS) -> DataFrame:
    """Merge archive members into a store of station files, replacing files by member name.

    The store is parquet at ``store`` partitioned by a hash bucket of the
    member name. For each member the copy from the latest archive wins
    (``landed_at``, then archive name, then the last entry within an
    archive), even if that copy is empty; only buckets touched by the new
    archives are rewritten, with dynamic partition overwrite. A member without
    lines keeps a row of ``line_no = 0`` that records its version. Applying archives in
    several steps, or again, gives the same store as applying them at once.
    Returns the store as ``member, archive, line_no, line``.
    """
    stage = fresh_output_dir(spark, "upsert_station_files")
    arc.unpack_archives(archives).write.parquet(stage)
    unpacked = spark.read.parquet(stage)
    lines = arc.unpacked_lines(unpacked).where(F.col("line") != "")
    marks = arc.unpacked_members(unpacked).join(lines.select("archive", "entry").distinct(), ["archive", "entry"], "left_anti").select("archive", "entry", "member", F.lit(0).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"))
    landed = archives.select("archive", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    version = ["member", "archive", "landed_at", "entry"]
    columns = [*version, "line_no", "line", "bucket"]
    pool = lines.unionByName(marks).join(landed, "archive").withColumn("bucket", F.pmod(F.xxhash64("member"), F.lit(buckets)).cast("int")).select(*columns)
    if path_exists(spark, f"{store.rstrip('/')}/bucket=*"):
        touched = pool.select("bucket").distinct()
        pool = pool.unionByName(spark.read.parquet(store).join(touched, "bucket", "left_semi").select(*columns))
    winners = pool.groupBy("member").agg(F.max(F.struct("landed_at", "archive", "entry")).alias("_w")).select(
        "member", F.col("_w.landed_at").alias("landed_at"), F.col("_w.archive").alias("archive"), F.col("_w.entry").alias("entry")
    )
    merged = pool.join(winners, version, "left_semi").dropDuplicates(["member", "line_no"]).checkpoint()
    (
        merged.select(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(store)
    )
    return spark.read.parquet(store).where("line_no > 0").select("member", "archive", "line_no", "line")


def upsert_station_files_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge every landed archive into a fresh station-file store and return the store."""
    store = store or f"{fresh_output_dir(spark, 'station_files')}/store"
    return upsert_station_files(spark, read_table(spark, tables_dir, "archives"), store)


def bulk_archive_import(spark: SparkSession, archive: str, out: str, partition_bytes: int = 1 << 26) -> DataFrame:
    """Import one archive that holds all station files into an observation table at ``out``.

    The archive's members are read side by side, and cells that span lines stay whole. All 125
    fields are written as text, without header rows. Returns the table as written.
    """
    records = parse_records(quoted_archive_records(spark, archive, partition_bytes), keep=[])
    rd.drop_header_rows(records).write.parquet(out)
    return spark.read.parquet(out)
