"""Keep a local mirror of whole years of station files, fetching only what changed."""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.session import fresh_output_dir
from isobar.sources import listings as ls
from isobar.sources.fetch import Get, download_files, http_get, request_urls
from isobar.streaming.arrivals import latest_version

MANIFEST = "year int, name string, listed string, file_url string, path string, http_status int, error string, records bigint"


def fetch_listing_pages(spark: SparkSession, years: Iterable[int], site: str, get: Get = http_get, window: int = 16) -> DataFrame:
    """Request the numbered listing pages of each year's folder below ``site``.

    Pages are requested ``window`` numbers at a time, until no year has any page left in a window:
    numbers may be missing in between, and a page that fails doesn't end the search. Returns
    ``year, url, http_status, html, error`` of every request.
    """
    out, first = fresh_output_dir(spark, "listing-pages"), 0
    wanted = [(int(y),) for y in years]
    while wanted:
        numbers = spark.createDataFrame(wanted, "year int").withColumn("page", F.explode(F.sequence(F.lit(first), F.lit(first + window - 1))))
        urls = numbers.select("year", F.format_string(f"{site.rstrip('/')}/%d/?page=%d", "year", "page").alias("url"))
        answers = urls.join(request_urls(urls, get), "url")
        path = f"{out}/first={first}"
        answers.select("year", "url", "http_status", F.col("content").cast("string").alias("html"), "error").write.parquet(path)
        there = spark.read.parquet(path).where("http_status IS DISTINCT FROM 404").select("year").distinct()
        wanted = [(r["year"],) for r in there.collect()]
        first += window
    return spark.read.parquet(out).drop("first")


def listed_station_files(pages: DataFrame) -> DataFrame:
    """``year, name, listed, file_url`` of every CSV file on good pages, once each.

    ``listed`` holds the time and size cells; where several pages list a file, the greatest.
    """
    rows = pages.where("http_status = 200").select("year", ls.folder_of(F.col("url")).alias("folder"), F.explode(ls.entry_rows()).alias("row"))
    name, cells = ls.cell_text(F.col("row"), 0), F.concat_ws(" | ", ls.cell_text(F.col("row"), 1), ls.cell_text(F.col("row"), 2))
    files = rows.select("year", "folder", name.alias("name"), cells.alias("listed")).where(F.col("name").endswith(".csv"))
    return files.groupBy("year", "name").agg(F.max("listed").alias("listed"), F.concat(F.min("folder"), "name").alias("file_url"))


def mirror_year_files(spark: SparkSession, years: Iterable[int], site: str, store: str, get: Get = http_get, partitions: int = 8) -> DataFrame:
    """Download every station file that the listings of ``years`` offer into ``store``.

    ``site`` is the folder that holds one folder for each year. Bodies go to
    ``store/files/<year>/<name>``, requests of listing pages to ``store/pages``, and the outcome of every file to a
    new version of ``store/manifest``. A later run downloads only files that are new, failed before or
    are listed with another time or size. Files no longer listed, or whose page fails this time,
    keep their rows. If a run breaks off, the next one starts from the last whole manifest.
    Returns that manifest as ``year, name, file_url, http_status, records``; ``records`` is null without a file.
    """
    version = time.time_ns() // 1_000_000
    pages = f"{store}/pages/v={version}"
    fetch_listing_pages(spark, years, site, get).write.parquet(pages)
    listed = listed_station_files(spark.read.parquet(pages))
    known = latest_version(spark, f"{store}/manifest")
    known = spark.createDataFrame([], MANIFEST) if known is None else known
    same = known.where("http_status = 200").select("year", "name", "listed")
    due = listed.join(same, ["year", "name", "listed"], "left_anti").withColumn("path", F.concat_ws("/", "year", "name"))
    done = f"{store}/downloads/v={version}"
    download_files(due, f"{store}/files", get, partitions).write.parquet(done)
    new = due.join(spark.read.parquet(done), "path")
    kept = known.join(due.select("year", "name"), ["year", "name"], "left_anti")
    columns = [f.split()[0] for f in MANIFEST.split(", ")]
    manifest = f"{store}/manifest/v={version}"
    kept.select(*columns).unionByName(new.select(*columns)).write.parquet(manifest)
    return spark.read.parquet(manifest).select("year", "name", "file_url", "http_status", "records")
