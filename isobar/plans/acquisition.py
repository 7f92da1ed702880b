"""Acquisition jobs: listing pages to sampled file names, downloads and zip archives.

The daily fetch lists a year's folder, draws ``n`` file names per listing
uniformly with replacement, downloads each distinct drawn file once and packs
the distinct names of each listing into one zip archive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.sampling import sample_files as draw_files
from isobar.sources import archives as arc
from isobar.sources import listings as ls
from isobar.sources.fetch import fetch_urls
from isobar.sources.tables import read_table


def listing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names listed on every fetched listing page."""
    return ls.listing_entries(read_table(spark, tables_dir, "listing_pages"))


# Rows of each page's first table, as DuckDB lists.
_PAGE_ROWS_SQL = (
    "SELECT url, fetched_at, http_status, html, "
    "regexp_extract_all(regexp_extract(html, '(?is)<table\\b.*?</table\\s*>', 0), '(?is)<tr\\b.*?</tr\\s*>', 0) AS rows "
    "FROM listing_pages"
)
_ENTRY_NAMES_SQL = (
    "SELECT url, fetched_at, http_status, html, CASE WHEN len(rows) > 4 THEN list_transform("
    "list_filter(rows[3:len(rows) - 2], lambda r: regexp_matches(r, '(?is)<td\\b')), "
    "lambda r: trim(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(r, "
    "'(?is)<td\\b[^>]*>(.*?)</td\\s*>', 1), '(?s)<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), "
    "'&quot;', '\"'), '&nbsp;', chr(160)), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(13) || chr(160))) "
    f"ELSE [] END AS names FROM ({_PAGE_ROWS_SQL}) p"
)
LISTING_ENTRIES_SQL = (
    "SELECT url, fetched_at, CAST(i - 1 AS INTEGER) AS pos, names[i] AS name "
    f"FROM ({_ENTRY_NAMES_SQL}) e, range(1, len(names) + 1) r(i) WHERE html IS NOT NULL"
)


def listing_page_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing fetch: success, whether a table was found, and its entry count."""
    return ls.listing_page_health(read_table(spark, tables_dir, "listing_pages"))


LISTING_PAGE_HEALTH_SQL = (
    "SELECT url, fetched_at, coalesce(http_status = 200 AND html IS NOT NULL, false) AS ok, "
    "coalesce(regexp_matches(html, '(?is)<table\\b.*?</table\\s*>'), false) AS has_table, "
    f"CAST(CASE WHEN html IS NULL THEN 0 ELSE len(names) END AS BIGINT) AS entries FROM ({_ENTRY_NAMES_SQL}) e"
)


def file_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed entry with its download URL in the page's folder."""
    return ls.file_urls(listing_entries(spark, tables_dir))


FILE_URLS_SQL = (
    "SELECT url, fetched_at, pos, name, regexp_extract(url, '^(.*/)', 1) || name AS file_url "
    f"FROM ({LISTING_ENTRIES_SQL}) e"
)


def latest_entries(pages: DataFrame) -> DataFrame:
    """Entries of each URL's latest fetch that lists any entry."""
    entries = ls.listing_entries(pages)
    latest = entries.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return entries.join(latest, ["url", "fetched_at"], "left_semi")


def sample_files(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``n`` reproducible draws with replacement from each URL's latest listing."""
    entries = latest_entries(read_table(spark, tables_dir, "listing_pages"))
    return draw_files(entries, n=n, seed=seed).select("url", "draw", "pos", "name")


SAMPLE_FILES_SQL = (
    f"WITH e AS ({LISTING_ENTRIES_SQL}), latest AS (SELECT url, max(fetched_at) AS fetched_at FROM e GROUP BY url), "
    "k AS (SELECT e.* FROM e JOIN latest USING (url, fetched_at)), "
    "c AS (SELECT url, count(*) AS n FROM k GROUP BY url), "
    "d AS (SELECT url, CAST(draw AS INTEGER) AS draw, CAST(('0x' || substr(md5('42:' || url || ':' || draw), 1, 8))::UBIGINT "
    "% n AS INTEGER) AS pos FROM c, range(10) t(draw)) "
    "SELECT d.url, d.draw, d.pos, k.name FROM d JOIN k ON k.url = d.url AND k.pos = d.pos"
)


def archive_name(url: F.Column) -> F.Column:
    """A file name for the archive of one listing page, derived from its URL."""
    return F.concat(F.lit("weather-"), F.regexp_replace(F.regexp_replace(url, r"^[a-z]+://", ""), r"[^A-Za-z0-9]+", "-"), F.lit(".zip"))


def fetch_year_archive(
    spark: SparkSession,
    pages: DataFrame,
    out: str,
    n: int = 10,
    seed: int = 42,
    rewrites: Mapping[str, str] | None = None,
) -> DataFrame:
    """Draw, download and pack: one zip archive per listing page under ``out/archives``.

    ``pages`` are listing fetches (``url, fetched_at, http_status, html``).
    Failed fetches are written to ``out/failed_listings``; among successful
    ones each URL's latest copy is used. Each distinct drawn file URL is
    downloaded once (``rewrites`` maps URL prefixes to a mirror); failed
    downloads go to ``out/failed_downloads`` and are never packed. Returns the
    draws as ``url, draw, name, file_url``.
    """
    failed = pages.where((F.col("http_status") != 200) | F.col("html").isNull() | F.col("http_status").isNull())
    failed.select("url", "fetched_at", "http_status").write.mode("overwrite").json(f"{out}/failed_listings")
    fetched = ls.latest_fetches(pages)
    draws = ls.file_urls(draw_files(ls.listing_entries(fetched), n=n, seed=seed))
    draws = draws.select("url", "draw", "name", "file_url")
    draws.write.mode("overwrite").parquet(f"{out}/draws")
    draws = spark.read.parquet(f"{out}/draws")
    downloads = fetch_urls(draws, url="file_url", rewrites=rewrites)
    downloads.write.mode("overwrite").parquet(f"{out}/downloads")
    downloads = spark.read.parquet(f"{out}/downloads")
    downloads.where(F.col("error").isNotNull()).select("url", "error").write.mode("overwrite").json(
        f"{out}/failed_downloads"
    )
    names = draws.select("url", "name", "file_url").distinct()
    files = (
        names.join(downloads.where(F.col("error").isNull()).withColumnRenamed("url", "file_url"), "file_url")
        .select(archive_name(F.col("url")).alias("archive"), "name", "content")
    )
    written = arc.write_archives(arc.pack_archives(files), f"{out}/archives")
    written.write.mode("overwrite").json(f"{out}/archives_written")
    return draws
