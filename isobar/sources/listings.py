"""Directory listing pages: entries, download URLs and fetch health.

Listing pages are small HTML index pages. Entries are extracted with native
regular-expression and array functions, not an HTML parser: the first
``<table>``, its ``<tr>`` rows, minus the first two and last two rows, and the
text of each remaining row's first ``<td>``. This assumes closed, non-nested
tables, which index pages have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.scalars import canonical_timestamp

_TABLE = r"(?is)<table\b.*?</table\s*>"
_ROW = r"(?is)<tr\b.*?</tr\s*>"
_CELL = r"(?is)<td\b[^>]*>(.*?)</td\s*>"

# The HTML entities decoded in entry names, in decoding order (ampersand last).
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", "\u00a0"), ("&amp;", "&"))


def first_table(html: Column) -> Column:
    """The first ``<table>...</table>`` element of a page, or NULL."""
    t = F.regexp_extract(html, _TABLE, 0)
    return F.when(t != "", t)


def html_text(fragment: Column) -> Column:
    """Text of an HTML fragment: tags removed, basic entities decoded, outer space trimmed."""
    text = F.regexp_replace(fragment, r"(?s)<[^>]*>", "")
    for entity, char in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, "^[\\s\u00a0]+|[\\s\u00a0]+$", "")


def entry_rows(skip_head: int = 2, skip_tail: int = 2) -> Column:
    """The table rows of a page's ``html`` that list an entry, NULL without a table or with too few rows."""
    rows = F.regexp_extract_all(first_table(F.col("html")), F.lit(_ROW), 0)
    n = F.size(rows)
    body = F.when(n > skip_head + skip_tail, F.slice(rows, skip_head + 1, n - skip_head - skip_tail))
    return F.filter(body, lambda r: r.rlike(r"(?is)<td\b"))


def cell_text(row: Column, k: int) -> Column:
    """Text of a table row's cell ``k``, counted from 0; NULL if it has fewer."""
    return html_text(F.get(F.regexp_extract_all(row, F.lit(_CELL), 1), F.lit(k)))


def listing_entries(pages: DataFrame, skip_head: int = 2, skip_tail: int = 2, keep=("url", "fetched_at")) -> DataFrame:
    """File names listed on each page as ``<keep...>, pos, name``.

    Rows are taken by position: the first ``skip_head`` and last ``skip_tail``
    ``<tr>`` rows of the first table are dropped, rows without a ``<td>`` are
    skipped, and ``pos`` counts the kept rows from 0. A page with no table or
    too few rows gives nothing.
    """
    names = F.transform(entry_rows(skip_head, skip_tail), lambda r: html_text(F.regexp_extract(r, _CELL, 1)))
    return (
        pages.where(F.col("html").isNotNull())
        .select(*keep, F.posexplode(names).alias("pos", "name"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def listed_files(pages: DataFrame) -> DataFrame:
    """``name`` and ``modified`` of the CSV files on each URL's latest page, if that fetch succeeded.

    ``modified`` is the second cell read as ``yyyy-MM-dd HH:mm``, else NULL.
    """
    latest = pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull()).join(latest, ["url", "fetched_at"], "left_semi")
    rows = ok.select(F.explode(entry_rows()).alias("row")).select(cell_text(F.col("row"), 0).alias("name"), cell_text(F.col("row"), 1).alias("at"))
    time = F.when(F.col("at").rlike(r"^\S+ \S+\z"), canonical_timestamp(F.concat(F.replace("at", F.lit(" "), F.lit("T")), F.lit(":00"))))
    return rows.where(F.col("name").endswith(".csv")).select("name", time.alias("modified"))


def folder_of(url: Column) -> Column:
    """A URL cut after its last ``/`` (so a query string after it is dropped)."""
    return F.regexp_extract(url, r"^(.*/)", 1)


def file_urls(entries: DataFrame, url: str = "url", name: str = "name") -> DataFrame:
    """Add ``file_url``: the page's folder URL followed by the entry name, unescaped."""
    return entries.withColumn("file_url", F.concat(folder_of(F.col(url)), F.col(name)))


def listing_page_health(pages: DataFrame, skip_head: int = 2, skip_tail: int = 2) -> DataFrame:
    """Per fetch: whether it succeeded, whether a table was found, and its entry count."""
    entries = F.coalesce(F.size(entry_rows(skip_head, skip_tail)), F.lit(0))
    return pages.select(
        "url",
        "fetched_at",
        ((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
        F.coalesce(F.col("html").rlike(r"(?is)<table\b.*?</table\s*>"), F.lit(False)).alias("has_table"),
        F.when(F.col("html").isNull(), F.lit(0)).otherwise(entries).cast("bigint").alias("entries"),
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Successful fetches (status 200 with a body), keeping each URL's latest copy."""
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    latest = ok.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return ok.join(latest, ["url", "fetched_at"], "left_semi")
