"""LCD CSV text to 125-column records.

Station files quote every field with double quotes and double a quote inside
a field. Parsing uses Spark's CSV expression (``from_csv``), so it runs in the
JVM and splits with the files. Two details the CSV reader alone does not get
right are restored with native expressions: an unquoted empty field is an
empty string (the CSV reader turns it into NULL), while the fields a short
row lacks are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.schema import LCD_COLUMNS, LCD_SCHEMA

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# Quoted fields, removed before counting separators; possessive so long
# remark fields neither backtrack nor recurse.
_QUOTED = r'"(?:[^"]++|"")*+"'


def strip_line_end(c: Column) -> Column:
    """The line without a trailing carriage return. Few lines hold one, so only those go through the expression."""
    return F.when(F.contains(c, F.lit("\r")), F.regexp_replace(c, "\r$", "")).otherwise(c)


def close_open_quote(c: Column) -> Column:
    """A line cut inside a quoted field gets its closing quote, so the field runs to the line end."""
    quotes = F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))
    return F.when(quotes % 2 == 1, F.concat(c, F.lit('"'))).otherwise(c)


def field_count(c: Column) -> Column:
    """Number of comma-separated fields in a CSV line, commas inside quotes ignored."""
    return F.size(F.split(F.regexp_replace(c, _QUOTED, ""), ",", -1))


def parse_records(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse a column of CSV lines into the 125 LCD string fields.

    Blank lines (after removing a trailing carriage return) give no row.
    ``keep`` columns (default: every other input column) come first.
    """
    keep = [c for c in df.columns if c != line] if keep is None else keep
    text = strip_line_end(F.col(line))
    staged = df.select(*keep, text.alias("_text")).where(F.col("_text") != "")
    staged = staged.select(*keep, close_open_quote(F.col("_text")).alias("_line"))
    parsed = staged.select(
        *keep,
        field_count(F.col("_line")).alias("_n"),
        F.from_csv(F.col("_line"), LCD_SCHEMA.simpleString(), CSV_OPTIONS).alias("_r"),
    )
    return parsed.select(
        *keep,
        *[
            F.when(F.lit(i) < F.col("_n"), F.coalesce(F.col("_r")[name], F.lit(""))).alias(name)
            for i, name in enumerate(LCD_COLUMNS)
        ],
    )


def read_observation_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan every LCD CSV file under ``path`` into 125 string columns.

    Files are read as text, so they split across tasks by size, LF and CRLF
    endings are both handled, and the rows go through :func:`parse_records`.
    Header lines are kept; drop them with ``drop_header_rows``.
    """
    lines = spark.read.option("recursiveFileLookup", "false").text(path)
    return parse_records(lines, line="value", keep=[])


# The scan under its short name: ``read_observations(spark, folder)``.
read_observations = read_observation_files


def matches_lcd_header(line: Column) -> Column:
    """True when a CSV line's fields are exactly the 125 LCD names, in order."""
    text = close_open_quote(strip_line_end(line))
    r = F.from_csv(text, LCD_SCHEMA.simpleString(), CSV_OPTIONS)
    same = F.array(*[r[n] for n in LCD_COLUMNS]) == F.array(*[F.lit(n) for n in LCD_COLUMNS])
    return F.coalesce(same & (field_count(text) == len(LCD_COLUMNS)), F.lit(False))


def first_field(line: Column) -> Column:
    """The first CSV field of a line, quotes removed."""
    r = F.from_csv(close_open_quote(strip_line_end(line)), "f string", CSV_OPTIONS)
    return F.coalesce(r["f"], F.lit(""))
