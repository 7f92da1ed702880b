"""Jobs over raw station-file lines: parsing, validation and header checks.

``raw_lines`` holds each downloaded station file as ``file_name, line_no,
line`` rows. Parsing is Spark's CSV expression; checks are native predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.scalars import canonical_timestamp
from isobar.schema import LCD_COLUMNS
from isobar.session import fresh_output_dir
from isobar.sources.records import (
    close_open_quote,
    field_count,
    first_field,
    matches_lcd_header,
    parse_records,
    strip_line_end,
)
from isobar.sources.tables import read_table


def parse_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank raw line as an LCD record, keyed by file name and line number."""
    return parse_records(read_table(spark, tables_dir, "raw_lines"), line="line", keep=["file_name", "line_no"])


def line_faults(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason``: the first fault of each CSV line, NULL for a good record.

    Faults in order: ``blank``, ``header`` (first field is STATION), ``short``
    (fewer than 125 fields) and ``bad_date`` (DATE not a valid
    ``yyyy-MM-ddTHH:mm:ss`` time).
    """
    text = strip_line_end(F.col(line))
    closed = close_open_quote(text)
    date = F.from_csv(closed, "a string, DATE string", {"quote": '"', "escape": '"'})["DATE"]
    reason = (
        F.when(text == "", F.lit("blank"))
        .when(first_field(text) == "STATION", F.lit("header"))
        .when(field_count(closed) < len(LCD_COLUMNS), F.lit("short"))
        .when(canonical_timestamp(date).isNull(), F.lit("bad_date"))
    )
    return lines.withColumn("reason", reason)


def validate_observation_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Classify every raw line; write good records and quarantine the rest with a reason.

    Good records go to ``out/records`` as parsed LCD rows, faulty lines to
    ``out/quarantine``. Returns ``file_name, line_no, reason`` for every line.
    """
    out = out or fresh_output_dir(spark, "validate_observation_lines")
    checked = line_faults(read_table(spark, tables_dir, "raw_lines"))
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    landed = spark.read.parquet(f"{out}/checked")
    landed.where(F.col("reason").isNotNull()).write.mode("overwrite").json(f"{out}/quarantine")
    good = parse_records(landed.where(F.col("reason").isNull()).drop("reason"), keep=["file_name", "line_no"])
    good.write.mode("overwrite").parquet(f"{out}/records")
    return landed.select("file_name", "line_no", "reason")


def station_file_schema_check(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Check each file's header line against the 125-column layout; reject mismatching files.

    The header is the line with the least ``line_no``. ``records`` counts the
    file's other non-blank lines whose first field is not STATION. Files whose
    header does not match are written to ``out/rejected``.
    """
    out = out or fresh_output_dir(spark, "station_file_schema_check")
    lines = read_table(spark, tables_dir, "raw_lines")
    text = strip_line_end(F.col("line"))
    is_record = (text != "") & (first_field(text) != "STATION")
    per_file = lines.groupBy("file_name").agg(
        F.min_by(F.struct(text.alias("text"), is_record.alias("rec")), F.col("line_no")).alias("_h"),
        F.count(F.when(is_record, 1)).alias("_records"),
    )
    header = F.col("_h.text")
    checked = per_file.select(
        "file_name",
        field_count(close_open_quote(header)).cast("int").alias("fields"),
        matches_lcd_header(header).alias("matches"),
        (F.col("_records") - F.when(F.col("_h.rec"), 1).otherwise(0)).cast("bigint").alias("records"),
    )
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    landed = spark.read.parquet(f"{out}/checked")
    landed.where(~F.col("matches")).write.mode("overwrite").json(f"{out}/rejected")
    return landed
