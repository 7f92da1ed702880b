"""Zip archives of station files: unpacking, inventory and packing.

Spark has no zip codec, so the decompression itself runs in Python, in Arrow
batches on the executors (``mapInPandas`` / ``applyInPandas``). Everything
around it - member selection, parsing, de-duplication, grouping - is native
DataFrame work. Unpacking yields bounded batches of lines and never extracts
to disk; one archive is one task's unit of work, so many moderate archives
spread better than one huge one.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's worker functions with each task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = (
    "archive string, entry int, member string, line_no bigint, line string, error string"
)
INVENTORY_SCHEMA = (
    "archive string, entry int, member string, readable boolean, is_csv boolean, "
    "bytes bigint, lines bigint, records bigint"
)
PACKED_SCHEMA = "archive string, content binary, members array<struct<member:string,size:bigint,md5:string>>"

_BATCH_LINES = 20000
# A zip entry's timestamp is fixed so packing the same files gives the same bytes.
_FIXED_TIME = (1980, 1, 1, 0, 0, 0)


def is_top_level_csv(name: str) -> bool:
    """Members scanned as station files: names ending in .csv with no folder part."""
    return name.endswith(".csv") and "/" not in name


def _split_lines(data: bytes) -> list[str]:
    text = data.decode("utf-8", errors="replace")
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts.pop()
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def _open(content: bytes) -> zipfile.ZipFile:
    """Open an archive by its central directory; members are checked as they are read."""
    return zipfile.ZipFile(io.BytesIO(content))


def _reason(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def _unpack_batches(batches: Iterator[pd.DataFrame], csv_only: bool) -> Iterator[pd.DataFrame]:
    cols = ["archive", "entry", "member", "line_no", "line", "error"]
    buf: list[tuple] = []
    for pdf in batches:
        for archive, content in zip(pdf["archive"], pdf["content"]):
            try:
                z = _open(bytes(content))
                for entry, info in enumerate(z.infolist()):
                    data = z.read(info)
                    if csv_only and not is_top_level_csv(info.filename):
                        continue
                    buf.append((archive, entry, info.filename, 0, None, None))
                    for no, line in enumerate(_split_lines(data), start=1):
                        buf.append((archive, entry, info.filename, no, line, None))
                        if len(buf) >= _BATCH_LINES:
                            yield pd.DataFrame(buf, columns=cols)
                            buf = []
            except Exception as exc:
                # Lines already emitted for this archive are dropped downstream
                # by unpacked_lines, which excludes archives with an error row.
                buf.append((archive, -1, None, None, None, _reason(exc)))
    if buf:
        yield pd.DataFrame(buf, columns=cols)


def unpack_archives(archives: DataFrame, csv_only: bool = True) -> DataFrame:
    """Lines of archive members as ``archive, entry, member, line_no, line, error``.

    ``archives`` holds ``archive`` (name) and ``content`` (zip bytes). Members
    are the top-level ``*.csv`` entries unless ``csv_only`` is false; ``entry``
    is the 0-based position in the archive, so a name stored twice keeps both
    copies apart. Each member begins with a row of ``line_no = 0`` and no line, so
    empty members count too. Lines split at ``\\n`` with a preceding ``\\r`` removed;
    blank lines are kept. An unreadable archive yields a single row with
    ``entry = -1``, NULL line and the reason in ``error``.
    """
    src = archives.select("archive", "content")
    return src.mapInPandas(lambda it: _unpack_batches(it, csv_only), LINES_SCHEMA)


def unpacked_lines(unpacked: DataFrame) -> DataFrame:
    """The member lines of :func:`unpack_archives` output, without any archive that failed.

    Each archive is decompressed once, so a member found corrupt part-way
    leaves lines of earlier members in the output; they are removed here by
    an anti-join on the (few) archives with an error row.
    """
    failed = unpacked.where(F.col("error").isNotNull()).select("archive").distinct()
    return unpacked.where(F.col("line_no") > 0).drop("error").join(failed, "archive", "left_anti")


def unpacked_members(unpacked: DataFrame) -> DataFrame:
    """``archive, entry, member`` of every member of the archives that are readable, empty ones too."""
    failed = unpacked.where(F.col("error").isNotNull()).select("archive").distinct()
    return unpacked.where(F.col("line_no") == 0).select("archive", "entry", "member").join(failed, "archive", "left_anti")


def unpack_errors(unpacked: DataFrame) -> DataFrame:
    """One ``(archive, error)`` row per unreadable archive."""
    return unpacked.where(F.col("error").isNotNull()).select("archive", "error")


def _first_field(line: str) -> str:
    if line.startswith('"'):
        end = line.find('"', 1)
        return line[1:end] if end > 0 else line[1:]
    return line.split(",", 1)[0]


def _inventory_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive", "entry", "member", "readable", "is_csv", "bytes", "lines", "records"]
    for pdf in batches:
        rows = []
        for archive, content in zip(pdf["archive"], pdf["content"]):
            start = len(rows)
            try:
                z = _open(bytes(content))
                for entry, info in enumerate(z.infolist()):
                    lines = [ln for ln in _split_lines(z.read(info)) if ln != ""]
                    records = sum(1 for ln in lines if _first_field(ln) != "STATION")
                    rows.append(
                        (archive, entry, info.filename, True, is_top_level_csv(info.filename),
                         info.file_size, len(lines), records)
                    )
            except Exception:
                del rows[start:]
                rows.append((archive, -1, None, False, None, None, None, None))
        yield pd.DataFrame(rows, columns=cols)


def archive_member_inventory(archives: DataFrame) -> DataFrame:
    """Every archive entry with its size, non-blank line count and record count.

    Unreadable archives appear once with ``entry = -1`` and ``readable`` false.
    """
    return archives.select("archive", "content").mapInPandas(_inventory_batches, INVENTORY_SCHEMA)


def _pack_group(pdf: pd.DataFrame) -> pd.DataFrame:
    buf = io.BytesIO()
    members = []
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, content in sorted(zip(pdf["name"], pdf["content"]), key=lambda t: t[0]):
            data = bytes(content)
            info = zipfile.ZipInfo(name, date_time=_FIXED_TIME)
            info.compress_type = zipfile.ZIP_DEFLATED
            z.writestr(info, data)
            members.append({"member": name, "size": len(data), "md5": hashlib.md5(data).hexdigest()})
    return pd.DataFrame({"archive": [pdf["archive"].iloc[0]], "content": [buf.getvalue()], "members": [members]})


def pack_archives(files: DataFrame, order: str | None = None) -> DataFrame:
    """Bundle ``archive, name, content`` rows into one zip per archive key.

    A name given twice for one archive is stored once: the row with the
    greatest ``order`` value wins (the greatest content when no order column
    is given). De-duplication is a native aggregate; only the zip writing is
    Python, one archive per group. Members are stored in name order with a
    fixed timestamp, so the bytes are reproducible.
    """
    rank = F.struct(F.col(order), F.col("content")) if order else F.struct(F.col("content"))
    latest = files.groupBy("archive", "name").agg(F.max_by("content", rank).alias("content"))
    return latest.groupBy("archive").applyInPandas(_pack_group, PACKED_SCHEMA)


def deal_files(files: DataFrame, parts: int = 16) -> DataFrame:
    """Deal the files of every archive over ``parts`` archives, by a hash of the file name.

    ``files`` is as for :func:`pack_archives`, which holds an archive in one task. The part's number
    goes before the extension, as in ``2023-07.zip``. It depends on the file's name alone, so a file
    keeps its archive however many others there are.
    """
    part = F.format_string("-%02d", F.pmod(F.xxhash64("name"), F.lit(parts)))
    stem, extension = (F.regexp_extract("archive", r"(?s)^(.*?)(\.[^.]*)?\z", k) for k in (1, 2))
    return files.select(F.concat(stem, part, extension).alias("archive"), *(c for c in files.columns if c != "archive"))


def write_archives(packed: DataFrame, folder: str) -> DataFrame:
    """Write each packed archive's bytes to ``folder/<archive>``; returns what was written.

    ``folder`` is a path or URI every executor can reach (shared storage);
    see :func:`isobar.sources.files.write_files`. The writes happen when the
    result is evaluated.
    """
    from isobar.sources.files import write_files

    written = write_files(packed.select(F.col("archive").alias("name"), "content"), folder)
    return written.select(F.col("name").alias("archive"), "path", "bytes")


def read_archive_folder(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """Archives in a folder as ``archive, landed_at, content`` (file name and modification time)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(
            F.element_at(F.split("path", "/"), -1).alias("archive"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            "content",
        )
    )


def _digest_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive", "entry", "member", "size", "md5"]
    for pdf in batches:
        rows = []
        for archive, content in zip(pdf["archive"], pdf["content"]):
            start = len(rows)
            try:
                z = _open(bytes(content))
                for entry, info in enumerate(z.infolist()):
                    data = z.read(info)
                    rows.append((archive, entry, info.filename, len(data), hashlib.md5(data).hexdigest()))
            except Exception:
                del rows[start:]
        yield pd.DataFrame(rows, columns=cols)


def archive_member_digests(archives: DataFrame) -> DataFrame:
    """Every member of readable archives with its unpacked byte size and MD5 digest."""
    return archives.select("archive", "content").mapInPandas(
        _digest_batches, "archive string, entry int, member string, size bigint, md5 string"
    )
