"""Station files whose quoted cells span lines, read in parallel from large files and from one large archive.

Spark can split text at line ends, but whether a line end closes a record depends on all quotes
before it. Files are therefore read in two passes: the first counts the quotes of every byte range, and their
running sum says whether a range begins inside a quoted cell. A member of a zip archive can only be
read from its start, so there the archive's directory is split instead.

All quotes must be closed. For files with lines cut inside a quote, read line by line
(:mod:`isobar.sources.records`), where a cut affects its own line only.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from isobar.sources.archives import is_top_level_csv
from isobar.sources.files import _filesystem
from isobar.sources.records import parse_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 1 << 20
_ROWS = 5_000


def split_records(file: BinaryIO, at: int = 0, quoted: bool = False) -> Iterator[tuple[int, bytes]]:
    """Every record from here to the end of ``file``, with its offset, without the line break that ends it.

    ``at`` is the offset where reading begins, ``quoted`` whether that is inside a quoted cell.
    """
    held, start, inside = [], at, int(quoted)
    while chunk := file.read(_CHUNK):
        data = np.frombuffer(chunk, np.uint8)
        open_quotes = (np.cumsum(data == 0x22) + inside) & 1
        inside, done = int(open_quotes[-1]), 0
        for end in np.flatnonzero((data == 0x0A) & (open_quotes == 0)).tolist():
            held.append(chunk[done:end])
            yield start, b"".join(held)
            held, done = [], end + 1
            start = at + done
        held.append(chunk[done:])
        at += len(chunk)
    if rest := b"".join(held):
        yield start, rest


def _open(path: str) -> BinaryIO:
    filesystem, inner = _filesystem(path)
    return filesystem.open_input_file(inner)


def _count_quotes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        quotes = []
        for path, start, end in zip(pdf["path"], pdf["start"], pdf["end"]):
            with _open(path) as file:
                file.seek(start)
                quotes.append(sum(file.read(min(_CHUNK, end - k)).count(b'"') for k in range(start, end, _CHUNK)))
        yield pdf.assign(quotes=quotes)


def _read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records that begin in each range. The last one may end in a later range."""
    for pdf in batches:
        for path, start, end, before in zip(pdf["path"], pdf["start"], pdf["end"], pdf["before"]):
            rows = []
            with _open(path) as file:
                quoted, first = before % 2 == 1, max(start - 1, 0)
                if start:  # the byte before tells whether a record ends right there
                    file.seek(first)
                    quoted ^= file.read(1) == b'"'
                file.seek(first)
                records = split_records(file, first, quoted)
                if start:
                    next(records, None)
                for offset, record in records:
                    if offset >= end:
                        break
                    rows.append((path, offset, record.decode("utf-8", "replace")))
                    if len(rows) == _ROWS:
                        yield pd.DataFrame(rows, columns=["path", "offset", "line"])
                        rows = []
            yield pd.DataFrame(rows, columns=["path", "offset", "line"])


def quoted_records(spark: SparkSession, path: str, range_bytes: int = 1 << 26) -> DataFrame:
    """The records of all files at ``path`` as ``path, offset, line``, line breaks inside quotes kept.

    Each file is cut into ranges of ``range_bytes``, wherever that falls, and every range is a task's work.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", starts.alias("start")).select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    counted = ranges.repartition("path", "start").mapInPandas(_count_quotes, "path string, start bigint, end bigint, quotes bigint")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    known = counted.select("path", "start", "end", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))
    return known.repartition("path", "start").mapInPandas(_read_ranges, "path string, offset bigint, line string")


def read_quoted_files(spark: SparkSession, path: str, range_bytes: int = 1 << 26) -> DataFrame:
    """Scan station files into 125 string columns like ``read_observation_files``, with cells that span lines kept whole."""
    return parse_records(quoted_records(spark, path, range_bytes), keep=[])


class _Members(InputPartition):
    def __init__(self, members: list[tuple[int, str]]):
        self.members = members


class _MemberReader(DataSourceReader):
    def __init__(self, path: str, size: int):
        self.path, self.size = path, size

    def partitions(self) -> list[_Members]:
        """Runs of members of about ``partitionBytes`` when unpacked, from the archive's directory alone."""
        out, size = [], self.size
        with _open(self.path) as file, zipfile.ZipFile(file) as archive:
            for entry, info in enumerate(archive.infolist()):
                if not is_top_level_csv(info.filename):
                    continue
                if size >= self.size:
                    out.append(_Members([]))
                    size = 0
                out[-1].members.append((entry, info.filename))
                size += info.file_size
        return out or [_Members([])]

    def read(self, partition: _Members) -> Iterator[pa.RecordBatch]:
        names = ["entry", "member", "record_no", "line"]
        types = [pa.int32(), pa.string(), pa.int64(), pa.string()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        rows: list[tuple] = []
        with _open(self.path) as file, zipfile.ZipFile(file) as archive:
            for entry, name in partition.members:
                with archive.open(archive.infolist()[entry]) as member:
                    for k, (_, record) in enumerate(split_records(member), 1):
                        rows.append((entry, name, k, record.decode("utf-8", "replace")))
                        if len(rows) == _ROWS:
                            yield batch(rows)
                            rows = []
        if rows:
            yield batch(rows)


class ArchiveRecords(DataSource):
    """Records of the top-level ``.csv`` members of one zip archive, many tasks reading it side by side.

    ``spark.read.format("station_archive").load(path)`` after registering the class. Option
    ``partitionBytes``: unpacked size of the members that one task reads, 64 MB by default.
    A damaged archive stops the job.
    """

    @classmethod
    def name(cls) -> str:
        return "station_archive"

    def schema(self) -> str:
        return "entry int, member string, record_no bigint, line string"

    def reader(self, schema) -> DataSourceReader:
        return _MemberReader(self.options["path"], int(self.options.get("partitionBytes", 1 << 26)))


def archive_records(spark: SparkSession, path: str, partition_bytes: int = 1 << 26) -> DataFrame:
    """``entry, member, record_no, line`` of every record in the archive at ``path``; see :class:`ArchiveRecords`."""
    spark.dataSource.register(ArchiveRecords)
    return spark.read.format(ArchiveRecords.name()).option("partitionBytes", partition_bytes).load(path)
