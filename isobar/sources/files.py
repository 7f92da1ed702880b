"""Writing named byte contents as individual files from the executors."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _filesystem(folder: str):
    """``(filesystem, path)`` for a local path or a URI (``file://``, ``s3://``, ``gs://``, ``hdfs://``).

    Spark writes local URIs with a single slash, as in ``file:/data``; that works too.
    """
    from pyarrow import fs

    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


def put_file(folder: str, name: str, data: bytes | Iterable[bytes]) -> str:
    """Write ``data``, whole or in pieces, to ``folder/name`` through a temporary name, then rename it into place."""
    filesystem, root = _filesystem(folder)
    path = f"{root.rstrip('/')}/{name}"
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{path.rsplit('/', 1)[1]}.part"
    with filesystem.open_output_stream(tmp) as fh:
        for piece in [data] if isinstance(data, bytes) else data:
            fh.write(piece)
    filesystem.move(tmp, path)
    return path


def _write(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = [(name, put_file(folder, name, bytes(content)), len(content)) for name, content in zip(pdf["name"], pdf["content"])]
        yield pd.DataFrame(out, columns=["name", "path", "bytes"])


def write_files(df: DataFrame, folder: str, name: str = "name", content: str = "content") -> DataFrame:
    """Write each row's ``content`` to ``folder/<name>``; returns ``name, path, bytes``.

    ``folder`` is a path or URI every executor can reach (shared storage).
    Files are written under a temporary name and renamed, so a retried task
    replaces a file with identical bytes. Writing happens when the result is
    evaluated.
    """
    src = df.select(F.col(name).alias("name"), F.col(content).cast("binary").alias("content"))
    return src.mapInPandas(lambda it: _write(it, folder), "name string, path string, bytes bigint")


def joined_text(lines: DataFrame, key: str, order: str, line: str, sep: str = "\n") -> DataFrame:
    """One row per ``key`` with its lines joined by ``sep`` in ``order`` (one file's text)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(line).alias("l"))))
    return lines.groupBy(key).agg(F.array_join(F.transform(ordered, lambda x: x["l"]), sep).alias("text"))
