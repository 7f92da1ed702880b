"""Downloading URL bodies on the executors.

Downloads have side effects (load on the remote server, a repeated action
fetches again), so URLs are made distinct with a native aggregate first, the
number of concurrent tasks is bounded by ``partitions``, and callers are
expected to write the result once rather than evaluate it repeatedly.
"""

from __future__ import annotations

import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from http.client import HTTPResponse, IncompleteRead

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.sources.files import put_file

# Ship this module's worker functions with each task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, content binary, error string"


def _rewrite(url: str, rewrites: Mapping[str, str]) -> str:
    for prefix, target in rewrites.items():
        if url.startswith(prefix):
            return target + url[len(prefix):]
    return url


def _fetch_batches(batches: Iterator[pd.DataFrame], timeout: float, rewrites: Mapping[str, str]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for url in pdf["url"]:
            try:
                with urllib.request.urlopen(_rewrite(url, rewrites), timeout=timeout) as resp:
                    status = getattr(resp, "status", None)
                    body = resp.read()
                if status is not None and not 200 <= status < 300:
                    out.append((url, None, f"HTTP {status}"))
                else:
                    out.append((url, body, None))
            except Exception as exc:
                out.append((url, None, f"{type(exc).__name__}: {exc}" or type(exc).__name__))
        yield pd.DataFrame(out, columns=["url", "content", "error"])


def fetch_urls(
    df: DataFrame,
    url: str = "url",
    timeout: float = 30.0,
    partitions: int | None = None,
    rewrites: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fetch the body of every distinct URL once, as ``url, content, error``.

    A failure never stops the job: ``content`` is NULL and ``error`` names the
    cause. ``partitions`` bounds how many downloads run at once (default: the
    cluster's default parallelism), to keep the load on the server in hand. ``rewrites`` maps URL prefixes to replacements (for a mirror or a
    local copy of a site) before fetching; the reported ``url`` is unchanged.
    """
    rewrites = dict(rewrites or {})
    distinct = df.select(F.col(url).alias("url")).where(F.col("url").isNotNull()).distinct()
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return distinct.repartition(n, "url").mapInPandas(
        lambda it: _fetch_batches(it, timeout, rewrites), FETCH_SCHEMA
    )


Get = Callable[[str], tuple[int, bytes | Iterable[bytes]]]
"""Answers a URL with its HTTP status and body, and raises if there is no answer.

A body comes whole or in pieces, which are then read one at a time, so that a large file is never held whole.
"""

PIECE = 1 << 20
"""Bytes of a body that are read at once."""
_HEADER = re.compile(rb'"?STATION"?[,\r]|"?STATION"?$')
_HEAD = 16
"""Bytes at the start of a record that tell whether it is blank or a header line."""


def _read(response: HTTPResponse) -> Iterator[bytes]:
    """The body in pieces. Raises if the connection ends before the announced length."""
    with response:
        while piece := response.read(PIECE):
            yield piece
        if missing := getattr(response, "length", None):
            raise IncompleteRead(b"", missing)


def http_get(url: str) -> tuple[int, Iterator[bytes]]:
    """Request ``url``. An error status such as 404 is an answer too."""
    try:
        response = urllib.request.urlopen(url, timeout=30)
        return response.status, _read(response)
    except urllib.error.HTTPError as exc:
        return exc.code, _read(exc)


class RecordCounter:
    """Counts the records of a station file that is read in pieces, cut anywhere."""

    def __init__(self):
        self._ended, self._quoted, self._head = 0, 0, b""

    def add(self, piece: bytes) -> None:
        """Go on with the next ``piece``."""
        for at in range(0, len(piece), PIECE):
            self._add(piece[at : at + PIECE])

    def _add(self, piece: bytes) -> None:
        data = np.frombuffer(piece, np.uint8)
        quoted = (np.cumsum(data == 0x22, dtype=np.uint32) + self._quoted) & 1
        start = 0
        for end in np.flatnonzero((data == 0x0A) & (quoted == 0)).tolist():
            self._head += piece[start : min(end, start + _HEAD)]
            self._ended += self._counts()
            self._head, start = b"", end + 1
        self._head = (self._head + piece[start : start + _HEAD])[:_HEAD]
        self._quoted = int(quoted[-1])

    def _counts(self) -> bool:
        return self._head not in (b"", b"\r") and not _HEADER.match(self._head)

    @property
    def records(self) -> int:
        """Records so far, without blank lines and header lines; line breaks inside quotes end none."""
        return self._ended + self._counts()


def count_records(data: bytes) -> int:
    """Records of a whole station file, as :class:`RecordCounter` counts them."""
    counter = RecordCounter()
    counter.add(data)
    return counter.records


class _BrokenBody(Exception):
    """The body of an answer ended with an error."""


def _pieces(body: bytes | Iterable[bytes]) -> Iterator[bytes]:
    try:
        yield from [body] if isinstance(body, bytes) else body
    except Exception as exc:
        raise _BrokenBody(f"{type(exc).__name__}: {exc}") from exc


def _counted(pieces: Iterable[bytes], counter: RecordCounter) -> Iterator[bytes]:
    for piece in pieces:
        counter.add(piece)
        yield piece


def _answer(get: Get, url: str) -> tuple[int | None, bytes | Iterable[bytes] | None, str | None]:
    try:
        status, body = get(url)
        return status, body, None if status == 200 else f"HTTP {status}"
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def _whole_answer(get: Get, url: str) -> tuple[int | None, bytes | None, str | None]:
    status, body, error = _answer(get, url)
    try:
        return status, None if body is None else b"".join(_pieces(body)), error
    except _BrokenBody as exc:
        return None, None, str(exc)


def request_urls(urls: DataFrame, get: Get = http_get, partitions: int = 8) -> DataFrame:
    """Request every row's ``url``: ``url, http_status, content, error``, one row for each.

    ``error`` says why there is no good answer; nothing stops the job. At most ``partitions`` requests run at once.
    """

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url in pdf["url"]:
                yield pd.DataFrame([(url, *_whole_answer(get, url))], columns=["url", "http_status", "content", "error"]).astype({"http_status": "Int32"})

    return urls.select("url").repartition(partitions).mapInPandas(answer, "url string, http_status int, content binary, error string")


def download_files(files: DataFrame, folder: str, get: Get = http_get, partitions: int = 8) -> DataFrame:
    """Download every row's ``file_url`` to ``folder/<path>`` when the result is evaluated.

    Returns ``path, http_status, error`` and ``records``, the records of the station file. A body
    goes piece by piece from the server to the folder, which all executors must reach, so it is neither shuffled nor held whole.
    """

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url, path in zip(pdf["file_url"], pdf["path"]):
                status, body, error = _answer(get, url)
                records = None
                if status == 200:
                    counter = RecordCounter()
                    try:
                        put_file(folder, path, _counted(_pieces(body), counter))
                        records = counter.records
                    except _BrokenBody as exc:
                        status, error = None, str(exc)
                rows.append((path, status, error, records))
            yield pd.DataFrame(rows, columns=["path", "http_status", "error", "records"]).astype({"http_status": "Int32", "records": "Int64"})

    return files.select("file_url", "path").repartition(partitions).mapInPandas(save, "path string, http_status int, error string, records bigint")
