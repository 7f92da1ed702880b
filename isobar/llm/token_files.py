"""Write a tokenized corpus as compressed files of token ids, and read it back.

A file holds a header (magic, number of documents, ids, blocks and words, and the length
of the document table), the table (deflated: for each document whether it has an id, the
id, and its number of tokens), the size in words and the CRC-32 of every block, and the
blocks as :mod:`isobar.llm.id_coder` writes them. All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.common import materialize, slices
from isobar.llm.id_coder import decode, encode
from isobar.session import fresh_output_dir
from isobar.sources.tables import read_table

MAGIC = b"ISOTOK01"
_HEADER = "<8s5Q"
FILE_IDS = 8 << 20
"""A file is closed once it holds this many ids."""
_CACHED = 500_000


def pack(doc_ids: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    """The content of one file."""
    words, blocks = encode(ids)
    known = np.array([d is not None for d in doc_ids], np.uint8)
    table = zlib.compress(known.tobytes() + np.array([d or 0 for d in doc_ids], "<i8").tobytes() + np.array(sizes, "<i8").tobytes())
    ends = np.cumsum(blocks)
    sums = [zlib.crc32(words[e - n : e].astype("<u4")) for e, n in zip(ends, blocks)]
    header = struct.pack(_HEADER, MAGIC, len(sizes), len(ids), len(blocks), len(words), len(table))
    return b"".join([header, table, blocks.astype("<u4").tobytes(), np.array(sums, "<u4").tobytes(), words.astype("<u4").tobytes()])


def unpack(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, numbers of tokens and all token ids of a file; raises ValueError if a block is damaged."""
    magic, docs, n, count, size, table_size = struct.unpack_from(_HEADER, content)
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    at = struct.calcsize(_HEADER)
    table = zlib.decompress(content[at : at + table_size])
    numbers = np.frombuffer(table, "<i8", offset=docs)
    doc_ids = [int(d) if known else None for known, d in zip(table[:docs], numbers[:docs])]
    at += table_size
    blocks, sums = np.frombuffer(content, "<u4", count, at).astype(np.int64), np.frombuffer(content, "<u4", count, at + 4 * count)
    words = np.frombuffer(content, "<u4", size, at + 8 * count)
    ends = np.cumsum(blocks)
    for k in range(count):
        if zlib.crc32(words[ends[k] - blocks[k] : ends[k]]) != sums[k]:
            raise ValueError(f"block {k} is damaged")
    return doc_ids, numbers[docs:], decode(words, blocks, n)


def segments(text: str) -> list[str]:
    """Cut a text before spaces that follow other characters: no token of a byte-level BPE crosses there."""
    if "\0" in text or re.search(r"\s ", text):
        return re.split(r"(?<=\S)(?= )", text)
    return text.replace(" ", "\0 ").split("\0")


class TextEncoder:
    """Encodes texts with a tokenizer file, each different segment once."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(tokenizer), {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 16-bit numbers."""
        if len(self.known) > _CACHED:
            self.known.clear()
        cut = [segments(t) for t in texts]
        new = list({s for part in cut for s in part}.difference(self.known))
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            for s, e in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[s] = np.array(e.ids, "<u2").tobytes()
        return [b"".join(map(self.known.__getitem__, part)) for part in cut]


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), os.path.abspath(folder))


def _writer(tokenizer: str, folder: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = TextEncoder(tokenizer), np.array([end_id], "<u2").tobytes()
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        part, count = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            path = f"{root}/ids-{part:06d}-{count:04d}-{uuid.uuid4().hex}"
            ids = np.frombuffer(b"".join(held), "<u2")
            with filesystem.open_output_stream(path) as out:
                out.write(pack(doc_ids, [len(h) // 2 for h in held], ids))
            row = pa.record_batch([pa.array([part], pa.int32()), pa.array([count], pa.int32()), pa.array([path]), pa.array([len(ids)], pa.int64())], names=["part", "number", "path", "n_ids"])
            doc_ids.clear()
            held.clear()
            return row

        size = 0
        for batch in slices(batches, "text", 1 << 20):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder([t or "" for t in batch["text"].to_pylist()])):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 2
            if size >= FILE_IDS:
                yield close()
                count, size = count + 1, 0
        if held:
            yield close()

    return write


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode all whole texts and write their ids in ascending ``doc_id`` order, null first.

    ``tokenizer``: the JSON content of a byte-level BPE with ids below 65,536. ``end_id``
    follows every document; a null text has no other id. ``folder`` is a path or URI that
    all executors reach. Returns the files in order (``part``, ``number``) with ``path``
    and ``n_ids``. A retried task writes files of its own, and only those of the attempt
    that counts are in the result.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(_writer(tokenizer, folder, end_id), "part int, number int, path string, n_ids long"), "token-manifest")


def _reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _filesystem(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with filesystem.open_input_stream(path) as content:
                    doc_ids, sizes, ids = unpack(content.read())
                ends, data = np.cumsum(sizes), ids.astype("<u4")
                sums = [zlib.crc32(data[e - n : e]) for e, n in zip(ends, sizes)]
                lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends)), pa.array(ids.astype(np.int32))).cast(pa.list_(pa.int32()))
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64()), lists], names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return read


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the given files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``files`` is what :func:`write_token_files` returned for ``folder``.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return starts.repartition(max(files.count(), 1), "path").mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize all documents into files of ids, and report each document as the files give it back.

    ``tokenizer`` is the path of the tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as source:
        content = source.read()
    folder = fresh_output_dir(spark, "token-files")
    files = write_token_files(read_table(spark, tables_dir, "documents"), content, folder)
    return read_token_files(files, folder).drop("ids")
