"""Helpers shared by the corpus operators: tables on shared storage and key filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.session import fresh_output_dir

FILTER_BITS = 1 << 27
"""Upper bound of a key filter: 2**27 bits, 16 MB once packed."""

BATCH_BYTES = 4 << 20
"""Bytes of rows that go to Python at once; a larger row goes alone."""


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let jobs in this block send rows to Python in batches of ``BATCH_BYTES``.

    Spark's own limit counts mostly rows, so the memory of a batch would grow with the length of the texts.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder on shared storage and read it back.

    This cuts the lineage: a lost executor costs no recomputation, and several
    readers share one run of the work.
    """
    path = fresh_output_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_small(df: DataFrame, rows: int = 10_000) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``rows`` rows, else leave the join to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def word_size(text) -> F.Column:
    """Number of words (runs free of ASCII white space) in a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def key_filter(keys: DataFrame) -> np.ndarray:
    """A one-hash Bloom filter over the single long column of ``keys``.

    Spark ORs the bits; at most ``FILTER_BITS`` of them reach the driver, however
    many keys there are. A full filter lets more rows pass, so callers follow it
    with an exact join. Keys must already be well mixed hashes.
    """
    name = keys.columns[0]
    n = keys.count()
    bits = 1 << 16
    while bits < min(16 * n, FILTER_BITS):
        bits *= 2
    slot = F.col(name).bitwiseAND(F.lit(bits - 1))
    words = keys.select(slot.alias("slot")).selectExpr("cast(slot >> 5 AS int) AS word", "1L << cast(slot & 31 AS int) AS bit")
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(bits // 32, np.uint32)
    out[table["word"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    return out


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (64-bit) may be in the filter ``table``."""
    slot = keys.view(np.uint64) & np.uint64(32 * len(table) - 1)
    return (table[(slot >> np.uint64(5)).astype(np.int64)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def may_hold(table: np.ndarray) -> Callable[[Column], Column]:
    """The filter ``table`` as a function on columns of 64-bit hashes. Only the hashes go to Python."""

    def check(keys: pa.Array) -> pa.Array:
        return pa.array(passes(table, keys.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(check, "boolean")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text; a longer text comes alone.

    At the end unused memory goes back to the system, as the worker may wait for its next task for long.
    """
    batch = None
    for batch in batches:
        sizes = pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right"))
            stop = max(stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop
    del batch
    pa.default_memory_pool().release_unused()
