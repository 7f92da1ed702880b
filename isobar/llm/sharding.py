"""Split a corpus into shards of nearly equal bytes, keeping equal texts together."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.common import materialize, use_small
from isobar.sources.tables import read_table

GROUP = 1024
"""Partial partitions that one task combines."""


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions by the Karmarkar-Karp rule.

    ``parts``: one row per partial partition, one column per shard, the bytes it puts
    there. The two with the largest spread are joined, the largest column of one with
    the smallest of the other, until one is left. Returns that one's bytes and, for
    each row of ``parts``, the column of the result that each of its columns went to.
    """
    n, shards = parts.shape
    start = np.argsort(-parts, axis=1, kind="stable")
    sums = [row[o].tolist() for row, o in zip(parts, start)]
    heap = [(s[-1] - s[0], i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joins = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        joined = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        order = sorted(range(shards), key=lambda k: -joined[k])
        sums.append([joined[k] for k in order])
        joins.append((a, b, order))
        heapq.heappush(heap, (sums[-1][-1] - sums[-1][0], len(sums) - 1))
    goes: list = [None] * len(sums)
    goes[-1] = list(range(shards))
    for k in range(len(joins) - 1, -1, -1):
        a, b, order = joins[k]
        ga, here = [0] * shards, goes[n + k]
        for new, old in enumerate(order):
            ga[old] = here[new]
        goes[a], goes[b] = ga, ga[::-1]
    out = np.empty((n, shards), np.int64)
    np.put_along_axis(out, start, np.array(goes[:n], np.int64).reshape(n, shards), axis=1)
    return np.array(sums[-1], np.int64), out


def _combine(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        sums, goes = difference(np.array(rows["sums"].tolist(), np.int64).reshape(len(rows), shards))
        return pd.DataFrame({"part": rows["part"], "box": rows["box"], "goes": list(goes), "total": [sums] + [None] * (len(rows) - 1)})

    return combine


def balanced_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign indivisible groups to shards by distributed differencing.

    ``groups``: a unique long ``part`` and its ``size``. Tasks reduce some thousand
    partial partitions each to one; those are combined in turn until a single one is
    left, and every group then follows the moves of the partitions it went into.
    Returns ``part`` and ``shard``.
    """
    n, level = groups.count(), 0
    parts = groups.select("part", F.array(F.col("size"), *[F.lit(0).cast("long")] * (shards - 1)).alias("sums"))
    steps = []
    while True:
        boxes = max(1, -(-n // GROUP))
        boxed = parts.withColumn("box", F.pmod(F.xxhash64("part", F.lit(level)), F.lit(boxes)))
        done = materialize(
            boxed.groupBy("box").applyInPandas(_combine(shards), "part long, box long, goes array<long>, total array<long>"), "shard-moves"
        )
        steps.append(done)
        if boxes == 1:
            break
        parts = done.filter(F.col("total").isNotNull()).select(F.col("box").alias("part"), F.col("total").alias("sums"))
        n, level = boxes, level + 1
    moves = steps.pop().select("part", "goes")
    while steps:
        above = moves.select(F.col("part").alias("box"), F.col("goes").alias("then"))
        moves = steps.pop().join(above, "box").select("part", F.transform("goes", lambda k: F.element_at("then", (k + 1).cast("int"))).alias("goes"))
    return moves.select("part", F.element_at("goes", 1).cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document; shards differ little in bytes, and equal texts share a shard.

    A document's size is the UTF-8 length of its text plus 1; a null text counts as
    empty. A group of equal texts larger than an even share makes its shard larger.
    Slots count the documents of a shard from 0 without gaps. Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` and ``slot``, one row per input row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialize(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(F.md5(text)).alias("part")),
        "shard-sizes",
    )
    groups = materialize(sized.groupBy("part").agg(F.sum("size").alias("size")), "shard-groups")
    placed = sized.join(materialize(balanced_shards(groups, shards), "shard-places"), "part")
    cells = max(1, -(-sized.count() // 1000))
    placed = materialize(placed.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells))).drop("part"), "shard-documents")
    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return placed.withColumn("slot", F.row_number().over(inside) - 1).join(use_small(starts), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into shards 0 to 7 of nearly equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
