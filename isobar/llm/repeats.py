"""Remove long passages that occur more than once in a corpus, at any position in any text.

This is prefix doubling with fingerprints as ranks: positions are ranked by the string
that starts there, ranks are refined at growing lengths, and a position drops out once
its rank is unique. Two things keep it within the size of the input. The first round
ranks only anchors: of each run of neighbouring strings the one with the least hash, a
choice that depends on the text alone, so equal passages have equal anchors. The later
rounds rank blocks of neighbouring positions at once and single positions only where a
block is repeated in part. Positions are those of bytes or of words; a word then stands
in the string as its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import key_filter, materialize, may_hold, passes, slices
from isobar.llm.text import Hasher, text_bytes, word_spans
from isobar.sources.tables import read_table

LENGTH = 400
BLOCKS = (64, 8, 1)
"""Neighbouring positions ranked at once, round after round."""
SLICE_BYTES = 1 << 18
"""Bytes of text that a task ranks at once. Its arrays take about a hundred times as much."""
_AT = np.uint64((1 << 31) - 1)


def units(texts: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes or word hashes of all texts end to end, where each text starts among them, the byte where each of them starts, and where each text does."""
    data, offsets = text_bytes(texts)
    if not words:
        return data, offsets, np.empty(0, np.int64), offsets
    starts, ends, first = word_spans(data, offsets)
    return Hasher(data)(starts, ends), first, np.append(starts, len(data)), offsets


def window(length: int) -> int:
    """Over how many neighbouring strings of ``length`` bytes an anchor is chosen: a power of two, up to a third of the length."""
    return max(1 << (length // 3).bit_length() - 1, 1)


def block_sizes(length: int) -> tuple[int, ...]:
    """The sizes of ``BLOCKS`` that fit into a window."""
    return tuple(size for size in BLOCKS if size <= window(length))


class Passages:
    """The strings of ``length`` bytes or words in a buffer of texts, by anchor, block and position."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.hasher, self.length = Hasher(data), length
        self.window = window(length)
        self.inside = np.ones(max(len(data) - length + 1, 0), bool)
        for end in offsets[1:-1]:
            self.inside[max(end - length + 1, 0) : end] = False
        self.first = offsets
        best = self.hasher.windows(length - self.window + 1) & ~_AT
        best |= np.arange(len(best), dtype=np.uint64)
        step = 1
        while step < self.window:
            best = np.minimum(best[:-step], best[step:])
            step *= 2
        self.starts = np.flatnonzero(self.inside)
        self.anchor_of = (best[: len(self.inside)][self.inside] & _AT).astype(np.int64)

    def anchors(self) -> np.ndarray:
        """Ranks of all anchors."""
        at, self.back = np.unique(self.anchor_of, return_inverse=True)
        return self.hasher(at, at + self.length - self.window + 1)

    def keep(self, chosen: np.ndarray) -> None:
        """Go on with the strings of the chosen anchors or blocks only."""
        chosen = chosen[self.back]
        self.starts, self.anchor_of = self.starts[chosen], self.anchor_of[chosen]

    def blocks(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First position of each block of ``size`` strings, the rank of what they share and of all they cover (0 if that crosses texts)."""
        at, self.back = np.unique(self.anchor_of - (self.anchor_of - self.starts) // size * size - size + 1, return_inverse=True)
        ends = at + size - 1 + self.length
        text = np.searchsorted(self.first, at + size - 1, "right") - 1
        whole = (at >= self.first[text]) & (ends <= self.first[text + 1]) if len(at) else np.zeros(0, bool)
        share = self.hasher(at + size - 1, at + self.length)
        cover = np.zeros(len(at), np.uint64)
        cover[whole] = self.hasher(at[whole], ends[whole]) | np.uint64(1)
        return at, share, cover


def _counted(*keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Different rows of ``keys`` and how often each occurs."""
    if len(keys) == 1:
        found, n = np.unique(keys[0], return_counts=True)
        return [found], n
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    ordered = [k[order] for k in keys]
    new[1:] = np.any([k[1:] != k[:-1] for k in ordered], axis=0)
    return [k[new] for k in ordered], np.diff(np.append(np.flatnonzero(new), len(order)))


def _ranker(length: int, words: bool, anchors: Broadcast | None = None, partly: tuple[Broadcast, ...] = ()) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ranks and counts of anchors; given their filter, of the largest blocks; then of the next smaller ones in blocks repeated in part."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = Passages(*units(batch["text"], words)[:2], length)
            ranks = found.anchors()
            if anchors is None:
                keys, n = _counted(ranks)
            else:
                found.keep(passes(anchors.value, ranks))
                for size, table in zip(block_sizes(length), partly):
                    found.keep(passes(table.value, found.blocks(size)[1]))
                keys, n = _counted(*found.blocks(block_sizes(length)[len(partly)])[1:])
            yield pa.record_batch([*(pa.array(k.view(np.int64)) for k in keys), pa.array(n, pa.int64())], names=["rank", "cover"][: len(keys)] + ["n"])

    return rank


def _finder(length: int, words: bool, anchors: Broadcast, partly: tuple[Broadcast, ...], known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            data, first, places, offsets = units(batch["text"], words)
            found = Passages(data, first, length)
            found.keep(passes(anchors.value, found.anchors()))
            for k, size in enumerate(block_sizes(length)):
                starts, ranks, cover = found.blocks(size)
                maybe = passes(known.value, ranks) & (cover != 0)
                at, text = starts[maybe], np.searchsorted(first, starts[maybe], "right") - 1
                end = at + size - 1 + length
                if words:
                    at, end = np.where(at == first[text], offsets[text], places[at]), np.where(end == first[text + 1], offsets[text + 1], places[end])
                at, end = ((x - offsets[text]).astype(np.int32) for x in (at, end))
                yield pa.record_batch([batch["id"].take(pa.array(text)), pa.array(ranks[maybe].view(np.int64)), pa.array(at), pa.array(end)], names=["id", "rank", "start", "stop"])
                if k < len(partly):
                    found.keep(passes(partly[k].value, ranks))

    return find


def merge(spans: list[dict]) -> list[tuple[int, int]]:
    """The maximal runs that overlapping or touching spans cover."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`merge` for all rows of ``id, spans`` at once."""
    for batch in batches:
        spans = batch["spans"]
        text = np.repeat(np.arange(len(spans), dtype=np.int64) << 32, spans.value_lengths().to_numpy())
        start, stop = (text + x.to_numpy() for x in spans.flatten().flatten())
        order = np.argsort(start)
        start, reach = start[order], np.maximum.accumulate(stop[order])
        first = np.flatnonzero(np.append(np.ones(len(start[:1]), bool), start[1:] > reach[:-1]))
        start, stop = start[first], reach[np.append(first[1:], len(start))[: len(first)] - 1]
        offsets = np.searchsorted(start, np.arange(len(spans) + 1, dtype=np.int64) << 32).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (start, stop)], names=["start", "stop"])
        yield pa.record_batch([batch["id"], pa.ListArray.from_arrays(pa.array(offsets), runs)], names=["id", "spans"])


def repeated_spans(texts: DataFrame, length: int = LENGTH, words: bool = False) -> DataFrame:
    """Spans of all texts, in bytes, covered by strings of ``length`` bytes that also start elsewhere.

    With ``words``, ``length`` counts words, whatever white space parts them; a span then
    takes the white space after it along, and at the start of a text that before it.
    ``texts`` has ``text`` and its 64-bit hash ``id``. Equal texts have equal spans, so the
    result has one row per different text with any: ``id`` and its maximal ``spans`` in order.
    """
    share = texts.sparkSession.sparkContext.broadcast

    def ranks(schema: str, *filters) -> DataFrame:
        return texts.select("text").mapInArrow(_ranker(length, words, *filters), schema)

    once = ranks("rank long, n long").groupBy("rank").agg(F.sum("n").alias("n")).filter("n > 1").select("rank")
    anchors = share(key_filter(materialize(once, "repeats-anchors")))
    known, partly = None, ()
    for size in block_sizes(length):
        blocks = ranks("rank long, cover long, n long", anchors, partly).groupBy("rank").agg(F.sum("n").alias("n"), F.min("cover").alias("low"), F.max("cover").alias("high")).filter("n > 1")
        blocks = materialize(blocks.select("rank", (F.col("low").eqNullSafe(F.col("high")) & (F.col("low") != 0)).alias("whole")), "repeats-blocks")
        whole = blocks.filter("whole").select("rank")
        known = whole if known is None else known.unionByName(whole)
        if size > 1:
            partly += (share(key_filter(blocks.filter("not whole").select("rank"))),)
    found = texts.select("id", "text").mapInArrow(_finder(length, words, anchors, partly, share(key_filter(known))), "id long, rank long, start int, stop int")
    found = materialize(found, "repeats-found").join(known, "rank")
    spans = found.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return materialize(spans.mapInArrow(_merge_all, "id long, spans array<struct<start:int,stop:int>>"), "repeats-spans")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["repeats_text"].to_pylist(), batch["repeats_spans"].to_pylist()):
            data, kept, at, runs = (text or "").encode(), [], 0, merge(spans)
            for start, stop in runs:
                kept.append(data[at:start])
                at = stop
            kept.append(data[at:])
            rows.append((b"".join(kept), sum(b - a for a, b in runs), len(runs)))
        text, removed, spans = zip(*rows) if rows else ((), (), ())
        others = [c for c in batch.schema.names if c not in ("repeats_text", "repeats_spans")]
        yield pa.record_batch([*(batch[c] for c in others), pa.array(text, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=[*others, "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Every row of ``docs`` with the bytes that remain of its text.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else,
    in the same text or another; what counts is the input, so no copy of a passage
    stays. Given ``words``, runs of so many words go by the same rule, however short they
    are. Texts are UTF-8 bytes, null counts as empty, and shorter texts stay whole.
    Returns the columns of ``docs`` as ``kept_0``, ``kept_1`` and so on (the text
    left out), then ``kept`` (binary), ``n_removed`` and ``n_spans``. Only texts with a
    repeated passage are shuffled.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.select(key.alias("id"), "text")
    spans = repeated_spans(texts, length)
    if words:
        both = spans.unionByName(repeated_spans(texts, words, words=True))
        spans = materialize(both.groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeats-both")
    has_spans = may_hold(key_filter(spans.select("id")))
    columns = [c for c in docs.columns if c != "text"]
    plain = [f"kept_{k}" for k in range(len(columns))]
    rows = docs.select(*(F.col(c).alias(k) for c, k in zip(columns, plain)), F.col("text").alias("repeats_text"), key.alias("repeats_id")).withColumn("repeats_maybe", has_spans(F.col("repeats_id")))
    free = rows.filter("not repeats_maybe").select(*plain, F.encode(F.coalesce("repeats_text", F.lit("")), "UTF-8").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    hit = rows.filter("repeats_maybe").join(spans.select(F.col("id").alias("repeats_id"), F.col("spans").alias("repeats_spans")), "repeats_id", "left")
    hit = hit.withColumn("repeats_spans", F.coalesce("repeats_spans", F.array().cast("array<struct<start:int,stop:int>>"))).select(*plain, "repeats_text", "repeats_spans")
    schema = ", ".join([*(f"{k} {docs.schema[c].dataType.simpleString()}" for c, k in zip(columns, plain)), "kept binary", "n_removed long", "n_spans long"])
    return free.unionByName(materialize(hit.mapInArrow(_cut, schema), "repeats-cut"))


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``; texts with nothing left go.

    Where a cut falls inside a character, its remaining bytes read as U+FFFD. Null and
    empty texts stay, as empty ones.
    """
    cut = remove_repeats(docs, length, words).filter("n_removed = 0 or octet_length(kept) > 0")
    names = [c for c in docs.columns if c != "text"]
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.select(*(F.col(f"kept_{names.index(c)}").alias(c) if c != "text" else text.alias("text") for c in docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of all documents without passages of 400 bytes that occur twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeats(docs)
    return cut.select(F.col("kept_0").alias("doc_id"), (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
