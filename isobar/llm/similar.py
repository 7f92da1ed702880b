"""Join texts whose word n-grams have a high Jaccard similarity, and group near duplicates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import key_filter, materialize, passes, slices
from isobar.llm.components import components
from isobar.llm.text import Hasher, mix, shingles, text_bytes, word_spans
from isobar.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 20, 5
"""Texts of similarity 0.8 share none of 20 bands of 5 values with probability 0.0004; of 0.9, 1e-8."""
TOLERANCE = 1e-4
"""A pair is dropped once its similarity reaches the threshold with a lower probability than this."""
STEP = 10
BLOCK = 512
BLOCK_GRAMS = 1 << 20


def text_grams(data: np.ndarray, offsets: np.ndarray, length: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and where each text's begin.

    A text of fewer than ``length`` words has one n-gram, all its words; one without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = Hasher(data)(starts, ends)
    found, inside = shingles(words, first, length)
    n = np.diff(first)
    of = np.repeat(np.arange(len(n)), n)[: len(found)][inside]
    found = found[inside]
    short = np.flatnonzero((n > 0) & (n < length))
    if len(short):
        whole = [mix(words[first[k] : first[k + 1]] * np.arange(3, 2 * n[k] + 3, 2, dtype=np.uint64)).sum(dtype=np.uint64) for k in short]
        found, of = np.concatenate([found, np.array(whole, np.uint64)]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        found, of = found[order], of[order]
    return found, np.searchsorted(of, np.arange(len(n) + 1))


def signatures(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values: one row for each text that has n-grams, ``BANDS * ROWS`` columns."""
    at = first[:-1][np.diff(first) > 0]
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(at), len(factors)), np.uint32)
    for k, factor in enumerate(factors):
        values = ((grams ^ (factor >> np.uint64(7))) * factor >> np.uint64(32)).astype(np.uint32)
        out[:, k] = np.minimum.reduceat(values, at) if len(at) else 0
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 19):
        grams, first = text_grams(*text_bytes(batch["text"]))
        has = np.diff(first) > 0
        values = np.zeros((len(batch), BANDS * ROWS), np.uint32)
        values[has] = signatures(grams, first)
        signed = pa.array([r.tobytes() for r in values], pa.binary())
        yield pa.record_batch([batch["id"], batch["doc_id"], pa.compute.if_else(pa.array(has), signed, None)], names=["id", "doc_id", "signature"])


def _list_grams(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(wanted, batch["id"].to_numpy())))
            for part in slices(iter([batch]), "text", 1 << 19):
                grams, first = text_grams(*text_bytes(part["text"]))
                sets = [np.unique(g).tobytes() for g in np.split(grams, first[1:-1])]
                yield pa.record_batch([part["id"], part["doc_id"], pa.array(sets, pa.binary())], names=["id", "doc_id", "grams"])

    return grams_of


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(len(batch), BANDS, ROWS)
        keys = np.full((len(batch), BANDS), 0, np.uint64)
        for k in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
        band = np.tile(np.arange(BANDS, dtype=np.int32), len(batch))
        yield pa.record_batch([batch["id"].take(pa.array(np.repeat(np.arange(len(batch)), BANDS))), pa.array(band), pa.array(keys.ravel().view(np.int64))], names=["id", "band", "key"])


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal MinHash values, of ``compared``, that leave a pair a chance.

    With a uniform prior, the similarity after m matches of n has a beta posterior; the
    probability that it reaches the threshold t is that of at most m successes in n + 1
    trials of probability t.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def shared_grams(sets: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set with each of ``other``, exact, by blocked matrix products."""
    sizes = [len(x) for x in sets + other]
    _, column, seen = np.unique(np.concatenate(sets + other), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    common = seen[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(other)), np.int64)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        table = np.zeros((len(sizes), width), np.float32)
        table[row[lo:hi], column[lo:hi] - at] = 1
        out += (table[: len(sets)] @ table[len(sets) :].T).astype(np.int64)
    return out


def _verifier(threshold: float) -> Callable[[pa.Table], pa.Table]:
    least = {n: least_matches(n, threshold) for n in range(STEP, BANDS * ROWS + 1, STEP)}

    def verify(rows: pa.Table) -> pa.Table:
        """Links among the texts of one block, or between those of two."""
        ids, side = rows["id"].to_numpy(), rows["side"].to_numpy()
        order = np.lexsort((ids, side))
        ids, side = ids[order], side[order]
        band = rows["band"][0].as_py()
        table = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)[order]
        n = int((side == 0).sum())
        if rows["i"][0] == rows["j"][0]:
            a, b = np.triu_indices(len(ids), 1)
        else:
            a, b = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n, len(ids)), indexing="ij"))
        for k in range(band):
            part = table[:, k * ROWS : (k + 1) * ROWS]
            new = ~(part[a] == part[b]).all(1)
            a, b = a[new], b[new]
        matches = np.zeros(len(a), np.int32)
        for at in range(0, table.shape[1], STEP):
            part = table[:, at : at + STEP]
            matches += (part[a] == part[b]).sum(1, dtype=np.int32)
            alive = matches >= least[at + STEP]
            a, b, matches = a[alive], b[alive], matches[alive]
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(a):
            blobs = rows["grams"].to_pylist()
            sets = [np.frombuffer(blobs[k], np.uint64) for k in order]
            ua, xa = np.unique(a, return_inverse=True)
            ub, xb = np.unique(b, return_inverse=True)
            both = shared_grams([sets[k] for k in ua], [sets[k] for k in ub])[xa, xb]
            sizes = np.array([len(s) for s in sets])
            near = both >= threshold * (sizes[a] + sizes[b] - both) - 1e-9
            a, b = a[near], b[near]
            links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            while True:
                low = np.minimum(roots[a], roots[b])
                new = roots.copy()
                np.minimum.at(new, a, low)
                np.minimum.at(new, b, low)
                new = new[new]
                if (new == roots).all():
                    break
                roots = new
        found = links > 0
        return pa.table({"a": pa.array(ids[found], pa.int64()), "b": pa.array(ids[roots[found]], pa.int64()), "links": pa.array(links[found], pa.int64())})

    return verify


def similar_texts(docs: DataFrame, signed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """All links between different texts of similarity ``threshold`` or more, counted and gathered by block.

    ``signed`` has one row per different text: its hash ``id``, a ``doc_id`` that holds it
    and its MinHash ``signature``; ``docs`` has ``id``, ``doc_id`` and ``text``. Texts that
    agree in a band of the signature are candidates; only their word runs are listed.
    Each pair compares its values ten at a time and drops out when the posterior
    probability of reaching the threshold falls below the tolerance; the Jaccard
    similarity of the others is computed exactly. A pair counts in the first band it
    shares. Pairs are made inside blocks of some hundred texts and never written out, so
    a group of thousands of near duplicates costs rows in proportion to its size.
    Returns for each text and block with links: ``a`` the text, ``b`` the smallest text
    it is joined to within the block, ``links`` the number of its links there.
    """
    banded = materialize(signed.select("id", "signature").filter("signature is not null").mapInArrow(_bands, "id long, band int, key long"), "similar-bands")
    buckets = banded.groupBy("band", "key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).filter("n > 1")
    buckets = buckets.groupBy("n", "members").agg(F.min(F.struct("band", "key")).alias("first")).select("first.band", "first.key")
    members = materialize(banded.join(materialize(buckets, "similar-buckets"), ["band", "key"]), "similar-members")
    wanted = materialize(members.select("id").distinct().join(signed, "id"), "similar-wanted")
    grams = docs.select("id", "doc_id", "text").mapInArrow(_list_grams(key_filter(wanted.select("id"))), "id long, doc_id long, grams binary")
    grams = grams.withColumnRenamed("doc_id", "of").join(wanted, "id").filter(F.col("of").eqNullSafe(F.col("doc_id")))
    grams = materialize(grams.select("id", "signature", "grams").dropDuplicates(["id"]), "similar-grams")
    sized = members.join(grams.select("id", (F.octet_length("grams") / 8).alias("size")), "id")
    blocks = sized.groupBy("band", "key").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    blocked = members.join(materialize(blocks, "similar-blocks"), ["band", "key"]).withColumn("own", F.pmod(F.xxhash64("id", "band"), "blocks").cast("int"))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"), "id"
    )
    return blocked.join(grams, "id").groupBy("band", "key", "i", "j").applyInArrow(_verifier(threshold), "a long, b long, links long")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The near-duplicate class of every document.

    Equal texts, and texts whose sets of five-word runs have a Jaccard similarity of
    ``threshold`` or more, are linked; a class holds all that links join. Texts are told
    apart by a 64-bit hash. Null and empty texts are equal to each other, and texts
    without words link to nothing else. Returns for every row ``doc_id``, ``class_id``
    (the smallest ``doc_id`` of its class), ``n_links`` (different texts similar to its
    own) and ``n_copies`` (other rows with an equal text).
    """
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("id"), "doc_id", "text")
    signed = materialize(texts.mapInArrow(_sign, "id long, doc_id long, signature binary"), "similar-signatures")
    firsts = materialize(signed.groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.count("*").alias("n")), "similar-texts")
    found = materialize(similar_texts(texts, firsts.select("id", "doc_id", "signature"), threshold), "similar-links")
    roots = components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = firsts.select("id", "doc_id", "n").join(roots, F.col("id") == F.col("node"), "left").join(links, F.col("id") == F.col("a"), "left")
    classes = materialize(classes.select("id", "doc_id", F.coalesce("root", "id").alias("root"), F.coalesce("links", F.lit(0)).alias("n_links"), (F.col("n") - 1).alias("n_copies")), "similar-roots")
    smallest = materialize(classes.groupBy("root").agg(F.min("doc_id").alias("class_id")), "similar-smallest")
    classes = materialize(classes.drop("doc_id").join(smallest, "root"), "similar-classes")
    return signed.select("id", "doc_id").join(classes, "id").select("doc_id", "class_id", "n_links", "n_copies")


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Exactly one row of ``docs`` for each near-duplicate class: the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so repeated rows, copies without a
    ``doc_id`` and different texts under one ``doc_id`` are each judged by their text.
    The number also decides among equal ids; rows without an id come last.
    """
    plain = [f"kept_{k}" for k in range(len(docs.columns))]
    rows = docs.select(*(F.col(c).alias(k) for c, k in zip(docs.columns, plain)), F.monotonically_increasing_id().alias("number"))
    rows = materialize(rows, "similar-rows")
    doc_id, text = (F.col(plain[docs.columns.index(c)]) for c in ("doc_id", "text"))
    classes = near_duplicates(rows.select(F.col("number").alias("doc_id"), text.alias("text")), threshold).select(F.col("doc_id").alias("number"), "class_id")
    place = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "number")
    members = materialize(classes.join(rows.select("number", place.alias("place")), "number"), "similar-places")
    firsts = members.groupBy("class_id").agg(F.min("place").alias("first")).select("first.number")
    gone = materialize(members.join(firsts, "number", "left_anti").select("number"), "similar-gone")
    return rows.join(gone, "number", "left_anti").select(*(F.col(k).alias(c) for c, k in zip(docs.columns, plain)))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word runs, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
