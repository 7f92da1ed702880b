"""Character n-gram models with modified Kneser-Ney smoothing, counted by Spark over whole corpora.

Characters fall into 64 classes: lower-case letters one by one; upper-case letters,
digits and line breaks as one class each; ASCII marks in 13 classes; the bytes of other
characters in 22. A 4-gram is so a number below 2**24, which is its own collision-free
hash. A model has at most 2**24 of them (128 MB), whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.common import materialize, slices
from isobar.llm.text import text_bytes

ORDER = 4
_BITS = 6
START = 0
"""The class of line breaks; texts start as if after one."""


def _classes() -> np.ndarray:
    out = np.zeros(256, np.uint32)
    out[:128] = 41
    for k in range(26):
        out[ord("a") + k] = 1 + k
        out[ord("A") + k] = 27
    out[ord("0") : ord("9") + 1] = 28
    out[[0x09, 0x20]] = 29
    out[[0x0A, 0x0B, 0x0C, 0x0D]] = START
    for k, marks in enumerate((".", ",", "!?", ":;", "'\"`", "()[]{}", "-_", "#*", "$%&", "|", "/\\", "<>=+~^@")):
        out[[ord(c) for c in marks]] = 30 + k
    high = np.arange(128, 256)
    out[128:192] = 42 + high[:64] % 16
    out[192:256] = 58 + high[64:] % 6
    return out


_CLASS = _classes()


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte of the texts, the 4-gram of classes that ends there."""
    classes = _CLASS[data]
    out = classes.copy()
    for k in range(1, ORDER):
        earlier = np.full(len(classes), START, np.uint32)
        earlier[k:] = classes[:-k] if len(classes) > k else classes[:0]
        for j in range(k):
            at = offsets[:-1] + j
            at = at[at < offsets[1:]]
            earlier[at] = START
        out |= earlier << np.uint32(_BITS * k)
    return out


def _counter(texts: str, label: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        labels: dict[str, int] = {}

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, counts = (np.concatenate(x) for x in zip(*held))
            keys, at = np.unique(keys, return_inverse=True)
            return keys, np.bincount(at, counts).astype(np.int64)

        for batch in slices(batches, texts, 1 << 19):
            data, offsets = text_bytes(batch[texts])
            if not len(data):
                continue
            of = np.array([labels.setdefault(x, len(labels)) for x in batch[label].to_pylist()], np.uint64)
            found = grams(data, offsets)
            if of.min() == of.max():
                keys, counts = np.unique(found, return_counts=True)
                keys = keys | (of[0] << np.uint64(24))
            else:
                keys, counts = np.unique(found | np.repeat(of << np.uint64(24), np.diff(offsets)), return_counts=True)
            held.append((keys.astype(np.uint64), counts))
            if sum(len(k) for k, _ in held) > 1_500_000:
                held[:] = [merged()]
        if held:
            names = pa.array(list(labels))
            keys, counts = merged()
            for at in range(0, len(keys), 100_000):
                k = keys[at : at + 100_000]
                yield pa.record_batch([names.take(pa.array((k >> np.uint64(24)).astype(np.int64))), pa.array((k & np.uint64(0xFFFFFF)).astype(np.int32)), pa.array(counts[at : at + 100_000])], names=["label", "gram", "n"])

    return count


def count_grams(docs: DataFrame, texts: str, label: str) -> DataFrame:
    """Count the 4-grams of all whole texts by label: ``label``, ``gram``, ``n``."""
    counted = docs.select(F.coalesce(F.col(label).cast("string"), F.lit("")).alias("label"), F.col(texts).alias("text"))
    counted = counted.mapInArrow(_counter("text", "label"), "label string, gram int, n long")
    return materialize(counted.groupBy("label", "gram").agg(F.sum("n").alias("n")), "gram-counts")


def _discounted(counts: np.ndarray, context: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Discounted shares of seen n-grams in their contexts, and the mass each context leaves to shorter ones."""
    n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    less = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.95, 2.95])
    d = less[np.minimum(counts.astype(np.int64), 3) - 1]
    total = np.bincount(context, counts, contexts)
    left = np.bincount(context, d, contexts)
    return (counts - d) / total[context], np.where(total > 0, left / np.maximum(total, 1), 1.0)


@dataclass
class CharModel:
    """Log2 probabilities: seen 4-grams in a sorted array, shorter ones in small full arrays."""

    keys: np.ndarray
    logs: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CharModel:
        """The model of the given 4-grams (sorted, unique) and their counts.

        The highest order uses the counts; each lower order counts how many different
        characters come before an n-gram, as Kneser-Ney smoothing asks.
        """
        size = 1 << _BITS
        levels, grams_ = [], keys.astype(np.int64)
        for order in range(ORDER - 1, 0, -1):
            tails = grams_ & (size**order - 1)
            grams_, seen = np.unique(tails, return_counts=True)
            levels.append((order, grams_, seen))
        p = np.full(size, 1.0 / size)
        for order, found, seen in reversed(levels):
            share, left = _discounted(seen, found >> _BITS, size ** (order - 1))
            p = (left[:, None] * p.reshape(-1, size)[np.arange(len(left)) % max(len(p) // size, 1)]).ravel()
            p[found] += share
        share, left = _discounted(counts, keys.astype(np.int64) >> _BITS, size ** (ORDER - 1))
        logs = np.log2(share + left[keys >> _BITS] * p[keys & (size ** (ORDER - 1) - 1)])
        return cls(keys.astype(np.uint32), logs.astype(np.float32), np.log2(np.maximum(left, 1e-9)).astype(np.float32), np.log2(p).astype(np.float32))

    def log2(self, found: np.ndarray) -> np.ndarray:
        """Log2 probability of the last character of each 4-gram, given the three before it."""
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        out = self.logs[at]
        new = np.flatnonzero(self.keys[at] != found)
        rest = found[new]
        out[new] = self.backoff[rest >> np.uint32(_BITS)] + self.lower[rest & np.uint32((1 << _BITS * (ORDER - 1)) - 1)]
        return out


def build_models(counts: DataFrame, labels: list[str]) -> dict[str, CharModel]:
    """Models of the given labels from the table that :func:`count_grams` returns."""
    out = {}
    for name in labels:
        table = counts.filter(F.col("label") == name).select("gram", "n").toArrow()
        keys, n = table["gram"].to_numpy().astype(np.uint32), table["n"].to_numpy()
        order = np.argsort(keys)
        out[name] = CharModel.build(keys[order], n[order])
    return out


def bits(model: CharModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Total bits the model needs for each text."""
    total = np.zeros(len(data) + 1)
    np.cumsum(-model.log2(grams(data, offsets)), out=total[1:], dtype=np.float64)
    return total[offsets[1:]] - total[offsets[:-1]]
