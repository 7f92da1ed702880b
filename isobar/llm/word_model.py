"""Word bigram models with modified Kneser-Ney smoothing, counted and looked up by Spark over whole corpora.

Texts are cut into words, marks and, for scripts without spaces, characters. The 65,280
most frequent of these units have a number of their own; all others are spelled out byte by
byte, so no text has an unknown part. A bigram is two such numbers. The bigrams of a corpus are
counted in buckets by hash, and each stretch of texts gets back the counts of its own, so no task
holds the whole table, which grows with the corpus. Only figures for single units are sent to all tasks.

Each text is scored by the model of all other texts: its own words are taken out of the counts first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.common import materialize, slices, small_batches
from isobar.llm.text import Hasher, mix, text_bytes
from isobar.session import fresh_output_dir

UNITS = (1 << 16) - 256
"""Units with a number of their own, from 256 up; below are the bytes."""
START = 0x0A
"""The number before the first of a text."""
SPELLED = 0x20
"""The number before a unit that is spelled out."""
PART_TOKENS = 1 << 20
"""Tokens of the texts that are scored together."""
BUCKET_TOKENS = 1 << 21
"""Tokens of the corpus for each bucket of bigrams."""
BLOCK = 1 << 17
"""Bigrams of texts that are scored at once; a longer text comes alone."""
LOWER_DISCOUNT = 0.75
"""What each unit seen after others leaves to those never seen."""

_TOTAL, _ONCE, _TWICE, _MORE, _BEFORE, _TIMES = range(6)
_PARTS = "part long, ids array<long>, labels array<int>, added array<int>, held array<int>, sizes array<int>, lengths array<int>, tokens binary"
_COUNTS = "part long, bucket int, keys binary, counts binary"

_SPACE, _WORD, _SINGLE = range(3)
_KIND = np.full(256, _SINGLE, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xE0)]] = _WORD


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all units, and for each text the number of units before it (one more at the end)."""
    first = (data & 0xC0) != 0x80
    kind = _KIND[data[np.maximum.accumulate(np.where(first, np.arange(len(data)), 0))]] if len(data) else data
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = first[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == _SINGLE))
    edge[offsets] = True
    starts = np.flatnonzero(edge)
    starts, ends = starts[:-1], starts[1:]
    seen = kind[starts] != _SPACE
    starts, ends = starts[seen], ends[seen]
    return starts, ends, np.searchsorted(starts, offsets)


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*held))
        keys, at = np.unique(keys, return_inverse=True)
        return keys, np.bincount(at, counts).astype(np.int64)

    for batch in slices(batches, "text", 1 << 19):
        data, offsets = text_bytes(batch["text"])
        starts, ends, _ = units(data, offsets)
        held.append(np.unique(Hasher(data)(starts, ends), return_counts=True))
        if sum(len(k) for k, _ in held) > 1_000_000:
            held[:] = [merged()]
    if held:
        keys, counts = merged()
        most = np.lexsort((keys, -counts))[:UNITS]
        keys, counts = keys[most], counts[most]
        for at in range(0, len(keys), 100_000):
            yield pa.record_batch([keys[at : at + 100_000].view(np.int64), counts[at : at + 100_000]], names=["unit", "n"])


def frequent_units(texts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent units in the column ``text``, the most frequent first.

    Each task proposes its most frequent ones. A unit that is left out is spelled out, so no text loses anything.
    """
    counted = texts.select("text").mapInArrow(_count_units, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "unit").limit(UNITS).select("unit").toArrow()
    return found["unit"].to_numpy().view(np.uint64)


def tokens(known: np.ndarray, data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts end to end, and how many each text has.

    ``known`` are the sorted hashes of the units with numbers of their own. These follow ``ranks``, or else that order.
    """
    starts, ends, first = units(data, offsets)
    hashes = Hasher(data)(starts, ends)
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    own = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
    place = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(np.where(own, 1, ends - starts + 1), out=place[1:])
    out = np.full(place[-1], SPELLED, np.uint16)
    out[place[:-1][own]] = 256 + (at if ranks is None else ranks[at])[own]
    rare = np.flatnonzero(~own)
    sizes = ends[rare] - starts[rare]
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(place[rare] + 1, sizes) + step] = data[np.repeat(starts[rare], sizes) + step]
    return out, np.diff(place[first])


def _encoder(known: np.ndarray, labels: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts as numbers, many in a row. Frequent units have small numbers, which take less room."""
    ranks = np.argsort(known)
    known = known[ranks]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            ids, *columns = zip(*held)
            arrays = [pa.concat_arrays(ids), *(pa.array(np.concatenate(c).astype(np.int32)) for c in columns[:-1])]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays]
            return pa.record_batch([pa.array([part]), *lists, pa.array([_packed(np.concatenate(columns[-1]).view(np.uint8))], pa.binary())], names=["part", "ids", "labels", "added", "held", "sizes", "lengths", "tokens"])

        for batch in slices(batches, "text", 1 << 19):
            data, offsets = text_bytes(batch["text"])
            found, lengths = tokens(known, data, offsets, ranks)
            of = np.array([labels[x] for x in batch["label"].to_pylist()])
            held.append((batch["id"], of, batch["added"].to_numpy(), batch["held"].to_numpy(), np.diff(offsets), lengths, found))
            size += len(found)
            if size >= PART_TOKENS:
                yield row()
                part, held, size = part + 1, [], 0
        if held:
            yield row()

    return encode


def _packed(values: np.ndarray) -> bytes:
    """Integers by their first bytes, then their second ones and so on, as the upper bytes of small numbers take no room then."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    n, width = int.from_bytes(data[:4], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], decompressed_size=n * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(dtype).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Keys in order, by the steps between them."""
    return _packed(np.diff(keys, prepend=0))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.int64))


class _Part:
    """The bigrams of some texts: one entry for each text and bigram, and the keys that these have in common."""

    def __init__(self, row: dict[str, pa.Array], buckets: int):
        self.labels, self.adds, self.held, lengths = (row[c].values.to_numpy() for c in ("labels", "added", "held", "lengths"))
        found = _unpacked(row["tokens"].as_py(), np.uint8).view(np.uint16).astype(np.int64)
        before = np.full(len(found), START, np.int64)
        before[1:] = found[:-1]
        before[(np.cumsum(lengths) - lengths)[lengths > 0]] = START
        text = np.repeat(np.arange(len(lengths)), lengths)
        self.entries, self.times = np.unique(text << 32 | before << 16 | found, return_counts=True)
        self.text = self.entries >> 32
        self.keys, self.at = np.unique(self.labels[self.text].astype(np.int64) << 32 | self.entries & 0xFFFFFFFF, return_inverse=True)
        self.bucket = (mix(self.keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(self.bucket, kind="stable")

    def added(self, model: int) -> np.ndarray:
        """How often the part adds each key to ``model``."""
        return np.bincount(self.at, self.times * (self.adds[self.text] >> model & 1), len(self.keys))


def _lister(models: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part and bucket the bigrams in order, and how often each model counts them there."""

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                part = _Part({c: batch[c][k] for c in batch.schema.names}, buckets)
                counts = np.stack([part.added(m) for m in range(models)], 1)[part.order].astype(np.int32)
                keys = part.keys[part.order]
                used, starts = np.unique(part.bucket[part.order], return_index=True)
                runs = [slice(*x) for x in zip(starts, [*starts[1:], len(keys)])]
                packed = [[_packed_keys(keys[x]) for x in runs], [_packed(counts[x].ravel()) for x in runs]]
                yield pa.record_batch([pa.repeat(batch["part"][k], len(used)), pa.array(used.astype(np.int32)), *(pa.array(x, pa.binary()) for x in packed)], names=["part", "bucket", "keys", "counts"])
                del part, counts, keys, packed
            del batch
            pa.default_memory_pool().release_unused()

    return give


def _code(model: int, figure: int, of: np.ndarray) -> np.ndarray:
    return of | (8 * model + figure) << 48


def _adder(models: int) -> Callable[[pa.Table], pa.Table]:
    """Adds up one bucket. Every part gets back its bigrams' totals; a row without a part holds figures for single units."""

    def add(rows: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        keys = [_unpacked_keys(x.as_py()) for x in rows["keys"]]
        ends = np.cumsum([len(x) for x in keys])
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpacked(x.as_py(), np.int32) for x in rows["counts"]]).reshape(-1, models)
        totals = np.stack([np.bincount(at, counts[:, m], len(found)) for m in range(models)], 1).astype(np.int32)
        codes, figures = [], []
        for m in range(models):
            seen = totals[:, m] > 0
            n, label = totals[seen, m], found[seen] >> 32 << 16
            before, unit = found[seen] >> 16, label | found[seen] & 0xFFFF
            few = n <= 4
            sums = [(_TOTAL, before, n), (_BEFORE, unit, None), (_TIMES, label[few] | n[few], None)]
            sums += [(_ONCE + k, before[np.minimum(n, 3) == k + 1], None) for k in range(3)]
            for figure, of, weights in sums:
                of, place = np.unique(of, return_inverse=True)
                codes.append(_code(m, figure, of))
                figures.append(np.bincount(place, weights, len(of)).astype(np.int32))
        answers = [_packed(totals[x].ravel()) for x in np.split(at, ends[:-1])]
        codes, figures = np.concatenate(codes), np.concatenate(figures)
        order = np.argsort(codes)
        return pa.table({
            "part": pa.concat_arrays([rows["part"].combine_chunks(), pa.nulls(1, pa.int64())]),
            "bucket": pa.repeat(rows["bucket"][0], len(rows) + 1),
            "keys": pa.array([None] * len(rows) + [_packed_keys(codes[order])], pa.binary()),
            "counts": pa.array([*answers, _packed(figures[order])], pa.binary()),
        })

    return add


def _add_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The figures for single units from many buckets, added up."""
    codes, figures = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"]):
            more = _unpacked_keys(keys.as_py()), _unpacked(counts.as_py(), np.int32)
            codes, at = np.unique(np.concatenate([codes, more[0]]), return_inverse=True)
            figures = np.bincount(at, np.concatenate([figures, more[1]]), len(codes)).astype(np.int64)
    for at in range(0, len(codes), 100_000):
        yield pa.record_batch([codes[at : at + 100_000], figures[at : at + 100_000]], names=["code", "n"])


class _Figures:
    """Of one model: what is known of each label and of each unit that it has seen under a label."""

    def __init__(self, codes: np.ndarray, values: np.ndarray, model: int, labels: int):
        def of(figure: int) -> tuple[np.ndarray, np.ndarray]:
            here = codes >> 48 == 8 * model + figure
            return codes[here] & (1 << 48) - 1, values[here]

        at, n = of(_TIMES)
        times = np.ones((labels, 5))
        times[at >> 16, at & 0xFFFF] = n
        n1, n2, n3, n4 = times[:, 1:].T
        y = n1 / (n1 + 2 * n2)
        less = np.clip(np.stack([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 1), 0.05, [0.95, 1.95, 2.95])
        self.discounts = np.concatenate([np.zeros((labels, 1)), less], 1)

        used = np.unique(np.concatenate([of(_TOTAL)[0], of(_BEFORE)[0]]))
        self.used = np.append(-1, used)
        self.total, self.left, self.before = np.zeros((3, len(used) + 1))
        at, n = of(_TOTAL)
        self.total[self.place(at)] = n
        for k in range(3):
            at, n = of(_ONCE + k)
            self.left[self.place(at)] += n * self.discounts[at >> 16, k + 1]
        at, n = of(_BEFORE)
        self.before[self.place(at)] = n
        self.bigrams, self.units = np.bincount(at >> 16, n, labels), np.bincount(at >> 16, minlength=labels)

    def place(self, units: np.ndarray) -> np.ndarray:
        """Where the figures of ``units`` are; 0 for those never seen."""
        at = np.minimum(np.searchsorted(self.used, units), len(self.used) - 1)
        return np.where(self.used[at] == units, at, 0)

    def bits(self, part: _Part, totals: np.ndarray, model: int) -> np.ndarray:
        """Bits that each text needs, given the ``totals`` of the part's bigrams."""
        out, ends = np.zeros(len(part.labels)), np.searchsorted(part.text, np.arange(1, len(part.labels) + 1))
        at = 0
        while at < len(part.text):
            end = max(int(ends[np.searchsorted(ends, at + BLOCK, "right") - 1]), int(ends[part.text[at]]))
            here = slice(at, end)
            times = part.times[here]
            own = times * (part.held[part.text[here]] >> model & 1)
            first, last = part.text[at], part.text[end - 1] + 1
            out[first:last] = self._bits(part.labels[first:last], part.entries[here] - (first << 32), times, totals[part.at[here]], own)
            at = end
        return out

    def _bits(self, labels: np.ndarray, entries: np.ndarray, times: np.ndarray, counts: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The same for texts with these ``labels`` and ``entries``; of the ``counts``, ``own`` are from the text itself."""
        text, rest = entries >> 32, counts - own
        label = labels[text].astype(np.int64)
        start = np.ones(len(text), bool)
        start[1:] = np.diff(entries >> 16) != 0
        run = np.cumsum(start) - 1
        less = self.discounts[label, np.minimum(rest, 3)]
        at = self.place((label << 16 | entries >> 16 & 0xFFFF)[start])[run]
        total = self.total[at] - np.bincount(run, own)[run]
        left = self.left[at] - np.bincount(run, self.discounts[label, np.minimum(counts, 3)] - less)[run]

        gone = (counts > 0) & (rest == 0)
        units, which = np.unique(text << 16 | entries & 0xFFFF, return_inverse=True)
        at = self.place(labels[units >> 16].astype(np.int64) << 16 | units & 0xFFFF)[which]
        before = self.before[at] - np.bincount(which, gone)[which]
        lost = np.zeros(len(units), bool)
        lost[which] = (self.before[at] > 0) & (before == 0)
        bigrams = self.bigrams[label] - np.bincount(text, gone, len(labels))[text]
        seen = self.units[label] - np.bincount(units >> 16, lost, len(labels))[text]
        lower = np.maximum(before - LOWER_DISCOUNT, 0) + LOWER_DISCOUNT * seen / (1 << 16)
        lower = np.where(bigrams > 0, lower / np.maximum(bigrams, 1), 1 / (1 << 16))
        share = np.where(total > 0, (rest - less + np.maximum(left, 0) * lower) / np.maximum(total, 1), lower)
        return np.bincount(text, -times * np.log2(share), len(labels))


def _scorer(models: list[_Figures], names: list[str], buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        row = {c: rows[c][0] for c in rows.column_names}
        part = _Part(row, buckets)
        totals = np.empty((len(part.keys), len(models)), np.int64)
        if len(totals):
            totals[part.order] = np.concatenate([_unpacked(x.as_py(), np.int32) for x in answers.sort_by("bucket")["counts"]]).reshape(-1, len(models))
        bits = np.stack([m.bits(part, totals[:, k], k) for k, m in enumerate(models)], 1)
        ends = pa.array(np.arange(len(bits) + 1, dtype=np.int32) * len(models))
        return pa.table({
            "id": row["ids"].values, "label": pa.array(names, pa.string()).take(row["labels"].values), "held": row["held"].values,
            "n_bytes": row["sizes"].values.cast(pa.int64()), "n_tokens": row["lengths"].values.cast(pa.int64()),
            "bits": pa.ListArray.from_arrays(ends, pa.array(bits.ravel())),
        })

    return score


def _dealt_by_part(encoded: DataFrame) -> DataFrame:
    """The rows written once, in files by ``part``: grouping them by it later takes no shuffle."""
    spark = encoded.sparkSession
    name, path = f"word_tokens_{uuid4().hex}", fresh_output_dir(spark, "word-tokens")
    with small_batches(spark):
        encoded.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "part").option("path", path).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and `written` knows them
    return written


def text_bits(texts: DataFrame, models: int = 1) -> DataFrame:
    """Bits that each of ``texts`` needs under models of all the others with its label.

    ``texts`` has ``id`` (long), ``label``, ``text``, ``added`` and ``held``. Bit k of ``added`` is set if this row adds
    its text to model k, bit k of ``held`` if model k has the text, from this row or another, and must leave it out here.
    Returns ``id``, ``label``, ``held``, ``n_bytes``, ``n_tokens`` and the array ``bits``, one for each model, a row for each text.
    """
    texts = texts.select(F.col("id").cast("long").alias("id"), "label", "text", *(F.col(c).cast("int").alias(c) for c in ("added", "held")))
    names = sorted(r[0] for r in texts.select("label").distinct().collect())
    encoded = texts.mapInArrow(_encoder(frequent_units(texts), {x: k for k, x in enumerate(names)}), _PARTS)
    parts = _dealt_by_part(encoded)
    buckets = 1 + (parts.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0) // BUCKET_TOKENS
    listed = parts.mapInArrow(_lister(models, buckets), _COUNTS).repartition(buckets, "bucket")
    counted = materialize(listed.groupBy("bucket").applyInArrow(_adder(models), _COUNTS), "word-counts")
    single = counted.filter("part is null").select("keys", "counts").mapInArrow(_add_figures, "code long, n long")
    single = single.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    codes, values = single["code"].to_numpy(), single["n"].to_numpy()
    figures = [_Figures(codes, values, m, len(names)) for m in range(models)]
    answers = counted.filter("part is not null").select("part", "bucket", "counts")
    schema = "id long, label string, held int, n_bytes long, n_tokens long, bits array<double>"
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_scorer(figures, names, buckets), schema)
