"""Align the tokens of two tokenizers over the same texts, and count which ids meet."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.common import materialize, slices
from isobar.llm.hash_table import HashTable
from isobar.llm.pretokens import Characters, blocks, character_classes, pretokens
from isobar.llm.text import Hasher, mix
from isobar.llm.token_counts import byte_level_tokenizer
from isobar.sources.tables import read_table

SPACE = "▁"
CHUNK = 8 << 20
"""Bytes of text whose id pairs are counted together before they are shuffled."""
CACHED = 1 << 20
"""Parts of texts that a worker remembers for each tokenizer; beyond that it starts anew."""


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``first`` to before ``first + counts`` of every range, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)


class _Remembered:
    """Ids of parts of texts. Each distinct part is encoded once for each worker.

    ``encode`` gives the ids of each of several parts, ``texts`` the bytes that each id stands for.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], texts: list[bytes]):
        self.encode, self.texts = encode, texts
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.forget()

    def forget(self) -> None:
        self.table, self.ids = HashTable(), np.empty(0, np.int32)
        self.first, self.exact = np.zeros(1, np.int64), np.empty(0, bool)

    def __call__(self, chars: Characters, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the parts that begin at ``starts``, the number of ids of each, and whether they stand for exactly its bytes."""
        if self.table.size > CACHED:
            self.forget()
        ends = np.append(starts[1:], len(chars.points))
        keys = chars.hashes(starts, ends)
        at = self.table.get(keys)
        new = np.flatnonzero(at < 0)
        if len(new):
            distinct, one, back = np.unique(keys[new], return_index=True, return_inverse=True)
            parts = [chars.text[a:b] for a, b in zip(starts[new[one]].tolist(), ends[new[one]].tolist())]
            found = self.encode(parts)
            exact = [b"".join(map(self.texts.__getitem__, ids)) == part.encode() for ids, part in zip(found, parts)]
            places = np.arange(len(self.exact), len(self.exact) + len(parts), dtype=np.int32)
            self.table.put(distinct, places)
            self.first = np.append(self.first, self.first[-1] + np.cumsum([len(ids) for ids in found]))
            self.ids = np.concatenate([self.ids, *(np.array(ids, np.int32) for ids in found)])
            self.exact = np.append(self.exact, exact)
            at[new] = places[back]
        counts = self.first[at + 1] - self.first[at]
        return self.ids[_spread(self.first[at], counts)], counts, self.exact[at]


@dataclass
class Alignment:
    """Tokens A and B of some texts, cut into the smallest groups that cover the same bytes."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_text: np.ndarray
    """The number of each A token's text."""
    a_first: np.ndarray
    """The first A token of every group, and one more at the end; ``b_first`` likewise."""
    b_first: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, a_text: np.ndarray) -> Alignment:
        """Sort all tokens by their start; a group ends where the next start reaches the largest end so far."""
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        starts, ends = np.concatenate([a_ends - a_sizes, b_ends - b_sizes]), np.concatenate([a_ends, b_ends])
        from_b = np.arange(len(starts)) >= len(a)
        order = np.lexsort((from_b, starts))
        reach = np.maximum.accumulate(ends[order])
        heads = np.flatnonzero(np.append(True, starts[order][1:] >= reach[:-1])) if len(order) else order
        before_b = np.append(0, np.cumsum(from_b[order]))[np.append(heads, len(order))]
        return cls(a, b, a_ends, b_ends, a_text, np.append(heads, len(order)) - before_b, before_b)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of an A and a B token that share bytes, by place, and whether both end together."""
        cuts = np.sort(np.concatenate([self.a_ends, self.b_ends]), kind="stable")
        cuts = cuts[np.append(cuts[1:] != cuts[:-1], True)] if len(cuts) else cuts
        a, b = np.searchsorted(self.a_ends, cuts), np.searchsorted(self.b_ends, cuts)
        return a, b, self.a_ends[a] == self.b_ends[b]


class Aligner:
    """Encodes texts with both tokenizers and aligns the results."""

    def __init__(self, tokenizer: str, pieces: bytes, classes: np.ndarray):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
        first = Tokenizer.from_str(tokenizer)
        first.encode_special_tokens = True
        marks = _byte_marks()
        names = [first.id_to_token(i) or "" for i in range(first.get_vocab_size())]
        self.a = _Remembered(lambda parts: [e.ids for e in first.encode_batch_fast(parts, add_special_tokens=False)], [bytes(marks.get(c, 0x3F) for c in name) for name in names])

        second = SentencePieceProcessor(model_proto=pieces)
        names = [second.id_to_piece(i) for i in range(len(second))]
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names):
            raise ValueError("pieces of this model cross words")
        alone = second.piece_to_id(SPACE)
        texts = [bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        # The model puts a space before each text, which stands for the one that begins the part.
        self.b = _Remembered(lambda parts: [ids or [alone] for ids in second.encode([p[1:] for p in parts], num_threads=1)], texts)
        self.classes = classes

    def __call__(self, parts: list[str]) -> tuple[Alignment, np.ndarray]:
        """Align ``parts``, each of which begins with a space. Also returns which of them some ids don't give back; these have no tokens."""
        chars = Characters(parts)
        blank = chars.points == 0x20
        head = blank & ~np.append(False, blank[:-1])
        head[chars.first[:-1]] = True
        lost, found = np.zeros(len(parts), bool), []
        for encoder, starts in ((self.a, pretokens(chars, self.classes)), (self.b, np.flatnonzero(head))):
            ids, counts, exact = encoder(chars, starts)
            owner = np.searchsorted(chars.first, starts, "right") - 1
            lost[owner[~exact]] = True
            found.append((encoder, ids, np.repeat(owner, counts)))
        (a, a_ids, a_text), (b, b_ids, b_text) = ((e, ids[~lost[of]], of[~lost[of]]) for e, ids, of in found)
        return Alignment.of(a_ids, b_ids, a.sizes[a_ids], b.sizes[b_ids], a_text), lost


def _byte_marks() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}


def _shared(spark: SparkSession, tokenizer: str | None, model: str | None) -> Broadcast:
    """Both vocabularies for all workers, with room for what a worker keeps between its tasks."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    text, _ = byte_level_tokenizer(tokenizer or os.path.join(folder, "byte_bpe_50k.json"))
    with open(model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return spark.sparkContext.broadcast({"vocabularies": (text, pieces, character_classes())})


def _aligner(shared: Broadcast) -> Aligner:
    if "aligner" not in shared.value:
        shared.value["aligner"] = Aligner(*shared.value["vocabularies"])
    return shared.value["aligner"]


def _aligned(batch: pa.RecordBatch, aligner: Aligner) -> Iterator[tuple[np.ndarray, Alignment, np.ndarray]]:
    """Alignments of blocks of the texts of ``batch``, with the row of every part and which rows have lost bytes."""
    texts = [" " + t if t else "" for t in batch["text"].to_pylist()]
    for parts, of in blocks(texts):
        found, lost = aligner(parts)
        yield np.array(of), found, np.array(of)[lost]


def align_texts(docs: DataFrame, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Align the tokens that a byte-level BPE tokenizer (A) and a SentencePiece model (B) make of every whole text.

    ``tokenizer``, ``model``: their files, by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names. Both encode the text with
    a space before it; special tokens inside it are ordinary text.

    Returns ``doc_id``; ``a_ids`` and ``b_ids``; ``a_groups`` and ``b_groups``, the number of
    tokens in each of the smallest groups that cover the same bytes; and ``overlaps``, all
    pairs of places in ``a_ids`` and ``b_ids`` that share bytes, with whether they end
    together. Null and empty texts, and texts that the ids of either side don't give back byte for
    byte, have empty lists.
    """
    shared = _shared(docs.sparkSession, tokenizer, model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared)
        for batch in slices(batches, "text", 1 << 20):
            rows = [([], [], [], [], []) for _ in range(len(batch))]
            bad: set[int] = set()
            for of, found, lost in _aligned(batch, aligner):
                bad.update(lost.tolist())
                a, b, together = found.overlaps()
                heads = found.a_first[:-1]
                edges = np.flatnonzero(np.diff(of[found.a_text[heads]], prepend=-1, append=-1)) if len(heads) else []
                for g, h in zip(edges, edges[1:]):
                    a0, a1, b0, b1 = found.a_first[g], found.a_first[h], found.b_first[g], found.b_first[h]
                    row = rows[of[found.a_text[a0]]]
                    inside = slice(*np.searchsorted(a, [a0, a1]))
                    shift_a, shift_b = len(row[0]) - a0, len(row[1]) - b0
                    row[4].extend({"a": x, "b": y, "together": z} for x, y, z in zip((a[inside] + shift_a).tolist(), (b[inside] + shift_b).tolist(), together[inside].tolist()))
                    row[0].extend(found.a[a0:a1].tolist())
                    row[1].extend(found.b[b0:b1].tolist())
                    row[2].extend(np.diff(found.a_first[g : h + 1]).tolist())
                    row[3].extend(np.diff(found.b_first[g : h + 1]).tolist())
            for i in bad:
                rows[i] = ([], [], [], [], [])
            columns = [pa.array([r[k] for r in rows], pa.list_(pa.int32())) for k in range(4)]
            pairs = pa.array([r[4] for r in rows], pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("together", pa.bool_())])))
            yield pa.record_batch([batch["doc_id"], *columns, pairs], names=["doc_id", "a_ids", "b_ids", "a_groups", "b_groups", "overlaps"])

    schema = "doc_id long, a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>, overlaps array<struct<a: int, b: int, together: boolean>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema)


class _Groups:
    """Distinct groups that a worker has met, by number: each as text, such as ``5,6|7``, and its last A and B ids."""

    def __init__(self):
        self.table, self.names, self.pairs = HashTable(), [], np.empty(0, np.int64)

    def __call__(self, found: Alignment) -> np.ndarray:
        """The number of every group of ``found``."""
        a, b = found.a_first, found.b_first
        keys = np.maximum(mix(Hasher(found.a)(a[:-1], a[1:]) + np.uint64(1)) ^ Hasher(found.b)(b[:-1], b[1:]), np.uint64(1))
        at = self.table.get(keys)
        new = np.flatnonzero(at < 0)
        if len(new):
            distinct, one, back = np.unique(keys[new], return_index=True, return_inverse=True)
            places = np.arange(len(self.names), len(self.names) + len(one), dtype=np.int32)
            one = new[one]
            for a0, a1, b0, b1 in zip(a[one].tolist(), a[one + 1].tolist(), b[one].tolist(), b[one + 1].tolist()):
                self.names.append(",".join(map(str, found.a[a0:a1].tolist())) + "|" + ",".join(map(str, found.b[b0:b1].tolist())))
            self.pairs = np.append(self.pairs, found.a[a[one + 1] - 1].astype(np.int64) << 32 | found.b[b[one + 1] - 1])
            self.table.put(distinct, places)
            at[new] = places[back]
        return at


_CHUNKS = "chunk long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>, pairs array<long>, times array<long>"


def _link(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each text with its links, as places in the sorted id pairs of its chunk, and one for each chunk with these pairs."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared)
        for k, batch in enumerate(slices(batches, "text", CHUNK)):
            groups = shared.value.get("groups")
            if groups is None or len(groups.names) > CACHED // 2:
                groups = shared.value["groups"] = _Groups()
            n = len(batch)
            counts, digests, linked = np.zeros((3, n), np.int64), [None] * n, [[] for _ in range(n)]
            good = np.ones(n, bool)
            for of, found, lost in _aligned(batch, aligner):
                good[lost] = False
                if not len(found.a):
                    continue
                at = groups(found)
                names = list(map(groups.names.__getitem__, at.tolist()))
                owner = of[found.a_text[found.a_first[:-1]]]
                edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
                for g, h in zip(edges.tolist(), edges[1:].tolist()):
                    row = owner[g]
                    counts[:, row] += found.a_first[h] - found.a_first[g], found.b_first[h] - found.b_first[g], h - g
                    part = ";".join(names[g:h]).encode()
                    if digests[row]:
                        digests[row].update(b";" + part)
                    else:
                        digests[row] = hashlib.sha256(part)
                    linked[row].append(at[g:h])
            counts[:, ~good] = 0
            linked = [np.concatenate(x) if x and ok else np.empty(0, np.int32) for x, ok in zip(linked, good)]
            ends = np.cumsum([0, *map(len, linked)])
            links = np.concatenate(linked)
            met = np.bincount(links, minlength=len(groups.names))
            used = np.flatnonzero(met)
            distinct, places = np.unique(groups.pairs[used], return_inverse=True)
            times = np.bincount(places, met[used], len(distinct)).astype(np.int64)
            place = np.zeros(len(met), np.int32)
            place[used] = places
            links = place[links]
            hexes = [d.hexdigest() if d and ok else "" for d, ok in zip(digests, good)]
            chunk = TaskContext.get().partitionId() << 32 | k
            nothing = [None] * n
            rows = [[chunk] * n, batch["doc_id"], *counts, hexes, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links)), nothing, nothing]
            yield pa.record_batch([pa.array(x, f.type) if not isinstance(x, pa.Array) else x for x, f in zip(rows, _ARROW)], schema=_ARROW)
            yield pa.record_batch([pa.array([x], f.type) for x, f in zip([chunk, *[None] * 6, distinct, times], _ARROW)], schema=_ARROW)

    return link


_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("chunk", "doc_id", "n_a", "n_b", "n_groups")]
    + [("groups_sha256", pa.string()), ("links", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
)


def _score(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of the links of every text of one chunk."""
    pairs = pairs.sort_by("pair")
    lists = texts["links"].combine_chunks()
    links, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(pa.compute.list_value_length(lists).to_numpy()))
    sums = [np.append(0, np.cumsum(pairs[name].to_numpy().astype(np.int64)[links]))[ends] for name in ("best", "n")]
    out = texts.select(["doc_id", "n_a", "n_b", "n_groups"]).append_column("n_links", pa.array(np.diff(ends)))
    for name, total in zip(("n_best", "count_sum"), sums):
        out = out.append_column(name, pa.array(np.diff(total)))
    return out.append_column("groups_sha256", texts["groups_sha256"])


def score_links(docs: DataFrame, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How well the ids of two tokenizers correspond over every text, judged by the whole corpus.

    Aligns as :func:`align_texts` does. An A and a B token are linked where they end together,
    which are the last ones of each group;
    a pair's count is the number of its links in all of ``docs``. Returns for each row
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose count is
    the highest of their B id, ties included), ``count_sum`` (over links) and ``groups_sha256``
    (of the groups as text, ``a1,a2|b1;a3|b2,b3``; empty without tokens). Texts without tokens have zeros.

    Texts are taken in chunks of some megabytes. Only the distinct pairs of a chunk are
    shuffled: once to add up their counts, once to bring these back to the chunk.
    """
    shared = _shared(docs.sparkSession, tokenizer, model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialize(texts.mapInArrow(_link(shared), _CHUNKS), "token-links")
    pairs = rows.filter("pairs IS NOT NULL").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(F.col("chunk").alias("of"), F.col("p.pairs").alias("pair"), "p.times")
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("n"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(same_b))
    known = pairs.drop("times").join(counts, "pair")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.filter("pairs IS NULL").groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(_score, schema)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score how the ids of the two default vocabularies correspond over all documents."""
    return score_links(read_table(spark, tables_dir, "documents"))
