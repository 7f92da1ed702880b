"""Encode texts into SentencePiece ids by a streaming Viterbi search, and decode them."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import slices
from isobar.sources.tables import read_table

SPACE = "▁"
_CACHED = 700_000
_UNKNOWN_COST = 10.0
_ZIPF_SHIFT = 2.7


@dataclass
class Pieces:
    """The vocabulary of a SentencePiece model with byte fallback, as plain tables."""

    ids: dict[str, int]
    scores: dict[str, float]
    texts: list[bytes]
    bytes_from: int
    longest: int = field(init=False)
    unknown: float = field(init=False)
    starts: dict[str, float] = field(init=False)
    """Scores of all pieces, and minus infinity for what only begins one."""

    def __post_init__(self) -> None:
        self.starts = {p[:k]: -inf for p in self.ids for k in range(1, len(p))} | self.scores
        self.longest = max(map(len, self.ids))
        self.unknown = min(self.scores.values()) - _UNKNOWN_COST

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file whose normalization leaves texts as they are, ids below 65,536.

        A unigram model has the log-probabilities of its pieces. A BPE model only has
        ranks, which become log-probabilities by Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = len(model)
        names = [model.id_to_piece(i) for i in range(n)]
        first = next(i for i in range(n) if model.is_byte(i))
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        texts = [b""] * n
        for i in range(256):
            texts[first + i] = bytes([i])
        for i in plain:
            texts[i] = names[i].replace(SPACE, " ").encode()
        scores = {names[i]: model.get_score(i) for i in plain}
        ranks = sorted(scores.values(), reverse=True)
        if all(s == round(s) for s in ranks):
            total = log(sum(1 / (k + _ZIPF_SHIFT) for k in range(len(ranks))))
            place = {s: k for k, s in reversed(list(enumerate(ranks)))}
            scores = {p: -log(place[s] + _ZIPF_SHIFT) - total for p, s in scores.items()}
        return cls({names[i]: i for i in plain}, scores, texts, first)

    def spaces_lead(self) -> bool:
        """Whether no piece has a space after another character, so that every such place is a boundary."""
        return not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)


def viterbi(text: str, pieces: Pieces) -> Iterator[int]:
    """Ids of the split of ``text`` with the highest sum of scores, as soon as they are certain.

    Only positions within the longest piece's length of the end can still begin a piece.
    Once the best paths to all of them pass one boundary, the ids before it are final and
    leave the window; so the window stays small however long the text is. Of equal sums,
    the path whose last piece starts first wins. A character without a piece becomes its
    UTF-8 bytes.
    """
    find, longest, unknown = pieces.scores.get, pieces.longest, pieces.unknown
    best, back, done = {0: 0.0}, {}, 0

    def path(end: int) -> Iterator[int]:
        while end > done:
            yield end
            end = back[end]
        yield done

    def ids(end: int) -> Iterator[int]:
        bounds = list(path(end))[::-1]
        for start, stop in zip(bounds, bounds[1:]):
            known = pieces.ids.get(text[start:stop])
            if known is None:
                yield from (pieces.bytes_from + b for b in text[start:stop].encode("utf-8", "replace"))
            else:
                yield known

    check = 4 * longest
    for end in range(1, len(text) + 1):
        at = end - 1
        top = best[at] + find(text[at:end], unknown)
        for start in range(at - 1, max(end - longest, done) - 1, -1):
            score = find(text[start:end])
            if score is not None and best[start] + score >= top:
                top, at = best[start] + score, start
        best[end], back[end] = top, at
        if end == check:
            final = max(set.intersection(*(set(path(p)) for p in range(end - longest + 1, end + 1))))
            yield from ids(final)
            for p in range(done, final):
                del best[p]
                back.pop(p, None)
            done, check = final, end + 4 * longest
    yield from ids(len(text))


def split_word(word: str, pieces: Pieces) -> bytes:
    """The same split as :func:`viterbi` finds, as unsigned 16-bit ids, for a text that fits in the window."""
    find, n = pieces.starts.get, len(word)
    best, back = [0.0] + [-inf] * n, [0] * (n + 1)
    for start in range(n):
        here, end = best[start], start + 1
        score = find(word[start:end])
        if score is None or score == -inf:
            if here + pieces.unknown > best[end]:
                best[end], back[end] = here + pieces.unknown, start
        while score is not None:
            if here + score > best[end]:
                best[end], back[end] = here + score, start
            end += 1
            if end > n:
                break
            score = find(word[start:end])
    ids, end = [], n
    while end:
        start = back[end]
        known = pieces.ids.get(word[start:end])
        if known is None:
            ids.extend(pieces.bytes_from + b for b in reversed(word[start:end].encode("utf-8", "replace")))
        else:
            ids.append(known)
        end = start
    ids.reverse()
    return array("H", ids).tobytes()


class PieceEncoder:
    """Encodes whole texts. Where a space begins a word, all paths meet, so words are searched one by one and remembered."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.known, self.by_word = pieces, {}, pieces.spaces_lead()

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 16-bit numbers; an empty text has none."""
        if not text:
            return b""
        marked = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return array("H", viterbi(marked, self.pieces)).tobytes()
        if SPACE * 2 in marked or "\0" in marked:
            words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked)
        else:
            words = marked.replace(SPACE, "\0" + SPACE).split("\0")[1:]
        known = self.known
        if len(known) > _CACHED:
            known.clear()
        for word in set(words).difference(known):
            short = len(word) <= 4 * self.pieces.longest
            known[word] = split_word(word, self.pieces) if short else array("H", viterbi(word, self.pieces)).tobytes()
        return b"".join(map(known.__getitem__, words))


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that ``ids`` stand for; U+2581 comes back as a space."""
    return b"".join(map(pieces.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _encoder(pieces: Pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(pieces)
        for batch in slices(batches, "text", 1 << 20):
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = [np.frombuffer(encoder(t), np.uint16) for t in texts]
            same = [decode(ids, pieces) == t.replace(SPACE, " ") for ids, t in zip(found, texts)]
            ends = np.cumsum([0, *map(len, found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))
            yield pa.record_batch([batch["doc_id"], pa.array(np.diff(ends), pa.int64()), ids, pa.array(same)], names=["doc_id", "n_pieces", "pieces", "round_trip"])

    return encode


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode the whole text of every row of ``docs``.

    ``model``: path of a SentencePiece file, by default ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names. Only its pieces and scores are used. Returns
    ``doc_id``, ``n_pieces``, ``pieces`` and ``round_trip``: whether decoding gives the
    text back. Null and empty texts have no pieces.
    """
    pieces = Pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encoder(pieces), "doc_id long, n_pieces long, pieces array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids."""
    return encode_pieces(read_table(spark, tables_dir, "documents"))
