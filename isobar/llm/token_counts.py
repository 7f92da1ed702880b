"""Count the tokens of whole texts without moving their words between tasks."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import slices
from isobar.llm.hash_table import HashTable
from isobar.llm.pretokens import Characters, blocks, character_classes, pretokens
from isobar.sources.tables import read_table

FREQUENT = 1 << 16
"""Pre-tokens in the broadcast table: under 2 MB, whatever the size of the corpus."""
PER_TASK = 4096
"""Pre-tokens that each task proposes for that table."""
CACHED = 1 << 21
"""Pre-tokens that a worker remembers besides; beyond that it starts anew."""
LONGEST = 64
"""Characters of the longest pre-token that is remembered."""
TOKEN_LIMIT = 1024


def byte_level_tokenizer(path: str) -> tuple[str, list[str]]:
    """The tokenizer file at ``path`` as JSON text, and its added tokens.

    Raises ValueError for a file that does more than split as :mod:`isobar.llm.pretokens`
    does and merge bytes.
    """
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    split, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    if not plain or spec["normalizer"] or spec["model"].get("dropout") or any(a[k] for a in added for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    spec["truncation"] = spec["padding"] = None
    return json.dumps(spec), [a["content"] for a in added]


def _propose(classes: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in slices(batches, "text"):
            for parts, _ in blocks(batch["text"].fill_null("").to_pylist()):
                chars = Characters(parts)
                starts = pretokens(chars, classes.value)
                ends = np.append(starts[1:], len(chars.points))
                _, first, n = np.unique(chars.hashes(starts, ends), return_index=True, return_counts=True)
                n[ends[first] - starts[first] > LONGEST] = 0
                for k in np.argsort(-n, kind="stable")[:PER_TASK]:
                    if n[k] > 1:
                        seen[chars.text[starts[first[k]] : ends[first[k]]]] += int(n[k])
            if len(seen) > 16 * PER_TASK:
                seen = Counter(dict(seen.most_common(4 * PER_TASK)))
        top = seen.most_common(PER_TASK)
        yield pa.record_batch([pa.array([t for t, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["token", "n"])

    return propose


class _Lengths:
    """Numbers of ids of pre-tokens: from the broadcast table, else from what this worker has encoded before."""

    def __init__(self, tokenizer: str, frequent: tuple[np.ndarray, np.ndarray]):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
        self.encode = Tokenizer.from_str(tokenizer).encode_batch_fast
        self.frequent, self.own = HashTable(), HashTable()
        self.frequent.keys, self.frequent.values = frequent

    def __call__(self, chars: Characters, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys = chars.hashes(starts, ends)
        found = self.frequent.get(keys)
        rare = np.flatnonzero(found < 0)
        found[rare] = self.own.get(keys[rare])
        new = rare[found[rare] < 0]
        if len(new):
            distinct, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            begin, end = starts[new[first]], ends[new[first]]
            parts = [chars.text[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            lengths = np.array([len(e.ids) for e in self.encode(parts, add_special_tokens=False)], np.int32)
            found[new] = lengths[back]
            if self.own.size > CACHED:
                self.own = HashTable()
            short = end - begin <= LONGEST
            self.own.put(distinct[short], lengths[short])
        return found


def _count(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "lengths" not in state:  # stays with the worker for its later tasks
            state["lengths"] = _Lengths(state["tokenizer"], state["frequent"])
        lengths, classes = state["lengths"], state["classes"]
        special = re.compile("|".join(map(re.escape, sorted(state["added"], key=len, reverse=True))) or r"(?!)")
        for batch in slices(batches, "text"):
            texts = batch["text"].fill_null("").to_pylist()
            total = np.zeros(len(texts), np.int64)
            plain, owner = [], []
            for i, text in enumerate(texts):
                pieces = special.split(text)
                total[i] = len(pieces) - 1
                plain += pieces
                owner += [i] * len(pieces)
            for parts, of in blocks(plain):
                chars = Characters(parts)
                starts = pretokens(chars, classes)
                found = lengths(chars, starts, np.append(starts[1:], len(chars.points)))
                sums = np.append(0, np.cumsum(found, dtype=np.int64))[np.searchsorted(starts, chars.first)]
                np.add.at(total, np.array(owner)[of], np.diff(sums))
            size = pa.compute.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
            yield pa.record_batch([batch["doc_id"], size, pa.array(total)], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """The number of tokens of every whole text, as the tokenizers library gives it without begin and end tokens.

    ``tokenizer``: path of a plain byte-level BPE file, by default ``byte_bpe_50k.json`` in
    the folder that ``TOKENIZER_DIR`` names. Strings of added tokens inside a text count as
    one token each.

    Merging never crosses pre-tokens, so a text's count is the sum over its pre-tokens. A first
    pass over all texts finds the frequent ones: each task proposes a bounded number, and the most
    frequent go into a table of fixed size that every worker gets. What this table lacks, a
    worker encodes once and remembers. The table decides speed only, never a count. Pre-tokens
    are told apart by 64-bit hashes.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), one row for each row of ``docs``. Null and empty texts have none.
    """
    from tokenizers import Tokenizer

    text, added = byte_level_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    classes = character_classes()
    proposed = docs.select("text").mapInArrow(_propose(context.broadcast(classes)), "token string, n long")
    frequent = proposed.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(FREQUENT)
    tokens = frequent.toArrow()["token"].to_pylist()
    table = HashTable()
    if tokens:
        chars = Characters(tokens)
        lengths = [len(e.ids) for e in Tokenizer.from_str(text).encode_batch_fast(tokens, add_special_tokens=False)]
        table.put(chars.hashes(chars.first[:-1], chars.first[1:]), np.array(lengths, np.int32))
    shared = context.broadcast({"tokenizer": text, "added": added, "classes": classes, "frequent": (table.keys, table.values)})
    counted = docs.mapInArrow(_count(shared), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
