"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from isobar.llm import token_counts
from isobar.llm.hash_table import HashTable
from isobar.sources.tables import read_table

ODD_CHARACTERS = "aB1 '  \n\t\xa0　é漢?!-'stmdrevl\x1c\x85²Ⅷ́‍😀ß\x00"


def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts(n: int) -> list[str]:
    """Made-up texts: random characters, contractions, added tokens, copies and a long text."""
    draw = random.Random(5)
    texts = ["".join(draw.choices(ODD_CHARACTERS, k=draw.randrange(40))) for _ in range(n)]
    words = ["don't", "we'll", "'Tis", "<|endoftext|>", "x" * 90, "naïve", "  ", "\n\n", "3.14", "<|endoftext|><|endoftext|>"]
    texts += [" ".join(draw.choices(words, k=12)) for _ in range(50)]
    return texts + texts[:20] + ["", "it's a long text " * 60_000, "y" * 700_000]


def test_counts_equal_library(spark):
    texts = [*odd_texts(400), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokenizer = library()
    for r in token_counts.count_tokens(rows).collect():
        text = texts[r["doc_id"]] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 1024), text[:80]


def test_all_documents(spark, sf0001):
    tokenizer = library()
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, sf0001, "documents").collect()}
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.document_token_counts(spark, sf0001).collect()}
    assert found == {k: len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in texts.items()}


def test_no_rows(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_hash_table():
    """Keys that share slots, and growth."""
    table, keys = HashTable(4), np.arange(1, 2001, dtype=np.uint64) * np.uint64(1 << 10)
    for part in np.array_split(np.arange(2000), 7):
        table.put(keys[part], part.astype(np.int32))
    assert (table.get(keys) == np.arange(2000)).all()
    assert (table.get(keys + np.uint64(1)) == -1).all()
