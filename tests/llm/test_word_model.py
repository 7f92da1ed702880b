"""Word bigram models against a plain count over all other texts, on texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from isobar.llm import word_model
from isobar.llm.domain_score import cross_entropy_difference
from isobar.llm.text import text_bytes


def bigrams(text: str, numbers: dict[str, int]) -> list[tuple[int, int]]:
    found = [numbers[w] for w in text.split()]
    return list(zip([word_model.START, *found], found))


def plain_bits(text: str, others: list[str], everything: list[str], numbers: dict[str, int]) -> float:
    """Bits of ``text`` under a model of ``others``; the discounts come from ``everything``."""
    of = Counter(Counter(b for t in everything for b in bigrams(t, numbers)).values())
    n1, n2, n3, n4 = (max(of[k], 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    less = [0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.95, 2.95])]
    counts = Counter(b for t in others for b in bigrams(t, numbers))
    before, total, left = Counter(w for _, w in counts), Counter(), defaultdict(float)
    for (v, _), n in counts.items():
        total[v] += n
        left[v] += less[min(n, 3)]
    bits = 0.0
    for v, w in bigrams(text, numbers):
        lower = (max(before[w] - 0.75, 0) + 0.75 * len(before) / 65536) / len(counts)
        n = counts[v, w]
        bits -= math.log2((n - less[min(n, 3)] + left[v] * lower) / total[v] if total[v] else lower)
    return bits


def test_bits_are_those_of_a_model_of_all_other_texts(spark):
    rng = random.Random(3)
    known = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(30)]
    texts = {label: [" ".join(rng.choices(known, k=rng.randint(1, 40))) for _ in range(25)] for label in ("x", "y")}
    rows = [(k, label, t, 1, 1) for label, some in texts.items() for k, t in enumerate(some)] + [(99, "x", None, 1, 1)]
    table = spark.createDataFrame(rows, "id long, label string, text string, added int, held int").repartition(4)
    numbers = {w: 256 + k for k, w in enumerate(known)}
    got = {(r.label, r.id): r for r in word_model.text_bits(table).collect()}
    assert len(got) == len(rows) and (got["x", 99].n_tokens, got["x", 99].bits) == (0, [0.0])
    for label, some in texts.items():
        for k, text in enumerate(some):
            assert got[label, k].bits[0] == pytest.approx(plain_bits(text, some[:k] + some[k + 1 :], some, numbers))


def test_rare_units_are_spelled_out():
    data, offsets = text_bytes(pa.array(["Ab1, é中文 x", None, "", "\n "]))
    starts, ends, first = word_model.units(data, offsets)
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends)] == ["Ab1", ",", "é", "中", "文", "x"]
    assert first.tolist() == [0, 6, 6, 6, 6]
    found, lengths = word_model.tokens(np.empty(0, np.uint64), data, offsets)
    assert bytes(found.astype(np.uint8)).decode() == " Ab1 , é 中 文 x" and lengths.tolist() == [len(found), 0, 0, 0]


def test_topics_of_equal_spelling_are_told_apart(spark):
    """Both topics use the same words; only what follows what differs."""
    rng = random.Random(6)
    known = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]

    def text(step: int) -> str:
        at, out = rng.randrange(60), []
        for _ in range(120):
            out.append(known[at])
            at = (at + step * rng.randint(1, 3)) % 60
        return " ".join(out)

    docs = spark.createDataFrame([(k, text(1 if k % 2 else -1)) for k in range(120)], "doc_id long, text string")
    scores = {r.doc_id: r.difference for r in cross_entropy_difference(docs, docs.filter("doc_id % 2 = 1 and doc_id < 60")).collect()}
    assert max(scores[k] for k in range(1, 120, 2)) < min(scores[k] for k in range(0, 120, 2))
