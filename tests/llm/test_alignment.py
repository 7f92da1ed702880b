"""Token alignment against a plain version that uses both libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from isobar.llm import alignment
from tests.llm.test_token_counts import odd_texts


def plain(texts: list[str | None]) -> tuple[list[tuple], list[list[tuple]]]:
    """Token ids with their byte ranges, straight from the libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    marks = alignment._byte_marks()

    def ranges(ids, texts):
        out, at = [], 0
        for i, t in zip(ids, texts):
            out.append((i, at, at + len(t)))
            at += len(t)
        return out

    result = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(marks[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        same = text and b"".join(a_bytes) == whole == b"".join(b_bytes)
        result.append((ranges(a, a_bytes), ranges(b, b_bytes)) if same else ([], []))
    return result


def groups_of(a, b):
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    return [([i for i, s, e in a if lo < e <= hi], [i for i, s, e in b if lo < e <= hi]) for lo, hi in zip([0, *cuts], cuts)]


def made_up() -> list[str | None]:
    return [*(t[:3000] for t in odd_texts(150)), None, "", " ", "  x", "low ▁ line", "</s> <|endoftext|> <0x41>", "same words", "same words"]


def test_links_equal_plain_version(spark):
    texts = made_up()
    tokens = plain(texts)
    links = [[(x, y) for x, _, e in a for y, _, f in b if e == f] for a, b in tokens]
    counts = Counter(p for ls in links for p in ls)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in alignment.score_links(rows).collect()}
    assert len(found) == len(texts)
    for i, ((a, b), ls) in enumerate(zip(tokens, links)):
        groups = groups_of(a, b)
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        expected = (i, len(a), len(b), len(groups), len(ls), sum(counts[p] == best[p[1]] for p in ls), sum(counts[p] for p in ls), digest)
        assert tuple(found[i]) == expected, texts[i]


def test_lists_equal_plain_version(spark):
    texts = made_up()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in alignment.align_texts(rows).collect()}
    for i, (a, b) in enumerate(plain(texts)):
        r = found[i]
        assert (r["a_ids"], r["b_ids"]) == ([x for x, *_ in a], [x for x, *_ in b])
        assert [*zip(r["a_groups"], r["b_groups"])] == [(len(x), len(y)) for x, y in groups_of(a, b)]
        pairs = [(j, k, e == f) for j, (_, s, e) in enumerate(a) for k, (_, t, f) in enumerate(b) if s < f and t < e]
        assert [tuple(p) for p in r["overlaps"]] == pairs


def test_long_text_in_blocks(spark):
    """A text that is cut into blocks, one of which can't be given back, and a table without rows."""
    long = "some words, " * 120_000
    rows = spark.createDataFrame([(1, long), (2, long + "▁"), (3, "some words")], "doc_id long, text string")
    one, two, three = sorted(alignment.score_links(rows).collect())
    assert one["n_groups"] == 3 * 120_000 + 1 and one["count_sum"] > 120_000
    assert tuple(two) == (2, 0, 0, 0, 0, 0, 0, "") and three["n_links"] == 2
    assert alignment.score_links(rows.limit(0)).collect() == []
