"""Operators on texts against brute force, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from isobar.llm import id_coder, mixing, pieces, quality, repeats, sharding, similar, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: nulls, empty and one-word texts, copies, near copies, shared passages, repeated rows."""
    rng = random.Random(5)
    long, passage = words(rng, 3000), words(rng, 160)
    texts = [None, "", "one", " ", "é\n\né", long, long, passage, words(rng, 60) + passage + words(rng, 50), "ab " * 400]
    base = words(rng, 120).split(" ")
    for k in range(6):
        texts.append(" ".join(w if j != 20 * k else "zzz" for j, w in enumerate(base)))
    texts += [words(rng, rng.randint(1, 200)) for _ in range(30)]
    out = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", 0, "x") for k, t in enumerate(texts)]
    return [*out, out[8], out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_targets(docs, rows):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == len(rows)
    assert sorted(map(tuple, plan), key=repr) == sorted(map(tuple, mixing.plan_mix(docs.repartition(5)).collect()), key=repr)
    by_source = {r.source: [x for x in plan if x.source == r.source] for r in plan}
    for members in by_source.values():
        assert members[0].source_size == sum(r["size"] for r in members)
        assert abs(sum(r.taken for r in members) - members[0].target) <= max(r["size"] for r in members) / 2 + 1e-6
        assert all(r.taken <= 2 * r["size"] for r in members)
    total = sum(len(split(r[1])) for r in rows)
    assert sum(m[0].target for m in by_source.values()) == pytest.approx(1.5 * total)


def test_water_filling_reshares_excess(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 1000, 1.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.source_targets(sources, 0.5, 2.0).collect()}
    assert got["a"] == 20 and got["b"] == 200 and got["d"] == 0 and got["c"] == pytest.approx(555 - 220)


def test_differencing():
    sums, goes = sharding.difference(np.array([[s, 0] for s in (8, 7, 6, 5, 4)]))
    assert sorted(sums.tolist()) == [14, 16]
    rng = random.Random(1)
    for shards in (2, 3, 8):
        sizes = [rng.randint(1, 50) for _ in range(200)]
        sums, goes = sharding.difference(np.array([[s] + [0] * (shards - 1) for s in sizes]))
        assert np.bincount(goes[:, 0], sizes, shards).tolist() == sums.tolist()
        assert sums.max() - sums.min() <= 2


def test_shards_keep_copies_and_slots(docs, rows):
    got = sharding.shard_documents(docs, 4).collect()
    assert len(got) == len(rows)
    shard_of = {}
    for r in got:
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
    for k in range(4):
        slots = sorted(r.slot for r in got if r.shard == k)
        assert slots == list(range(len(slots)))


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for doc_id, text, *_ in rows:
        w, r = split(text), got[doc_id]
        lines = [x for x in (text or "").split("\n") if split(x)]
        runs = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(runs) < 1000 else None
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert covered is None or r.n_repeat_words == len(covered)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)


def prose(rng: random.Random, letters: str, n: int) -> str:
    """Invented text whose words come from a vocabulary of their own for each set of letters."""
    source = random.Random(letters)
    known = ["".join(source.choices(letters, k=source.randint(2, 8))) for _ in range(300)]
    return " ".join(rng.choices(known, k=n))


def test_copies_do_not_move_quality_bands(spark):
    rng = random.Random(8)
    texts = [(k, prose(rng, "abcdefghij", 200), "de") for k in range(40)] + [(40, prose(rng, "klmno", 200), "fr"), (41, prose(rng, "klmno", 230), "fr")]
    schema = "doc_id long, text string, lang string"
    once = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(texts, schema)).collect()}
    copied = quality.judge_documents(spark.createDataFrame(texts + [(100 + k, *texts[0][1:]) for k in range(80)], schema)).collect()
    assert len(copied) == len(texts) + 80
    for r in copied:
        same = once[r.doc_id if r.doc_id < 100 else 0]
        assert (r.low, r.high, r.bits_per_byte) == pytest.approx((same.low, same.high, same.bits_per_byte)) and r.kept == same.kept
    assert sum(r.kept for r in once.values() if r.doc_id < 40) >= 38 and once[40].kept and once[41].kept


def test_quality_depends_on_the_order_of_words(spark):
    """Invented sentences, and the same ones with their words in random order. All words begin and end alike, so letters don't tell."""
    rng = random.Random(5)
    known = ["xx" + "".join(rng.choices("abcdefgh", k=5)) + "xx" for _ in range(300)]
    texts = []
    for _ in range(100):
        at, words = rng.randrange(300), []
        for _ in range(150):
            words.append(known[at])
            at = (at + rng.randint(1, 3)) % 300
        texts.append(words)
    rows = [(k, " ".join(rng.sample(t, len(t)) if k >= 95 else t), "en" if k % 9 else None) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality.judge_documents(table).collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert len(judged) == 100 and not any(r.base_failed for r in judged)
    assert len(kept) >= 85 and max(kept) < 95
    assert {r.doc_id for r in quality.keep_good(table).collect()} == kept


def test_languages_of_odd_tags(spark):
    """One language dominates; the others have regional tags, or none that names a language."""
    rng = random.Random(9)
    tags = [("abcdefghij", t) for t in ["en", "en-US", "EN_gb", None] * 30] + [("klmnopq", t) for t in ("pt-BR", "pt", "PT-pt", None, "und", "?") * 3]
    rows = [(k, prose(rng, letters, 200), tag) for k, (letters, tag) in enumerate(tags)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = quality.judge_documents(table).collect()
    bands = {letters: {(r.low, r.high) for r in got if tags[r.doc_id][0] == letters} for letters, _ in tags}
    assert len(got) == len(rows) and all(len(b) == 1 for b in bands.values()) and len(set.union(*bands.values())) == 2
    assert sum(r.kept for r in got if r.doc_id >= 120) >= 17
    untagged = quality.judge_documents(table.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert len(untagged) == len(rows) and all(r.bits_per_byte > 0 for r in untagged)


def test_similar_documents(docs, rows):
    sets = {i: frozenset(tuple(split(t)[k : k + 5]) for k in range(max(len(split(t)) - 4, 1))) if split(t) else frozenset() for i, t, *_ in rows}
    texts = {i: t or "" for i, t, *_ in rows}
    for r in similar.near_duplicates(docs).collect():
        near = {texts[i] for i, s in sets.items() if s and texts[i] != texts[r.doc_id] and len(s & sets[r.doc_id]) >= 0.8 * len(s | sets[r.doc_id])}
        assert r.n_links == len(near), r
        assert r.class_id <= r.doc_id


def test_one_row_of_each_class_stays(spark):
    rng = random.Random(12)
    a, b, c, d = (words(rng, 150) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (3, d), (4, c), (None, d)]
    left = similar.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, left), key=repr) == sorted([(1, a), (None, b), (3, c), (3, d)], key=repr)


def test_repeated_runs_of_words(spark):
    """Passages of over 50 short words go, whatever parts the words; of 50 words they stay."""
    rng = random.Random(13)
    run, short = ([f"{x}{k}" for k in range(n)] for x, n in (("a", 53), ("b", 50)))
    one, two, three = (words(rng, 40) for _ in range(3))
    texts = [f"{one} {' '.join(run)} {two}", "\n".join(run) + "  " + three, f"{two[::-1]} {' '.join(short)}", f"{' '.join(short)} {one[::-1]}", " " + " ".join(run[:52]) + "\n", None]
    assert len(" ".join(run)) < repeats.LENGTH
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, table, "").collect()}
    want = {0: f"{one} {two}", 1: three, 2: texts[2], 3: texts[3], 5: ""}
    assert {k: t for k, (t, _) in got.items()} == want
    assert all(n == len(t) for t, n in got.values())


def test_repeats_against_all_positions(docs, rows):
    length, places = 60, {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for _, b in texts:
        for k in range(len(b) - length + 1):
            places[b[k : k + length]] = places.get(b[k : k + length], 0) + 1
    got = {r.kept_0: r for r in repeats.remove_repeats(docs.select("doc_id", "text"), length).collect()}
    for i, b in texts:
        gone = {j for k in range(len(b) - length + 1) if places[b[k : k + length]] > 1 for j in range(k, k + length)}
        assert hashlib.sha256(got[i].kept).digest() == hashlib.sha256(bytes(c for j, c in enumerate(b) if j not in gone)).digest()
        assert got[i].n_spans == sum(j - 1 not in gone for j in gone)


def test_id_coder_round_trips():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0, int), np.array([65535]), rng.integers(0, 65536, 5000), np.minimum(rng.zipf(1.3, 9000), 50000), np.zeros(4096, int)):
        content, sizes = id_coder.encode(ids)
        assert (id_coder.decode(content, sizes, len(ids)) == ids).all()
    with pytest.raises(ValueError):
        id_coder.encode(np.array([65536]))


def test_damaged_token_file_is_noticed():
    content = token_files.pack([1, None], [2, 3], np.arange(5))
    doc_ids, sizes, ids = token_files.unpack(content)
    assert doc_ids == [1, None] and sizes.tolist() == [2, 3] and ids.tolist() == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        token_files.unpack(content[:-1] + bytes([content[-1] ^ 1]))


def test_viterbi_finds_the_best_split():
    model = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def best(text: str) -> float:
        tops = [0.0]
        for end in range(1, len(text) + 1):
            tops.append(max(tops[s] + model.scores.get(text[s:end], model.unknown if end - s == 1 else -1e30) for s in range(end)))
        return tops[-1]

    for text in ("▁the", "▁unbelievable", "thethethe" * 40, "▁é😀x\n" * 30):
        ids = list(pieces.viterbi(text, model))
        assert np.frombuffer(pieces.split_word(text, model), np.uint16).tolist() == ids
        assert b"".join(model.texts[i] for i in ids).decode().replace(" ", "▁") == text
        if text.isascii() or text[1:].isascii():
            assert sum(model.scores[model.texts[i].decode().replace(" ", "▁")] for i in ids) == pytest.approx(best(text))


def test_empty_tables(empty):
    assert mixing.plan_mix(empty).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    assert quality.judge_documents(empty).count() == 0
    assert similar.near_duplicates(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert pieces.encode_pieces(empty).count() == 0


def test_stages_keep_all_columns(spark, docs, rows):
    """Columns named as the operators name their own stay as they are."""
    names = ("id", "near_duplicate", "copies", "copy", "cell", "kept", "kept_0", "quality_text", "repeats_text", "band", "spans")
    wide = docs.select("*", *(F.concat(F.lit(f"{n} "), F.col("doc_id").cast("string")).alias(n) for n in names))
    for stage in (quality.keep_good, similar.one_of_each, repeats.without_repeats, mixing.mix_documents):
        out = stage(wide)
        assert out.columns == wide.columns and [f.dataType for f in out.schema] == [f.dataType for f in wide.schema]
        found = out.collect()
        assert found and all(r[n] == f"{n} {r.doc_id}" for r in found for n in names)
        if stage is not repeats.without_repeats:
            texts = {i: t for i, t, *_ in rows}
            assert all(r.text == texts[r.doc_id] for r in found)


def test_mix_repeats_documents_as_planned(docs):
    planned = {}
    for r in mixing.plan_mix(docs).collect():
        planned.setdefault(r.doc_id, []).append(r.copies)
    taken = Counter(r.doc_id for r in mixing.mix_documents(docs).select("doc_id").collect())
    assert {i: len(c) * max(c) for i, c in planned.items() if max(c)} == dict(taken)


def test_pieces_decode_to_the_text(docs, rows):
    got = pieces.encode_pieces(docs).collect()
    assert len(got) == len(rows) and all(r.round_trip and r.n_pieces == len(r.pieces) for r in got)
    assert all(r.n_pieces == 0 for r in got if r.doc_id in (0, 1))


def test_token_files_give_back_all_ids(spark, docs, rows, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as source:
        content = source.read()
    encoder = Tokenizer.from_str(content)
    extra = spark.createDataFrame([(None, "no number", None, None, None, None)], SCHEMA)
    for k, table in enumerate((docs.unionByName(extra), empty)):
        folder = str(tmp_path / str(k))
        got = token_files.read_token_files(token_files.write_token_files(table, content, folder), folder).collect()
        got.sort(key=lambda r: r.start)
        start = 0
        assert len(got) == (0 if k else len(rows) + 1)
        texts = {None: "no number"} | {i: t or "" for i, t, *_ in rows}
        assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
        for r in got:
            ids = [*encoder.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
            assert (r.ids, r.start, r.n_tokens, r.ids_crc32) == (ids, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)


def test_repeated_spans_are_maximal(spark):
    """However many repeated strings overlap, a text gets one span for each passage."""
    rng = random.Random(14)
    passage, parts = words(rng, 400), [words(rng, 30) for _ in range(4)]
    texts = [parts[0] + passage + parts[1] + passage[:600], parts[2] + passage + parts[3], "é"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: [(s.start, s.stop) for s in r.spans] for r in repeats.repeated_spans(table).collect()}
    assert sorted(map(len, got.values())) == [1, 2]
    for k, spans in got.items():
        assert all(texts[k][a:b].strip() in texts[0] for a, b in spans) and all(b - a >= repeats.LENGTH for a, b in spans)
