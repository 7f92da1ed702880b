"""Quality rules: word and line statistics, and the perplexity of word n-grams within bands of each language."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.char_model import CharModel, bits, build_models, count_grams
from isobar.llm.common import key_filter, materialize, may_hold, slices
from isobar.llm.text import Hasher, per_text, repeated, shingles, text_bytes, word_spans
from isobar.llm.word_model import text_bits
from isobar.sources.tables import read_table

PACK_GRAMS = 1 << 24
"""Character 4-grams of the models that one pass over the texts takes along: 128 MB."""
SPREAD = 6.0
"""Width of a perplexity band to either side, in median absolute deviations."""
LEAST_DEVIATION = 0.05
"""Lower bound of that deviation, in bits per token: few or very similar texts say little about how far good ones differ."""
NO_LANGUAGE = ("und", "mul", "mis", "zxx")
"""Codes for undetermined, several, uncoded and no languages."""
UNKNOWN = "other"
"""The language of all texts if no text has a usable tag."""
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a buffer."""
    hasher = Hasher(data)
    starts, ends, first = word_spans(data, offsets)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    chars = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(letters[ends] - letters[starts], out=chars[1:])

    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 0x0A)) if len(line_ends) else line_ends
    wordy = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[wordy], line_ends[wordy]
    of = np.searchsorted(offsets, line_starts, "right") - 1
    salt = np.uint64(0xD6E8FEB86659FD93)
    new = np.unique(hasher(line_starts, line_ends) ^ (of.astype(np.uint64) * salt), return_index=True)[1]
    lines = np.bincount(of, minlength=texts) - np.bincount(of[new], minlength=texts)

    runs, inside = shingles(hasher(starts, ends), first, 3)
    of = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(first))[: len(runs)]
    runs = runs ^ (of * salt)
    twice = np.zeros(len(runs), bool)
    twice[inside] = repeated(runs[inside])
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[k : k + len(twice)] |= twice
    return {
        "n_words": np.diff(first), "word_chars": chars[first[1:]] - chars[first[:-1]], "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_dup_lines": lines, "n_repeat_words": per_text(covered, first),
    }


def _counts(column: str) -> Column:
    """The counts of a text column. Only this column goes to Python; the others of a row wait in the JVM."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for part in slices([pa.record_batch([texts], names=["text"])], "text", 1 << 19):
                found = statistics(*text_bytes(part["text"]))
                parts.append(pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in COUNTS], names=list(COUNTS)))
            yield pa.concat_arrays(parts) if parts else pa.nulls(0, pa.struct([(c, pa.int64()) for c in COUNTS]))

    # Not deterministic for the optimizer only: it must not repeat the call for each field or filter.
    return F.arrow_udf(count, ", ".join(f"{c} long" for c in COUNTS)).asNondeterministic()(column)


def _guesser(models: dict[str, CharModel]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text, the language whose model needs the fewest bits, and these bits."""

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(list(models))
        for batch in slices(batches, "quality_text", 1 << 19):
            data, offsets = text_bytes(batch["quality_text"])
            needed = np.array([bits(model, data, offsets) for model in models.values()])
            yield pa.record_batch([batch["quality_id"], pa.array(needed.min(0)), names.take(pa.array(needed.argmin(0)))], names=["quality_id", "needed", "guess"])

    return guess


def language_key(column) -> F.Column:
    """The primary subtag of a language tag in lower case (``pt`` of ``pt-BR``); null if the tag names no language."""
    code = F.regexp_extract(F.lower(F.trim(column)), r"^([a-z]{2,3})(?:[-_]|\z)", 1)
    return F.when(~code.isin("", *NO_LANGUAGE), code)


def _texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` as ``kept_0`` and so on, with the text (held once), its hash, its language and a hash of both."""
    kept = (F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep) if c != "text")
    texts = docs.select(*kept, F.col("text").alias("quality_text"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("quality_id"), language_key(F.col("lang")).alias("quality_language"))
    return texts.withColumn("quality_key", F.xxhash64("quality_id", "quality_language"))


def _different(texts: DataFrame) -> DataFrame:
    """One row for each language and different text. Only texts that occur more than once are shuffled."""
    texts = texts.select("quality_id", "quality_language", "quality_text")
    key = F.xxhash64("quality_id", "quality_language")
    copied = materialize(texts.groupBy(key.alias("key")).count().filter("count > 1").select("key"), "quality-copied")
    marked = texts.withColumn("quality_copied", may_hold(key_filter(copied))(key))
    again = materialize(marked.filter("quality_copied").dropDuplicates(["quality_id", "quality_language"]), "quality-once")
    return marked.filter("not quality_copied").unionByName(again).drop("quality_copied")


def _packs(counts: DataFrame) -> list[list[str]]:
    """The languages of a table of 4-grams, dealt into packs whose models fit into memory."""
    packs: list[list[str]] = []
    held = 0
    for name, n in counts.groupBy("label").count().orderBy("label").collect():
        if not packs or held + n > PACK_GRAMS:
            packs.append([])
            held = 0
        packs[-1].append(name)
        held += n
    return packs


def _with_language(texts: DataFrame) -> DataFrame:
    """``texts`` with a language in every row.

    Where the tag names none, it is the one whose character model, counted over the tagged
    texts, predicts the text best. Only these rows are joined.
    """
    tagged, blank = texts.filter("quality_language is not null"), texts.filter("quality_language is null")
    unknown = blank.filter("octet_length(quality_text) > 0")
    if unknown.isEmpty():
        return texts.fillna(UNKNOWN, ["quality_language"])
    unknown = _different(unknown)
    counts = count_grams(_different(tagged), "quality_text", "quality_language")
    found = None
    for pack in _packs(counts):
        part = unknown.select("quality_id", "quality_text").mapInArrow(_guesser(build_models(counts, pack)), "quality_id long, needed double, guess string")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return texts.fillna(UNKNOWN, ["quality_language"])
    guesses = materialize(found.groupBy("quality_id").agg(F.min(F.struct("needed", "guess")).alias("best")).select("quality_id", "best.guess"), "quality-languages")
    guessed = blank.drop("quality_language").join(guesses, "quality_id", "left").withColumn("quality_language", F.coalesce("guess", F.lit(UNKNOWN)))
    return tagged.unionByName(guessed.select(*texts.columns))


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` (without the text) of every document with its counts, ``bits_per_byte`` and ``bits_per_token``.

    The bits are those that a word bigram model of all other different texts of the language needs;
    both are null for texts without a word.
    """
    texts = _with_language(_texts(docs, keep))
    once = _different(texts).select(F.col("quality_id").alias("id"), F.col("quality_language").alias("label"), F.col("quality_text").alias("text"), F.lit(1).alias("added"), F.lit(1).alias("held"))
    needed = text_bits(once).filter("n_tokens > 0").select(F.col("id").alias("quality_id"), F.col("label").alias("quality_language"), *((F.col("bits")[0] / F.col(f"n_{x}s")).alias(f"bits_per_{x}") for x in ("byte", "token")))
    counted = texts.withColumn("quality_found", _counts("quality_text")).drop("quality_text").select("*", "quality_found.*").drop("quality_found")
    return materialize(counted.join(needed, ["quality_id", "quality_language"], "left"), "quality-measures")


def quality_bands(measured: DataFrame, spread: float = SPREAD) -> DataFrame:
    """``low`` and ``high`` of each language, from the different texts that pass the base rules."""
    good = measured.filter(~base_failed()).groupBy("quality_language", "quality_id").agg(F.min("bits_per_token").alias("bits"))
    middle = F.percentile_approx("bits", 0.5, 10_000)
    medians = good.groupBy("quality_language").agg(middle.alias("middle"))
    off = good.join(F.broadcast(medians), "quality_language")
    off = off.groupBy("quality_language", "middle").agg(F.percentile_approx(F.abs(F.col("bits") - F.col("middle")), 0.5, 10_000).alias("off"))
    width = spread * F.greatest("off", F.lit(LEAST_DEVIATION))
    return materialize(off.select("quality_language", (F.col("middle") - width).alias("low"), (F.col("middle") + width).alias("high")), "quality-bands")


def base_failed() -> F.Column:
    """Whether a measured document fails the rules on length and repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _judged(docs: DataFrame, keep: list[str], spread: float) -> DataFrame:
    """All documents, measured and judged. At most 18,000 languages have a code, so their bands are broadcast."""
    measured = measure(docs, keep)
    inside = F.col("bits_per_token").between(F.col("low"), F.col("high"))
    judged = measured.join(F.broadcast(quality_bands(measured, spread)), "quality_language", "left").withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))


def judge_documents(docs: DataFrame, spread: float = SPREAD) -> DataFrame:
    """Counts, perplexity and verdict of every document, one row each.

    A document fails the base rules if it has fewer than 50 words, or if over half of
    its words lie in three-word runs that occur twice or more in it. The others are
    held against a word bigram model of their language, counted over all other
    different texts: the bits per token must lie within ``spread`` median absolute
    deviations of the language's median. Copies count once in models and bands, so a text
    repeated many times does not decide what its language looks like. A document whose
    tag names no language belongs to the one that its characters fit best, and counts in that
    language's model and band as well. Text below the band repeats itself or a template; text
    above it is noise, another script, or marked up.

    Null and empty texts have no words and fail. Returns ``doc_id``, the counts, ``base_failed``,
    ``kept``, ``bits_per_byte``, ``bits_per_token`` (log2 of the perplexity) and the band.
    """
    judged = _judged(docs, ["doc_id"], spread)
    return judged.select(F.col("kept_0").alias("doc_id"), *COUNTS, "base_failed", "kept", "bits_per_byte", "bits_per_token", "low", "high")


def keep_good(docs: DataFrame, spread: float = SPREAD) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, all columns as they were.

    A verdict depends on text and language only. Rows are shuffled only if theirs is to go.
    """
    bad = materialize(_judged(docs, [], spread).filter("not kept").select("quality_key").distinct(), "quality-rejected")
    rows = _texts(docs, docs.columns).withColumn("quality_maybe", may_hold(key_filter(bad))("quality_key"))
    kept = rows.filter("not quality_maybe").unionByName(rows.filter("quality_maybe").join(bad, "quality_key", "left_anti").select(*rows.columns))
    return kept.select(*(F.col("quality_text" if c == "text" else f"kept_{k}").alias(c) for k, c in enumerate(docs.columns)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("low", "high")
