"""Score texts by how much better a model of chosen texts predicts them than a model of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import key_filter, materialize, may_hold
from isobar.llm.word_model import text_bits
from isobar.sources.tables import read_table

_BACKGROUND, _TARGET = 1, 2


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score all ``docs`` by the difference of two losses per token; the lower, the closer to ``target``.

    Both losses are those of word bigram models with one vocabulary and smoothing
    (:mod:`isobar.llm.word_model`). One is counted over all texts of ``target``, the other over all of
    ``docs``, and each leaves out the text that it scores. Returns ``doc_id``, ``n_tokens``, ``target_loss``,
    ``background_loss`` (bits per token) and ``difference``, null for texts without a word. Without any
    target text, both models are that of ``docs`` and all differences are 0.
    """
    key = F.xxhash64("text")
    chosen = materialize(target.filter("octet_length(text) > 0").select("text"), "target-texts")
    keys = materialize(chosen.select(key.alias("key")).distinct(), "target-keys")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", key.alias("key")).withColumn("maybe", may_hold(key_filter(keys))("key"))
    found = rows.filter("maybe").join(keys.withColumn("held", F.lit(_BACKGROUND | _TARGET)), "key", "left").fillna(_BACKGROUND, ["held"])
    found = materialize(found, "target-found")
    sides = rows.filter("not maybe").withColumn("held", F.lit(_BACKGROUND)).unionByName(found).withColumn("added", F.lit(_BACKGROUND))
    sides = sides.select("id", "text", "added", "held").unionByName(chosen.select(F.lit(None).cast("long").alias("id"), "text", F.lit(_TARGET).alias("added"), F.lit(0).alias("held")))
    scored = text_bits(sides.withColumn("label", F.lit("")), 2).filter("held > 0")
    background, wanted = (F.when(F.col("n_tokens") > 0, F.col("bits")[k] / F.col("n_tokens")) for k in (0, 1))
    if keys.isEmpty():
        wanted = background
    return scored.select(F.col("id").alias("doc_id"), "n_tokens", wanted.alias("target_loss"), background.alias("background_loss"), (wanted - background).alias("difference"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for closeness to those labelled as of good quality."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").filter("quality = 1").select(F.col("doc_id").alias("labelled"))
    maybe = docs.filter(may_hold(key_filter(good.select(F.xxhash64("labelled"))))(F.xxhash64("doc_id")))
    return cross_entropy_difference(docs, maybe.join(good, F.col("doc_id") == F.col("labelled"), "left_semi"))
