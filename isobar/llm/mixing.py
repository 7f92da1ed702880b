"""Mix text sources to target weights, repeating no source beyond a maximum number of epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.common import materialize, use_small, word_size
from isobar.sources.tables import read_table

SEED = 17
CELLS = 4096
"""Steps into which the shuffled order of a source is cut to find where its last epoch ends."""


def source_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Share ``budget`` times the total size among sources by weight, none above ``max_epochs`` times its size.

    ``sources`` has one row per source: ``source``, ``source_size`` and a positive
    ``weight``. A source whose share would pass its cap gets the cap, and the excess
    goes to the others by weight, until no share passes a cap (water-filling). Sources
    in order of ``size / weight`` reach their caps one after another, so running sums
    along that order give the level at which the filling ends. If all caps together
    stay below the budget, every source gets its cap. Adds ``target``.
    """
    whole = Window.partitionBy(F.lit(0))
    order = whole.orderBy(F.col("source_size") / F.col("weight"), F.col("source"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * F.lit(float(budget)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", F.when(cap > level * F.col("weight"), level))
        .withColumn("level", F.max("level").over(whole))
        .withColumn("target", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)))
        .drop("level")
    )


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources ``weights`` in turn, in code point order, null last. One row per source."""
    at = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (at % len(weights) + 1).cast("int")))


def copies(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """How many times the mix takes each document.

    ``sizes``: ``doc_id``, ``source``, ``size``; ``targets``: as :func:`source_targets`
    returns. Every document of a source comes as often as whole epochs fit in the
    target. What remains is the start of one more epoch in a seeded random order: the
    documents that end before the remainder does, and the one across its end if more
    than half of it lies inside. A source so misses its target by half a document at
    most, and reruns agree. The order is never sorted as a whole: sizes are summed by
    steps of the order, and only the step that holds the end is sorted.
    Adds ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted).
    """
    mixed = F.xxhash64(F.lit(seed), "doc_id", "size")
    ordered = sizes.withColumn("place", mixed).withColumn("cell", F.shiftrightunsigned("place", 64 - CELLS.bit_length() + 1).cast("int"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    known = targets.select(
        F.col("source").alias("of"), "source_size", "target", F.floor(share + 1e-12).alias("epochs"),
        F.greatest(F.col("target") - F.floor(share + 1e-12) * F.col("source_size"), F.lit(0.0)).alias("rest"),
    )
    by_cell = ordered.groupBy("source", "cell").agg(F.sum("size").alias("held"))
    to_here = Window.partitionBy("source").orderBy("cell")
    ends = by_cell.withColumn("upto", F.sum("held").over(to_here)).join(use_small(known), F.col("source").eqNullSafe(F.col("of")))
    last = materialize(
        ends.filter(F.col("upto") >= F.col("rest")).groupBy("of")
        .agg(F.min_by(F.struct("cell", (F.col("upto") - F.col("held")).alias("before")), "cell").alias("last"))
        .select("of", F.col("last.cell").alias("last_cell"), F.col("last.before").alias("before")),
        "mix-ends",
    )
    known = known.join(last.withColumnRenamed("of", "at"), F.col("of").eqNullSafe(F.col("at")), "left").drop("at")
    known = materialize(known, "mix-sources")
    joined = ordered.join(use_small(known), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    inside = joined.filter(F.col("cell") == F.col("last_cell"))
    running = Window.partitionBy("source", "cell").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("extra", (F.col("before") + F.sum("size").over(running) - F.col("size") / 2 < F.col("rest")).cast("int"))
    outside = joined.filter(~F.col("cell").eqNullSafe(F.col("last_cell"))).withColumn("extra", F.coalesce(F.col("cell") < F.col("last_cell"), F.lit(False)).cast("int"))
    return inside.unionByName(outside).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") + F.col("extra")).cast("int").alias("copies"),
    ).withColumn("taken", F.col("size") * F.col("copies"))


def plan_mix(docs: DataFrame, budget: float = 1.5, max_epochs: float = 2.0, weights: tuple[float, ...] = (5.0, 2.0, 1.0), seed: int = SEED) -> DataFrame:
    """Plan a mix of all ``docs``: see :func:`copies` for the columns, one row per document.

    Null texts have size 0; a null source is a source of its own. A source without
    words gets the target 0, and its documents come no more than ``max_epochs`` times.
    Other columns of ``docs`` are ignored, and an empty table gives an empty plan.
    """
    sizes = materialize(docs.select("doc_id", "source", word_size(F.col("text")).alias("size")), "mix-sizes")
    sources = cycled_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    return copies(sizes, materialize(source_targets(sources, budget, max_epochs), "mix-targets"), seed)


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`plan_mix` says, left out if never.

    Rows that agree in ``doc_id`` are told apart by their size; rows that agree in both
    get the most copies planned for one of them.
    """
    plan = plan_mix(docs, **settings).filter("copies > 0")
    plan = plan.groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    plan = plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).alias("plan")
    same = [F.col(f"docs.{c}").eqNullSafe(F.col(f"plan.{c}")) for c in ("doc_id", "source")]
    return docs.alias("docs").join(plan, same[0] & same[1] & (word_size(F.col("docs.text")) == F.col("plan.size"))).select("docs.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share 150 % of all words, at most two epochs each."""
    plan = plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
