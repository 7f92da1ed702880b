"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.common import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them: the larger ones, or the node and its smaller ones."""
    both = edges.select("a", "b")
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = both.join(materialize(least, "components-least"), "a")
    if larger:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return materialize(out.filter("a <> b").distinct(), "components-edges")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is linked to, directly or not.

    ``edges`` has long columns ``a`` and ``b``. Alternates the two star operations
    until every node hangs on the smallest of its component; each round keeps the
    number of edges within bounds and is written to shared storage. Returns ``node``
    and ``root``, without the nodes that are their own root.
    """
    edges, before = materialize(edges.select("a", "b").filter("a <> b").distinct(), "components-edges"), None
    while True:
        edges = _star(_star(edges, True), False)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
