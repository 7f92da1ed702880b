"""Exact search for the vectors with the largest inner products, with one k-d tree per shard."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.common import materialize
from isobar.sources.tables import read_table

SHARD = 8192
QUERIES = 4096
LEAF = 128


class Tree:
    """A k-d tree: nodes split at the median of their widest side, each with the tight box of its vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.spans, self.children, lows, highs, least = [(0, len(ids))], [], [], [], []
        node = 0
        while node < len(self.spans):
            a, b = self.spans[node]
            part = self.vectors[a:b]
            low, high = part.min(0), part.max(0)
            lows.append(low)
            highs.append(high)
            least.append(self.ids[a:b].min())
            if b - a > LEAF and (high > low).any():
                middle = (b - a) // 2
                split = np.argpartition(part[:, np.argmax(high - low)], middle)
                self.ids[a:b], self.vectors[a:b] = self.ids[a:b][split], part[split]
                self.children.append(len(self.spans))
                self.spans += [(a, a + middle), (a + middle, b)]
            else:
                self.children.append(0)
            node += 1
        self.low, self.high, self.least = np.array(lows), np.array(highs), np.array(least)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, bounds: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each query the ``k`` best ``(score, -id)``, best first, its ``own`` id left out.

        Nodes are visited by the largest product their box allows. A search ends when no
        node can reach the k-th score so far, which starts at the query's ``bounds``.
        """
        limits = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        out = []
        for query, me, limit, bound in zip(queries, own, limits.tolist(), bounds):
            best: list[tuple[int, int]] = []
            heap = [(-limit[0], 0)]
            while heap:
                top, node = heapq.heappop(heap)
                if -top < bound:
                    break
                if len(best) == k and (-top, -self.least[node]) < best[0]:
                    continue
                child = self.children[node]
                if child:
                    for c in (child, child + 1):
                        if limit[c] >= bound:
                            heapq.heappush(heap, (-limit[c], c))
                    continue
                a, b = self.spans[node]
                scores, ids = self.vectors[a:b] @ query, self.ids[a:b]
                good = np.flatnonzero((scores >= bound) & (ids != me))
                if len(good) > k:
                    good = good[np.lexsort((ids[good], -scores[good]))[:k]]
                for g in good:
                    entry = (int(scores[g]), -int(ids[g]))
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
                if len(best) == k:
                    bound = max(bound, best[0][0])
            out.append(sorted(best, reverse=True))
        return out


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(vectors) and len(queries):
            tree = Tree(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_list()).astype(np.float64))
            found = tree.search(np.stack(queries["vector"].to_list()).astype(np.float64), queries["vec_id"].to_numpy(), k, queries["bound"].to_numpy())
            rows = [(q, -i, s) for q, best in zip(queries["vec_id"], found) for s, i in best]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, the query's own id left out.

    Both tables have a long ``vec_id`` and ``vector``, an array of whole numbers, products
    below 2**53. Only vectors of the query's own length are candidates. Each query first searches the shard its own id falls
    in; its k-th score there is the bound with which it searches all others, in blocks of
    queries. Fewer than ``k`` candidates are all returned; equal scores go to the smaller
    id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, SHARD), (queries, QUERIES)))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    length = F.size("vector").alias("length")
    asked = queries.select("vec_id", "vector", length, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), place.alias("home"))
    asked = materialize(asked, "search-queries")
    held = vectors.select("vec_id", "vector", length, place.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(rows: DataFrame) -> DataFrame:
        return held.groupBy("length", "shard", "block").cogroup(rows.groupBy("length", "shard", "block")).applyInPandas(_searcher(k), "query_id long, vec_id long, score long")

    near = materialize(search(asked.withColumnRenamed("home", "shard").withColumn("bound", F.lit(float("-inf")))), "search-home")
    if shards > 1:
        bounds = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(F.lit(float("-inf"))).alias("bound"))
        rest = asked.join(bounds, F.col("vec_id") == F.col("query_id"), "left").na.fill(float("-inf"), ["bound"])
        rest = rest.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard <> home")
        near = near.unionByName(search(rest.select("vec_id", "vector", "length", "block", "shard", "bound")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: each component times 256, rounded down. Vectors that are null or hold null or non-finite components are left out."""
    x = F.col("embedding")
    fine = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return embeddings.filter(F.coalesce(fine, F.lit(False))).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest products for every fiftieth one, against all others."""
    vectors = materialize(whole_vectors(read_table(spark, tables_dir, "embeddings")), "search-vectors")
    return largest_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)
