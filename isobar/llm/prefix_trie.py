"""A trie of conversations that begin with the same turns, built in bounded containers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.common import materialize, use_small, word_size

CONTAINER = 10_000
"""Turns that a container of several conversations may hold before it bursts."""
_RUN = 9
"""Members are joined into text in runs of 2**9 ids, so that a row stays small."""

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_EMPTY = hashlib.sha256(b"").hexdigest()


def _sequences(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """``conv_id`` and its turns in order, each as a 128-bit hash of role and text and the number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    one = F.struct(F.col("turn").alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), word_size(text).alias("words"))
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("one"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    in_order = F.sort_array(F.collect_list("one"))  # leaves out the nulls of conversations named without turns
    return rows.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.words.alias("words"))).alias("turns"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each group of equal conversations, whose runs come one after the other."""
    key, first, n, digest, done = None, 0, 0, None, []
    for batch in batches:
        for a, b, low, count, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "first", "n", "ids"))):
            if (a, b) == key:
                n += count
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((first, n, digest.hexdigest()))
            key, first, n, digest = (a, b), low, count, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["conv_id", "n", "ends"])
        done = []
    if key:
        yield pa.record_batch([[first], [n], [digest.hexdigest()]], names=["conv_id", "n", "ends"])


def _distinct(sequences: DataFrame) -> DataFrame:
    """One row for each distinct sequence: its smallest ``conv_id``, ``n``, the digest ``ends`` of all its ids, and its ``turns``."""
    keys = sequences.select("conv_id", F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"))
    ids = F.sort_array(F.collect_list("conv_id"))
    runs = keys.groupBy("a", "b", F.shiftright("conv_id", _RUN).alias("run")).agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))
    groups = runs.repartition("a", "b").sortWithinPartitions("a", "b", "run").mapInArrow(_digest, "conv_id long, n long, ends string")
    return sequences.join(groups, "conv_id")


def _sweep(rows: pa.Table) -> pa.RecordBatch:
    """The nodes of whole containers, whose sequences are sorted.

    What a sequence shares with the one before it is there already; the rest of it becomes new
    nodes. Parents come before their children, so one pass backwards adds up all subtrees.
    """
    turns = rows["turns"].combine_chunks()
    flat = turns.flatten()
    ids = list(zip(flat.field("a").to_pylist(), flat.field("b").to_pylist()))
    words = flat.field("words").to_pylist()
    ends = np.cumsum([0, *turns.value_lengths().to_pylist()]).tolist()
    heads = list(zip(rows["p"].to_pylist(), rows["q"].to_pylist()))
    above = rows["heads"].to_pylist()

    conv, depth, parent, n, last, text = [], [], [], [], [], []
    tops: dict[int, list[int]] = {}
    path: list[int] = []
    before: tuple = ()
    for i, (c, count, end) in enumerate(zip(rows["conv_id"].to_pylist(), rows["n"].to_pylist(), rows["ends"].to_pylist())):
        own, top = ids[ends[i] : ends[i + 1]], len(above[i])
        if i and heads[i] == heads[i - 1]:
            same = top
            while same < min(len(own), len(before)) and own[same] == before[same]:
                same += 1
            del path[same - top + 1 :]
        else:
            path, same = [], top - 1
            tops[len(conv)] = above[i]
        for d in range(same + 1, len(own) + 1):
            parent.append(path[-1] if path else -1)
            path.append(len(conv))
            conv.append(None)
            depth.append(d)
            n.append(0)
            text.append(None)
            last.append(words[ends[i] + d - 1] if d else 0)
        conv[path[-1]], n[path[-1]], text[path[-1]] = c, count, end
        before = own

    children, leaves, saved = [0] * len(conv), [0] * len(conv), [0] * len(conv)
    for i in range(len(conv) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        saved[i] += (n[i] - 1) * last[i]
        if (up := parent[i]) >= 0:
            conv[up] = conv[i] if conv[up] is None else min(conv[up], conv[i])
            n[up] += n[i]
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    parents = [conv[up] if up >= 0 else (tops[i][-1] if tops[i] else None) for i, up in enumerate(parent)]
    columns = [conv, depth, parents, n, children, leaves, saved]
    arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array([t or _EMPTY for t in text]), pa.array([tops.get(i) for i in range(len(conv))], pa.list_(pa.int64()))]
    return pa.record_batch(arrays, names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "heads"])


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep the containers of a sorted partition. The last one of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        p, q = batch["p"].to_numpy(), batch["q"].to_numpy()
        if held and (held[-1]["p"][-1].as_py(), held[-1]["q"][-1].as_py()) != (p[0], q[0]):
            yield _sweep(pa.Table.from_batches(held))
            held = []
        cuts = np.flatnonzero((p[1:] != p[:-1]) | (q[1:] != q[:-1])) + 1
        if len(cuts):
            yield _sweep(pa.Table.from_batches([*held, batch.slice(0, cuts[-1])]))
            held = []
        held.append(batch.slice(cuts[-1] if len(cuts) else 0))
    if held:
        yield _sweep(pa.Table.from_batches(held))


def _burst(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split ``rows`` into heads of oversized containers, the containers below them, and those that may stay."""
    depth, size = F.size("heads"), F.size("turns")
    here = F.when(size == depth, F.col("ends"))
    heads = rows.groupBy("p", "q").agg(
        F.sum(size - depth + 1).alias("load"), F.count("*").alias("rows"), F.min("conv_id").alias("head"), F.sum("n").alias("n_convs"),
        F.max(here).alias("ends_sha256"), F.max("heads").alias("above"), F.max(F.when(depth > 0, F.get("turns", depth - 1)["words"]).otherwise(0)).alias("words"),
    )
    heads = materialize(heads.filter((F.col("load") > limit) & (F.col("rows") > 1)), "trie-heads")
    small = use_small(heads.select("p", "q", "head"))

    def next_id(seed: int) -> Column:
        turn = F.get("turns", depth)
        return F.xxhash64(F.lit(seed), "p", "q", turn["a"], turn["b"])

    below = rows.join(small, ["p", "q"]).filter(size > depth)
    below = below.select(next_id(0).alias("p"), next_id(1).alias("q"), F.concat("heads", F.array("head")).alias("heads"), "conv_id", "n", "ends", "turns")
    return heads, below, rows.join(small, ["p", "q"], "left_anti")


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """The nodes of the trie of all conversations: every distinct sequence of first turns, from the empty one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are equal if role and text
    are; null counts as empty. They are taken in the order of ``turn``, nulls first; among equal
    numbers the order is fixed but arbitrary. Rows without a conversation are left out.
    ``conv_ids`` may name conversations, such as those without turns.

    Equal conversations are brought together first. The rest form one container, which bursts into
    one for each next turn while it holds several conversations and over ``container`` turns; its
    head becomes a node. So however many conversations share an opening, tasks get bounded
    containers. These are sorted and swept into nodes. A round of bursting is needed for each turn
    that very many different conversations share. Only the ids of equal conversations have to
    pass one task, in runs, as their digest depends on their order.

    Returns for each node ``conv_id``, the smallest of its conversations; ``depth``, its number of
    turns; ``parent_conv_id``, the ``conv_id`` of the node one turn shorter; ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, the words that storing every
    turn of its subtree once saves; and ``ends_sha256``, of the ids of the conversations that end there, in order and
    joined by commas. Without conversations there are no nodes.
    """
    sequences = materialize(_sequences(turns, conv_ids), "trie-turns")
    start = F.lit(0).cast("long")
    rows = _distinct(sequences).select(start.alias("p"), start.alias("q"), F.array().cast("array<long>").alias("heads"), "conv_id", "n", "ends", "turns")
    burst, ready = [], []
    while True:
        rows = materialize(rows, "trie-containers")
        heads, below, rest = _burst(rows, container)
        ready.append(rest)
        if heads.isEmpty():
            break
        burst.append(heads)
        rows = below
    containers = ready[0]
    for more in ready[1:]:
        containers = containers.unionByName(more)
    containers = containers.repartition("p", "q").sortWithinPartitions("p", "q", "turns")
    swept = materialize(containers.mapInArrow(_sweep_containers, _NODE + ", heads array<long>"), "trie-nodes")
    nodes = swept.drop("heads")
    if not burst:
        return nodes

    heads = burst[0]
    for more in burst[1:]:
        heads = heads.unionByName(more)
    saved = (F.col("n_convs") - 1) * F.col("words")
    parts = swept.filter("heads IS NOT NULL").select("heads", "n_leaves", "saved_tokens", F.size("heads").alias("depth"))
    parts = parts.unionByName(heads.select(F.concat("above", F.array("head")).alias("heads"), F.lit(0).cast("long").alias("n_leaves"), saved.alias("saved_tokens"), F.size("above").alias("depth")))
    parts = parts.select("n_leaves", "saved_tokens", F.col("depth").alias("below"), F.posexplode("heads").alias("depth", "conv_id"))
    child = (F.col("depth") == F.col("below") - 1).cast("long")
    sums = parts.groupBy("conv_id", "depth").agg(F.sum(child).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    heads = heads.select(F.col("head").alias("conv_id"), F.size("above").alias("depth"), F.get("above", F.size("above") - 1).alias("parent_conv_id"), "n_convs", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"))
    return nodes.unionByName(heads.join(sums, ["conv_id", "depth"]).select(*(F.col(c).cast(nodes.schema[c].dataType).alias(c) for c in nodes.columns)))
