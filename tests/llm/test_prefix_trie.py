"""The conversation trie against a plain version that lists every prefix."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from isobar.llm.prefix_trie import prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, int] = {}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, convs in members.items():
        own = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += own
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), children.get(node, 0), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up() -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations: one opening shared by most, copies, prefixes of others and one without turns."""
    draw = random.Random(3)
    out = {c: [("system", "you are kind")] * (c % 3 > 0) + [("user", draw.choice(["hi", "hi there", "", "a b  c"])) for _ in range(draw.randrange(6))] for c in range(700)}
    out |= {c: [("system", "you are kind"), ("user", "the same again")] for c in range(700, 1400)}
    return out | {5000: [], 5001: [("user", f"turn {k}") for k in range(300)]}


@pytest.mark.parametrize("container", [50, 1_000_000])
def test_nodes_equal_plain_version(spark, container):
    conversations = made_up()
    rows = [(c, k, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, words string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_nodes(turns, ids, container).select(*COLUMNS).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_nodes(conversations)


def test_nulls_and_no_rows(spark):
    rows = [(None, 0, "user", "lost"), (1, 2, "user", "b"), (1, None, None, None), (2, None, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = plain_nodes({1: [("", ""), ("user", "b")], 2: [("", "")]})
    assert {tuple(r) for r in prefix_nodes(turns).select(*COLUMNS).collect()} == expected
    assert prefix_nodes(turns.limit(0)).collect() == []
