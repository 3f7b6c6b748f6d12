"""The prefix trie against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from triptych.llm import prefix_trie as operator
from triptych.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, block string"


def expected(rows, silent=()):
    convs = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns, key=lambda t: t[:3])) for c, turns in convs.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def sums(node):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [sums(child) for child in children[node]]
        return (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))

    nodes = {
        (
            min(members[n]),
            len(n),
            min(members[n[:-1]]) if n else None,
            len(members[n]),
            len(children[n]),
            *sums(n),
        )
        for n in list(members)
    }
    ends = sorted((min(members[path]), len(path), conv) for conv, path in paths.items())
    return nodes, ends


def found(trie):
    nodes = trie.nodes.collect()
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    at = {(n.node_1, n.node_2): n for n in nodes}
    assert len(at) == len(nodes)
    ends = sorted((at[e.node_1, e.node_2].conv_id, at[e.node_1, e.node_2].depth, e.conv_id) for e in trie.ends.collect())
    return {tuple(n[c] for c in names) for n in nodes}, ends


def conversations(seed, stride):
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(1000), 120):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            text = "x" * rng.choice([1, 1, 1, 2, 3]) if turn < 4 else f"only {rng.random()}"
            rows.append((conv, turn * stride, rng.choice(["user", "user", None]), text, "clash"))
    # A popular beginning, and a whole conversation held many times.
    rows += [(c, t, "user", text, None) for c in range(2000, 2040) for t, text in enumerate(["hello", "é" * c if c % 3 else "again"])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("stride", [1, 3000])
@pytest.mark.parametrize("max_cells", [1 << 28, 1 << 20])
def test_equals_trie_built_turn_by_turn(spark, monkeypatch, stride, max_cells):
    monkeypatch.setattr(operator, "MAX_CELLS", max_cells)
    rows = conversations(stride, stride)
    trie = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5))
    assert found(trie) == expected(rows)


def test_full_sketch_changes_nothing(spark, monkeypatch):
    # A sketch that proves nothing single sends every prefix to be grouped.
    monkeypatch.setattr(operator, "_may_be_shared", lambda prefixes: lambda one, two: F.lit(True))
    rows = conversations(5, 1)
    assert found(prefix_trie(spark.createDataFrame(rows, TURNS))) == expected(rows)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None, None),
        (1, 0, "user", "", None),
        (2, None, "", "", None),
        (2, 5, "user", None, None),
        (3, 1, "user", "a", None),
        (3, 1, "user", "a", None),
        (4, 1, "user", "a", None),
        (None, 1, "user", "a", None),
        (5, -9000, "user", "a", None),
        (5, 9000, "user", "a", None),
    ]
    silent = spark.createDataFrame([(8,), (3,), (None,), (-1,)], "conv_id bigint")
    got = found(prefix_trie(spark.createDataFrame(rows, TURNS), silent))
    assert got == expected(rows, [8, -1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    trie = prefix_trie(none)
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
    silent = prefix_trie(none, spark.createDataFrame([(7,)], "conv_id bigint"))
    assert found(silent) == expected([], [7])
