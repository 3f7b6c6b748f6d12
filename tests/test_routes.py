"""Shortest-path trees and spanning forests against plain versions. All graphs are made up for the tests."""

from __future__ import annotations

import heapq
import math
import random
from collections import defaultdict

import pytest
from triptych.operators.graph import jump_to_roots


def graph(seed, n=90, extra=120, weights=(0.0, 0.0, 0.1, 0.2, 0.3, 1.5, 7.0)):
    rng = random.Random(seed)
    edges = [(v, rng.randrange(max(0, v - 3), v), rng.choice(weights)) for v in range(1, n)]
    edges += [(rng.randrange(n), rng.randrange(n), rng.choice(weights)) for _ in range(extra)]
    # A cycle of zero weights, a hub, a component of its own and a vertex with only a loop.
    edges += [(v, (v + 1) % 6 + 30 if v == 35 else v + 1, 0.0) for v in range(30, 36)]
    edges += [(50, v, 5.0) for v in range(0, n, 2)] + [(1000, 1001, 0.0), (1001, 1002, 2.0), (2000, 2000, 1.0)]
    rng.shuffle(edges)
    return edges


def pairs(spark, edges, kind="bigint"):
    cast = str if kind == "string" else int
    rows = [(*sorted((cast(a), cast(b))), w) for a, b, w in edges]
    return spark.createDataFrame(rows, f"a {kind}, b {kind}, weight double").repartition(4)


def dijkstra(edges, source):
    near = defaultdict(dict)
    for a, b, w in edges:
        for u, v in ((a, b), (b, a)):
            near[u][v] = min(w, near[u].get(v, math.inf))
    done, queue = {}, [(0.0, source)] if source in near else []
    while queue:
        d, u = heapq.heappop(queue)
        if u not in done:
            done[u] = d
            for v, w in near[u].items():
                heapq.heappush(queue, (d + w, v))
    return near, done


def check_tree(rows, edges, source):
    near, far = dijkstra(edges, source)
    tree = {r.id: (r.distance, r.previous) for r in rows}
    assert len(rows) == len(tree) and set(tree) == set(near)
    for v, (distance, previous) in tree.items():
        if v not in far:
            assert (distance, previous) == (None, None)
            continue
        assert distance == pytest.approx(far[v], abs=1e-9)
        seen, total = {v}, 0.0
        while v != source:
            previous = tree[v][1]
            total += near[v][previous]
            assert previous not in seen
            seen.add(previous)
            v = previous
        assert total == pytest.approx(distance, abs=1e-9)
    if source in tree:
        assert tree[source] == (0.0, None)


def kruskal(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    forest = set()
    for w, a, b in sorted((w, *sorted((a, b))) for a, b, w in edges):
        if find(a) != find(b):
            root[find(a)] = find(b)
            forest.add((a, b, w))
    return forest


def test_merging_keeps_small_tables_small(spark, capsys):
    # A chain of 300 parents takes nine rounds of joins; its result still has to count as small.
    parents = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    roots = jump_to_roots(parents)
    assert {r.a for r in roots.collect()} == {0}
    capsys.readouterr()
    roots.join(spark.range(1_000_000_000).withColumnRenamed("id", "b"), "b").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
