"""Graph operators: small worked graphs and agreement with plain Python algorithms."""

from __future__ import annotations

import heapq
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from triptych.operators import graph

EDGE_DDL = "src bigint, dst bigint"
WEIGHTED_DDL = "src bigint, dst bigint, weight double"


def _edges(spark, rows):
    return spark.createDataFrame(rows, EDGE_DDL)


def _pairs(spark, rows):
    return graph.undirected_min_weight_edges(spark.createDataFrame(rows, WEIGHTED_DDL))


def _components(spark, rows):
    return {r.id: r.component for r in graph.connected_components(_edges(spark, rows)).collect()}


def _distances(spark, rows, source=0, max_rounds=None):
    return {r.id: r.distance for r in graph.shortest_paths(_pairs(spark, rows), source, max_rounds).collect()}


def test_components_of_the_sample_graph(spark):
    rows = [(1, 2), (4, 6), (4, 7), (0, 7), (0, 9), (7, 9), (3, 5), (8, 5)]
    assert _components(spark, rows) == {
        0: 0, 4: 0, 6: 0, 7: 0, 9: 0, 1: 1, 2: 1, 3: 3, 5: 3, 8: 3,
    }


def test_components_ignore_repeats_reversals_and_self_loops(spark):
    rows = [(5, 6), (6, 5), (5, 6), (7, 7), (9, 10)]
    assert _components(spark, rows) == {5: 5, 6: 5, 7: 7, 9: 9, 10: 9}


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1) for i in range(0, 60)]
    rows = [(b, a) if i % 3 else (a, b) for i, (a, b) in enumerate(rows)]
    assert set(_components(spark, rows).values()) == {0}


def test_capped_spreading_stops_after_five_hops(spark):
    labels = {r.id: r.label for r in graph.min_label_within_hops(_edges(spark, [(i, i + 1) for i in range(7)]), 5).collect()}
    assert labels[5] == 0 and labels[6] == 1 and labels[7] == 2


def _union_find(rows):
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(11)
    ids = rng.sample(range(-500, 5000), 300)
    rows = [(rng.choice(ids), rng.choice(ids)) for _ in range(260)]
    got = _components(spark, rows)
    roots = _union_find(rows)
    least = {}
    for v, r in roots.items():
        least[r] = min(least.get(r, v), v)
    assert got == {v: least[r] for v, r in roots.items()}


def test_shortest_paths_of_the_sample_graph(spark):
    one_way = [(0, 1, 1.0), (0, 3, 3.0), (1, 2, 2.0), (1, 3, 1.0), (2, 4, 4.0), (3, 4, 4.0)]
    rows = one_way + [(b, a, w) for a, b, w in one_way]
    assert _distances(spark, rows) == {0: 0.0, 1: 1.0, 2: 3.0, 3: 2.0, 4: 6.0}


def test_shortest_paths_use_the_neighbours_distance(spark):
    assert _distances(spark, [(0, 1, 5.0), (1, 2, 1.0)]) == {0: 0.0, 1: 5.0, 2: 6.0}


def test_shortest_paths_keep_improving(spark):
    assert _distances(spark, [(0, 1, 10.0), (0, 2, 1.0), (2, 1, 1.0)])[1] == 2.0


def test_unreachable_vertices_are_null(spark):
    assert _distances(spark, [(0, 1, 100.0), (1, 2, 50.0), (3, 4, 1.0)]) == {
        0: 0.0, 1: 100.0, 2: 150.0, 3: None, 4: None,
    }


def test_unknown_source_gives_nulls(spark):
    assert _distances(spark, [(1, 2, 1.0)]) == {1: None, 2: None}


def test_capped_distances_use_at_most_five_edges(spark):
    rows = [(i, i + 1, 1.0) for i in range(7)] + [(0, 7, 100.0)]
    got = _distances(spark, rows, max_rounds=5)
    assert got[5] == 5.0 and got[6] == 101.0 and got[7] == 100.0


def _dijkstra(rows, source):
    adj = {}
    for a, b, w in rows:
        adj.setdefault(a, []).append((b, w))
        adj.setdefault(b, []).append((a, w))
    dist = {source: 0.0} if source in adj else {}
    heap = [(0.0, source)] if dist else []
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in adj[u]:
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return {v: dist.get(v) for v in adj}


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_paths_equal_dijkstra(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(80), rng.randrange(80), float(rng.randrange(0, 50))) for _ in range(200)]
    # A dangling chain and a separate piece.
    rows += [(200 + i, 201 + i, 1.5) for i in range(12)] + [(3, 200, 2.0), (500, 501, 1.0)]
    got = _distances(spark, rows)
    want = _dijkstra(rows, 0)
    assert got.keys() == want.keys()
    assert all((got[v] is None and want[v] is None) or got[v] == pytest.approx(want[v]) for v in want)


def test_hop_distances(spark):
    hops = {r.id: r.hops for r in graph.hop_distances(_edges(spark, [(0, 1), (1, 2), (2, 0), (2, 3), (7, 8)]), 0).collect()}
    assert hops == {0: 0, 1: 1, 2: 1, 3: 2, 7: None, 8: None}


def test_degrees_and_triplets(spark):
    edges = _edges(spark, [(1, 2), (2, 1), (1, 3), (4, 4), (1, 2)])
    degrees = {r.id: (r.degree, r.n_rows) for r in graph.vertex_degrees(edges).collect()}
    assert degrees == {1: (2, 4), 2: (1, 3), 3: (1, 1), 4: (0, 1)}
    triplets = graph.graph_triplets(edges).collect()
    assert len(triplets) == 5
    assert {(r.src, r.dst, r.src_degree, r.dst_degree) for r in triplets} >= {(1, 3, 2, 1), (4, 4, 0, 0)}


def test_min_neighbor(spark):
    edges = _edges(spark, [(5, 3), (5, 9), (7, 7)])
    got = {r.id: (r.min_neighbor, r.label) for r in graph.min_neighbor_id(edges).collect()}
    assert got == {3: (5, 3), 5: (3, 3), 9: (5, 5), 7: (7, 7)}


def test_component_sizes_and_unreachable(spark):
    sizes = {r.component: (r.n_vertices, r.n_edges) for r in graph.component_sizes(_edges(spark, [(0, 1), (1, 0), (1, 2), (5, 6), (6, 6)])).collect()}
    assert sizes == {0: (3, 2), 5: (2, 2)}
    pairs = _pairs(spark, [(0, 1, 1.0), (5, 6, 2.0), (7, 7, 0.0)])
    got = {r.id: r.component for r in graph.unreachable_vertices(pairs, 0).collect()}
    assert got == {5: 5, 6: 5, 7: 7}


def test_renaming_vertices_keeps_distances(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(40), float(rng.randrange(1, 9))) for _ in range(90)]
    rows.append((0, 1, 1.0))
    # An order-changing renaming: v -> 1000 - 3v, so vertex 0 becomes 1000.
    renamed = [(1000 - 3 * a, 1000 - 3 * b, w) for a, b, w in rows]
    plain = _distances(spark, rows, source=0)
    moved = _distances(spark, renamed, source=1000)
    assert {1000 - 3 * v: d for v, d in plain.items()} == pytest.approx(moved)


def test_triplets_of_a_hub(spark):
    rows = [(0, i) for i in range(1, 30)] + [(5, 6), (6, 5), (77, 77)]
    edges = _edges(spark, rows)
    got = sorted(tuple(r) for r in graph.graph_triplets(edges).collect())
    assert len(got) == len(rows)
    assert (0, 5, 29, 2) in got and (77, 77, 0, 0) in got


def test_component_sizes_of_a_hub(spark):
    edges = _edges(spark, [(0, i) for i in range(1, 12)] + [(20, 21), (21, 21)])
    assert sorted(tuple(r) for r in graph.component_sizes(edges).collect()) == [(0, 12, 11), (20, 2, 2)]


_ids = st.integers(min_value=-5, max_value=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(_ids, _ids), min_size=1, max_size=40))
def test_components_property(spark, rows):
    got = _components(spark, rows)
    roots = _union_find(rows)
    least = {}
    for v, r in roots.items():
        least[r] = min(least.get(r, v), v)
    assert got == {v: least[r] for v, r in roots.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(_ids, _ids, st.integers(min_value=0, max_value=9).map(float)), min_size=1, max_size=40))
def test_shortest_paths_property(spark, rows):
    got = _distances(spark, rows)
    want = _dijkstra(rows, 0)
    assert got.keys() == want.keys()
    assert all((got[v] is None and want[v] is None) or got[v] == pytest.approx(want[v]) for v in want)


def test_hubs_are_spread_over_tasks(spark):
    # Two hubs with a third of the edges each; low thresholds stand in for large data.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    n = spark.range(60_000).repartition(8)
    edges = n.selectExpr("id + 1 AS src", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE id END AS dst")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = graph.graph_triplets(edges).groupBy(graph.F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in rows) == 60_000
    assert max(r["count"] for r in rows) < 15_000


def test_a_long_chain_beside_a_dense_graph_takes_few_rounds(spark, monkeypatch):
    stored = []
    keep = graph.store
    monkeypatch.setattr(graph, "store", lambda df: stored.append(df) or keep(df))
    dense = [(a, b, 1.0) for a in range(150) for b in range(a + 1, 150)]
    chain = [(v, v + 1, 1.0) for v in range(149, 269)]
    pairs = spark.createDataFrame(dense + chain, "a bigint, b bigint, weight double")
    far = {r.id: r.distance for r in graph.shortest_paths(pairs, 0).collect()}
    assert far == {v: float(v > 0) if v < 150 else v - 148.0 for v in range(270)}
    assert len(stored) < 80


def test_distances_with_edges_dealt_by_sender(spark, monkeypatch):
    # A low limit stands in for a large graph; vertex 0 is a hub.
    monkeypatch.setattr(graph, "HUB_EDGES", 100)
    rng = random.Random(5)
    rows = [(0, v, float(rng.randint(5, 90))) for v in range(1, 150)]
    rows += [(a, b, float(rng.randint(0, 20))) for a in range(1, 150) for b in rng.sample(range(1, 150), 4) if a < b]
    pairs = spark.createDataFrame(rows, "a bigint, b bigint, weight double")
    adjacency = graph.weighted_adjacency(pairs)
    assert [r.src for r in adjacency.hubs.collect()] == [0]
    senders = spark.range(1, 150).selectExpr("id AS src", "0D AS distance").hint("merge")
    plan = adjacency.edges.join(senders, "src")._jdf.queryExecution().executedPlan().toString()
    # Only the senders move.
    assert plan.count("Exchange hashpartitioning") == 1
    want = {v: 0.0 if v == 0 else float("inf") for v in range(150)}
    for _ in want:
        for a, b, w in rows:
            want[a], want[b] = min(want[a], want[b] + w), min(want[b], want[a] + w)
    assert {r.id: r.distance for r in graph.shortest_paths(pairs, 0).collect()} == want
    assert {r.id: r.distance for r in graph.shortest_paths(pairs, 0, 150).collect()} == want


def test_children_of_one_root_are_spread_over_tasks(spark, monkeypatch):
    # Low limits stand in for large data: vertex 0 has nearly all links, and none of them may move to one task.
    monkeypatch.setattr(graph, "HUB_EDGES", 1000)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    children = spark.range(1, 40_001).selectExpr("0L AS a", "id AS b").repartition(8)
    grandchildren = spark.range(1, 11).selectExpr("id AS a", "id + 100000 AS b")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        roots = graph.jump_to_roots(children.unionByName(grandchildren))
        files = roots.groupBy(graph.F.input_file_name()).agg(graph.F.count("b").alias("n"), graph.F.max("a").alias("a")).collect()
        chain = spark.range(50_000, 50_040).selectExpr("id AS src", "id + 1 AS dst")
        labels = graph.connected_components(children.selectExpr("b AS src", "a AS dst").unionByName(chain))
        sizes = {r.component: r["count"] for r in labels.groupBy("component").count().collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(f.n for f in files) == 40_010 and {f.a for f in files} == {0}
    assert max(f.n for f in files) < 15_000
    assert sizes == {0: 40_001, 50_000: 41}


def test_distances_make_their_pairs_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    kind = "a bigint, b bigint, weight double"
    pairs = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)], kind).mapInArrow(counted, kind)
    assert {r.id: r.distance for r in graph.shortest_paths(pairs, 0, 2).collect()} == {0: 0.0, 1: 1.0, 2: 2.0, 3: None}
    assert made.value == 3


def test_no_table_is_read_only_to_count_it(spark, monkeypatch):
    chain = [(v, v + 1, 1.0) for v in range(60)]
    pairs = spark.createDataFrame(chain, "a bigint, b bigint, weight double")
    monkeypatch.setattr(type(pairs), "count", lambda self: pytest.fail("counted by a job of its own"))
    far = {r.id: r.distance for r in graph.shortest_paths(pairs, 0).collect()}
    assert far == {v: float(v) for v in range(61)}


def test_distances_over_odd_pairs(spark):
    rows = [(None, 1, 1.0), (0, 1, 2.0), (0, 1, 1.0), (0, 1, 2.0), (1, 1, 0.0), (1, 2, None), (3, 4, 1.0), (4, None, 1.0)]
    pairs = spark.createDataFrame(rows, "a bigint, b bigint, weight double")
    want = {None: None, 0: 0.0, 1: 1.0, 2: None, 3: None, 4: None}
    assert {r.id: r.distance for r in graph.shortest_paths(pairs, 0).collect()} == want
    assert {r.id: r.distance for r in graph.shortest_paths(pairs, 0, 5).collect()} == want
    assert graph.shortest_paths(pairs.where("false"), 0).collect() == []
