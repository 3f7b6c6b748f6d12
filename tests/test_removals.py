"""Components that fell apart between two snapshots, against union-find over the real tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from triptych.operators.graph import components_after_removals as split
from triptych.plans.graphs import components_after_removals


def least_ids(vertices, edges):
    root = {v: v for v in vertices}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {v: find(v) for v in vertices}


def expected(old, new):
    old, new = ({tuple(sorted(e)) for e in edges} for edges in (old, new))
    vertices = {v for edge in old for v in edge}
    whole, part = least_ids(vertices, old), least_ids(vertices, old & new)
    sizes = Counter((whole[v], part[v]) for v in vertices)
    broken = {component for component, piece in sizes if piece != component}
    return {(c, p, n) for (c, p), n in sizes.items() if c in broken}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pieces_of_broken_components(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    old, new = (
        duckdb.sql(f"SELECT src, dst FROM '{tables}/edge_snapshots.parquet' WHERE snapshot = {n}").fetchall() for n in (1, 2)
    )
    got = [tuple(r) for r in components_after_removals(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(old, new)
    assert folder == "odd" or got


def test_equal_snapshots_give_nothing(spark):
    # A made-up graph with a loop and a repeated edge.
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (2, 4)], "src bigint, dst bigint")
    assert split(edges, edges).count() == 0
