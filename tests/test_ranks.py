"""Vertex ranks against the solution of the linear equations that define them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from triptych.operators import ranks
from triptych.operators.ranks import vertex_ranks


def exact(rows):
    pairs = {(a, b) for s, d in rows if s is not None and d is not None for a, b in ((s, d), (d, s))}
    ids = sorted({a for a, _ in pairs})
    at = {v: i for i, v in enumerate(ids)}
    walk = np.zeros((len(ids), len(ids)))
    for a, b in pairs:
        walk[at[b], at[a]] = 1
    walk /= walk.sum(axis=0)
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * walk, np.full(len(ids), 0.15 / len(ids)))))


def test_ranks_equal_the_solved_equations(spark):
    rng = random.Random(4)
    rows = [(0, rng.randint(1, 200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 360)]
    rows += [(rng.randint(1, 200), rng.randint(1, 200)) for _ in range(150)]
    rows += [(7, 7), (500, 500), (1, 0), (1, 0), (None, 3), (900, None)]
    want = exact(rows)
    got = {r.id: r.rank for r in vertex_ranks(spark.createDataFrame(rows, "src bigint, dst bigint")).collect()}
    assert got.keys() == want.keys()
    assert all(got[v] == pytest.approx(want[v], rel=1e-3) for v in want)
    assert sum(got.values()) == pytest.approx(1, rel=1e-3)


def test_no_edges_no_ranks(spark):
    assert vertex_ranks(spark.createDataFrame([], "src bigint, dst bigint")).collect() == []


def test_ranks_take_few_steps(spark, monkeypatch):
    stored = []
    keep = ranks.store
    monkeypatch.setattr(ranks, "store", lambda df: stored.append(df) or keep(df))
    rows = [(0, v) for v in range(1, 400)] + [(v, v + 1) for v in range(399, 420)]
    got = {r.id: r.rank for r in vertex_ranks(spark.createDataFrame(rows, "src bigint, dst bigint")).collect()}
    want = exact(rows)
    assert all(got[v] == pytest.approx(want[v], rel=1e-3) for v in want)
    assert len(stored) < 12
    # The links' table leaves no name behind.
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("by_")]
