"""Neighbours found against a comparison of all vectors. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from triptych.llm import neighbors


def brute(rows, k=10):
    usable = [(i, np.array(v, dtype=float)) for i, v in rows if i is not None and v and None not in v]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    out = {}
    for q, a in usable:
        if q % 100 == 0:
            near = sorted({(float(np.sqrt(((a - b) ** 2).sum())), i) for i, b in usable if i != q and len(a) == len(b)})
            out[q] = near[:k]
    return out


def found(docs, k=10):
    out = {}
    for r in sorted(neighbors.nearest_neighbors(docs, F.col("vec_id") % 100 == 0, k).collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "LIST_VECTORS", 60)
    monkeypatch.setattr(neighbors, "PART_VECTORS", 400)
    monkeypatch.setattr(neighbors, "PART_QUERIES", 10)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 16))
    x[1000:1800] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got, want = found(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")), brute(rows)
    assert got.keys() == want.keys()
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    assert [i for _, i in got[0]] == list(range(1000, 1010))


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.5]), (1, [1.0, 2.5]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0])]
    rows += [(6, [float("inf"), 0.0]), (None, [1.0, 1.0]), (100, [1.0, 1.5]), (7, [1.0, 2.0, 3.0]), (8, []), (9, [1.0, 1.5])]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("id", F.lit(3))
    assert found(docs) == {0: [(0.5, 1), (0.5, 9), (0.5, 100)], 100: [(0.0, 9), (0.5, 0), (1.0, 1)]}
    assert found(docs.limit(0)) == {}
