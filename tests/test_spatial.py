"""Proximity search: hand-worked edge cases and agreement with brute force.

Points are made up for the tests or drawn from a seeded random generator.
"""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from triptych.operators import spatial

POINT_DDL = "name string, x double, y double"


def _points(spark, rows):
    return spark.createDataFrame(rows, POINT_DDL)


def _pairs(spark, rows, max_dist, cell_size=None, rows_per_block=spatial.HOT_CELL_ROWS):
    df = spatial.distance_join(_points(spark, rows), max_dist, cell_size, rows_per_block)
    return {(r.name_a, r.name_b): r.distance for r in df.collect()}


def _brute(rows, max_dist):
    out = {}
    for i, (na, xa, ya) in enumerate(rows):
        for nb, xb, yb in rows[i + 1 :]:
            d = math.sqrt((xa - xb) ** 2 + (ya - yb) ** 2)
            if d <= max_dist:
                out[(min(na, nb), max(na, nb))] = d
    return out


def test_adjacent_cells_meet_with_a_wide_cell(spark):
    assert list(_pairs(spark, [("a", 1.9, 0.0), ("b", 2.1, 0.0)], 0.5, 2.0)) == [("a", "b")]


def test_radius_is_inclusive_and_grows_the_cell(spark):
    pairs = _pairs(spark, [("a", 0.0, 0.0), ("b", 3.0, 4.0)], 5.0, 1.0)
    assert pairs == {("a", "b"): 5.0}


def test_rounding_at_cell_edges(spark):
    assert list(_pairs(spark, [("a", -1e-17, 0.0), ("b", 1.0, 0.0)], 1.0, 1.0)) == [("a", "b")]


def test_negative_coordinates_use_floor(spark):
    cells = spatial.assign_cells(_points(spark, [("a", -0.1, -0.1), ("b", 0.1, 0.1)])).collect()
    assert {(r.name, r.cell_x, r.cell_y) for r in cells} == {("a", -1, -1), ("b", 0, 0)}
    assert list(_pairs(spark, [("a", -0.1, -0.1), ("b", 0.1, 0.1)], 0.5)) == [("a", "b")]


def test_coincident_points_pair_at_zero(spark):
    assert _pairs(spark, [("a", 1.0, 1.0), ("b", 1.0, 1.0)], 0.0) == {("a", "b"): 0.0}


def test_stats_over_pairs_and_over_distinct_values(spark):
    pairs = spatial.distance_join(_points(spark, [("a", 0.0, 0.0), ("b", 1.0, 0.0), ("c", 2.0, 0.0)]), 2.0)
    over_pairs = spatial.distance_stats(pairs).first()
    assert over_pairs.n == 3 and over_pairs.avg_distance == pytest.approx(4 / 3)
    over_values = spatial.distance_stats(pairs, distinct_values=True).first()
    assert over_values.n_values == 2 and over_values.avg_distance == pytest.approx(1.5)


def test_no_pairs_gives_zero_and_nulls(spark):
    stats = spatial.distance_stats(spatial.distance_join(_points(spark, [("a", 0.0, 0.0)]), 0.95)).first()
    assert stats.n == 0 and stats.min_distance is None and stats.avg_distance is None


def test_replication_offsets(spark):
    rows = spatial.replicate_to_neighbors(_points(spark, [("a", 0.5, 0.5)])).collect()
    assert sorted((r.cell_x, r.cell_y, r.is_home) for r in rows) == [
        (-1, -1, False), (0, -1, False), (0, 0, True), (1, -1, False), (1, 0, False)
    ]


@pytest.mark.parametrize("cell_size,rows_per_block", [(None, spatial.HOT_CELL_ROWS), (0.3, 7), (2.5, None)])
def test_distance_join_equals_brute_force(spark, cell_size, rows_per_block):
    rng = random.Random(7)
    # A dense cluster (one hot cell when blocks are small), a sparse field,
    # and points on cell edges and with negative coordinates.
    rows = [(f"c{i:03d}", rng.uniform(0.0, 0.9), rng.uniform(0.0, 0.9)) for i in range(60)]
    rows += [(f"s{i:03d}", rng.uniform(-6, 6), rng.uniform(-6, 6)) for i in range(150)]
    rows += [("e1", 1.0, 1.0), ("e2", 1.0, 1.95), ("e3", -1.0, -1.0), ("e4", -1.95, -1.0)]
    got = _pairs(spark, rows, 0.95, cell_size, rows_per_block)
    want = _brute(rows, 0.95)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_candidate_pairs_cover_touching_cells_once(spark):
    rows = [("a", 0.5, 0.5), ("b", 1.5, 1.5), ("c", 2.5, 2.5), ("d", 0.1, 1.9)]
    got = sorted((r.name_a, r.name_b) for r in spatial.cell_candidate_pairs(_points(spark, rows)).collect())
    assert got == [("a", "b"), ("a", "d"), ("b", "c"), ("b", "d")]


def test_neighbour_counts_and_nearest(spark):
    points = _points(spark, [("a", 0.0, 0.0), ("b", 0.5, 0.0), ("c", 0.0, 0.5), ("z", 9.0, 9.0)])
    pairs = spatial.distance_join(points, 0.95)
    counts = {r.name: r.n_neighbors for r in spatial.point_neighbor_counts(points, pairs).collect()}
    assert counts == {"a": 2, "b": 2, "c": 2, "z": 0}
    nearest = {r.name: r.nearest for r in spatial.nearest_within_radius(pairs).collect()}
    assert nearest == {"a": "b", "b": "a", "c": "a"}


def test_pair_lines(spark):
    pairs = spark.createDataFrame([("Pt01", "Pt05", 0.5)], "name_a string, name_b string, distance double")
    assert spatial.format_pairs(pairs).first().line == "('Pt01', 'Pt05')"


@pytest.mark.parametrize("n,side", [(0, 1), (1, 1), (120, 5), (800, 60), (3000, 20), (2500, 1.5), (1500, 0.3)])
def test_approx_pair_count(spark, n, side):
    # Small, sparse, even and crowded layouts.
    rng = random.Random(n)
    rows = [(f"p{i}", rng.uniform(-side, side), rng.uniform(-side, side)) for i in range(n)]
    exact = len(_brute(rows, 0.95))
    estimate = spatial.approx_pair_count(_points(spark, rows), 0.95).first().n_pairs
    assert abs(estimate - exact) <= (0.1 * exact if exact >= 1000 else 100)


def test_approx_pair_count_of_lone_points_is_exact(spark):
    rows = [(f"p{i}", 0.5 * i, 0.25 * i) for i in range(40)]
    assert spatial.approx_pair_count(_points(spark, rows), 0.95).first().n_pairs == len(_brute(rows, 0.95))


def test_distance_bands(spark):
    pairs = spark.createDataFrame(
        [("a", "b", 0.0), ("a", "c", 0.04), ("b", "c", 0.07), ("c", "d", 0.95)],
        "name_a string, name_b string, distance double",
    )
    bands = sorted((round(r.band_start, 2), r.n_pairs) for r in spatial.distance_bands(pairs).collect())
    assert bands == [(0.0, 2), (0.05, 1), (0.95, 1)]


_coords = st.integers(min_value=-40, max_value=40).map(lambda v: v / 10)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(st.tuples(_coords, _coords), min_size=0, max_size=25),
    cell_size=st.sampled_from([None, 0.25, 1.0, 3.0]),
    radius=st.sampled_from([0.0, 0.5, 0.95, 1.5]),
    rows_per_block=st.sampled_from([None, 2, spatial.HOT_CELL_ROWS]),
)
def test_distance_join_property(spark, points, cell_size, radius, rows_per_block):
    # Coordinates on a 0.1 grid make coincident points and points on cell edges common.
    rows = [(f"p{i:02d}", x, y) for i, (x, y) in enumerate(points)]
    got = _pairs(spark, rows, radius, cell_size, rows_per_block) if rows else {}
    want = _brute(rows, radius)
    assert got.keys() == want.keys()


def test_distant_pairs_are_dropped_before_names_are_compared(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.5, 0.0)], "name string, x double, y double")
    plan = spatial.distance_join(points)._jdf.queryExecution().optimizedPlan().toString()
    [join] = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "SQRT" in join and "CASE" not in join


def test_odd_points(spark):
    rows = [("b", 1.0, 1.0), ("a", 1.0, 1.0), ("c", 1.0, None), ("d", None, 1.0), ("e", 1.95, 1.0), ("f", 0.04, 1.0), ("", 1.0, 0.5)]
    points = spark.createDataFrame(rows, "name string, x double, y double")
    got = {(r.name_a, r.name_b): r.distance for r in spatial.distance_join(points).collect()}
    assert got.pop(("a", "b")) == 0.0
    assert got == {("", "a"): 0.5, ("", "b"): 0.5, ("a", "e"): 0.95, ("b", "e"): 0.95}
    assert spatial.distance_join(points.where("false")).collect() == []
