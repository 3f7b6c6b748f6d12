"""Jobs that write their output. Inputs are made up for the tests."""

from __future__ import annotations

import pytest

from triptych.operators import spatial
from triptych.plans import graphs, proximity, stocks
from triptych.session import input_dir


@pytest.mark.parametrize(
    "job", [proximity.proximity_job, stocks.stock_report_job, graphs.components_job, graphs.shortest_paths_job]
)
def test_a_result_stays_readable_after_later_runs(spark, data_dir, job):
    first = job(spark, f"{data_dir}/sf0.001")
    rows = sorted(map(str, first.collect()))
    other = job(spark, f"{data_dir}/odd")
    again = job(spark, f"{data_dir}/sf0.001")
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect())) == rows
    assert other.count() >= 1


def test_stock_report_lines_are_written(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    report = stocks.stock_report_job(spark, tables)
    lines = spark.read.text(f"{input_dir(spark, 'stock_report_job', tables)}/report")
    tickers = {r.ticker for r in report.collect()}
    found = [r.value for r in lines.collect()]
    assert len(found) == len(tickers) and all(any(t in line for t in tickers) for line in found)


def test_current_prices_and_rejected_edges_are_written(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    current = stocks.current_prices(spark, tables)
    table = spark.read.parquet(f"{input_dir(spark, 'current_prices', tables)}/current_prices")
    assert table.exceptAll(current).isEmpty() and table.count() == current.count()
    graphs.undirected_min_weight_edges(spark, tables)
    rejected = spark.read.parquet(f"{input_dir(spark, 'undirected_min_weight_edges', tables)}/rejected")
    assert rejected.count() == graphs.quarantine_weighted_edges(spark, tables).count() > 0


def test_points_far_out_leave_other_pairs_alone(spark):
    rows = [("a", 0.0, 0.0), ("b", 0.5, 0.0), ("far", 1e300, -1e300), ("near far", 1e300, -1e300), ("edge", -1e300, 0.0)]
    points = spark.createDataFrame(rows, "name string, x double, y double")
    pairs = {(r.name_a, r.name_b) for r in spatial.distance_join(points, rows_per_block=1).collect()}
    assert pairs == {("a", "b"), ("far", "near far")}


def test_changed_components(spark, scratch):
    rows = [(1, 1, 2), (1, 2, 3), (1, 8, 8), (1, 5, 6), (2, 1, 2), (2, 3, 3), (2, 6, 5), (2, 9, 8), (3, 1, 5)]
    spark.createDataFrame(rows, "snapshot bigint, src bigint, dst bigint").write.parquet(f"{scratch}/edge_snapshots.parquet")
    got = sorted(tuple(r) for r in graphs.component_of_vertex_changes(spark, scratch).collect())
    assert got == [(3, 1, 3), (9, None, 8)]
