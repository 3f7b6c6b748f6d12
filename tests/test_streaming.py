"""Streaming jobs end with the batch result, over several batches and across a restart.

Each test lands a table as several Parquet files, streams them one file per
batch, stops after the first part, lands the rest and resumes from the same
checkpoint; the final state must equal the batch computation over everything.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from triptych.operators import graph, spatial, stocks
from triptych.plans import streams
from triptych.sources import fundamentals as fund
from triptych.sources import prices as feed
from triptych.sources.edges import edge_table, usable_weighted_edges
from triptych.sources.points import points_from_lines
from triptych.streaming import graphs as graph_streams
from triptych.streaming import proximity as proximity_streams
from triptych.streaming import stocks as stock_streams

PARTS = 4


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    # Snapshot every other batch so reads that start from a snapshot are exercised.
    monkeypatch.setattr("triptych.streaming.tables.SNAPSHOT_EVERY", 2)


def _land(df, folder, parts, first_only):
    # Split rows into ``parts`` files by a stable hash; land the first half or the rest.
    from pyspark.sql import functions as F

    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    chosen = range(parts // 2) if first_only else range(parts // 2, parts)
    for p in chosen:
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")
    return f"{folder}/part*"


def _two_runs(run, tables, scratch):
    for first in (True, False):
        sources = [_land(t, f"{scratch}/in_{i}", PARTS, first) for i, t in enumerate(tables)]
        result = run(sources, f"{scratch}/out")
    return result


@pytest.fixture(scope="module")
def small(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    return {n: spark.read.parquet(f"{base}/{n}.parquet") for n in ("prices", "fundamental_lines", "point_lines", "edges", "weighted_edges")}


def test_streaming_price_stats(spark, small, scratch):
    got = _two_runs(lambda s, o: stock_streams.streaming_price_stats(spark, s[0], o, 1), [small["prices"]], scratch)
    want = stocks.price_stats(feed.current_prices(small["prices"]))
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_incremental_stock_report(spark, small, scratch):
    got = _two_runs(
        lambda s, o: stock_streams.incremental_stock_report(spark, s[0], s[1], o, 1),
        [small["fundamental_lines"], small["prices"]],
        scratch,
    )
    records = fund.fundamentals_from_lines(small["fundamental_lines"])
    want = stocks.stock_report(feed.current_prices(small["prices"]), records)
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_streaming_stock_audit(spark, small, scratch):
    got = _two_runs(
        lambda s, o: stock_streams.streaming_stock_audit(spark, s[0], s[1], o, 1),
        [small["fundamental_lines"], small["prices"]],
        scratch,
    )
    want = stocks.stock_audit(small["prices"], small["fundamental_lines"])
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_streaming_proximity_pairs(spark, small, scratch):
    got = _two_runs(
        lambda s, o: proximity_streams.streaming_proximity_pairs(spark, s[0], o, 0.95, 1), [small["point_lines"]], scratch
    )
    want = spatial.distance_join(points_from_lines(small["point_lines"]), 0.95)
    assert_same_rows(got.collect(), want.collect())


def test_streaming_components(spark, small, scratch):
    got = _two_runs(lambda s, o: graph_streams.streaming_components(spark, s[0], o, 1), [small["edges"]], scratch)
    want = graph.connected_components(edge_table(small["edges"]))
    assert_same_rows(got.collect(), want.collect())


def test_streaming_shortest_paths(spark, small, scratch):
    got = _two_runs(lambda s, o: graph_streams.streaming_shortest_paths(spark, s[0], o, 0, 1), [small["weighted_edges"]], scratch)
    pairs = graph.undirected_min_weight_edges(usable_weighted_edges(small["weighted_edges"]))
    want = graph.shortest_paths(pairs, 0)
    assert_same_rows(got.collect(), want.collect())


def test_new_pairs_with_split_cells(spark):
    import random

    rng = random.Random(9)
    rows = [(f"k{i:03d}", rng.uniform(0, 0.9), rng.uniform(0, 0.9)) for i in range(40)]
    rows += [(f"n{i:03d}", rng.uniform(-1, 2), rng.uniform(-1, 2)) for i in range(40)]
    ddl = "name string, x double, y double"
    known = spark.createDataFrame(rows[:40], ddl)
    arrivals = spark.createDataFrame(rows[40:], ddl)
    plain = sorted(tuple(r)[:2] for r in proximity_streams.new_pairs(known, arrivals, 0.95, None).collect())
    split = sorted(tuple(r)[:2] for r in proximity_streams.new_pairs(known, arrivals, 0.95, 5).collect())
    assert plain == split
    want = set()
    for i, (na, xa, ya) in enumerate(rows):
        for nb, xb, yb in rows[i + 1 :]:
            if (na.startswith("n") or nb.startswith("n")) and ((xa - xb) ** 2 + (ya - yb) ** 2) ** 0.5 <= 0.95:
                want.add((min(na, nb), max(na, nb)))
    assert set(split) == want and len(split) == len(want)


def test_a_rewritten_table_gives_fresh_results(spark, small, scratch):
    tickers = [r.ticker for r in small["prices"].select("ticker").distinct().orderBy("ticker").limit(3).collect()]
    for kept in (tickers, tickers[:2], tickers[:2]):
        prices = small["prices"].where(small["prices"].ticker.isin(kept))
        prices.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/prices.parquet")
        got = streams.streaming_price_stats(spark, scratch)
        assert sorted(r.ticker for r in got.collect()) == sorted(kept)
    again = streams.streaming_price_stats(spark, scratch)
    assert again.count() == 2
