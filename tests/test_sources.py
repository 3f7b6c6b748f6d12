"""Parsing landed lines: good lines, every reason a line is set aside, and text round trips.

Every line, ticker and price here is made up for the tests, including the
deliberately broken lines.
"""

from __future__ import annotations

import datetime

import pytest

from triptych.sources import fundamentals as fund
from triptych.sources import points, prices
from triptych.sources.edges import quarantine_weighted_edges, read_weighted_edge_text, usable_weighted_edges
from triptych.sources.prices import read_price_text
from triptych.sources.text import read_landed_text, write_lines

LINE_DDL = "source_file string, line_no bigint, line string"


def _lines(spark, texts, source="f1"):
    return spark.createDataFrame([(source, i + 1, t) for i, t in enumerate(texts)], LINE_DDL)


def test_point_lines(spark):
    lines = _lines(
        spark,
        [
            "name,x,y",  # header
            "",  # empty
            " \r",  # white space only
            "a,1",  # short
            ",1,2",  # no name
            "b,1.2.3,4",  # not a number
            "c,NaN,1",  # not finite
            "d, 1.5 ,-2\r",  # good, with spaces and a carriage return
            "d,1.5,-2",  # copy of the same point
            "e,0,0",
            "e,1,1",  # e now has two positions
            "f,1e2,.5",
        ],
    )
    got = {r.name: (r.x, r.y) for r in points.points_from_lines(lines).collect()}
    assert got == {"d": (1.5, -2.0), "f": (100.0, 0.5)}
    reasons = {r.line_no: r.reason for r in points.quarantine_point_lines(lines).collect()}
    assert reasons == {
        1: "bad_number", 2: "empty", 3: "empty", 4: "field_count", 5: "empty_name",
        6: "bad_number", 7: "bad_number", 10: "conflicting_name", 11: "conflicting_name",
    }


def _fundamental(row_no, ticker, shares, period="2013-09-28"):
    figures = ["1.0"] * 75
    return ",".join([str(row_no), ticker, period, *figures, shares])


def test_fundamental_lines(spark):
    good = _fundamental(0, "AAA", "100.5")
    texts = [
        "Unnamed," + ",".join(["h"] * 78),  # header: no row number
        good,
        good,  # landed again
        _fundamental(1, "AAA", ""),
        _fundamental(2, "BBB", "n/a", period="2013-02-30"),
        _fundamental(3, "", "5"),
        "4,CCC,2013-01-01,1.0",  # cut short
        _fundamental(5, "NEG", "-2.5e3"),
    ]
    lines = _lines(spark, texts)
    records = {(r.row_no, r.ticker): (r.period_end, r.shares) for r in fund.fundamentals_from_lines(lines).collect()}
    assert records == {
        (0, "AAA"): (datetime.date(2013, 9, 28), 100.5),
        (1, "AAA"): (datetime.date(2013, 9, 28), None),
        (2, "BBB"): (None, None),
        (5, "NEG"): (datetime.date(2013, 9, 28), -2500.0),
    }
    reasons = {r.line_no: r.reason for r in fund.quarantine_fundamental_lines(lines).collect()}
    assert reasons == {1: "bad_row_number", 3: "repeat", 6: "empty_ticker", 7: "field_count"}
    split = {r.line_no: r.n_fields for r in fund.split_fundamental_lines(_lines(spark, ["", "a,"])).collect()}
    assert split == {1: 1, 2: 2}


def test_current_prices_take_the_latest_delivery(spark):
    ddl = "trade_date date, ticker string, open double, close double, low double, high double, volume bigint, loaded_at timestamp"
    d = datetime.date(2015, 1, 2)
    t = datetime.datetime
    rows = [
        (d, "AAA", 1.0, 10.0, 1.0, 1.0, 5, t(2015, 1, 2, 22)),
        (d, "AAA", 1.0, 10.0, 1.0, 1.0, 5, t(2015, 1, 2, 22)),  # delivered twice
        (d, "AAA", 1.0, 11.0, 1.0, 1.0, 5, t(2015, 3, 1)),  # late correction
        (d, "AAA ", 1.0, 12.0, 1.0, 1.0, 5, t(2015, 1, 2)),  # another ticker: trailing space
        (d, "BBB", 1.0, 3.0, 1.0, 1.0, 5, t(2015, 1, 2)),
        (d, "BBB", 1.0, 4.0, 1.0, 1.0, 5, t(2015, 1, 2)),  # same arrival: larger close wins
        (d, "CCC", 1.0, None, 1.0, 1.0, 5, t(2015, 1, 2)),
    ]
    feed = spark.createDataFrame(rows, ddl)
    current = {r.ticker: r.close for r in prices.current_prices(feed).collect()}
    assert current == {"AAA": 11.0, "AAA ": 12.0, "BBB": 4.0}
    assert [r.ticker for r in prices.quarantine_prices(feed).collect()] == ["CCC"]


def test_weighted_edge_rejections(spark):
    edges = spark.createDataFrame(
        [(1, 2, 1.0), (1, 2, None), (2, 3, -1.0), (3, 3, 0.0)], "src bigint, dst bigint, weight double"
    )
    assert {r.reason for r in quarantine_weighted_edges(edges).collect()} == {"null_weight", "negative_weight"}
    assert usable_weighted_edges(edges).count() == 2


def test_text_round_trip(spark, scratch):
    df = spark.createDataFrame([("('a', 'b')",), ("('c', 'd')",)], "line string")
    write_lines(df, f"{scratch}/out")
    back = read_landed_text(spark, f"{scratch}/out")
    assert sorted(r.line for r in back.collect()) == ["('a', 'b')", "('c', 'd')"]
    assert {r.line_no for r in back.collect()} <= {1, 2}


def test_weighted_edge_text(spark, scratch):
    with open(f"{scratch}/tiny.csv", "w") as f:
        f.write("0,1,1\n1,0,1\n0,3,3")
    edges = read_weighted_edge_text(spark, f"{scratch}/tiny.csv")
    assert sorted(tuple(r) for r in edges.collect()) == [(0, 1, 1.0), (0, 3, 3.0), (1, 0, 1.0)]


def test_price_text(spark, scratch):
    with open(f"{scratch}/prices.csv", "w") as f:
        # A made-up price line: date, ticker, open, close, low, high, volume.
        f.write("2016-01-05,ZZZQ,12.5,12.75,12.25,13.0,1000.0\n")
    rows = read_price_text(spark, f"{scratch}/prices.csv").collect()
    assert [(r.ticker, r.close) for r in rows] == [("ZZZQ", 12.75)]
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write("date,symbol,open,close\n")
    with pytest.raises(Exception, match="unreadable price line"):
        read_price_text(spark, f"{scratch}/bad.csv").collect()


def test_proximity_job_from_landed_text(spark, scratch):
    from triptych.plans.proximity import run_proximity_job

    # Two made-up landed files: one with a header, one with Windows line ends and a short line.
    landed = f"{scratch}/landed"
    import os

    os.makedirs(landed)
    with open(f"{landed}/points-a.txt", "w") as f:
        f.write("name,x,y\nPt00,0.0,0.0\nPt01,0.5,0.0\n")
    with open(f"{landed}/points-b.txt", "w") as f:
        f.write("Pt02,0.0,0.9\r\nPt03,5.0,5.0\r\nbad,1\r\n")
    lines = read_landed_text(spark, landed)
    assert {(r.source_file, r.line_no) for r in lines.where("line LIKE 'Pt02%'").collect()} == {("points-b.txt", 1)}
    out = f"{scratch}/out"
    for _ in range(2):  # a rerun replaces the output
        stats = run_proximity_job(lines, out).first()
    assert stats.n == 2  # Pt01 and Pt02 are sqrt(1.06) apart, beyond 0.95
    written = sorted(r.value for r in spark.read.text(f"{out}/pairs").collect())
    assert written == ["('Pt00', 'Pt01')", "('Pt00', 'Pt02')"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["bad_number", "field_count"]


def test_lines_are_numbered_across_the_splits_of_a_file(spark, scratch):
    rows = [f"line {i}" for i in range(1, 3001)]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch}/landed")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        landed = read_landed_text(spark, f"{scratch}/landed")
        assert spark.read.text(f"{scratch}/landed").rdd.getNumPartitions() > 4
        got = sorted((r.line_no, r.line) for r in landed.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(rows, 1))


def test_one_text_landed_on_most_lines(spark):
    # Made-up lines: one good record landed 300 times among 20 others.
    def text(i):
        return ",".join([str(i), "AAA", "2014-12-31", *["0.0"] * 75, "5"])

    lines = [("f", i, text(0 if i <= 300 else i)) for i in range(1, 321)]
    rows = fund.quarantine_fundamental_lines(spark.createDataFrame(lines, "source_file string, line_no bigint, line string"))
    assert sorted((r.line_no, r.reason) for r in rows.collect()) == [(i, "repeat") for i in range(2, 301)]
