"""Stock statistics and the audit on a small worked case.

The tickers, share counts and prices are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest

from triptych.operators import stocks
from triptych.sources import fundamentals as fund
from triptych.sources import prices as feed

PRICE_DDL = "trade_date date, ticker string, open double, close double, low double, high double, volume bigint, loaded_at timestamp"


def _line(row_no, ticker, shares):
    return ",".join([str(row_no), ticker, "2014-12-31", *(["0.0"] * 75), shares])


@pytest.fixture()
def inputs(spark):
    lines = [
        _line(0, "AAA", "100"), _line(1, "AAA", "300"), _line(2, "AAA", ""),
        _line(3, "NEG", "-10"), _line(4, "ONE", "0"), _line(5, "BLK", ""), _line(6, "FUN", "50"),
    ]
    fund_lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "source_file string, line_no bigint, line string")
    t = datetime.datetime(2016, 1, 1)
    day = [datetime.date(2015, 1, d) for d in range(2, 9)]
    price_rows = [
        ("AAA", day[0], 10.0), ("AAA", day[1], 20.0), ("NEG", day[0], 1.0), ("NEG", day[1], 3.0),
        ("ONE", day[0], 7.0), ("BLK", day[0], 5.0), ("PRC", day[0], 9.0),
    ]
    prices = spark.createDataFrame([(d, k, 1.0, c, 1.0, 1.0, 1, t) for k, d, c in price_rows], PRICE_DDL)
    return fund_lines, prices


def test_report(spark, inputs):
    fund_lines, prices = inputs
    records = fund.fundamentals_from_lines(fund_lines)
    report = {r.ticker: tuple(r)[1:] for r in stocks.stock_report(feed.current_prices(prices), records).collect()}
    assert report.keys() == {"AAA", "NEG", "ONE"}
    assert report["AAA"] == pytest.approx((15, 10, 20, 25, 3000, 2000, 4000, 1_000_000))
    assert report["NEG"] == pytest.approx((2, 1, 3, 1, -20, -30, -10, 100))
    assert report["ONE"] == pytest.approx((7, 7, 7, 0, 0, 0, 0, 0))
    line = {r.ticker: r.line for r in stocks.format_stock_report(stocks.stock_report(feed.current_prices(prices), records)).collect()}
    numbers = [float(x) for x in line["AAA"].split("'")[3].split(" ")]
    assert line["AAA"].startswith("('AAA', '") and numbers == pytest.approx([15, 10, 20, 25, 3000, 2000, 4000, 1e6])


def test_unmatched_and_audit(spark, inputs):
    fund_lines, prices = inputs
    records = fund.fundamentals_from_lines(fund_lines)
    price_side = {r.ticker: r.reason for r in stocks.unmatched_price_tickers(prices, records).collect()}
    assert price_side == {"BLK": "no_usable_shares", "PRC": "absent"}
    fund_side = {r.ticker: r.reason for r in stocks.unmatched_fundamentals_tickers(prices, records).collect()}
    assert fund_side == {"BLK": "no_usable_shares", "FUN": "absent"}
    audit = stocks.stock_audit(prices, fund_lines).first().asDict()
    assert audit == {
        "price_records": 7, "fundamentals_records": 7, "usable_fundamentals": 5,
        "price_tickers": 5, "fundamentals_tickers": 5, "matched_tickers": 3,
        "missing_price_tickers": 2, "missing_fundamentals_tickers": 2,
    }
    coverage = {r.ticker: (r.price_days, r.usable_records, r.in_report) for r in stocks.ticker_coverage(feed.current_prices(prices), records).collect()}
    assert coverage["BLK"] == (1, 0, False) and coverage["FUN"] == (0, 1, False) and coverage["AAA"] == (2, 2, True)


def test_approx_distinct_tickers(spark, inputs):
    fund_lines, prices = inputs
    tickers = fund.fundamentals_from_lines(fund_lines).select("ticker")
    row = stocks.approx_distinct_tickers(prices, tickers).first()
    assert (row.price_tickers, row.fundamentals_tickers) == (5.0, 5.0)


def test_price_feed_quality(spark):
    d = datetime.date(2015, 1, 2)
    t = datetime.datetime
    rows = [
        (d, "AAA", 1.0, 10.0, 1.0, 1.0, 5, t(2015, 1, 2, 22)),
        (d, "AAA", 1.0, 10.0, 1.0, 1.0, 5, t(2015, 1, 2, 22)),  # exact repeat
        (d, "AAA", 1.0, 11.0, 1.0, 1.0, 5, t(2015, 3, 1)),  # correction, 58 days late
        (datetime.date(2015, 1, 5), "AAA", 1.0, None, 1.0, 1.0, 5, t(2015, 1, 5, 21)),
        (d, "BBB", 1.0, 3.0, 1.0, 1.0, 5, t(2015, 1, 3, 1)),
    ]
    quality = {r.ticker: tuple(r)[1:] for r in stocks.price_feed_quality(spark.createDataFrame(rows, PRICE_DDL)).collect()}
    assert quality == {"AAA": (4, 1, 1, 1, 1, 58), "BBB": (1, 0, 0, 0, 0, 1)}
