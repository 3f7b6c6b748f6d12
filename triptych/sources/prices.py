"""The daily price feed: merging deliveries into one current row per ticker and day.

The feed delivers records in arrival order. A record with no close cannot be
used. Among the usable records of one (ticker, trade_date) the one that arrived
last wins, ties broken by the larger close, so a correction replaces the
original however late it comes and a repeated delivery collapses. Tickers are
matched exactly: case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.functions.text import is_finite, parse_decimal, split_fields, without_return

PRICE_COLUMNS = ("trade_date", "ticker", "open", "close", "low", "high", "volume", "loaded_at")

# Fields of a landed price line.
LINE_FIELDS = 7

# The order in which competing deliveries of one ticker and day are ranked:
# latest arrival first, then the larger close; the remaining fields only make
# the choice deterministic.
_RANK_FIELDS = ("loaded_at", "close", "open", "low", "high", "volume")


def usable_prices(prices: DataFrame) -> DataFrame:
    """Feed rows that carry a close."""
    return prices.where(F.col("close").isNotNull())


def current_prices(prices: DataFrame) -> DataFrame:
    """One current row per (ticker, trade_date) with all price columns.

    A max over a struct is an ordinary aggregate: each task keeps one candidate
    per key before the shuffle, so even a ticker with a large share of the feed
    costs one row per day on the wire.
    """
    best = (
        usable_prices(prices)
        .groupBy("ticker", "trade_date")
        .agg(F.max(F.struct(*_RANK_FIELDS)).alias("best"))
    )
    return best.select(
        "trade_date",
        "ticker",
        F.col("best.open").alias("open"),
        F.col("best.close").alias("close"),
        F.col("best.low").alias("low"),
        F.col("best.high").alias("high"),
        F.col("best.volume").alias("volume"),
        F.col("best.loaded_at").alias("loaded_at"),
    )


def current_closes(prices: DataFrame) -> DataFrame:
    """The current close per (ticker, trade_date): ``ticker, trade_date, close``.

    Deliveries that tie on arrival and close carry the same close, so ranking
    on those two alone gives the same closes as :func:`current_prices` while
    the scan reads four columns instead of eight.
    """
    best = (
        usable_prices(prices)
        .groupBy("ticker", "trade_date")
        .agg(F.max(F.struct("loaded_at", "close")).alias("best"))
    )
    return best.select("ticker", "trade_date", F.col("best.close").alias("close"))


def quarantine_prices(prices: DataFrame) -> DataFrame:
    """Feed rows without a close, as stored, with ``reason = 'null_close'``."""
    return prices.where(F.col("close").isNull()).select(
        *PRICE_COLUMNS, F.lit("null_close").alias("reason")
    )


def _line_fields(line: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    # Ticker, close and what is wrong with a landed line, NULL if nothing is.
    fields = split_fields(without_return(line))
    ticker, close = F.get(fields, 1), parse_decimal(F.get(fields, 3))
    reason = (
        F.when(F.size(fields) != LINE_FIELDS, F.lit("field_count"))
        .when(ticker == "", F.lit("empty_ticker"))
        .when(~is_finite(close), F.lit("bad_close"))
    )
    return ticker, close, reason


def closes_from_lines(lines: DataFrame) -> DataFrame:
    """``ticker, close`` of every distinct good line of landed price files.

    Lines read ``date,symbol,open,close,low,high,volume``. A good line has exactly
    these seven fields, a ticker and a finite close; lines equal but for a carriage
    return at the end count once.
    """
    _, _, reason = _line_fields(F.col("line"))
    texts = lines.where(reason.isNull()).select(without_return(F.col("line")).alias("line")).distinct()
    ticker, close, _ = _line_fields(F.col("line"))
    return texts.select(ticker.alias("ticker"), close.alias("close"))


def quarantine_price_lines(lines: DataFrame) -> DataFrame:
    """Landed price lines that give no close, headers among them: ``source_file, line_no, line, reason``."""
    reason = _line_fields(F.col("line"))[2]
    return lines.select("source_file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def read_price_text(spark: SparkSession, path: str, ticker_field: int = 1, close_field: int = 3) -> DataFrame:
    """Read comma-separated price lines into ``ticker, close``.

    The ticker and close sit at the given zero-based positions. A line that is
    too short or whose close is not a number (a header, for example) is an
    error naming the line, since a silently dropped price would change every
    statistic of its ticker.
    """
    lines = spark.read.text(path).where(F.col("value") != "")
    fields = split_fields(F.col("value"))
    close = parse_decimal(F.get(fields, close_field))
    bad = (F.size(fields) <= F.lit(max(ticker_field, close_field))) | close.isNull()
    return lines.select(
        F.get(fields, ticker_field).alias("ticker"),
        F.when(bad, F.raise_error(F.concat(F.lit("unreadable price line: "), F.col("value"))))
        .otherwise(close)
        .cast("double")
        .alias("close"),
    )
