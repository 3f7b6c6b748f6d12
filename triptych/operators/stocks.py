"""Per-ticker price and valuation statistics, and the audit of what reaches the report.

Inputs are the current prices (one row per ticker and trading day, see
:func:`triptych.sources.prices.current_prices`) and fundamentals records (one
per distinct good line, see :func:`triptych.sources.fundamentals.fundamentals_from_lines`).

A ticker's valuation on a day is its close times the ticker's mean share count
over all periods. Because that factor is constant per ticker, the valuation
statistics follow exactly from the price statistics: the mean scales by the
factor, the variance by its square, and min and max scale too but swap places
when the factor is negative. The report therefore aggregates the (large) price
table once, with partial aggregation, and joins only per-ticker rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triptych.functions.formatting import report_line
from triptych.functions.text import is_finite
from triptych.session import cut_lineage
from triptych.sources.fundamentals import line_summary

PRICE_STAT_COLUMNS = ("p_mean", "p_min", "p_max", "p_var")
VALUATION_STAT_COLUMNS = ("v_mean", "v_min", "v_max", "v_var")
REPORT_COLUMNS = ("ticker", *PRICE_STAT_COLUMNS, *VALUATION_STAT_COLUMNS)


def avg_shares(records: DataFrame) -> DataFrame:
    """Mean share count per ticker over its non-NULL values: ``ticker, avg_shares, n_values``.

    Zero and negative counts are averaged like any other; a ticker whose
    shares are all NULL gives no row.
    """
    usable = records.where(F.col("shares").isNotNull())
    return usable.groupBy("ticker").agg(
        F.avg("shares").alias("avg_shares"), F.count("shares").alias("n_values")
    )


def price_stats(current: DataFrame) -> DataFrame:
    """Close statistics per ticker: ``ticker, n_days, p_mean, p_min, p_max, p_var`` (population variance)."""
    close = F.col("close")
    return current.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(close).alias("p_mean"),
        F.min(close).alias("p_min"),
        F.max(close).alias("p_max"),
        F.var_pop(close).alias("p_var"),
    )


def _scaled(factor: Column) -> list[Column]:
    # Statistics of close * factor from those of close.
    lo = factor * F.col("p_min")
    hi = factor * F.col("p_max")
    negative = factor < 0
    return [
        (factor * F.col("p_mean")).alias("v_mean"),
        F.when(negative, hi).otherwise(lo).alias("v_min"),
        F.when(negative, lo).otherwise(hi).alias("v_max"),
        (factor * factor * F.col("p_var")).alias("v_var"),
    ]


def stock_report(current: DataFrame, records: DataFrame) -> DataFrame:
    """Eight statistics per ticker that has current prices and a mean share count.

    Columns: ``ticker, p_mean, p_min, p_max, p_var, v_mean, v_min, v_max, v_var``.
    Tickers on one side only are left out.
    """
    stats = price_stats(current).join(avg_shares(records), "ticker", "inner")
    return stats.select(
        "ticker", *PRICE_STAT_COLUMNS, *_scaled(F.col("avg_shares"))
    )


def valuation_stats(current: DataFrame, records: DataFrame) -> DataFrame:
    """Valuation statistics per matched ticker: ``ticker, v_mean, v_min, v_max, v_var``."""
    return stock_report(current, records).select("ticker", *VALUATION_STAT_COLUMNS)


def daily_valuation(current: DataFrame, records: DataFrame) -> DataFrame:
    """Each current price row of a matched ticker valued at ``close * avg_shares``.

    Columns: ``ticker, trade_date, close, avg_shares, valuation``. Dates are
    carried, never matched to fundamentals periods.
    """
    shares = avg_shares(records).select("ticker", "avg_shares")
    joined = current.join(shares, "ticker", "inner")
    return joined.select(
        "ticker",
        "trade_date",
        "close",
        "avg_shares",
        (F.col("close") * F.col("avg_shares")).alias("valuation"),
    )


def prices_with_shares(current: DataFrame, records: DataFrame) -> DataFrame:
    """Every current price row with its ticker's mean share count, NULL when there is none."""
    shares = avg_shares(records).select("ticker", "avg_shares")
    return current.join(shares, "ticker", "left").select("ticker", "trade_date", "close", "avg_shares")


def format_stock_report(report: DataFrame) -> DataFrame:
    """Each report row as its output line: ``('TICKER', 'p_mean ... v_var')``."""
    numbers = [*PRICE_STAT_COLUMNS, *VALUATION_STAT_COLUMNS]
    return report.select("ticker", report_line("ticker", numbers).alias("line"))


# ---------------------------------------------------------------------------
# Which tickers reach the report, and why the others do not.


def fundamentals_per_ticker(records: DataFrame) -> DataFrame:
    """``ticker, fundamentals_records, usable_records`` over distinct good lines."""
    return records.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fundamentals_records"),
        F.count("shares").alias("usable_records"),
    )


def priced_tickers(prices: DataFrame) -> DataFrame:
    """Tickers with at least one usable price row. No need to merge deliveries for that."""
    return prices.where(F.col("close").isNotNull()).select("ticker").distinct()


def unmatched_price_tickers(prices: DataFrame, records: DataFrame) -> DataFrame:
    """Priced tickers with no share count: ``ticker, reason``.

    ``reason`` is ``absent`` when the ticker has no good fundamentals line at
    all, else ``no_usable_shares``.
    """
    per_ticker = fundamentals_per_ticker(records)
    joined = priced_tickers(prices).join(per_ticker, "ticker", "left")
    return joined.where(F.coalesce(F.col("usable_records"), F.lit(0)) == 0).select(
        "ticker",
        F.when(F.col("fundamentals_records").isNull(), F.lit("absent"))
        .otherwise(F.lit("no_usable_shares"))
        .alias("reason"),
    )


def unmatched_fundamentals_tickers(prices: DataFrame, records: DataFrame) -> DataFrame:
    """Fundamentals tickers the report leaves out: ``ticker, reason``.

    ``reason`` is ``absent`` when the ticker has no usable price row, else
    ``no_usable_shares`` (priced, but every share count NULL).
    """
    per_ticker = fundamentals_per_ticker(records)
    priced = priced_tickers(prices).withColumn("priced", F.lit(True))
    joined = per_ticker.join(priced, "ticker", "left")
    left_out = F.col("priced").isNull() | (F.col("usable_records") == 0)
    return joined.where(left_out).select(
        "ticker",
        F.when(F.col("priced").isNull(), F.lit("absent")).otherwise(F.lit("no_usable_shares")).alias("reason"),
    )


def ticker_coverage(current: DataFrame, records: DataFrame) -> DataFrame:
    """Per ticker on either side: ``ticker, price_days, fundamentals_records, usable_records, in_report``."""
    days = current.groupBy("ticker").agg(F.count(F.lit(1)).alias("price_days"))
    joined = days.join(fundamentals_per_ticker(records), "ticker", "full_outer")
    zero = F.lit(0).cast("bigint")
    price_days = F.coalesce(F.col("price_days"), zero)
    usable = F.coalesce(F.col("usable_records"), zero)
    return joined.select(
        "ticker",
        price_days.alias("price_days"),
        F.coalesce(F.col("fundamentals_records"), zero).alias("fundamentals_records"),
        usable.alias("usable_records"),
        ((price_days > 0) & (usable > 0)).alias("in_report"),
    )


def audit_counts(price_side: DataFrame, fund_side: DataFrame) -> DataFrame:
    """Combine per-ticker summaries of both inputs into the one-row audit.

    ``price_side``: ``ticker, price_rows, priced``; ``fund_side``: ``ticker,
    fund_rows, good_lines, usable_lines`` with unusable rows under a NULL
    ticker. One full outer join of per-ticker rows and one global aggregate
    give every count.
    """
    joined = price_side.join(fund_side, "ticker", "full_outer")
    priced = F.coalesce(F.col("priced"), F.lit(False))
    has_fund = F.col("ticker").isNotNull() & F.col("good_lines").isNotNull()
    usable = F.coalesce(F.col("usable_lines"), F.lit(0)) > 0
    counts = joined.agg(
        F.coalesce(F.sum("price_rows"), F.lit(0)).cast("bigint").alias("price_records"),
        F.coalesce(F.sum("fund_rows"), F.lit(0)).cast("bigint").alias("fundamentals_records"),
        F.coalesce(F.sum(F.when(has_fund, F.col("usable_lines"))), F.lit(0)).cast("bigint").alias("usable_fundamentals"),
        F.count_if(priced).alias("price_tickers"),
        F.count_if(has_fund).alias("fundamentals_tickers"),
        F.count_if(priced & has_fund & usable).alias("matched_tickers"),
    )
    return counts.select(
        "*",
        (F.col("price_tickers") - F.col("matched_tickers")).alias("missing_price_tickers"),
        (F.col("fundamentals_tickers") - F.col("matched_tickers")).alias("missing_fundamentals_tickers"),
    )


def _price_side(prices: DataFrame) -> DataFrame:
    return prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("price_rows"),
        (F.count("close") > 0).alias("priced"),
    )


def stock_audit(prices: DataFrame, fundamental_lines: DataFrame) -> DataFrame:
    """Record and ticker counts of the landed inputs as one row.

    Columns: ``price_records, fundamentals_records, usable_fundamentals,
    price_tickers, fundamentals_tickers, matched_tickers,
    missing_price_tickers, missing_fundamentals_tickers``. Records are rows
    as read; tickers come from current prices and good lines; a priced ticker
    whose shares are all NULL is missing on both sides. Each input is scanned
    once and only per-ticker rows are shuffled.
    """
    fund_side = line_summary(fundamental_lines).groupBy("ticker").agg(
        F.sum("n_copies").alias("fund_rows"),
        F.count(F.lit(1)).alias("good_lines"),
        F.count("shares").alias("usable_lines"),
    )
    return audit_counts(_price_side(prices), fund_side)


def stock_audit_of_records(prices: DataFrame, records: DataFrame) -> DataFrame:
    """The same audit over already-parsed tables: ``ticker, close`` and ``ticker, shares`` rows."""
    fund_side = records.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fund_rows"),
        F.count(F.lit(1)).alias("good_lines"),
        F.count("shares").alias("usable_lines"),
    )
    return audit_counts(_price_side(prices), fund_side)


def approx_distinct_tickers(prices: DataFrame, good_tickers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct tickers on each side, in one pass and one row.

    ``good_tickers`` holds the ``ticker`` of every good fundamentals line. A
    relative standard deviation of 1% keeps estimates well inside 5% of the
    exact counts. Columns: ``price_tickers, fundamentals_tickers`` (DOUBLE).
    """
    tagged = prices.where(F.col("close").isNotNull()).select(
        F.lit("p").alias("side"), "ticker"
    ).unionByName(good_tickers.select(F.lit("f").alias("side"), "ticker"))
    return tagged.agg(
        F.approx_count_distinct(F.when(F.col("side") == "p", F.col("ticker")), rsd).cast("double").alias("price_tickers"),
        F.approx_count_distinct(F.when(F.col("side") == "f", F.col("ticker")), rsd).cast("double").alias("fundamentals_tickers"),
    )


def price_feed_quality(prices: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per-ticker health of the price feed.

    Columns: ``ticker, delivered_rows, null_closes, repeated_rows,
    corrected_days, late_rows, max_delay_days``. A repeated row is an exact
    copy of another delivery; a corrected day has two or more different closes;
    a late row arrived more than ``late_after_days`` days after its trading day.
    Three aggregates, each combined inside tasks before its shuffle: per
    identical row, per ticker and day, then per ticker.
    """
    copies = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("n"))
    # Whole UTC days from the trading day to the arrival, whatever the session time zone.
    delay = F.floor(F.unix_seconds("loaded_at") / 86400) - F.unix_date("trade_date")
    per_day = copies.groupBy("ticker", "trade_date").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("close").isNull(), F.col("n")).otherwise(0)).alias("null_closes"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.count_distinct("close").alias("closes"),
        F.sum(F.when(delay > late_after_days, F.col("n")).otherwise(0)).alias("late"),
        F.max(delay).alias("max_delay"),
    )
    return per_day.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("delivered_rows"),
        F.sum("null_closes").cast("bigint").alias("null_closes"),
        F.sum("repeated").cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("closes") > 1).alias("corrected_days"),
        F.sum("late").cast("bigint").alias("late_rows"),
        F.max("max_delay").cast("bigint").alias("max_delay_days"),
    )


def ticker_day_gaps(prices: DataFrame, current: DataFrame) -> DataFrame:
    """Trading days missing between a ticker's first and last current price: ``ticker, trade_date``.

    ``prices`` gives the trading days, whatever their close; ``current`` holds one
    row per ticker and day. Days are numbered, so a gap is a jump in the numbers
    from one price of a ticker to its next.
    """
    # One row per trading day: a small table even for a century of prices.
    days = prices.select("trade_date").distinct()
    days = cut_lineage(days.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day")))
    before = F.lag("day").over(Window.partitionBy("ticker").orderBy("day"))
    jumps = current.select("ticker", "trade_date").join(days, "trade_date").select("ticker", "day", before.alias("before"))
    missing = jumps.where(F.col("day") > F.col("before") + 1).select(
        "ticker", F.explode(F.sequence(F.col("before") + 1, F.col("day") - 1)).alias("day")
    )
    return missing.join(days, "day").select("ticker", "trade_date")


def late_price_deliveries(prices: DataFrame, days: int = 7) -> DataFrame:
    """Price rows that arrived more than ``days`` calendar days (UTC) after their trading day, with ``delay_days``."""
    arrived = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000))
    delay = (arrived - F.unix_date("trade_date")).cast("bigint")
    return prices.select("trade_date", "ticker", "close", "loaded_at", delay.alias("delay_days")).where(
        F.col("delay_days") > days
    )


def yearly_performance(current: DataFrame) -> DataFrame:
    """How each stock did in each calendar year, from its closes above zero.

    Columns: ``ticker, year, n_days, first_close, last_close, year_return,
    return_var, max_drawdown``. Daily returns compare a close with the one before
    it in that year; ``return_var`` is their population variance, NULL for a single
    day. ``max_drawdown`` is the deepest fall below the year's highest close so far.
    """
    priced = current.where(is_finite(F.col("close")) & (F.col("close") > 0)).select(
        "ticker", F.year("trade_date").alias("year"), "trade_date", "close"
    )
    # A window holds one year of one ticker, at most 366 rows.
    days = Window.partitionBy("ticker", "year").orderBy("trade_date")
    daily = priced.select(
        "*",
        (F.col("close") / F.lag("close").over(days) - 1).alias("change"),
        (1 - F.col("close") / F.max("close").over(days)).alias("fall"),
    )
    return (
        daily.groupBy("ticker", "year")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.min_by("close", "trade_date").alias("first_close"),
            F.max_by("close", "trade_date").alias("last_close"),
            F.var_pop("change").alias("return_var"),
            F.max("fall").alias("max_drawdown"),
        )
        .select(
            "ticker", "year", "n_days", "first_close", "last_close",
            (F.col("last_close") / F.col("first_close") - 1).alias("year_return"),
            "return_var", "max_drawdown",
        )
    )


def period_valuation(current: DataFrame, records: DataFrame) -> DataFrame:
    """Each current price valued at the share count last reported by that day.

    Columns: ``ticker, trade_date, close, period_end, shares, valuation``. The
    record is the ticker's latest with a finite share count whose period had ended
    by the trading day, the larger count if several share that end. Days before
    the first such period have NULLs.
    """
    ends = (
        records.where(F.col("period_end").isNotNull() & is_finite(F.col("shares")))
        .groupBy("ticker", "period_end")
        .agg(F.max("shares").alias("shares"))
    )
    until = F.lead("period_end").over(Window.partitionBy("ticker").orderBy("period_end"))
    periods = ends.select(F.col("ticker").alias("reported"), "period_end", "shares", until.alias("until"))
    valid = (
        (F.col("ticker") == F.col("reported"))
        & (F.col("trade_date") >= F.col("period_end"))
        & (F.col("until").isNull() | (F.col("trade_date") < F.col("until")))
    )
    return current.join(periods, valid, "left").select(
        "ticker", "trade_date", "close", "period_end", "shares", (F.col("close") * F.col("shares")).alias("valuation")
    )


def report_as_known_on(prices: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    """Close statistics per ticker as they stood at the end of each of ``dates`` (UTC).

    Columns ``known_on, ticker, n_days, p_mean, p_min, p_max, p_var``. A correction counts from the
    day it arrived, the close it replaced until then. So each close gets the span of days on which it was
    the known one, and the feed is read once for any number of dates.
    """
    # Days since 1970 do not depend on the session's time zone.
    arrived = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    deliveries = Window.partitionBy("ticker", "trade_date").orderBy("loaded_at", "close")
    spans = prices.where("close IS NOT NULL").select(
        "ticker", "close", arrived.alias("since"), F.lead(arrived).over(deliveries).alias("until")
    )
    known = lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))
    asked = F.array(*[F.lit(day) for day in sorted(set(dates))]).cast("array<date>")
    return (
        spans.select(F.explode(F.filter(asked, known)).alias("known_on"), "ticker", "close")
        .groupBy("known_on", "ticker")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("close").alias("p_mean"),
            F.min("close").alias("p_min"),
            F.max("close").alias("p_max"),
            F.var_pop("close").alias("p_var"),
        )
    )


def market_betas(closes: DataFrame, days: DataFrame) -> DataFrame:
    """How strongly each ticker moves with the mean of all: ``ticker, n_returns, beta``.

    ``closes`` has one close per ticker and day, ``days`` the trading days (``trade_date``). A return needs
    closes above 0 on two trading days in a row. ``beta`` is the covariance of the ticker's
    returns with the market's mean return, over the latter's variance on the same days; NULL if that is 0.
    """
    # One row per calendar day at most, however many prices there are.
    calendar = days.select("trade_date").distinct()
    calendar = calendar.withColumn("day_before", F.lag("trade_date").over(Window.orderBy("trade_date")))
    last = Window.partitionBy("ticker").orderBy("trade_date")
    returns = (
        closes.where(is_finite(F.col("close")) & (F.col("close") > 0))
        .select(
            "ticker",
            "trade_date",
            (F.col("close") / F.lag("close").over(last) - 1).alias("change"),
            F.lag("trade_date").over(last).alias("day_before"),
        )
        .join(calendar, ["trade_date", "day_before"])
    )
    market = returns.groupBy("trade_date").agg(F.avg("change").alias("market"))
    spread = F.var_pop("market")
    return (
        returns.join(market, "trade_date")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n_returns"),
            F.when(spread != 0, F.covar_pop("change", "market") / spread).alias("beta"),
        )
    )
