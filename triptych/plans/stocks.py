"""Stock queries over a folder of tables holding ``fundamental_lines`` and ``prices``.

Fundamentals records are the distinct good lines of the landed files; current
prices are the feed merged to one row per ticker and day. Beside each query is
equivalent SQL (DuckDB dialect, over a view per table) stating the same result
directly, for tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.functions.text import without_return
from triptych.operators import stocks
from triptych.plans.tables import read_table
from triptych.session import cut_lineage, input_dir
from triptych.sources import fundamentals as fund
from triptych.sources import prices as feed
from triptych.sources.text import write_lines, write_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fundamental_lines")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fund.fundamentals_from_lines(_lines(spark, tables_dir))


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prices")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.current_closes(_prices(spark, tables_dir))


def split_fundamental_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed fundamentals line split into its comma-separated fields."""
    return fund.split_fundamental_lines(_lines(spark, tables_dir))


def read_fundamentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per distinct good fundamentals line: row number, ticker, period end, shares."""
    return _records(spark, tables_dir)


def quarantine_fundamental_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed fundamentals lines that are not a new good record, with the reason."""
    return fund.quarantine_fundamental_lines(_lines(spark, tables_dir))


def usable_fundamentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fundamentals records that carry a share count."""
    return fund.usable_fundamentals(_records(spark, tables_dir))


def avg_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean estimated shares outstanding per ticker over all periods."""
    return stocks.avg_shares(_records(spark, tables_dir))


def current_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price feed merged into one current row per ticker and trading day.

    The rows are also written as a table, ``current_prices`` in the job's folder
    under the session's shared folder.
    """
    current = cut_lineage(feed.current_prices(_prices(spark, tables_dir)))
    write_table(current, f"{input_dir(spark, 'current_prices', tables_dir)}/current_prices")
    return current


def ticker_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days inside a ticker's run of current prices on which it has none."""
    return stocks.ticker_day_gaps(_prices(spark, tables_dir), _current(spark, tables_dir))


def late_price_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows that arrived more than seven days after their trading day, with the delay."""
    return stocks.late_price_deliveries(_prices(spark, tables_dir))


def yearly_stock_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's return, variance of daily returns and deepest fall per calendar year."""
    return stocks.yearly_performance(_current(spark, tables_dir))


def period_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced day valued at the share count last reported by then."""
    return stocks.period_valuation(_current(spark, tables_dir), _records(spark, tables_dir))


def quarantine_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price feed rows without a close."""
    return feed.quarantine_prices(_prices(spark, tables_dir))


YEAR_ENDS = tuple(datetime.date(year, 12, 31) for year in range(2010, 2017))


def report_as_known_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close statistics as they stood at each year's end, before later corrections and late deliveries."""
    return stocks.report_as_known_on(_prices(spark, tables_dir), YEAR_ENDS)


def market_betas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each stock moves with the whole market."""
    return stocks.market_betas(_current(spark, tables_dir), _prices(spark, tables_dir))


def price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close statistics for every priced ticker."""
    return stocks.price_stats(_current(spark, tables_dir))


def daily_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced day of a matched ticker valued at close times mean shares."""
    return stocks.daily_valuation(_current(spark, tables_dir), _records(spark, tables_dir))


def valuation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation statistics per matched ticker."""
    return stocks.valuation_stats(_current(spark, tables_dir), _records(spark, tables_dir))


def prices_with_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current price row with its ticker's mean share count, NULL where none."""
    return stocks.prices_with_shares(_current(spark, tables_dir), _records(spark, tables_dir))


def format_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock report row as the line the report folder holds."""
    report = stocks.stock_report(_current(spark, tables_dir), _records(spark, tables_dir))
    return stocks.format_stock_report(report)


def unmatched_price_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced tickers the report leaves out, and why."""
    return stocks.unmatched_price_tickers(_prices(spark, tables_dir), _records(spark, tables_dir))


def unmatched_fundamentals_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fundamentals tickers the report leaves out, and why."""
    return stocks.unmatched_fundamentals_tickers(_prices(spark, tables_dir), _records(spark, tables_dir))


def ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: current price days, records, usable share values, and whether it is reported."""
    return stocks.ticker_coverage(_current(spark, tables_dir), _records(spark, tables_dir))


def price_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker feed health: rows, missing closes, repeats, corrected days, late rows."""
    return stocks.price_feed_quality(_prices(spark, tables_dir))


def approx_distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickers on each side, without an exact distinct count."""
    lines = _lines(spark, tables_dir)
    good = fund.classify_fundamental_lines(lines).where(F.col("reason").isNull())
    tickers = good.select(fund.parse_fundamental_fields(F.col("line"))[1])
    return stocks.approx_distinct_tickers(_prices(spark, tables_dir), tickers)


def stock_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record and ticker counts of both stock inputs, as one row."""
    return stocks.stock_audit(_prices(spark, tables_dir), _lines(spark, tables_dir))


def run_stock_report_job(fundamental_lines: DataFrame, prices: DataFrame, output_dir: str) -> DataFrame:
    """Compute the stock report and write it, replacing a previous run's output.

    Writes ``{output_dir}/quarantine_fundamentals`` (bad and repeated lines),
    ``{output_dir}/quarantine_prices`` (rows without a close),
    ``{output_dir}/report_table`` (Parquet) and ``{output_dir}/report`` (one
    text line per ticker). The returned report stays readable
    when a later run replaces the output.
    """
    write_table(feed.quarantine_prices(prices), f"{output_dir.rstrip('/')}/quarantine_prices")
    return _write_report(fundamental_lines, feed.current_closes(prices), output_dir)


def run_text_stock_report_job(fundamental_lines: DataFrame, price_lines: DataFrame, output_dir: str) -> DataFrame:
    """The stock report with prices landed as text, one row per line of their files.

    Every distinct good price line counts, several of one ticker and day too. The
    output is that of :func:`run_stock_report_job`.
    """
    write_table(feed.quarantine_price_lines(price_lines), f"{output_dir.rstrip('/')}/quarantine_prices")
    lines = fundamental_lines.withColumn("line", without_return(F.col("line")))
    return _write_report(lines, feed.closes_from_lines(price_lines), output_dir)


def _write_report(fundamental_lines: DataFrame, closes: DataFrame, output_dir: str) -> DataFrame:
    out = output_dir.rstrip("/")
    write_table(fund.quarantine_fundamental_lines(fundamental_lines), f"{out}/quarantine_fundamentals")
    report = cut_lineage(stocks.stock_report(closes, fund.fundamentals_from_lines(fundamental_lines)))
    write_table(report, f"{out}/report_table")
    write_lines(stocks.format_stock_report(report), f"{out}/report")
    return report


def stock_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock report job over both inputs, writing under the session's shared folder."""
    return run_stock_report_job(
        _lines(spark, tables_dir), _prices(spark, tables_dir), input_dir(spark, "stock_report_job", tables_dir)
    )


def text_stock_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock report job over price files and fundamentals files that both landed as text."""
    return run_text_stock_report_job(
        _lines(spark, tables_dir),
        read_table(spark, tables_dir, "price_lines"),
        input_dir(spark, "text_stock_report_job", tables_dir),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

TICKER_DAY_GAPS_SQL = """
WITH kept AS (SELECT DISTINCT ticker, trade_date FROM prices WHERE close IS NOT NULL),
runs AS (SELECT ticker, min(trade_date) AS first, max(trade_date) AS last FROM kept GROUP BY ticker),
days AS (SELECT DISTINCT trade_date FROM prices)
SELECT ticker, days.trade_date FROM runs JOIN days ON days.trade_date BETWEEN first AND last
EXCEPT SELECT ticker, trade_date FROM kept
"""

REPORT_AS_KNOWN_ON_SQL = """
SELECT known_on, ticker, count(*) AS n_days, avg(close) AS p_mean, min(close) AS p_min, max(close) AS p_max,
       var_pop(close) AS p_var
FROM (
  SELECT known_on, ticker, close,
         row_number() OVER (PARTITION BY known_on, ticker, trade_date ORDER BY loaded_at DESC, close DESC) AS place
  FROM prices JOIN (SELECT make_date(y, 12, 31) AS known_on FROM range(2010, 2017) AS years(y))
    ON CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= known_on
  WHERE close IS NOT NULL)
WHERE place = 1 GROUP BY known_on, ticker
"""

MARKET_BETAS_SQL = """
WITH cur AS (
  SELECT ticker, trade_date, close FROM prices WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, close DESC) = 1),
days AS (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS day_before
         FROM (SELECT DISTINCT trade_date FROM prices)),
good AS (SELECT * FROM cur WHERE isfinite(close) AND close > 0),
r AS (SELECT a.ticker, a.trade_date, a.close / b.close - 1 AS change
      FROM good a JOIN days d USING (trade_date) JOIN good b ON b.ticker = a.ticker AND b.trade_date = d.day_before),
m AS (SELECT trade_date, avg(change) AS market FROM r GROUP BY trade_date)
SELECT ticker, count(*) AS n_returns,
       CASE WHEN var_pop(market) <> 0 THEN covar_pop(change, market) / var_pop(market) END AS beta
FROM r JOIN m USING (trade_date) GROUP BY ticker
"""

LATE_PRICE_DELIVERIES_SQL = """
SELECT trade_date, ticker, close, loaded_at, date_diff('day', trade_date, CAST(loaded_at AS DATE)) AS delay_days
FROM prices WHERE date_diff('day', trade_date, CAST(loaded_at AS DATE)) > 7
"""

_DECIMAL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

STOCK_INPUTS_SQL = rf"""
WITH fsplit AS (
  SELECT source_file, line_no, line, string_split(line, ',') AS f FROM fundamental_lines
), fclass AS (
  SELECT source_file, line_no, line, f,
         CASE WHEN len(f) <> 79 THEN 'field_count'
              WHEN NOT regexp_matches(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                   OR TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL
                THEN 'bad_row_number'
              WHEN f[2] = '' THEN 'empty_ticker'
         END AS reason
  FROM fsplit
), records AS (
  SELECT CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) AS row_no,
         f[2] AS ticker,
         CASE WHEN regexp_matches(f[3], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(f[3] AS DATE) END AS period_end,
         CASE WHEN regexp_matches(regexp_replace(f[79], '^\s+|\s+$', '', 'g'), {_DECIMAL})
              THEN TRY_CAST(regexp_replace(f[79], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS shares
  FROM (SELECT DISTINCT line, f FROM fclass WHERE reason IS NULL)
), shares AS (
  SELECT ticker, avg(shares) AS avg_shares, count(shares) AS n_values
  FROM records WHERE shares IS NOT NULL GROUP BY ticker
), cur AS (
  SELECT trade_date, ticker, open, close, low, high, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, close DESC,
                                       open DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST,
                                       volume DESC NULLS LAST) AS rn
    FROM prices WHERE close IS NOT NULL) WHERE rn = 1
), pstats AS (
  SELECT ticker, count(*) AS n_days, avg(close) AS p_mean, min(close) AS p_min, max(close) AS p_max,
         var_pop(close) AS p_var
  FROM cur GROUP BY ticker
), report AS (
  SELECT c.ticker, avg(c.close) AS p_mean, min(c.close) AS p_min, max(c.close) AS p_max,
         var_pop(c.close) AS p_var, avg(c.close * s.avg_shares) AS v_mean,
         min(c.close * s.avg_shares) AS v_min, max(c.close * s.avg_shares) AS v_max,
         var_pop(c.close * s.avg_shares) AS v_var
  FROM cur c JOIN shares s ON s.ticker = c.ticker GROUP BY c.ticker
), fund_tickers AS (
  SELECT ticker, count(*) AS fundamentals_records, count(shares) AS usable_records
  FROM records GROUP BY ticker
), price_tickers AS (
  SELECT DISTINCT ticker FROM prices WHERE close IS NOT NULL
)
"""

SPLIT_FUNDAMENTAL_LINES_SQL = """
SELECT source_file, line_no, string_split(line, ',') AS fields,
       CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields
FROM fundamental_lines
"""

READ_FUNDAMENTALS_SQL = STOCK_INPUTS_SQL + "SELECT row_no, ticker, period_end, shares FROM records"

QUARANTINE_FUNDAMENTAL_LINES_SQL = STOCK_INPUTS_SQL + """
SELECT source_file, line_no, line, reason FROM fclass WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, line_no, line, 'repeat' FROM (
  SELECT source_file, line_no, line,
         row_number() OVER (PARTITION BY line ORDER BY source_file, line_no) AS k
  FROM fclass WHERE reason IS NULL) WHERE k > 1
"""

USABLE_FUNDAMENTALS_SQL = STOCK_INPUTS_SQL + "SELECT row_no, ticker, shares FROM records WHERE shares IS NOT NULL"

AVG_SHARES_SQL = STOCK_INPUTS_SQL + "SELECT ticker, avg_shares, n_values FROM shares"

CURRENT_PRICES_SQL = STOCK_INPUTS_SQL + "SELECT * FROM cur"

QUARANTINE_PRICES_SQL = """
SELECT trade_date, ticker, open, close, low, high, volume, loaded_at, 'null_close' AS reason
FROM prices WHERE close IS NULL
"""

PRICE_STATS_SQL = STOCK_INPUTS_SQL + "SELECT * FROM pstats"

DAILY_VALUATION_SQL = STOCK_INPUTS_SQL + """
SELECT c.ticker, c.trade_date, c.close, s.avg_shares, c.close * s.avg_shares AS valuation
FROM cur c JOIN shares s ON s.ticker = c.ticker
"""

VALUATION_STATS_SQL = STOCK_INPUTS_SQL + "SELECT ticker, v_mean, v_min, v_max, v_var FROM report"

STOCK_REPORT_JOB_SQL = STOCK_INPUTS_SQL + "SELECT * FROM report"

PRICES_WITH_SHARES_SQL = STOCK_INPUTS_SQL + """
SELECT c.ticker, c.trade_date, c.close, s.avg_shares
FROM cur c LEFT JOIN shares s ON s.ticker = c.ticker
"""

UNMATCHED_PRICE_TICKERS_SQL = STOCK_INPUTS_SQL + """
SELECT p.ticker, CASE WHEN f.ticker IS NULL THEN 'absent' ELSE 'no_usable_shares' END AS reason
FROM price_tickers p LEFT JOIN fund_tickers f ON f.ticker = p.ticker
WHERE coalesce(f.usable_records, 0) = 0
"""

UNMATCHED_FUNDAMENTALS_TICKERS_SQL = STOCK_INPUTS_SQL + """
SELECT f.ticker, CASE WHEN p.ticker IS NULL THEN 'absent' ELSE 'no_usable_shares' END AS reason
FROM fund_tickers f LEFT JOIN price_tickers p ON p.ticker = f.ticker
WHERE p.ticker IS NULL OR f.usable_records = 0
"""

TICKER_COVERAGE_SQL = STOCK_INPUTS_SQL + """
SELECT coalesce(d.ticker, f.ticker) AS ticker,
       coalesce(d.price_days, 0) AS price_days,
       coalesce(f.fundamentals_records, 0) AS fundamentals_records,
       coalesce(f.usable_records, 0) AS usable_records,
       coalesce(d.price_days, 0) > 0 AND coalesce(f.usable_records, 0) > 0 AS in_report
FROM (SELECT ticker, count(*) AS price_days FROM cur GROUP BY ticker) d
FULL OUTER JOIN fund_tickers f ON f.ticker = d.ticker
"""

STOCK_AUDIT_JOB_SQL = STOCK_INPUTS_SQL + """
SELECT price_records, fundamentals_records, usable_fundamentals, price_tickers, fundamentals_tickers,
       matched_tickers, price_tickers - matched_tickers AS missing_price_tickers,
       fundamentals_tickers - matched_tickers AS missing_fundamentals_tickers
FROM (
  SELECT (SELECT count(*) FROM prices) AS price_records,
         (SELECT count(*) FROM fundamental_lines) AS fundamentals_records,
         (SELECT count(*) FROM records WHERE shares IS NOT NULL) AS usable_fundamentals,
         (SELECT count(*) FROM price_tickers) AS price_tickers,
         (SELECT count(*) FROM fund_tickers) AS fundamentals_tickers,
         (SELECT count(*) FROM price_tickers p JOIN fund_tickers f ON f.ticker = p.ticker
           WHERE f.usable_records > 0) AS matched_tickers)
"""

STREAMING_STOCK_AUDIT_SQL = STOCK_INPUTS_SQL + """
SELECT (SELECT count(*) FROM prices) AS price_records,
       (SELECT count(*) FROM fundamental_lines) AS fundamentals_records,
       (SELECT count(*) FROM price_tickers) AS price_tickers,
       (SELECT count(*) FROM fund_tickers) AS fundamentals_tickers,
       (SELECT count(*) FROM price_tickers p JOIN fund_tickers f ON f.ticker = p.ticker
         WHERE f.usable_records > 0) AS matched_tickers
"""

PRICE_FEED_QUALITY_SQL = """
WITH copies AS (
  SELECT trade_date, ticker, open, close, low, high, volume, loaded_at, count(*) AS n
  FROM prices GROUP BY ALL
), per_day AS (
  SELECT ticker, trade_date, sum(n) AS rows_, sum(CASE WHEN close IS NULL THEN n ELSE 0 END) AS null_closes,
         sum(n - 1) AS repeated, count(DISTINCT close) AS closes,
         sum(CASE WHEN CAST(floor(epoch(loaded_at) / 86400) AS BIGINT) - (trade_date - DATE '1970-01-01') > 7
                  THEN n ELSE 0 END) AS late,
         max(CAST(floor(epoch(loaded_at) / 86400) AS BIGINT) - (trade_date - DATE '1970-01-01')) AS max_delay
  FROM copies GROUP BY ticker, trade_date
)
SELECT ticker, sum(rows_) AS delivered_rows, sum(null_closes) AS null_closes, sum(repeated) AS repeated_rows,
       count(*) FILTER (WHERE closes > 1) AS corrected_days, sum(late) AS late_rows, max(max_delay) AS max_delay_days
FROM per_day GROUP BY ticker
"""

TEXT_STOCK_REPORT_JOB_SQL = STOCK_INPUTS_SQL + rf"""
, landed AS (
  SELECT DISTINCT regexp_replace(line, '\r$', '') AS line FROM price_lines
), closes AS (
  SELECT f[2] AS ticker, TRY_CAST(f[4] AS DOUBLE) AS close
  FROM (SELECT string_split(line, ',') AS f FROM landed)
  WHERE len(f) = 7 AND f[2] <> '' AND regexp_matches(f[4], {_DECIMAL}) AND isfinite(TRY_CAST(f[4] AS DOUBLE))
)
SELECT c.ticker, avg(c.close) AS p_mean, min(c.close) AS p_min, max(c.close) AS p_max, var_pop(c.close) AS p_var,
       avg(c.close * s.avg_shares) AS v_mean, min(c.close * s.avg_shares) AS v_min,
       max(c.close * s.avg_shares) AS v_max, var_pop(c.close * s.avg_shares) AS v_var
FROM closes c JOIN shares s ON s.ticker = c.ticker GROUP BY c.ticker
"""

YEARLY_STOCK_PERFORMANCE_SQL = STOCK_INPUTS_SQL + """
, daily AS (
  SELECT ticker, year(trade_date) AS year, trade_date, close,
         close / lag(close) OVER w - 1 AS change, 1 - close / max(close) OVER w AS fall
  FROM cur WHERE isfinite(close) AND close > 0
  WINDOW w AS (PARTITION BY ticker, year(trade_date) ORDER BY trade_date)
)
SELECT ticker, year, count(*) AS n_days, min_by(close, trade_date) AS first_close,
       max_by(close, trade_date) AS last_close,
       max_by(close, trade_date) / min_by(close, trade_date) - 1 AS year_return,
       var_pop(change) AS return_var, max(fall) AS max_drawdown
FROM daily GROUP BY ticker, year
"""

PERIOD_VALUATION_SQL = STOCK_INPUTS_SQL + """
, ends AS (
  SELECT ticker, period_end, max(shares) AS shares FROM records
  WHERE period_end IS NOT NULL AND isfinite(shares) GROUP BY ticker, period_end
)
SELECT c.ticker, c.trade_date, c.close, e.period_end, e.shares, c.close * e.shares AS valuation
FROM cur c ASOF LEFT JOIN ends e ON e.ticker = c.ticker AND c.trade_date >= e.period_end
"""
