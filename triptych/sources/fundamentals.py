"""Landed company fundamentals: wide comma-separated lines reduced to the fields used.

A good line has exactly 79 fields (no quoting, no trimming), an integer row
number in field 0 and a non-empty ticker in field 1. Lines with equal text are
the same record landed twice and count once. Of the 79 fields only the ticker
(field 1, as is), the period end (field 2) and the estimated shares outstanding
(field 78) are kept; blank or non-numeric shares become NULL, while zero and
negative counts stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triptych.functions.text import parse_decimal, parse_integer, parse_iso_date, split_fields
from triptych.session import cut_lineage

FIELD_COUNT = 79
TICKER_FIELD = 1
PERIOD_FIELD = 2
SHARES_FIELD = 78


def split_fundamental_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line split on every comma: ``source_file, line_no, fields, n_fields``."""
    fields = split_fields(F.col(line))
    return lines.select("source_file", "line_no", fields.alias("fields"), F.size(fields).alias("n_fields"))


def _line_reason(line: str) -> F.Column:
    fields = split_fields(F.col(line))
    return (
        F.when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
        .when(parse_integer(F.get(fields, 0)).isNull(), F.lit("bad_row_number"))
        .when(F.get(fields, TICKER_FIELD) == "", F.lit("empty_ticker"))
    )


def classify_fundamental_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason`` to every line: NULL for a good line, else why it is bad."""
    return lines.withColumn("reason", _line_reason(line))


def parse_fundamental_fields(line: F.Column) -> list[F.Column]:
    """The kept fields of a good line: ``row_no, ticker, period_end, shares``."""
    fields = split_fields(line)
    return [
        parse_integer(F.get(fields, 0)).alias("row_no"),
        F.get(fields, TICKER_FIELD).alias("ticker"),
        parse_iso_date(F.get(fields, PERIOD_FIELD)).alias("period_end"),
        parse_decimal(F.get(fields, SHARES_FIELD)).alias("shares"),
    ]


def good_line_texts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct text of the good lines, one row each: ``line``."""
    return lines.where(_line_reason(line).isNull()).select(F.col(line).alias("line")).distinct()


def fundamentals_from_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One record per distinct good line: ``row_no, ticker, period_end, shares``."""
    return good_line_texts(lines, line).select(*parse_fundamental_fields(F.col("line")))


def line_summary(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per distinct line text: ``line, n_copies, ticker, shares``.

    ``ticker`` and ``shares`` are NULL for a bad line. Counting copies first
    lets record counts and per-ticker counts come from one small table.
    """
    texts = lines.groupBy(F.col(line).alias("line")).agg(F.count(F.lit(1)).alias("n_copies"))
    parsed = parse_fundamental_fields(F.col("line"))
    good = _line_reason("line").isNull()
    return texts.select(
        "line",
        "n_copies",
        F.when(good, parsed[1]).alias("ticker"),
        F.when(good, parsed[3]).alias("shares"),
    )


def usable_fundamentals(records: DataFrame) -> DataFrame:
    """Records that carry a share count: ``row_no, ticker, shares``; zero and negative stay."""
    return records.where(F.col("shares").isNotNull()).select("row_no", "ticker", "shares")


def quarantine_fundamental_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line that is not a new good record: ``source_file, line_no, line, reason``.

    A good line is a ``repeat`` when its exact text also occurs at an earlier
    (``source_file``, ``line_no``). The texts that occur more than once are stored
    with their first place before they are joined to the lines, which lets
    adaptive execution split the lines of a text landed very often.
    """
    classified = classify_fundamental_lines(lines, line).select(
        "source_file", "line_no", F.col(line).alias("line"), "reason"
    )
    bad = classified.where(F.col("reason").isNotNull())
    good = classified.where(F.col("reason").isNull()).drop("reason")
    at = F.struct("source_file", "line_no")
    places = good.groupBy("line").agg(F.min(at).alias("first_at"), F.count(F.lit(1)).alias("n"))
    first = cut_lineage(places.where("n > 1").drop("n"))
    repeats = (
        good.join(first, "line")
        .where(at != F.col("first_at"))
        .select("source_file", "line_no", "line", F.lit("repeat").alias("reason"))
    )
    return bad.unionByName(repeats)
