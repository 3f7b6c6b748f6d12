"""Text renderings of results, as the jobs write them to their output folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tuple_line(first: Column, second: Column) -> Column:
    """Render two strings as a quoted pair: ``('first', 'second')``."""
    return F.concat(F.lit("('"), first, F.lit("', '"), second, F.lit("')"))


def pair_line(name_a: str = "name_a", name_b: str = "name_b") -> Column:
    """A pair of point names as its output line, for example ``('Pt01', 'Pt05')``."""
    return tuple_line(F.col(name_a), F.col(name_b))


def number_text(col: Column) -> Column:
    """Spell a double as text that parses back to the same value."""
    return col.cast("string")


def report_line(ticker: str, numbers: Sequence[str]) -> Column:
    """A ticker and its statistics as ``('TICKER', 'n1 n2 ...')``, numbers space-separated."""
    body = F.concat_ws(" ", *[number_text(F.col(c)) for c in numbers])
    return tuple_line(F.col(ticker), body)
