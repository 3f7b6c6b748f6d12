"""Column-level helpers: parsing landed text and rendering output lines."""

from triptych.functions.formatting import pair_line, report_line, tuple_line
from triptych.functions.text import (
    is_finite,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    split_fields,
    split_trimmed,
    strip_space,
)

__all__ = [
    "is_finite",
    "pair_line",
    "parse_decimal",
    "parse_integer",
    "parse_iso_date",
    "report_line",
    "split_fields",
    "split_trimmed",
    "strip_space",
    "tuple_line",
]
