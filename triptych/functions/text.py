"""Column expressions for splitting and validating landed text.

Landed files are headerless, unquoted and comma-separated. Every check here is
a built-in Spark expression, so parsing stays inside whole-stage codegen and
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Words such as NaN or Infinity, hex floats
# and Java suffixes like 1d are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A calendar date spelled YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# White space stripped from the ends of fields: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(col: Column) -> Column:
    """Remove white space (including ``\\r`` and tabs) from both ends."""
    return F.trim(col, F.lit(WHITE_SPACE))


def without_return(line: Column) -> Column:
    """``line`` without a carriage return at its end, as files with ``\\r\\n`` line ends leave it."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on every literal ``sep``; empty fields, trailing ones too, are kept."""
    pattern = "\\" + sep if not sep.isalnum() else sep
    return F.split(line, pattern, -1)


def split_trimmed(line: Column, sep: str = ",") -> Column:
    """Split like :func:`split_fields`, then strip white space from each field.

    Prefer :func:`trimmed_field` when only some fields are needed: it keeps the
    expression inside whole-stage code generation, which higher-order array
    functions leave.
    """
    return F.transform(split_fields(line, sep), strip_space)


def trimmed_field(fields: Column, i: int) -> Column:
    """Field ``i`` (zero-based) of a split line with white space stripped; NULL if absent."""
    return strip_space(F.get(fields, i))


def parse_decimal(text: Column) -> Column:
    """The number ``text`` spells, as a DOUBLE, or NULL when it is not a decimal number.

    Surrounding white space is ignored. The result can still be infinite when
    the exponent overflows; use :func:`is_finite` where that matters.
    """
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_finite(value: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (value != F.lit(float("inf")))
        & (value != F.lit(float("-inf")))
    )


def parse_integer(text: Column) -> Column:
    """The BIGINT ``text`` spells, or NULL when it is not an integer in range."""
    t = strip_space(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """A DATE from ``YYYY-MM-DD`` text; NULL for any other spelling or an impossible day."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
