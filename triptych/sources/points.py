"""Landed point files: ``name,x,y`` lines turned into clean, uniquely named points.

Input is a DataFrame of landed lines (``source_file``, ``line_no``, ``line``),
such as :func:`triptych.sources.text.read_landed_text` returns or a table of
lines already landed as Parquet.

A line is good when, after splitting on commas and stripping white space
(carriage returns included) from every field, it has exactly three fields, a
non-empty name, and two finite decimal coordinates. Re-landed copies of a point
count once. A name seen at two or more different positions is ambiguous, so it
is set aside with all of its lines rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triptych.functions.text import is_finite, parse_decimal, split_fields, strip_space, trimmed_field
from triptych.session import cut_lineage


def classify_point_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``name``, ``x``, ``y`` and ``reason`` (NULL for a good line) to every line.

    Only the per-line checks are made here; conflicting names need all lines and
    are found by :func:`conflicting_names`.
    """
    fields = split_fields(F.col(line))
    name = trimmed_field(fields, 0)
    x = parse_decimal(F.get(fields, 1))
    y = parse_decimal(F.get(fields, 2))
    reason = (
        F.when(strip_space(F.col(line)) == "", F.lit("empty"))
        .when(F.size(fields) != 3, F.lit("field_count"))
        .when(name == "", F.lit("empty_name"))
        .when(~(is_finite(x) & is_finite(y)), F.lit("bad_number"))
    )
    return lines.select("*", name.alias("name"), x.alias("x"), y.alias("y"), reason.alias("reason"))


def _positions_per_name(classified: DataFrame) -> DataFrame:
    # A name has one position exactly when the least and greatest x of its
    # good lines agree and so do their y. Plain numeric aggregates combine
    # partially in each task, so a name repeated on many lines never gathers
    # in one task. Bad lines are masked inside the aggregates rather than
    # filtered first, so the parse is evaluated once per line in generated code
    # instead of being copied into a filter.
    good = F.col("reason").isNull()
    return classified.groupBy("name").agg(
        F.min(F.when(good, F.col("x"))).alias("x"),
        F.max(F.when(good, F.col("x"))).alias("x_hi"),
        F.min(F.when(good, F.col("y"))).alias("y"),
        F.max(F.when(good, F.col("y"))).alias("y_hi"),
    )


def _one_position() -> F.Column:
    return (F.col("x") == F.col("x_hi")) & (F.col("y") == F.col("y_hi"))


def conflicting_names(classified: DataFrame) -> DataFrame:
    """Names that good lines place at two or more different positions."""
    per_name = _positions_per_name(classified)
    return per_name.where(~_one_position()).select("name")


def unique_points(candidates: DataFrame) -> DataFrame:
    """One point per unambiguous name from ``name, x, y`` rows.

    Rows with a NULL field are dropped, equal rows count once, and a name seen
    at two or more different positions is dropped.
    """
    complete = candidates.select("name", "x", "y").dropna().withColumn("reason", F.lit(None).cast("string"))
    return _unambiguous(_positions_per_name(complete))


def _unambiguous(per_name: DataFrame) -> DataFrame:
    kept = per_name.where(_one_position())
    return kept.select(
        F.col("name").cast("string").alias("name"),
        F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
    )


def points_from_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One clean point per unambiguous name: ``name, x, y``."""
    return _unambiguous(_positions_per_name(classify_point_lines(lines, line)))


def quarantine_point_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line that cannot become a point: ``source_file, line_no, line, reason``.

    Re-landed copies of a good line are not bad; every line of a conflicting
    name is listed with reason ``conflicting_name``.
    """
    classified = classify_point_lines(lines, line)
    bad = classified.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", F.col(line).alias("line"), "reason"
    )
    # Stored before the join, so that the lines of a name landed very often can be split.
    names = cut_lineage(conflicting_names(classified))
    conflicted = (
        classified.where(F.col("reason").isNull())
        .join(names, "name", "left_semi")
        .select("source_file", "line_no", F.col(line).alias("line"), F.lit("conflicting_name").alias("reason"))
    )
    return bad.unionByName(conflicted)
