"""Edge lists: unweighted (``src dst``) and weighted (``src,dst,weight``).

Edges are undirected. Vertex ids are BIGINT by default; ``id_type="string"``
keeps them as text, which orders "10" before "9". A weighted row is rejected
when its weight is NULL or negative; zero weights and self-loops are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.functions.text import is_finite, parse_decimal, split_fields, split_trimmed, without_return


def edge_table(edges: DataFrame, id_type: str = "bigint") -> DataFrame:
    """``src, dst`` with the declared id type."""
    return edges.select(F.col("src").cast(id_type).alias("src"), F.col("dst").cast(id_type).alias("dst"))


def weighted_edge_table(edges: DataFrame, id_type: str = "bigint") -> DataFrame:
    """``src, dst, weight`` with the declared types."""
    return edges.select(
        F.col("src").cast(id_type).alias("src"),
        F.col("dst").cast(id_type).alias("dst"),
        F.col("weight").cast("double").alias("weight"),
    )


def _weight_reason() -> F.Column:
    w = F.col("weight")
    return F.when(w.isNull(), F.lit("null_weight")).when(w < 0, F.lit("negative_weight"))


def usable_weighted_edges(edges: DataFrame) -> DataFrame:
    """Rows whose weight is known and not negative."""
    return weighted_edge_table(edges).where(_weight_reason().isNull())


def quarantine_weighted_edges(edges: DataFrame) -> DataFrame:
    """Rejected rows as stored, with ``reason`` ``null_weight`` or ``negative_weight``."""
    table = weighted_edge_table(edges)
    return table.select("*", _weight_reason().alias("reason")).where(F.col("reason").isNotNull())


def _parse_text_edges(lines: DataFrame, sep: str, names: list[str], id_type: str) -> DataFrame:
    fields = split_trimmed(F.col("value"), sep)
    cols = []
    for i, name in enumerate(names):
        field = F.get(fields, i)
        if name == "weight":
            cols.append(parse_decimal(field).alias(name))
        else:
            cols.append(field.try_cast(id_type).alias(name))
    parsed = lines.where(F.col("value") != "").select(F.col("value"), *cols)
    bad = F.size(fields) != len(names)
    for name in names:
        if name != "weight":
            bad = bad | F.col(name).isNull()
    # A line that cannot be read is an error, named in the message.
    checked = parsed.select(
        *[F.when(bad, F.raise_error(F.concat(F.lit("unreadable edge line: "), F.col("value")))).otherwise(F.col(n)).alias(n) if n != "weight" else F.col(n) for n in names]
    )
    return checked


def read_edge_text(spark: SparkSession, path: str, sep: str = " ", id_type: str = "bigint") -> DataFrame:
    """Read a text edge list, one ``src<sep>dst`` per line, into ``src, dst``."""
    return _parse_text_edges(spark.read.text(path), sep, ["src", "dst"], id_type)


def read_weighted_edge_text(
    spark: SparkSession, path: str, sep: str = ",", id_type: str = "bigint"
) -> DataFrame:
    """Read a text weighted edge list, ``src<sep>dst<sep>weight`` per line."""
    return _parse_text_edges(spark.read.text(path), sep, ["src", "dst", "weight"], id_type)


def edges_from_lines(lines: DataFrame) -> DataFrame:
    """Landed ``src dst`` lines with ``src``, ``dst`` as text and ``reason``, NULL for a good line.

    A carriage return at the end is dropped; a good line then holds two non-empty
    ids with one space between them. Ids are taken as they are spelled.
    """
    fields = split_fields(without_return(F.col("line")), " ")
    src, dst = F.get(fields, 0), F.get(fields, 1)
    reason = F.when(F.size(fields) != 2, F.lit("field_count")).when((src == "") | (dst == ""), F.lit("empty_id"))
    return lines.select("source_file", "line_no", "line", src.alias("src"), dst.alias("dst"), reason.alias("reason"))


def weighted_edges_from_lines(lines: DataFrame) -> DataFrame:
    """Landed ``src,dst,weight`` lines with the three fields and ``reason``, NULL for a good line.

    A carriage return at the end is dropped; a good line then holds two non-empty
    ids, taken as they are spelled, and a finite weight of zero or more.
    """
    fields = split_fields(without_return(F.col("line")))
    src, dst, weight = F.get(fields, 0), F.get(fields, 1), parse_decimal(F.get(fields, 2))
    reason = (
        F.when(F.size(fields) != 3, F.lit("field_count"))
        .when((src == "") | (dst == ""), F.lit("empty_id"))
        .when(~is_finite(weight), F.lit("bad_weight"))
        .when(weight < 0, F.lit("negative_weight"))
    )
    return lines.select(
        "source_file", "line_no", "line", src.alias("src"), dst.alias("dst"), weight.alias("weight"), reason.alias("reason")
    )
