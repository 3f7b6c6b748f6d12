"""Plain text in and out: landed files as numbered lines, results as text parts.

Jobs take landed lines as a DataFrame of ``source_file, line_no, line`` so the
same code serves files read here and lines already landed in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of parts as ``source_file, line_no, line``.

    Lines keep their text exactly, a trailing carriage return included.
    Line numbers are 1-based within each file. Every task numbers the lines of
    the file blocks it reads, and the line counts of a file's earlier blocks are
    added, so that no task has to see a whole file.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    # One row per block of a file, so the window is small even for a huge file.
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("path", "block_start").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    return raw.join(blocks.select("path", "block_start", shift.alias("shift")), ["path", "block_start"]).select(
        "source_file", (F.col("seq") + F.col("shift")).alias("line_no"), "line"
    )


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row; an existing folder at ``path`` is replaced."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table; an existing table at ``path`` is replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
