"""Streaming queries over a folder of tables, each run until it has caught up.

Every job reads its input table as a file stream and keeps its progress and
output under the session's shared folder, in a place named after the job and
the input folder, so running the same query again on the same input resumes
instead of counting anything twice. If a file that was read before has changed
or gone since, what was computed from it no longer holds, and the job starts
over with fresh state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.session import cut_lineage, input_dir
from triptych.sources.text import write_table
from triptych.streaming import graphs as graph_streams
from triptych.streaming import proximity as proximity_streams
from triptych.streaming import stocks as stock_streams
from triptych.streaming.tables import exists, single_file_pattern


def _source(tables_dir: str, name: str) -> str:
    return single_file_pattern(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _state_dir(spark: SparkSession, job: str, tables_dir: str, *tables: str) -> str:
    """The folder for the job's state: the last run's, unless a file it read has changed."""
    base = input_dir(spark, job, tables_dir)
    paths = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in tables]
    # Only the files' listing is read, not their content.
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    files = cut_lineage(listing.select("path", "length", "modificationTime"))
    seen, state = f"{base}/files", uuid.uuid4().hex
    if exists(spark, f"{seen}/_SUCCESS"):
        known = spark.read.parquet(seen)
        if known.join(files, files.columns, "left_anti").isEmpty():
            state = known.first()["state"]
    write_table(files.withColumn("state", F.lit(state)), seen)
    return f"{base}/{state}"


def streaming_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker close statistics kept current as price records stream in."""
    return stock_streams.streaming_price_stats(
        spark, _source(tables_dir, "prices"), _state_dir(spark, "streaming_price_stats", tables_dir, "prices")
    )


def incremental_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock report maintained as fundamentals lines and price records land."""
    return stock_streams.incremental_stock_report(
        spark,
        _source(tables_dir, "fundamental_lines"),
        _source(tables_dir, "prices"),
        _state_dir(spark, "incremental_stock_report", tables_dir, "fundamental_lines", "prices"),
    )


def streaming_stock_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record and ticker counts kept current while both stock inputs stream in."""
    return stock_streams.streaming_stock_audit(
        spark,
        _source(tables_dir, "fundamental_lines"),
        _source(tables_dir, "prices"),
        _state_dir(spark, "streaming_stock_audit", tables_dir, "fundamental_lines", "prices"),
    )


def streaming_proximity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs within 0.95 emitted as point lines land."""
    return proximity_streams.streaming_proximity_pairs(
        spark, _source(tables_dir, "point_lines"), _state_dir(spark, "streaming_proximity_pairs", tables_dir, "point_lines")
    )


def streaming_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component labels kept current as edge rows stream in."""
    return graph_streams.streaming_components(
        spark, _source(tables_dir, "edges"), _state_dir(spark, "streaming_components", tables_dir, "edges")
    )


def streaming_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances from vertex 0 kept current as weighted edge rows stream in."""
    return graph_streams.streaming_shortest_paths(
        spark, _source(tables_dir, "weighted_edges"), _state_dir(spark, "streaming_shortest_paths", tables_dir, "weighted_edges")
    )
