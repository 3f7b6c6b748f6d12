"""Pairs of points within a radius, emitted as point files land.

Each micro-batch parses its lines, keeps the positions not seen before and
matches those new points, through the same unit grid as the batch search,
against every point known so far (earlier batches and the batch itself). Each
pair is emitted once, by the batch in which its later point arrives, and
appended to the pairs table. A name found at a second position becomes
ambiguous: it is listed as conflicting, and reading the pairs table drops every
pair that names it, so later evidence removes earlier pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from triptych.operators.spatial import HOT_CELL_ROWS, assign_cells, hot_cells, search_cell_size
from triptych.sources.points import classify_point_lines
from triptych.streaming.tables import file_stream, read_batches, run_until_caught_up, write_batch

POSITION_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("x", DoubleType()), StructField("y", DoubleType())]
)
PAIR_SCHEMA = StructType(
    [StructField("name_a", StringType()), StructField("name_b", StringType()), StructField("distance", DoubleType())]
)

_NEIGHBOURHOOD = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def new_pairs(known: DataFrame, arrivals: DataFrame, max_dist: float, rows_per_block: int | None = HOT_CELL_ROWS) -> DataFrame:
    """Pairs within ``max_dist`` that involve at least one arrival, each once.

    ``known`` holds earlier points, ``arrivals`` the new ones (both ``name, x,
    y`` with unambiguous names). Arrivals probe their own and the eight
    surrounding cells of everything; a pair of two arrivals is kept in name
    order only. Dense target cells are split into
    blocks by name, and probes into such a cell are copied to each block, so a
    crowded cell is shared among tasks.
    """
    size = search_cell_size(max_dist, 1.0)
    probes = assign_cells(arrivals, size).select(
        F.col("name").alias("p_name"), F.col("x").alias("p_x"), F.col("y").alias("p_y"),
        F.inline(F.array(*[
            F.struct(F.try_add("cell_x", F.lit(dx)).alias("cell_x"), F.try_add("cell_y", F.lit(dy)).alias("cell_y"))
            for dx, dy in _NEIGHBOURHOOD
        ])),
    )
    targets = assign_cells(
        known.select("name", "x", "y", F.lit(False).alias("is_new")).unionByName(
            arrivals.select("name", "x", "y", F.lit(True).alias("is_new"))
        ),
        size,
    )
    hot = hot_cells(targets, rows_per_block) if rows_per_block else None
    if hot is None:
        probes = probes.withColumn("block", F.lit(0))
        targets = targets.withColumn("block", F.lit(0))
    else:
        k = F.coalesce(F.col("n_blocks"), F.lit(1))
        targets = targets.join(hot, ["cell_x", "cell_y"], "left").select(
            "*", F.pmod(F.xxhash64("name"), k).cast("int").alias("block")
        ).drop("n_blocks")
        probes = probes.join(hot, ["cell_x", "cell_y"], "left").select(
            "*", F.explode(F.sequence(F.lit(0), k - 1)).alias("block")
        ).drop("n_blocks")
    dx = F.col("p_x") - F.col("x")
    dy = F.col("p_y") - F.col("y")
    distance = F.sqrt(dx * dx + dy * dy)
    hits = probes.join(targets, ["cell_x", "cell_y", "block"]).where(
        (F.col("p_name") != F.col("name"))
        & (~F.col("is_new") | (F.col("p_name") < F.col("name")))
        & (distance <= F.lit(float(max_dist)))
    )
    return hits.select(
        F.least("p_name", "name").alias("name_a"),
        F.greatest("p_name", "name").alias("name_b"),
        distance.alias("distance"),
    )


def conflicting_names(positions: DataFrame) -> DataFrame:
    """Names recorded at two or more positions."""
    return positions.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")


def current_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pairs table without pairs that name a conflicting name."""
    out = out_dir.rstrip("/")
    positions = read_batches(spark, f"{out}/positions", POSITION_SCHEMA)
    bad = conflicting_names(positions)
    pairs = read_batches(spark, f"{out}/pairs", PAIR_SCHEMA).drop("batch_id")
    return pairs.join(bad.withColumnRenamed("name", "name_a"), "name_a", "left_anti").join(
        bad.withColumnRenamed("name", "name_b"), "name_b", "left_anti"
    ).select("name_a", "name_b", "distance")


def streaming_proximity_pairs(
    spark: SparkSession,
    lines_source: str,
    out_dir: str,
    max_dist: float = 0.95,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new pairs within ``max_dist`` to ``{out_dir}/pairs`` as point lines arrive.

    New distinct positions go to ``{out_dir}/positions``; progress is kept in
    ``{out_dir}/checkpoint``. Returns the current pairs: ``name_a, name_b,
    distance``.
    """
    out = out_dir.rstrip("/")
    stream = file_stream(spark, lines_source, files_per_batch)

    def append(batch: DataFrame, batch_id: int) -> None:
        good = classify_point_lines(batch).where(F.col("reason").isNull()).select("name", "x", "y").distinct()
        earlier = read_batches(spark, f"{out}/positions", POSITION_SCHEMA, before=batch_id).drop("batch_id")
        write_batch(good.join(earlier, ["name", "x", "y"], "left_anti"), f"{out}/positions", batch_id)
        everything = read_batches(spark, f"{out}/positions", POSITION_SCHEMA).where(
            F.col("batch_id") <= batch_id
        )
        bad = conflicting_names(everything.drop("batch_id"))
        usable = everything.join(bad, "name", "left_anti")
        arrivals = usable.where(F.col("batch_id") == batch_id).drop("batch_id")
        known = usable.where(F.col("batch_id") < batch_id).drop("batch_id")
        write_batch(new_pairs(known, arrivals, max_dist), f"{out}/pairs", batch_id)

    run_until_caught_up(stream, append, f"{out}/checkpoint")
    return current_pairs(spark, out)
