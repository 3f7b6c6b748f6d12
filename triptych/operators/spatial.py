"""Proximity search over named 2-D points with a square grid.

A bare distance predicate between two tables plans as a nested-loop join, which
compares every point with every other. Instead each point gets the grid cell
that contains it, and each point is also copied to half of its eight
neighbouring cells: the one to the right and the three below. Any two points in
the same or touching cells then meet exactly once in an equi-join on the cell,
either home with home (kept when the names are in order) or home with copy. A
distance filter on those candidates gives every pair within the radius once,
without a distinct.

Dense cells are the skew risk: their candidates grow with the square of their
population. Dense cells are found first and split into blocks, so no single task
has to compare a whole dense cell with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triptych.functions.formatting import pair_line
from triptych.operators.graph import component_links
from triptych.session import cut_lineage

# The home cell, then the copies: the cell to the right and the three below.
CELL_OFFSETS = ((0, 0), (1, 0), (-1, -1), (0, -1), (1, -1))

# Cells whose number of landed rows exceeds this are split into blocks.
HOT_CELL_ROWS = 50_000

PAIR_COLUMNS = ("name_a", "name_b", "distance")


def _cell_index(coord: Column, cell_size: float) -> Column:
    return F.floor(coord / F.lit(float(cell_size))).cast("bigint")


def search_cell_size(max_dist: float, cell_size: float | None = None) -> float:
    """The grid cell size a search within ``max_dist`` uses.

    Cells must be at least as wide as the radius, or pairs in cells two apart
    would be missed; a tiny margin absorbs rounding at cell edges. A radius of
    zero uses unit cells.
    """
    if max_dist < 0:
        raise ValueError("the search radius must not be negative")
    requested = 1.0 if cell_size is None else float(cell_size)
    if requested <= 0:
        raise ValueError("the cell size must be positive")
    return max(requested, max_dist * (1 + 1e-9))


def assign_cells(points: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Add the containing cell: ``cell_x = floor(x / cell_size)``, likewise ``cell_y``."""
    return points.select(
        "*",
        _cell_index(F.col("x"), cell_size).alias("cell_x"),
        _cell_index(F.col("y"), cell_size).alias("cell_y"),
    )


def _offsets() -> Column:
    return F.array(
        *[
            F.struct(F.lit(dx).cast("bigint").alias("dx"), F.lit(dy).cast("bigint").alias("dy"))
            for dx, dy in CELL_OFFSETS
        ]
    )


def replicate_to_neighbors(points: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Five rows per point: its home cell and four neighbours.

    Columns: ``name, x, y, cell_x, cell_y, is_home``. A neighbour beyond the range
    of cell numbers, next to a point unimaginably far out, is NULL.
    """
    celled = assign_cells(points, cell_size)
    landed = celled.select("name", "x", "y", "cell_x", "cell_y", F.inline(_offsets()))
    return landed.select(
        "name",
        "x",
        "y",
        F.try_add("cell_x", "dx").alias("cell_x"),
        F.try_add("cell_y", "dy").alias("cell_y"),
        ((F.col("dx") == 0) & (F.col("dy") == 0)).alias("is_home"),
    )


def cell_buckets(points: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Per cell, the points landing there (copies included), sorted by name.

    Columns: ``cell_x, cell_y, members ARRAY<STRUCT<name, x, y>>, n_members``.
    This is a listing: the distance join never gathers cells into arrays.
    """
    landed = replicate_to_neighbors(points, cell_size)
    grouped = landed.groupBy("cell_x", "cell_y").agg(
        F.array_sort(F.collect_list(F.struct("name", "x", "y"))).alias("members")
    )
    return grouped.select("cell_x", "cell_y", "members", F.size("members").cast("bigint").alias("n_members"))


def multi_point_cells(points: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Cells where two or more points land: ``cell_x, cell_y, n_members, n_home``."""
    landed = replicate_to_neighbors(points, cell_size)
    counts = landed.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_members"), F.count_if("is_home").alias("n_home")
    )
    return counts.where(F.col("n_members") >= 2)


def cell_point_counts(points: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Points per home cell and the pairs inside it: ``cell_x, cell_y, n_points, n_candidate_pairs``."""
    counts = assign_cells(points, cell_size).groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_points")
    )
    n = F.col("n_points")
    return counts.select("cell_x", "cell_y", "n_points", (n * (n - 1) / 2).cast("bigint").alias("n_candidate_pairs"))


def sorted_cells(points: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Occupied home cells with point counts, ordered by ``cell_x`` then ``cell_y``."""
    counts = assign_cells(points, cell_size).groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_points")
    )
    return counts.orderBy("cell_x", "cell_y")


# ---------------------------------------------------------------------------
# Candidate pairs and the distance join.


def hot_cells(landed: DataFrame, rows_per_block: int = HOT_CELL_ROWS) -> DataFrame | None:
    """Every dense cell and how many blocks to split it into: ``cell_x, cell_y, n_blocks``.

    ``None`` when no cell holds more than ``rows_per_block`` rows.
    """
    counts = landed.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))
    dense = cut_lineage(
        counts.where(F.col("n") > rows_per_block).select(
            "cell_x", "cell_y", F.ceil(F.col("n") / rows_per_block).cast("int").alias("n_blocks")
        )
    )
    return None if dense.isEmpty() else dense


def _block_keys(df: DataFrame, hot: DataFrame | None, own_is_first: bool, seed: str) -> DataFrame:
    """Give each row its block coordinates within its cell.

    A dense cell split into k blocks is a k-by-k grid of (home block, copy
    block) tasks: a home row takes one home block from a hash of its name and
    is sent to all k copy blocks, and a copy row the other way round. Every
    (home, copy) combination then meets in exactly one task.
    """
    if hot is None:
        return df.select("*", F.lit(0).alias("block_h"), F.lit(0).alias("block_c"))
    joined = df.join(hot, ["cell_x", "cell_y"], "left")
    k = F.coalesce(F.col("n_blocks"), F.lit(1))
    own = F.pmod(F.xxhash64(F.col("name"), F.lit(seed)), k).cast("int")
    every = F.explode(F.sequence(F.lit(0), k - 1))
    if own_is_first:
        out = joined.select("*", own.alias("block_h"), every.alias("block_c"))
    else:
        out = joined.select("*", every.alias("block_h"), own.alias("block_c"))
    return out.drop("n_blocks")


def cell_candidate_pairs(
    points: DataFrame,
    cell_size: float = 1.0,
    rows_per_block: int | None = HOT_CELL_ROWS,
    max_dist: float | None = None,
) -> DataFrame:
    """Every unordered pair of points whose home cells are the same or touch.

    Columns: ``name_a, name_b, x_a, y_a, x_b, y_b`` with ``name_a < name_b``.
    Names must be unique and non-NULL. ``rows_per_block=None`` skips the
    dense-cell split. With ``max_dist``, pairs farther apart are left out where
    they meet, before their names are compared.
    """
    home = assign_cells(points.select("name", "x", "y"), cell_size)
    copies = replicate_to_neighbors(points.select("name", "x", "y"), cell_size)
    hot = hot_cells(copies, rows_per_block) if rows_per_block else None
    left = _block_keys(home, hot, True, "home").select(
        F.col("name").alias("p_name"),
        F.col("x").alias("p_x"),
        F.col("y").alias("p_y"),
        "cell_x",
        "cell_y",
        "block_h",
        "block_c",
    )
    right = _block_keys(copies, hot, False, "copy").select(
        F.col("name").alias("q_name"),
        F.col("x").alias("q_x"),
        F.col("y").alias("q_y"),
        "cell_x",
        "cell_y",
        "block_h",
        "block_c",
        "is_home",
    )
    joined = left.join(right, ["cell_x", "cell_y", "block_h", "block_c"])
    if max_dist is not None:
        joined = joined.where(_distance("p_x", "p_y", "q_x", "q_y") <= F.lit(float(max_dist)))
    joined = joined.where((~F.col("is_home")) | (F.col("p_name") < F.col("q_name")))
    p_first = F.col("p_name") < F.col("q_name")

    def pick(a: str, b: str) -> Column:
        return F.when(p_first, F.col(a)).otherwise(F.col(b))

    return joined.select(
        pick("p_name", "q_name").alias("name_a"),
        pick("q_name", "p_name").alias("name_b"),
        pick("p_x", "q_x").alias("x_a"),
        pick("p_y", "q_y").alias("y_a"),
        pick("q_x", "p_x").alias("x_b"),
        pick("q_y", "p_y").alias("y_b"),
    )


def _distance(x_a: str, y_a: str, x_b: str, y_b: str) -> Column:
    dx, dy = F.col(x_a) - F.col(x_b), F.col(y_a) - F.col(y_b)
    return F.sqrt(dx * dx + dy * dy)


def pair_distances(candidates: DataFrame) -> DataFrame:
    """Add the planar Euclidean ``distance`` between ``(x_a, y_a)`` and ``(x_b, y_b)``."""
    return candidates.withColumn("distance", _distance("x_a", "y_a", "x_b", "y_b"))


def distance_join(
    points: DataFrame,
    max_dist: float = 0.95,
    cell_size: float | None = None,
    rows_per_block: int | None = HOT_CELL_ROWS,
) -> DataFrame:
    """Every unordered pair of points within ``max_dist``, inclusive: ``name_a, name_b, distance``.

    ``name_a < name_b``; each pair appears once; points at the same position
    pair at distance 0. The result does not depend on ``cell_size``, which only
    shapes the search. Names must be unique and non-NULL.
    """
    size = search_cell_size(max_dist, cell_size)
    return pair_distances(cell_candidate_pairs(points, size, rows_per_block, max_dist)).select(*PAIR_COLUMNS)


def distance_stats(pairs: DataFrame, distinct_values: bool = False) -> DataFrame:
    """Count, min, max and mean of pair distances as one row.

    Columns: ``n, min_distance, max_distance, avg_distance``; with no pairs
    ``n`` is 0 and the rest NULL. ``distinct_values=True`` summarises the set
    of distinct distance values instead of the pairs (``n_values`` then).
    """
    d = pairs.select("distance")
    label = "n"
    if distinct_values:
        d = d.distinct()
        label = "n_values"
    return d.agg(
        F.count("distance").alias(label),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.avg("distance").alias("avg_distance"),
    )


def distinct_distances(pairs: DataFrame) -> DataFrame:
    """Each distinct distance value with the number of pairs at it: ``distance, n_pairs``."""
    return pairs.groupBy("distance").agg(F.count(F.lit(1)).alias("n_pairs"))


def distance_bands(pairs: DataFrame, width: float = 0.05) -> DataFrame:
    """Pairs per distance band ``[k * width, (k + 1) * width)``: ``band_start, band_end, n_pairs``.

    Shows how pair distances spread below the radius, for sizing output and
    spotting stacks of coincident points (a crowded first band). A distance
    within 1e-9 band widths below an edge counts in the band above, so that
    exact multiples of the width are not lost to rounding (0.95 / 0.05 is
    18.999... in binary floating point).
    """
    band = F.floor(F.col("distance") / F.lit(float(width)) + F.lit(1e-9))
    counts = pairs.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_pairs"))
    return counts.select(
        (F.col("band") * F.lit(float(width))).alias("band_start"),
        ((F.col("band") + 1) * F.lit(float(width))).alias("band_end"),
        "n_pairs",
    )


def _both_ends(pairs: DataFrame) -> DataFrame:
    # Each pair seen from both of its points: name, other, distance.
    return pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("name_a").alias("name"), F.col("name_b").alias("other"), "distance"),
                F.struct(F.col("name_b").alias("name"), F.col("name_a").alias("other"), "distance"),
            )
        )
    )


def point_neighbor_counts(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Neighbours within the radius per point, isolated points at 0: ``name, n_neighbors``."""
    counts = _both_ends(pairs).groupBy("name").agg(F.count(F.lit(1)).alias("n_neighbors"))
    return points.select("name").join(counts, "name", "left").select(
        "name", F.coalesce(F.col("n_neighbors"), F.lit(0).cast("bigint")).alias("n_neighbors")
    )


def nearest_within_radius(pairs: DataFrame) -> DataFrame:
    """Each point's nearest neighbour within the radius, ties to the smaller name.

    Columns: ``name, nearest, distance``. Points without a neighbour give no row.
    """
    best = _both_ends(pairs).groupBy("name").agg(F.min(F.struct("distance", "other")).alias("best"))
    return best.select("name", F.col("best.other").alias("nearest"), F.col("best.distance").alias("distance"))


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair as the line the pairs folder holds: ``name_a, name_b, line``."""
    return pairs.select("name_a", "name_b", pair_line().alias("line"))


def approx_pair_count(points: DataFrame, max_dist: float = 0.95, spots_per_radius: int = 16) -> DataFrame:
    """Estimate the number of pairs within ``max_dist`` from the points' density.

    Points are merged into spots a ``spots_per_radius``-th of the radius wide, each
    with its number of points and their mean position. Points of one spot are all
    in reach of each other, and those of two spots are taken to be if their mean
    positions are. Lone points keep their position, so sparse data are counted
    exactly, and a search cell holds a few hundred spots at most, however many
    points crowd it. Returns one row, ``n_pairs`` (DOUBLE).
    """
    width = F.lit(max(float(max_dist), 1e-9) / spots_per_radius)
    spots = points.groupBy(F.rint(F.col("x") / width).alias("i"), F.rint(F.col("y") / width).alias("j")).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).cast("double").alias("n")
    )
    home = cut_lineage(assign_cells(spots, search_cell_size(max_dist, 1.0)))
    others = home.select(
        *[F.col(c).alias(f"{c}_b") for c in ("i", "j", "x", "y", "n")], "cell_x", "cell_y", F.inline(_offsets())
    ).select(
        "i_b", "j_b", "x_b", "y_b", "n_b",
        F.try_add("cell_x", "dx").alias("cell_x"),
        F.try_add("cell_y", "dy").alias("cell_y"),
        ((F.col("dx") == 0) & (F.col("dy") == 0)).alias("is_home"),
    )
    dx, dy = F.col("x") - F.col("x_b"), F.col("y") - F.col("y_b")
    once = ~F.col("is_home") | (F.struct("i", "j") < F.struct("i_b", "j_b"))
    between = home.join(others, ["cell_x", "cell_y"]).where(once & (F.sqrt(dx * dx + dy * dy) <= F.lit(float(max_dist))))
    counts = home.select((F.col("n") * (F.col("n") - 1) / 2).alias("pairs")).unionByName(
        between.select((F.col("n") * F.col("n_b")).alias("pairs"))
    )
    return counts.agg(F.coalesce(F.sum("pairs"), F.lit(0.0)).alias("n_pairs"))


def point_clusters(points: DataFrame, max_dist: float = 0.95) -> DataFrame:
    """Chains of points at most ``max_dist`` apart: ``name, cluster, n_points``.

    ``cluster`` is the least name that a chain leads to; a point on its own is its
    own cluster. Names must be unique and non-NULL.
    """
    points = cut_lineage(points.select("name", "x", "y"))
    near = distance_join(points, max_dist).select(F.col("name_a").alias("a"), F.col("name_b").alias("b"))
    least = component_links(near).select(F.col("b").alias("name"), F.col("a").alias("least"))
    labels = cut_lineage(
        points.join(least, "name", "left").select("name", F.coalesce("least", "name").alias("cluster"))
    )
    # Stored before the join, so that the points of a huge cluster can be split.
    sizes = cut_lineage(labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points")))
    return labels.join(sizes, "cluster").select("name", "cluster", "n_points")
