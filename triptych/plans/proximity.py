"""Proximity queries over a folder of tables holding ``point_lines``.

Each function takes the session and the folder and returns a DataFrame.
Points are the clean, uniquely named points of the landed lines; pairs are
points within 0.95 of each other, found through a unit grid. Beside each query
is equivalent SQL (DuckDB dialect, over a view per table) that states the same
result by brute force, for tests.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from triptych.operators import spatial
from triptych.plans.tables import read_table
from triptych.session import cut_lineage, input_dir
from triptych.sources.points import points_from_lines, quarantine_point_lines as _quarantine
from triptych.sources.text import write_lines, write_table

RADIUS = 0.95
CELL_SIZE = 1.0


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_from_lines(read_table(spark, tables_dir, "point_lines"))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.distance_join(_points(spark, tables_dir), RADIUS, CELL_SIZE)


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean points, one per unambiguous name: ``name, x, y``."""
    return _points(spark, tables_dir)


def quarantine_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed point lines that cannot become a point, with the reason."""
    return _quarantine(read_table(spark, tables_dir, "point_lines"))


def assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean point with its unit grid cell."""
    return spatial.assign_cells(_points(spark, tables_dir), CELL_SIZE)


def replicate_to_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean point in its home cell, the cell to the right and the three below."""
    return spatial.replicate_to_neighbors(_points(spark, tables_dir), CELL_SIZE)


def cell_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points landing in each cell, copies included, sorted by name."""
    return spatial.cell_buckets(_points(spark, tables_dir), CELL_SIZE)


def multi_point_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where two or more points land: the only cells that can hold pairs."""
    return spatial.multi_point_cells(_points(spark, tables_dir), CELL_SIZE)


def sorted_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied home cells with point counts, in ascending cell order."""
    return spatial.sorted_cells(_points(spark, tables_dir), CELL_SIZE)


def cell_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per unit cell and the pairs inside it, to spot dense cells."""
    return spatial.cell_point_counts(_points(spark, tables_dir), CELL_SIZE)


def cell_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of points in the same or touching cells."""
    return spatial.cell_candidate_pairs(_points(spark, tables_dir), CELL_SIZE)


def distance_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of points within 0.95, with the distance."""
    return _pairs(spark, tables_dir)


def distance_stats_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max and mean of the distinct pair distance values."""
    return spatial.distance_stats(_pairs(spark, tables_dir), distinct_values=True)


def distinct_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pair distance with the number of pairs at it."""
    return spatial.distinct_distances(_pairs(spark, tables_dir))


def distance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs within 0.95 counted per distance band 0.05 wide."""
    return spatial.distance_bands(_pairs(spark, tables_dir), 0.05)


def point_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other points lie within 0.95 of each point."""
    points = _points(spark, tables_dir)
    return spatial.point_neighbor_counts(points, spatial.distance_join(points, RADIUS, CELL_SIZE))


def nearest_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's nearest neighbour within 0.95."""
    return spatial.nearest_within_radius(_pairs(spark, tables_dir))


def format_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair within 0.95 as the line the pairs folder holds."""
    return spatial.format_pairs(_pairs(spark, tables_dir))


def approx_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of the pairs within 0.95, from how densely the points lie."""
    return spatial.approx_pair_count(_points(spark, tables_dir), RADIUS)


def run_proximity_job(
    lines: DataFrame,
    output_dir: str,
    max_dist: float = RADIUS,
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Read landed point lines, write the pairs within ``max_dist``, return their statistics.

    Writes, each replacing what a previous run left:

    * ``{output_dir}/quarantine``: lines that cannot become points, with the reason;
    * ``{output_dir}/pair_table``: the pairs with distances (Parquet);
    * ``{output_dir}/pairs``: one text line per pair, ``('name_a', 'name_b')``.

    Returns one row read back from the pair table: ``n, min_distance,
    max_distance, avg_distance``, every pair counted once.
    """
    spark = lines.sparkSession
    out = output_dir.rstrip("/")
    write_table(_quarantine(lines), f"{out}/quarantine")
    # The clean points feed both the dense-cell survey and the join; keep them
    # (one row per name) rather than parsing every line twice.
    points = points_from_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(spatial.distance_join(points, max_dist, cell_size), f"{out}/pair_table")
    finally:
        points.unpersist()
    stored = spark.read.parquet(f"{out}/pair_table")
    write_lines(spatial.format_pairs(stored), f"{out}/pairs")
    return cut_lineage(spatial.distance_stats(stored))


def proximity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proximity job over ``point_lines``, writing under the session's shared folder."""
    lines = read_table(spark, tables_dir, "point_lines")
    return run_proximity_job(lines, input_dir(spark, "proximity_job", tables_dir))


def run_point_clusters_job(lines: DataFrame, output_dir: str, max_dist: float = RADIUS) -> DataFrame:
    """Group landed points into chains of points at most ``max_dist`` apart.

    Writes ``{output_dir}/quarantine`` (lines that cannot become points, with the
    reason) and ``{output_dir}/clusters``, each replacing a previous run's. The
    returned rows stay readable when a later run replaces the output.
    """
    out = output_dir.rstrip("/")
    write_table(_quarantine(lines), f"{out}/quarantine")
    clusters = cut_lineage(spatial.point_clusters(points_from_lines(lines), max_dist))
    write_table(clusters, f"{out}/clusters")
    return clusters


def point_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its cluster, a chain of points at most 0.95 apart."""
    lines = read_table(spark, tables_dir, "point_lines")
    return run_point_clusters_job(lines, input_dir(spark, "point_clusters_job", tables_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB). Clean points first, then each query by brute force.

CLEAN_POINTS_SQL = r"""
WITH split AS (
  SELECT source_file, line_no, line,
         list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS f
  FROM point_lines
), parsed AS (
  SELECT source_file, line_no, line, f, len(f) AS n, f[1] AS name,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[2] AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS y
  FROM split
), classified AS (
  SELECT source_file, line_no, line, name, x, y,
         CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 'empty'
              WHEN n <> 3 THEN 'field_count'
              WHEN name = '' THEN 'empty_name'
              WHEN x IS NULL OR y IS NULL OR NOT isfinite(x) OR NOT isfinite(y) THEN 'bad_number'
         END AS reason
  FROM parsed
), positions AS (
  SELECT DISTINCT name, x, y FROM classified WHERE reason IS NULL
), conflicts AS (
  SELECT name FROM positions GROUP BY name HAVING count(*) > 1
), points AS (
  SELECT name, min(x) AS x, min(y) AS y FROM positions GROUP BY name HAVING count(*) = 1
), pairs AS (
  SELECT p.name AS name_a, q.name AS name_b,
         sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) AS distance
  FROM points p JOIN points q
    ON p.name < q.name AND abs(p.x - q.x) <= 0.95 AND abs(p.y - q.y) <= 0.95
  WHERE sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) <= 0.95
)
"""

READ_POINTS_SQL = CLEAN_POINTS_SQL + "SELECT name, x, y FROM points"

QUARANTINE_POINT_LINES_SQL = CLEAN_POINTS_SQL + """
SELECT source_file, line_no, line, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, line_no, line, 'conflicting_name' FROM classified
WHERE reason IS NULL AND name IN (SELECT name FROM conflicts)
"""

ASSIGN_CELLS_SQL = CLEAN_POINTS_SQL + """
SELECT name, x, y, CAST(floor(x) AS BIGINT) AS cell_x, CAST(floor(y) AS BIGINT) AS cell_y FROM points
"""

_LANDED = """, offsets(dx, dy, is_home) AS (
  VALUES (0, 0, true), (1, 0, false), (-1, -1, false), (0, -1, false), (1, -1, false)
), landed AS (
  SELECT name, x, y, CAST(floor(x) AS BIGINT) + dx AS cell_x, CAST(floor(y) AS BIGINT) + dy AS cell_y, is_home
  FROM points CROSS JOIN offsets
)
"""

REPLICATE_TO_NEIGHBORS_SQL = CLEAN_POINTS_SQL + _LANDED + "SELECT name, x, y, cell_x, cell_y, is_home FROM landed"

CELL_BUCKETS_SQL = CLEAN_POINTS_SQL + _LANDED + """
SELECT cell_x, cell_y,
       list({'name': name, 'x': x, 'y': y} ORDER BY name) AS members,
       count(*) AS n_members
FROM landed GROUP BY cell_x, cell_y
"""

MULTI_POINT_CELLS_SQL = CLEAN_POINTS_SQL + _LANDED + """
SELECT cell_x, cell_y, count(*) AS n_members, count(*) FILTER (WHERE is_home) AS n_home
FROM landed GROUP BY cell_x, cell_y HAVING count(*) >= 2
"""

SORTED_CELLS_SQL = CLEAN_POINTS_SQL + """
SELECT CAST(floor(x) AS BIGINT) AS cell_x, CAST(floor(y) AS BIGINT) AS cell_y, count(*) AS n_points
FROM points GROUP BY 1, 2 ORDER BY 1, 2
"""

CELL_POINT_COUNTS_SQL = CLEAN_POINTS_SQL + """
SELECT CAST(floor(x) AS BIGINT) AS cell_x, CAST(floor(y) AS BIGINT) AS cell_y, count(*) AS n_points,
       CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS n_candidate_pairs
FROM points GROUP BY 1, 2
"""

CELL_CANDIDATE_PAIRS_SQL = CLEAN_POINTS_SQL + """
SELECT p.name AS name_a, q.name AS name_b, p.x AS x_a, p.y AS y_a, q.x AS x_b, q.y AS y_b
FROM points p JOIN points q
  ON p.name < q.name
 AND abs(floor(p.x) - floor(q.x)) <= 1 AND abs(floor(p.y) - floor(q.y)) <= 1
"""

DISTANCE_JOIN_SQL = CLEAN_POINTS_SQL + "SELECT name_a, name_b, distance FROM pairs"

DISTANCE_STATS_DISTINCT_VALUES_SQL = CLEAN_POINTS_SQL + """
SELECT count(*) AS n_values, min(distance) AS min_distance, max(distance) AS max_distance,
       avg(distance) AS avg_distance
FROM (SELECT DISTINCT distance FROM pairs)
"""

DISTINCT_DISTANCES_SQL = CLEAN_POINTS_SQL + """
SELECT distance, count(*) AS n_pairs FROM pairs GROUP BY distance
"""

DISTANCE_BANDS_SQL = CLEAN_POINTS_SQL + """
SELECT floor(distance / 0.05 + 1e-9) * 0.05 AS band_start, (floor(distance / 0.05 + 1e-9) + 1) * 0.05 AS band_end,
       count(*) AS n_pairs
FROM pairs GROUP BY floor(distance / 0.05 + 1e-9)
"""

POINT_NEIGHBOR_COUNTS_SQL = CLEAN_POINTS_SQL + """
SELECT p.name, count(e.other) AS n_neighbors
FROM points p LEFT JOIN (
  SELECT name_a AS name, name_b AS other FROM pairs UNION ALL SELECT name_b, name_a FROM pairs
) e ON e.name = p.name
GROUP BY p.name
"""

NEAREST_WITHIN_RADIUS_SQL = CLEAN_POINTS_SQL + """
SELECT name, arg_min(other, (distance, other)) AS nearest, min(distance) AS distance
FROM (SELECT name_a AS name, name_b AS other, distance FROM pairs
      UNION ALL SELECT name_b, name_a, distance FROM pairs)
GROUP BY name
"""

FORMAT_PAIRS_SQL = CLEAN_POINTS_SQL + """
SELECT name_a, name_b, '(''' || name_a || ''', ''' || name_b || ''')' AS line FROM pairs
"""

PROXIMITY_JOB_SQL = CLEAN_POINTS_SQL + """
SELECT count(*) AS n, min(distance) AS min_distance, max(distance) AS max_distance,
       avg(distance) AS avg_distance
FROM pairs
"""

POINT_CLUSTERS_JOB_SQL = CLEAN_POINTS_SQL.replace("WITH split", "WITH RECURSIVE split", 1) + """
, links AS (SELECT name_a AS u, name_b AS v FROM pairs UNION ALL SELECT name_b, name_a FROM pairs
), least_first AS (SELECT u FROM links GROUP BY u HAVING u < min(v)
), reach(name, root) AS (
  SELECT u, u FROM least_first
  UNION
  SELECT l.v, r.root FROM reach r JOIN links l ON l.u = r.name WHERE r.root < l.v
), labels AS (
  SELECT p.name, coalesce(min(r.root), p.name) AS cluster
  FROM points p LEFT JOIN reach r ON r.name = p.name GROUP BY p.name)
SELECT name, cluster, count(*) OVER (PARTITION BY cluster) AS n_points FROM labels
"""
