"""Graph queries over a folder of tables holding ``edges`` and ``weighted_edges``.

``edges`` is an unweighted undirected graph; ``weighted_edges`` another one
whose rows with a NULL or negative weight are rejected. Distances are measured
from vertex 0. Beside each query is equivalent SQL (DuckDB dialect, over a view
per table), recursive where the answer is a fixed point, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.operators import density, graph, ranks, routes
from triptych.plans.tables import read_table
from triptych.session import cut_lineage, input_dir
from triptych.sources.edges import (
    edge_table,
    edges_from_lines,
    quarantine_weighted_edges as _rejected,
    usable_weighted_edges,
    weighted_edges_from_lines,
)
from triptych.sources.text import write_table

SOURCE = 0
CAPPED_ROUNDS = 5


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_table(read_table(spark, tables_dir, "edges"))


def _weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weighted_edges")


def _kept_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.undirected_min_weight_edges(usable_weighted_edges(_weighted(spark, tables_dir)))


def clean_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct undirected edge, with the rows naming it."""
    return graph.undirected_pairs(_edges(spark, tables_dir))


def undirected_min_weight_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One undirected weighted edge per vertex pair, carrying its least usable weight.

    Rows with a NULL or negative weight are set aside with their reason, in the
    job's folder under the session's shared folder.
    """
    rejected = _rejected(_weighted(spark, tables_dir))
    write_table(rejected, f"{input_dir(spark, 'undirected_min_weight_edges', tables_dir)}/rejected")
    return _kept_pairs(spark, tables_dir)


def quarantine_weighted_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted edge rows the distance jobs reject, with the reason."""
    return _rejected(_weighted(spark, tables_dir))


def vertices_from_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex of the unweighted graph once."""
    return graph.vertices_from_edges(_edges(spark, tables_dir))


def sorted_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex of the unweighted graph once, in ascending id order."""
    return graph.sorted_vertices(_edges(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree and edge-row count of every vertex."""
    return graph.vertex_degrees(_edges(spark, tables_dir))


def graph_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge row with the degrees of both endpoints."""
    return graph.graph_triplets(_edges(spark, tables_dir))


def min_neighbor_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of smallest-id message passing."""
    return graph.min_neighbor_id(_edges(spark, tables_dir))


def components_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component labels after exactly five rounds of smallest-label spreading."""
    return graph.min_label_within_hops(_edges(spark, tables_dir), CAPPED_ROUNDS)


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices and distinct edges of every connected component."""
    return graph.component_sizes(_edges(spark, tables_dir))


def hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least number of edges from vertex 0 to every vertex."""
    return graph.hop_distances(_edges(spark, tables_dir), SOURCE)


def shortest_paths_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least path weight from vertex 0 over paths of at most five edges."""
    return graph.shortest_paths(_kept_pairs(spark, tables_dir), SOURCE, max_rounds=CAPPED_ROUNDS)


def unreachable_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the weighted graph no path from vertex 0 reaches, with their component."""
    return graph.unreachable_vertices(_kept_pairs(spark, tables_dir), SOURCE)


def approx_vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct vertices of the weighted graph (1% deviation)."""
    ends = _weighted(spark, tables_dir).select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", 0.01).cast("double").alias("n_vertices"))


def component_of_vertex_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose component label differs between the two edge snapshots, with both labels.

    A vertex found in only one snapshot has NULL for the other.
    """
    edges = read_table(spark, tables_dir, "edge_snapshots")
    old, new = (
        graph.connected_components(edges.where(F.col("snapshot") == n).select("src", "dst")).withColumnRenamed(
            "component", label
        )
        for n, label in ((1, "old_component"), (2, "new_component"))
    )
    return old.join(new, "id", "full").where(~F.col("old_component").eqNullSafe(F.col("new_component")))


def components_after_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the earlier edge snapshot that fell apart by the later one, and their pieces."""
    edges = read_table(spark, tables_dir, "edge_snapshots")
    old, new = (edges.where(F.col("snapshot") == n).select("src", "dst") for n in (1, 2))
    return graph.components_after_removals(old, new)


def run_components_job(edges: DataFrame, output_dir: str) -> DataFrame:
    """Label every vertex with the least id of its component and write the labels.

    The labels table at ``{output_dir}/labels`` replaces a previous run's; the
    returned rows stay readable when it is replaced in turn.
    """
    labels = cut_lineage(graph.connected_components(edge_table(edges)))
    write_table(labels, f"{output_dir.rstrip('/')}/labels")
    return labels


def components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The components job over ``edges``, writing under the session's shared folder."""
    return run_components_job(read_table(spark, tables_dir, "edges"), input_dir(spark, "components_job", tables_dir))


def run_shortest_paths_job(weighted_edges: DataFrame, output_dir: str, source=SOURCE) -> DataFrame:
    """Distances from ``source`` over the usable rows, written as a table.

    Rejected rows go to ``{output_dir}/rejected`` with the reason; distances to
    ``{output_dir}/distances``. Both replace a previous run's output.
    """
    out = output_dir.rstrip("/")
    write_table(_rejected(weighted_edges), f"{out}/rejected")
    pairs = graph.undirected_min_weight_edges(usable_weighted_edges(weighted_edges))
    distances = cut_lineage(graph.shortest_paths(pairs, source))
    write_table(distances, f"{out}/distances")
    return distances


def shortest_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest-paths job over ``weighted_edges``, writing under the session's shared folder."""
    return run_shortest_paths_job(_weighted(spark, tables_dir), input_dir(spark, "shortest_paths_job", tables_dir))


def run_shortest_routes_job(weighted_edges: DataFrame, output_dir: str, source=SOURCE) -> DataFrame:
    """The vertex before each one on its best route from ``source``, written as a table.

    Rejected rows go to ``{output_dir}/rejected`` with the reason, routes to
    ``{output_dir}/routes``; both replace a previous run's output.
    """
    out = output_dir.rstrip("/")
    write_table(_rejected(weighted_edges), f"{out}/rejected")
    pairs = graph.undirected_min_weight_edges(usable_weighted_edges(weighted_edges))
    found = cut_lineage(routes.shortest_routes(pairs, source))
    write_table(found, f"{out}/routes")
    return found


def shortest_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best route from vertex 0 to every vertex of the weighted graph, as the vertex before it."""
    return run_shortest_routes_job(_weighted(spark, tables_dir), input_dir(spark, "shortest_routes_job", tables_dir))


def minimum_spanning_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lightest edges that keep connected what the weighted graph connects, also written as a table."""
    forest = cut_lineage(routes.minimum_spanning_forest(_kept_pairs(spark, tables_dir)))
    write_table(forest, f"{input_dir(spark, 'minimum_spanning_forest', tables_dir)}/edges")
    return forest


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles around every vertex of the unweighted graph, and how closely its neighbours are knit."""
    return density.triangle_counts(_edges(spark, tables_dir))


def vertex_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a random walk over the unweighted graph visits each vertex."""
    return ranks.vertex_ranks(_edges(spark, tables_dir))


def run_text_components_job(lines: DataFrame, output_dir: str) -> DataFrame:
    """Label every vertex of a landed text edge list with the least id of its component.

    Ids are text and compared by code point, so "10" comes before "9". Lines that
    name no edge go to ``{output_dir}/rejected`` with the reason, the labels to
    ``{output_dir}/labels``; both replace a previous run's output.
    """
    out = output_dir.rstrip("/")
    parsed = edges_from_lines(lines)
    write_table(parsed.where("reason IS NOT NULL").select("source_file", "line_no", "line", "reason"), f"{out}/rejected")
    labels = cut_lineage(graph.connected_components(parsed.where("reason IS NULL").select("src", "dst")))
    write_table(labels, f"{out}/labels")
    return labels


def text_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The components job over a landed edge list whose vertex ids are text."""
    lines = read_table(spark, tables_dir, "link_lines")
    return run_text_components_job(lines, input_dir(spark, "text_components_job", tables_dir))


def run_text_shortest_paths_job(lines: DataFrame, output_dir: str, source: str = str(SOURCE)) -> DataFrame:
    """Distances from ``source`` over a landed text list of weighted edges, whose ids are text.

    Lines that name no usable edge go to ``{output_dir}/rejected`` with the reason,
    distances to ``{output_dir}/distances``; both replace a previous run's output.
    """
    out = output_dir.rstrip("/")
    parsed = weighted_edges_from_lines(lines)
    write_table(parsed.where("reason IS NOT NULL").select("source_file", "line_no", "line", "reason"), f"{out}/rejected")
    pairs = graph.undirected_min_weight_edges(parsed.where("reason IS NULL").select("src", "dst", "weight"))
    distances = cut_lineage(graph.shortest_paths(pairs, source))
    write_table(distances, f"{out}/distances")
    return distances


def text_shortest_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest-paths job over a landed list of weighted edges whose vertex ids are text."""
    lines = read_table(spark, tables_dir, "road_lines")
    return run_text_shortest_paths_job(lines, input_dir(spark, "text_shortest_paths_job", tables_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

CLEAN_EDGES_SQL = """
SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n_rows FROM edges GROUP BY 1, 2
"""

_KEPT = """
kept AS (SELECT src, dst, weight FROM weighted_edges WHERE weight IS NOT NULL AND weight >= 0)
"""

UNDIRECTED_MIN_WEIGHT_EDGES_SQL = "WITH " + _KEPT + """
SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(weight) AS weight, count(*) AS n_rows
FROM kept GROUP BY 1, 2
"""

QUARANTINE_WEIGHTED_EDGES_SQL = """
SELECT src, dst, weight, CASE WHEN weight IS NULL THEN 'null_weight' ELSE 'negative_weight' END AS reason
FROM weighted_edges WHERE weight IS NULL OR weight < 0
"""

VERTICES_FROM_EDGES_SQL = "SELECT src AS id FROM edges UNION SELECT dst FROM edges"

SORTED_VERTICES_SQL = "SELECT id FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges) ORDER BY id"

_DEGREES = """
degrees AS (
  SELECT id, count(DISTINCT other) FILTER (WHERE other <> id) AS degree,
         sum(CASE WHEN other = id THEN 1 ELSE 1 END) AS n_ends
  FROM (SELECT src AS id, dst AS other FROM edges UNION ALL
        SELECT dst, src FROM edges WHERE dst <> src)
  GROUP BY id)
"""

TRIANGLE_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
t AS (SELECT x.a, x.b, y.b AS c FROM p x JOIN p y ON y.a = x.b JOIN p z ON z.a = x.a AND z.b = y.b),
n AS (SELECT id, count(*) AS n FROM (SELECT unnest([a, b, c]) AS id FROM t) GROUP BY id),
d AS (SELECT id, count(*) AS d FROM (SELECT unnest([a, b]) AS id FROM p) GROUP BY id),
v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id, coalesce(n, 0) AS n_triangles,
       CASE WHEN d > 1 THEN coalesce(n, 0) / (d * (d - 1) / 2) END AS clustering
FROM v LEFT JOIN n USING (id) LEFT JOIN d USING (id)
"""

VERTEX_DEGREES_SQL = "WITH " + _DEGREES + "SELECT id, degree, n_ends AS n_rows FROM degrees"

GRAPH_TRIPLETS_SQL = "WITH " + _DEGREES + """
SELECT e.src, e.dst, s.degree AS src_degree, d.degree AS dst_degree
FROM edges e JOIN degrees s ON s.id = e.src JOIN degrees d ON d.id = e.dst
"""

MIN_NEIGHBOR_ID_SQL = """
SELECT id, min(nb) AS min_neighbor, least(id, min(nb)) AS label
FROM (SELECT src AS id, dst AS nb FROM edges UNION ALL SELECT dst, src FROM edges)
GROUP BY id
"""

_SYM = """
sym AS (SELECT src AS u, dst AS v FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
"""


def _spread(prev: str, name: str) -> str:
    return f""", {name} AS (
  SELECT l.id, least(l.label, coalesce(min(n.label), l.label)) AS label
  FROM {prev} l LEFT JOIN sym s ON s.u = l.id LEFT JOIN {prev} n ON n.id = s.v
  GROUP BY l.id, l.label)"""


COMPONENTS_CAPPED_SQL = (
    "WITH " + _SYM + ", l0 AS (SELECT id, id AS label FROM verts)"
    + "".join(_spread(f"l{i}", f"l{i + 1}") for i in range(CAPPED_ROUNDS))
    + f"\nSELECT id, label FROM l{CAPPED_ROUNDS}"
)

_COMPONENTS = """
reach(id, root) AS (
  SELECT u, u FROM sym GROUP BY u HAVING u <= min(v)
  UNION
  SELECT e.v, r.root FROM reach r JOIN sym e ON e.u = r.id WHERE r.root < e.v),
labels AS (
  SELECT v.id, coalesce(min(r.root), v.id) AS component
  FROM verts v LEFT JOIN reach r ON r.id = v.id GROUP BY v.id)
"""

COMPONENTS_JOB_SQL = "WITH RECURSIVE " + _SYM + "," + _COMPONENTS + "SELECT id, component FROM labels"

COMPONENT_SIZES_SQL = "WITH RECURSIVE " + _SYM + "," + _COMPONENTS + """
SELECT l.component, count(*) AS n_vertices,
       (SELECT count(*) FROM (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges) p
         JOIN labels x ON x.id = p.a WHERE x.component = l.component) AS n_edges
FROM labels l GROUP BY l.component
"""

HOP_DISTANCES_SQL = "WITH RECURSIVE " + _SYM + """,
hops(id, h) USING KEY (id) AS (
  SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT) WHERE EXISTS (SELECT 1 FROM verts WHERE id = 0)
  UNION
  SELECT s.v, min(w.h + 1) FROM hops w JOIN sym s ON s.u = w.id
  GROUP BY s.v
  HAVING min(w.h + 1) < coalesce((SELECT r.h FROM recurring.hops r WHERE r.id = s.v), 9223372036854775807))
SELECT v.id, h.h AS hops FROM verts v LEFT JOIN hops h ON h.id = v.id
"""

_WEIGHTED_SYM = _KEPT + """,
wsym AS (SELECT u, v, min(w) AS w FROM (
  SELECT src AS u, dst AS v, weight AS w FROM kept WHERE src <> dst
  UNION ALL SELECT dst, src, weight FROM kept WHERE src <> dst) GROUP BY u, v),
wverts AS (SELECT src AS id FROM kept UNION SELECT dst FROM kept)
"""

_DISTANCES = _WEIGHTED_SYM + """,
dist(id, d) USING KEY (id) AS (
  SELECT id, CAST(0 AS DOUBLE) FROM wverts WHERE CAST(id AS VARCHAR) = '0'
  UNION
  SELECT s.v, min(w.d + s.w) FROM dist w JOIN wsym s ON s.u = w.id
  GROUP BY s.v
  HAVING min(w.d + s.w) < coalesce((SELECT r.d FROM recurring.dist r WHERE r.id = s.v), 'infinity'::DOUBLE))
SELECT v.id, d.d AS distance FROM wverts v LEFT JOIN dist d ON d.id = v.id
"""

SHORTEST_PATHS_JOB_SQL = "WITH RECURSIVE " + _DISTANCES

TEXT_COMPONENTS_JOB_SQL = r"""
WITH RECURSIVE landed AS (SELECT string_split(regexp_replace(line, '\r$', ''), ' ') AS f FROM link_lines),
edges AS (SELECT f[1] AS src, f[2] AS dst FROM landed WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''),
""" + _SYM + "," + _COMPONENTS + "SELECT id, component FROM labels"

TEXT_SHORTEST_PATHS_JOB_SQL = r"""
WITH RECURSIVE landed AS (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM road_lines),
weighted_edges AS (
  SELECT f[1] AS src, f[2] AS dst,
         CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS weight
  FROM landed WHERE len(f) = 3 AND f[1] <> '' AND f[2] <> ''),
""" + _DISTANCES


def _relax(prev: str, name: str) -> str:
    return f""", {name} AS (
  SELECT id, min(d) AS d FROM (
    SELECT id, d FROM {prev}
    UNION ALL SELECT s.v, p.d + s.w FROM {prev} p JOIN wsym s ON s.u = p.id)
  GROUP BY id)"""


SHORTEST_PATHS_CAPPED_SQL = (
    "WITH " + _WEIGHTED_SYM
    + ", d0 AS (SELECT id, CAST(0 AS DOUBLE) AS d FROM wverts WHERE id = 0)"
    + "".join(_relax(f"d{i}", f"d{i + 1}") for i in range(CAPPED_ROUNDS))
    + f"\nSELECT v.id, d.d AS distance FROM wverts v LEFT JOIN d{CAPPED_ROUNDS} d ON d.id = v.id"
)

UNREACHABLE_VERTICES_SQL = "WITH RECURSIVE " + _WEIGHTED_SYM + """,
sym AS (SELECT u, v FROM wsym),
verts AS (SELECT id FROM wverts),
""" + _COMPONENTS + """
SELECT id, component FROM labels
WHERE component IS DISTINCT FROM (SELECT component FROM labels WHERE id = 0)
"""
