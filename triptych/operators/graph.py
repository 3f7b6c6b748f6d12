"""Graph analytics on edge tables: cleaning, degrees, message passing, components, distances.

A graph is an edge DataFrame (``src, dst`` and optionally ``weight``); its
vertices are the edge endpoints, and direction carries no meaning. Everything
is joins and aggregates on DataFrames; the iterative algorithms keep their state
as DataFrames and store it as tables in the shared folder after every step,
so a lost executor costs at most one round.

* Connected components use the alternating large-star / small-star algorithm
  (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
  which needs a number of rounds logarithmic in the graph size rather than
  proportional to its diameter, so long chains do not mean long runs; pointer
  jumping finishes once every vertex has a single smaller parent.
* Shortest paths use Bellman-Ford in which only vertices whose distance
  improved send in the next round; it stops when nothing improves, or after an
  explicit number of rounds. Without a round cap, chains of low-degree
  vertices are contracted first and restored afterwards, since relaxation
  needs one round per edge of the longest shortest path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from triptych.session import store, store_by


# A vertex with more edges than this has them read by many tasks.
HUB_EDGES = 1_000_000


def _store_counted(df: DataFrame) -> tuple[DataFrame, int]:
    # The rows are counted while they are written, which spares a job that reads them again.
    seen = Observation()
    table = store(df.observe(seen, F.count(F.lit(1)).alias("n")))
    return table, seen.get["n"]


def _endpoints(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.least(src, dst), F.greatest(src, dst)


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """One row per distinct unordered pair: ``a`` (smaller id), ``b``, ``n_rows``.

    ``n_rows`` counts the edge rows naming the pair in either direction; a
    self-loop has ``a == b``.
    """
    a, b = _endpoints(F.col("src"), F.col("dst"))
    return edges.groupBy(a.alias("a"), b.alias("b")).agg(F.count(F.lit(1)).alias("n_rows"))


def undirected_min_weight_edges(edges: DataFrame) -> DataFrame:
    """One row per unordered pair with its least weight: ``a, b, weight, n_rows``.

    Expects usable rows only (see :func:`triptych.sources.edges.usable_weighted_edges`).
    """
    a, b = _endpoints(F.col("src"), F.col("dst"))
    return edges.groupBy(a.alias("a"), b.alias("b")).agg(
        F.min("weight").alias("weight"), F.count(F.lit(1)).alias("n_rows")
    )


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Every endpoint once: ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def sorted_vertices(edges: DataFrame) -> DataFrame:
    """Every endpoint once, in ascending order of the id column's type."""
    return vertices_from_edges(edges).orderBy("id")


def _symmetric(pairs: DataFrame, *extra: str) -> DataFrame:
    """Both directions of each non-loop pair: ``src, dst`` plus ``extra`` columns."""
    ways = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst"), *extra) for x, y in (("a", "b"), ("b", "a"))]
    return pairs.where(F.col("a") != F.col("b")).select(F.inline(F.array(*ways)))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Per vertex: ``id, degree, n_rows``.

    ``degree`` counts distinct other vertices sharing an edge (self-loops and
    repeats add nothing); ``n_rows`` counts edge rows naming the vertex, a
    self-loop row once.
    """
    pairs = undirected_pairs(edges)
    ends = F.when(
        F.col("a") != F.col("b"),
        F.array(
            F.struct(F.col("a").alias("id"), F.col("b").alias("other"), "n_rows"),
            F.struct(F.col("b").alias("id"), F.col("a").alias("other"), "n_rows"),
        ),
    ).otherwise(
        F.array(F.struct(F.col("a").alias("id"), F.lit(None).cast(pairs.schema["a"].dataType).alias("other"), "n_rows"))
    )
    per_end = pairs.select(F.inline(ends))
    return per_end.groupBy("id").agg(
        F.count("other").alias("degree"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def graph_triplets(edges: DataFrame) -> DataFrame:
    """Every edge row, repeats kept, with both endpoints' degrees: ``src, dst, src_degree, dst_degree``.

    The degrees are stored first, so both sides of each join are plain tables
    and adaptive execution can split the edges of any number of hubs.
    """
    degrees = store(vertex_degrees(edges).select("id", "degree"))
    with_src = edges.select("src", "dst").join(degrees.withColumnsRenamed({"id": "src", "degree": "src_degree"}), "src")
    with_both = with_src.join(degrees.withColumnsRenamed({"id": "dst", "degree": "dst_degree"}), "dst")
    return with_both.select("src", "dst", "src_degree", "dst_degree")


def min_neighbor_id(edges: DataFrame) -> DataFrame:
    """One round of smallest-id passing: ``id, min_neighbor, label``.

    A vertex's neighbours share an edge row with it in either direction; it is
    its own neighbour only through a self-loop. ``label`` is the smaller of the
    vertex's id and ``min_neighbor``.
    """
    both = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("dst").alias("id"), F.col("src").alias("nb")),
                F.struct(F.col("src").alias("id"), F.col("dst").alias("nb")),
            )
        )
    )
    best = both.groupBy("id").agg(F.min("nb").alias("min_neighbor"))
    return best.select("id", "min_neighbor", F.least("id", "min_neighbor").alias("label"))


# ---------------------------------------------------------------------------
# Connected components.


def look_up(links: DataFrame, key: str, table: DataFrame, hubs: DataFrame) -> DataFrame:
    """``links`` with the other columns of ``table`` (one row per ``key``), NULL where it has no row.

    ``hubs`` lists every ``key`` of more than ``HUB_EDGES`` links. There are few of them, whatever the
    size of the graph: they are sent to their links, so that no task has to take all links of one.
    """
    if hubs.isEmpty():
        return links.join(table, key, "left")
    others = links.join(F.broadcast(hubs), key, "left_anti").join(table, key, "left")
    return others.unionByName(links.join(F.broadcast(hubs.join(table, key, "left")), key))


def _move(links: DataFrame, key: str, steps: DataFrame) -> DataFrame:
    # Steps hold the vertex to go to in "to", and the number of links in "n".
    return look_up(links, key, steps.select(key, "to"), steps.where(F.col("n") > HUB_EDGES).select(key))


def _large_star(links: DataFrame) -> DataFrame:
    # Each vertex links every larger neighbour to the least id around it. Only vertices
    # with neighbours on both sides change a link.
    ends = links.select(
        F.inline(
            F.array(
                F.struct("a", F.lit(None).cast(links.schema["a"].dataType).alias("below"), F.lit(1).alias("above")),
                F.struct(F.col("b").alias("a"), F.col("a").alias("below"), F.lit(0).alias("above")),
            )
        )
    )
    steps = ends.groupBy("a").agg(F.min("below").alias("to"), F.sum("above").alias("n"))
    steps = store(steps.where((F.col("to").isNotNull() & (F.col("n") > 0)) | (F.col("n") > HUB_EDGES)))
    return store(_move(links, "a", steps).select(F.coalesce("to", "a").alias("a"), "b"))


def _small_star(links: DataFrame) -> tuple[DataFrame, bool]:
    # Each vertex links itself and its smaller neighbours to the least of them. Also tells whether
    # every vertex had one smaller neighbour only: the links are then a forest of parent
    # pointers whose roots are the least ids of their components.
    steps = links.groupBy("b").agg(F.min("a").alias("to"), F.max("a").alias("last"), F.count(F.lit(1)).alias("n"))
    steps = store(steps.where((F.col("to") < F.col("last")) | (F.col("n") > HUB_EDGES)))
    if steps.where(F.col("to") < F.col("last")).isEmpty():
        return store(links.distinct()), True
    moves = F.col("to") < F.col("a")
    moved = _move(links, "b", steps).select(
        F.when(moves, F.col("to")).otherwise(F.col("a")).alias("a"), F.when(moves, F.col("a")).otherwise(F.col("b")).alias("b")
    )
    return store(moved.distinct()), False


def jump_to_roots(parents: DataFrame) -> DataFrame:
    # Pointer jumping: each vertex replaces its parent by its grandparent until
    # no parent changes, which takes rounds logarithmic in the tree depth. Parents are looked up
    # once each, however many children they have; most are roots soon, whose children stay.
    parents = store(parents.select("a", "b"))
    while True:
        counts = store(parents.groupBy("a").agg(F.count(F.lit(1)).alias("n")))
        above = parents.select(F.col("b").alias("a"), F.col("a").alias("to"))
        steps = store(counts.join(above, "a").select("a", "to"))
        if steps.isEmpty():
            return parents
        hubs = counts.where(F.col("n") > HUB_EDGES).select("a")
        parents = store(look_up(parents, "a", steps, hubs).select(F.coalesce("to", "a").alias("a"), "b"))


def component_links(pairs: DataFrame) -> DataFrame:
    """Links from every non-least vertex to the least id of its component: ``a``, ``b``.

    ``pairs`` holds unordered pairs ``a <= b``; self-loops are ignored.
    Large-star and small-star steps alternate until every vertex has a single
    smaller parent; pointer jumping then flattens the resulting trees.
    """
    links = store(pairs.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    forest = False
    while not forest:
        links, forest = _small_star(_large_star(links))
    return jump_to_roots(links)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the least id in its component: ``id, component``.

    Direction, repeats and self-loops change nothing; a vertex whose only edge
    is a self-loop is its own component.
    """
    pairs = undirected_pairs(edges)
    links = component_links(pairs)
    vertices = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    centre = links.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return vertices.join(centre, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


def min_label_within_hops(edges: DataFrame, hops: int = 5) -> DataFrame:
    """Smallest-label spreading for a fixed number of rounds: ``id, label``.

    After ``hops`` rounds a vertex's label is the least id among vertices at
    most ``hops`` edges away, itself included.
    """
    pairs = undirected_pairs(edges)
    sym = store(_symmetric(pairs))
    labels = store(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("label"))
    )
    for _ in range(hops):
        heard = sym.join(labels.withColumnsRenamed({"id": "src"}), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.min("label").alias("heard"))
        labels = store(
            labels.join(heard, "id", "left").select(
                "id", F.least(F.col("label"), F.coalesce(F.col("heard"), F.col("label"))).alias("label")
            )
        )
    return labels


def component_sizes(edges: DataFrame) -> DataFrame:
    """Vertices and distinct undirected edges (self-loops included) per component.

    Columns: ``component, n_vertices, n_edges``.
    """
    pairs = store(undirected_pairs(edges).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labels = store(connected_components(pairs))
    n_vertices = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    # Each distinct edge takes the component of its smaller end.
    n_edges = (
        pairs.select(F.col("src").alias("id"))
        .join(labels, "id")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    return n_vertices.join(n_edges, "component", "left").select(
        "component", "n_vertices", F.coalesce(F.col("n_edges"), F.lit(0).cast("bigint")).alias("n_edges")
    )


def components_after_removals(old: DataFrame, new: DataFrame) -> DataFrame:
    """The pieces of components of ``old`` that fell apart because ``new`` lacks edges: ``component, piece, n_vertices``.

    Both hold ``src, dst`` rows; edges found only in ``new`` are ignored. ``component`` is the
    least id of the whole component, ``piece`` that of the piece. Components still in one
    piece give no row. Only components that lost an edge are solved again.
    """
    before = store(undirected_pairs(old).select("a", "b"))
    kept = before.join(undirected_pairs(new).select("a", "b"), ["a", "b"], "left_semi")
    gone = before.join(undirected_pairs(new).select("a", "b"), ["a", "b"], "left_anti").where("a <> b")
    labels = store(connected_components(before.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    hit = labels.join(gone.select(F.col("a").alias("id")), "id", "left_semi").select("component").distinct()
    members = store(labels.join(hit, "component", "left_semi").select("id", "component"))
    # Both ends of an edge lie in the same component.
    links = component_links(kept.join(members.select(F.col("id").alias("a")), "a", "left_semi"))
    pieces = members.join(links.select(F.col("b").alias("id"), F.col("a").alias("piece")), "id", "left")
    sizes = store(
        pieces.groupBy("component", F.coalesce("piece", "id").alias("piece")).agg(F.count(F.lit(1)).alias("n_vertices"))
    )
    broken = sizes.where("piece <> component").select("component").distinct()
    return sizes.join(broken, "component", "left_semi").select("component", "piece", "n_vertices")


# ---------------------------------------------------------------------------
# Distances from a source.


class Adjacency(NamedTuple):
    """Directed edges ``src, dst, weight``; those of ``hubs`` (``src``) lie apart in ``hub_edges``."""

    edges: DataFrame
    hubs: DataFrame | None = None
    hub_edges: DataFrame | None = None

    def from_senders(self, senders: DataFrame) -> DataFrame:
        """The edges that leave ``senders`` (``src, distance``), with the distance."""
        sent = senders.join(self.edges, "src")
        if self.hubs is None:
            return sent
        # Hubs are few, whatever the size of the graph.
        hubs = senders.join(F.broadcast(self.hubs), "src", "left_semi")
        return sent.unionByName(F.broadcast(hubs).join(self.hub_edges, "src"))


def weighted_adjacency(pairs: DataFrame) -> Adjacency:
    """Both directions of every non-loop pair; repeated pairs are alternatives.

    Many edges are dealt by ``src`` once, so that a large frontier moves to them, not they
    to it, in every round. The edges of hubs stay spread over many tasks; the
    hubs among the senders are broadcast to them.
    """
    edges, n_edges = _store_counted(_symmetric(pairs, "weight"))
    if n_edges <= HUB_EDGES:
        return Adjacency(edges)
    hubs = store(edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HUB_EDGES).select("src"))
    if hubs.isEmpty():
        return Adjacency(store_by(edges, "src"))
    others = store_by(edges.join(F.broadcast(hubs), "src", "left_anti"), "src")
    return Adjacency(others, hubs, store(edges.join(F.broadcast(hubs), "src", "left_semi")))


def relax(adjacency: Adjacency, dist: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Bellman-Ford from the vertices marked ``improved``: ``id, distance``.

    ``dist`` holds ``id, distance, improved``; only improved vertices send, and
    the loop stops when no distance improves or after ``max_rounds`` rounds.
    """
    dist = store(dist.select("id", "distance", "improved"))
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        # Stored by themselves, few senders are a small table, which is sent to
        # the edges; otherwise every round would shuffle all edges.
        frontier, senders = _store_counted(dist.where("improved").select(F.col("id").alias("src"), "distance"))
        if not senders:
            break
        rounds += 1
        if senders > HUB_EDGES:
            # Looked up by hash, so that the edges need not be sorted every round.
            frontier = frontier.hint("shuffle_hash")
        # Offers and distances meet in one aggregation, which also marks the
        # vertices that improved, the only senders next round.
        none = F.lit(None).cast("double")
        offers = adjacency.from_senders(frontier).select(
            F.col("dst").alias("id"), (F.col("distance") + F.col("weight")).alias("offer"), none.alias("distance")
        )
        best = (
            offers.unionByName(dist.select("id", none.alias("offer"), "distance"))
            .groupBy("id")
            .agg(F.min("offer").alias("offer"), F.min("distance").alias("distance"))
        )
        better = F.col("offer") < F.coalesce(F.col("distance"), F.lit(float("inf")))
        dist = store(
            best.select(
                "id",
                F.when(better, F.col("offer")).otherwise(F.col("distance")).alias("distance"),
                F.coalesce(better, F.lit(False)).alias("improved"),
            )
        )
    return dist.select("id", "distance")


# Contraction stops once fewer low-degree vertices than this share of the edges are left.
CONTRACTION_MIN_SHARE = 0.0001
# A chain of this many edges is relaxed in less time than its contraction takes.
FEW_EDGES = 30


def _incidences(edges: DataFrame) -> DataFrame:
    # Each edge seen from its low-degree ends: v, its neighbour u, weight w, and whether u is low too.
    ends = [
        F.struct(F.col(x).alias("v"), F.col(f"low_{x}").alias("low"), F.col(y).alias("u"), F.col("weight").alias("w"), F.col(f"low_{y}").alias("low_u"))
        for x, y in (("a", "b"), ("b", "a"))
    ]
    return edges.select(F.inline(F.array(*ends))).where("low").drop("low")


def low_degree_vertices(edges: DataFrame, keep) -> tuple[DataFrame, int]:
    """The vertices of one or two edges, ``v``, and their number; ``keep`` never counts as one."""
    return _store_counted(
        edges.select(F.explode(F.array("a", "b")).alias("v"))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("deg"))
        .where((F.col("deg") <= 2) & (F.col("v") != F.lit(keep)))
        .select("v")
    )


def split_at(edges: DataFrame, low: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set apart the edges at the vertices ``low``: ``(edges there, other edges)``.

    The first table tells in ``low_a`` and ``low_b`` which ends are among them.
    """
    for end in ("a", "b"):
        edges = edges.join(low.select(F.col("v").alias(end), F.lit(True).alias(f"low_{end}")), end, "left")
    edges = store(edges.select("a", "b", "weight", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("low_a", "low_b"))))
    near = edges.where("low_a OR low_b").groupBy("a", "b", "low_a", "low_b").agg(F.min("weight").alias("weight"))
    return near, edges.where("NOT low_a AND NOT low_b").select("a", "b", "weight")


def contract_chains(edges: DataFrame, round_no: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round of removing low-degree vertices: ``(remaining edges, removed vertices, bridges)``.

    ``edges`` holds the edges at low-degree vertices, as :func:`split_at`
    sets them apart. A low-degree vertex is removed when its hash priority beats
    every low-degree neighbour's, so no two removed vertices are adjacent. A
    removed vertex with two neighbours is replaced by an edge between them
    weighing the sum of its two edges, which keeps every distance among the
    remaining vertices; edges that touch no low-degree vertex any more are
    returned as ``bridges``. Removed rows carry ``v, u1, w1, u2, w2`` (``u2`` NULL
    for a leaf), enough to restore ``v``.
    """
    nearest = F.struct("u", "w", "low_u")
    priority = F.struct(F.xxhash64(F.col("v"), F.lit(round_no)).alias("p"), F.col("v").alias("id"))
    candidates = (
        _incidences(edges)
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("deg"), F.min(nearest).alias("n1"), F.max(nearest).alias("n2"))
        .select("v", "deg", "n1", "n2", priority.alias("prio"))
    )
    # A candidate has at most two neighbours, and tells both its priority.
    rival = (
        candidates.select(F.explode(F.array("n1", "n2")).alias("n"), F.col("prio").alias("rival"))
        .where("n.low_u")
        .groupBy(F.col("n.u").alias("v"))
        .agg(F.min("rival").alias("rival"))
    )
    chosen = candidates.join(rival, "v", "left").where(
        F.col("rival").isNull() | (F.col("prio") < F.col("rival"))
    )
    two = F.col("deg") == 2
    removed = store(
        chosen.select(
            "v",
            F.col("n1.u").alias("u1"),
            F.col("n1.w").alias("w1"),
            F.when(two, F.col("n2.u")).alias("u2"),
            F.when(two, F.col("n2.w")).alias("w2"),
            F.col("n1.low_u").alias("low_1"),
            F.col("n2.low_u").alias("low_2"),
        )
    )
    # The first neighbour has the smaller id.
    bridges = removed.where(F.col("u2").isNotNull()).select(
        F.col("u1").alias("a"),
        F.col("u2").alias("b"),
        F.col("low_1").alias("low_a"),
        F.col("low_2").alias("low_b"),
        (F.col("w1") + F.col("w2")).alias("weight"),
    )
    gone = removed.select("v")
    remaining = (
        edges.join(gone.withColumnRenamed("v", "a"), "a", "left_anti")
        .join(gone.withColumnRenamed("v", "b"), "b", "left_anti")
        .select("a", "b", "low_a", "low_b", "weight")
        .unionByName(bridges.where("low_a OR low_b"))
        .groupBy("a", "b", "low_a", "low_b")
        .agg(F.min("weight").alias("weight"))
    )
    return remaining, removed, bridges.where("NOT low_a AND NOT low_b").select("a", "b", "weight")


def contract(edges: DataFrame, keep) -> tuple[DataFrame, list[DataFrame]]:
    """Remove chains and trees of low-degree vertices: ``(remaining edges, removed vertices by round)``.

    Only edges at low-degree vertices take part in the rounds, so their cost falls with
    every vertex removed. Where leaves are gone, further vertices have a low degree.
    """
    removals = []
    edges, size = _store_counted(edges)
    while size:
        low, n_low = low_degree_vertices(edges, keep)
        if n_low <= max(FEW_EDGES, CONTRACTION_MIN_SHARE * size):
            break
        near, core = split_at(edges, low)
        near, n_near = _store_counted(near)
        while n_near > FEW_EDGES:
            near, removed, bridges = contract_chains(near, len(removals))
            near, n_near = _store_counted(near)
            removals.append(removed)
            core = core.unionByName(bridges)
        edges, size = _store_counted(core.unionByName(near.select("a", "b", "weight")))
    return edges, removals


def restore_chains(dist: DataFrame, removed: DataFrame) -> DataFrame:
    """The distances of one round's removed vertices that ``dist`` (``id, distance``) reaches."""
    ways = removed.select(
        "v", F.inline(F.array(*(F.struct(F.col(f"u{i}").alias("id"), F.col(f"w{i}").alias("w")) for i in (1, 2))))
    )
    # An inner join, so that a few removed vertices are sent to the distances, not the other way round.
    return (
        dist.join(ways.where("id IS NOT NULL"), "id")
        .groupBy(F.col("v").alias("id"))
        .agg(F.min(F.col("distance") + F.col("w")).alias("distance"))
    )


def shortest_paths(
    pairs: DataFrame,
    source,
    max_rounds: int | None = None,
) -> DataFrame:
    """Least total weight from ``source`` to every vertex: ``id, distance``.

    ``pairs`` holds undirected ``a, b, weight`` rows with non-negative weights
    (see :func:`undirected_min_weight_edges`); repeated pairs are alternatives.
    Vertices are the endpoints. Unreachable vertices, and every vertex when the
    source is absent, get NULL. With ``max_rounds`` the result is the least
    weight over paths of at most that many edges.

    Without a round cap, chains are contracted first: relaxation needs one
    round per edge of the longest shortest path, and long chains of degree-two
    vertices would otherwise set that count. Removing independent sets of
    low-degree vertices shortens every chain by a constant factor per round,
    the smaller core is relaxed, and the removed vertices are restored in
    reverse order.
    """
    # Pairs are read several times; what makes them should run once, and not in one task with later steps.
    pairs = store(pairs.select("a", "b", "weight"))
    vertices = store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    start = vertices.where(F.col("id") == F.lit(source)).select(
        "id", F.lit(0.0).alias("distance"), F.lit(True).alias("improved")
    )
    if start.isEmpty():
        return vertices.select("id", F.lit(None).cast("double").alias("distance"))
    if max_rounds is not None:
        dist = relax(weighted_adjacency(pairs), start, max_rounds)
    else:
        core, removals = contract(
            pairs.where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.min("weight").alias("weight")), source
        )
        core_dist = relax(weighted_adjacency(core), start)
        dist = core_dist
        restored = None
        for removed in reversed(removals):
            back = restore_chains(dist, removed)
            # Later rounds removed fewer vertices, so writing theirs again costs little.
            restored = store(back if restored is None else restored.unionByName(back))
            dist = core_dist.unionByName(restored)
    return vertices.join(dist, "id", "left").select("id", F.col("distance").cast("double").alias("distance"))


def hop_distances(edges: DataFrame, source) -> DataFrame:
    """Least number of edges from ``source`` to every vertex: ``id, hops`` (NULL if unreachable)."""
    pairs = undirected_pairs(edges).select("a", "b", F.lit(1.0).alias("weight"))
    dist = shortest_paths(pairs, source)
    return dist.select("id", F.col("distance").cast("bigint").alias("hops"))


def unreachable_vertices(pairs: DataFrame, source) -> DataFrame:
    """Vertices no path from ``source`` reaches, with their component: ``id, component``.

    A vertex is unreachable exactly when it lies outside the source's
    component, so this needs components, not distances.
    """
    edges = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = connected_components(edges)
    # At most one row: ids are unique among the labels.
    source_component = labels.where(F.col("id") == F.lit(source)).select(F.col("component").alias("c0"))
    return labels.join(
        F.broadcast(source_component), labels["component"] == source_component["c0"], "left_anti"
    )
