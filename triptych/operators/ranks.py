"""Importance of vertices: how often a random walk with restarts visits each one.

Ranks are the fixed point of a linear map, approached by applying the map again and
again. Edges go both ways, so the map has real eigenvalues, none beyond the chance to
follow an edge; Chebyshev's weights then mix each step with the ones before, which takes
about a third of the steps. The change that one application makes bounds the error that is left: with
``b`` the share every vertex gets by restarts, ranks ``x`` whose step ``F(x)`` lies within
``e * b`` of ``x`` everywhere are within ``e / (1 - e)`` of the exact ranks, relative to each
of them. So the number of steps follows from the graph, and even the least rank is exact
enough.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triptych.operators.graph import undirected_pairs
from triptych.session import store, store_by

# Steps between two stored tables of ranks, each followed by a look at the error.
STEPS = 4


def vertex_ranks(edges: DataFrame, follow: float = 0.85, error: float = 1e-3) -> DataFrame:
    """Rank every vertex of an undirected graph: ``id, rank``; the ranks add up to 1.

    A walker follows a random edge with the chance ``follow`` and otherwise goes on from a
    random vertex. Repeated and reversed rows are one edge; a self-loop makes a vertex its own
    neighbour. Every rank is within the relative ``error`` of its exact value. Rows
    without one of their ends name no edge.
    """
    pairs = undirected_pairs(edges.where("src IS NOT NULL AND dst IS NOT NULL"))
    ends = pairs.select("a", "b").unionByName(pairs.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = store(ends)
    # Stored before the join: only then can the edges of a hub be split among tasks.
    degrees = store(ends.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("degree")))
    size = degrees.agg(F.count(F.lit(1)).alias("vertices"), F.sum("degree").alias("ends")).first()
    if not size["vertices"]:
        return degrees.select("id", F.lit(0.0).alias("rank"))
    restart = (1 - follow) / size["vertices"]
    # A row without a share takes a vertex's own ranks to the next step.
    own = degrees.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(None).cast("double").alias("share"))
    links = ends.join(degrees.withColumnRenamed("id", "a"), "a").select("a", "b", (follow / F.col("degree")).alias("share"))
    # Dealt by sender once, so that each step moves only what is sent, not the links.
    links = store_by(links.unionByName(own), "a")

    # Without restarts, ranks would be proportional to degrees; with restarts only, all equal.
    start = F.col("degree") / (2 * size["ends"]) + 1 / (2 * size["vertices"])
    ranks = degrees.select("id", start.alias("rank"), F.lit(0.0).alias("before"))
    weight = 1.0
    for step in count(1):
        linked = F.col("share").isNotNull()
        ranks = (
            links.join(ranks.withColumnRenamed("id", "a"), "a")
            .select(
                F.col("b").alias("id"),
                F.when(linked, F.col("rank") * F.col("share")).alias("part"),
                *(F.when(~linked, F.col(c)).alias(c) for c in ("rank", "before")),
            )
            .groupBy("id")
            .agg(
                (F.coalesce(F.sum("part"), F.lit(0.0)) + restart).alias("next"),
                F.max("rank").alias("rank"),
                F.max("before").alias("before"),
            )
        )
        if step % STEPS == 0:
            ranks = store(ranks)
            change = ranks.agg(F.max(F.abs(F.col("next") - F.col("rank")))).first()[0]
            if change <= restart * error / (1 + error):
                return ranks.select("id", F.col("next").alias("rank"))
        mixed = F.col("before") + weight * (F.col("next") - F.col("before"))
        ranks = ranks.select("id", mixed.alias("rank"), F.col("rank").alias("before"))
        weight = 1 / (1 - follow**2 * (weight if step > 1 else 2) / 4)
