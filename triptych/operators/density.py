"""How closely a graph is knit around each vertex: triangles and clustering.

Edges are ``src, dst`` rows without direction; repeats and self-loops add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triptych.operators.graph import vertex_degrees
from triptych.session import cut_lineage


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Per vertex: ``id, n_triangles, clustering``.

    ``clustering`` is the share of pairs of its neighbours that are neighbours
    themselves, NULL for a vertex with fewer than two.

    Every edge points from the end with fewer neighbours to the one with more. A vertex
    of a graph with m edges then has at most the root of 2m edges going out, a hub hardly
    any, so no list of neighbours grows with a hub. A triangle is found once: at its
    first vertex, whose other two are tested by looking the later one up among the
    second's.
    """
    degrees = cut_lineage(vertex_degrees(edges).select("id", "degree"))
    # Positions of both ends in the order by degree.
    ends = (
        edges.where("src <> dst")
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
        .join(degrees.select(F.col("id").alias("a"), F.struct("degree", "id").alias("x")), "a")
        .join(degrees.select(F.col("id").alias("b"), F.struct("degree", "id").alias("y")), "b")
    )
    out = cut_lineage(
        ends.select(F.least("x", "y")["id"].alias("id"), F.greatest("x", "y").alias("to"))
        .groupBy("id")
        .agg(F.transform(F.sort_array(F.collect_list("to")), lambda to: to["id"]).alias("later"))
    )
    second = out.select("id", "later", F.posexplode("later").alias("at", "second")).select(
        F.col("id").alias("first"), "second", F.slice("later", F.col("at") + 2, F.size("later")).alias("rest")
    )
    third = F.array_intersect("rest", "later")
    triangles = (
        second.where(F.size("rest") > 0)
        .join(out.select(F.col("id").alias("second"), "later"), "second")
        .select("first", "second", third.alias("third"))
        .where(F.size("third") > 0)
    )
    corner = lambda id, n: F.struct(id.alias("id"), n.cast("bigint").alias("n"))
    found = triangles.select(
        F.inline(
            F.concat(
                F.array(*[corner(F.col(c), F.size("third")) for c in ("first", "second")]),
                F.transform("third", lambda c: corner(c, F.lit(1))),
            )
        )
    )
    counts = found.groupBy("id").agg(F.sum("n").alias("n_triangles"))
    n, pairs = F.coalesce("n_triangles", F.lit(0)), F.col("degree") * (F.col("degree") - 1) / 2
    return degrees.join(counts, "id", "left").select(
        "id", n.alias("n_triangles"), F.when(F.col("degree") > 1, n / pairs).alias("clustering")
    )
