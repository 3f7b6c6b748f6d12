"""Component labels and distances from a source, kept current as edge rows stream in.

Both jobs only ever merge or shorten: a new edge can join two components (the
merged component takes the smaller label) or open a shorter path (distances
only go down). Each micro-batch therefore starts from the current labels or
distances, works out the consequences of its own edges with the batch graph
operators, and upserts just the vertices that changed into a batch-keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from triptych.operators import graph
from triptych.sources.edges import edge_table, quarantine_weighted_edges, usable_weighted_edges
from triptych.streaming.tables import current, file_stream, read_batches, run_until_caught_up, snapshot_if_due, write_batch

LABEL_SCHEMA = StructType([StructField("id", LongType()), StructField("component", LongType())])
DISTANCE_SCHEMA = StructType([StructField("id", LongType()), StructField("distance", DoubleType())])
PAIR_SCHEMA = StructType(
    [StructField("a", LongType()), StructField("b", LongType()), StructField("weight", DoubleType())]
)
REJECTED_SCHEMA = StructType(
    [
        StructField("src", LongType()),
        StructField("dst", LongType()),
        StructField("weight", DoubleType()),
        StructField("reason", StringType()),
    ]
)


def merge_component_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Labels that change when ``edges`` are added: ``id, component``.

    ``labels`` holds the current ``id, component`` of every known vertex, each
    component labelled by its least id. New endpoints start as their own
    component. The batch edges, rewritten between current labels, form a small
    graph whose components say which old components merge; every member of a
    merged component takes the least label.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    known = ends.join(labels, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
    relabelled = (
        edges.join(known.withColumnsRenamed({"id": "src", "component": "c_src"}), "src")
        .join(known.withColumnsRenamed({"id": "dst", "component": "c_dst"}), "dst")
        .select(F.col("c_src").alias("src"), F.col("c_dst").alias("dst"))
    )
    merged = graph.connected_components(relabelled).withColumnsRenamed({"id": "old", "component": "new"})
    # Existing vertices whose component merged into a smaller one.
    moved = (
        labels.join(merged, labels["component"] == merged["old"])
        .where(F.col("new") < F.col("component"))
        .select("id", F.col("new").alias("component"))
    )
    # Endpoints seen for the first time.
    fresh = (
        ends.join(labels, "id", "left_anti")
        .join(merged, F.col("id") == F.col("old"), "left")
        .select("id", F.coalesce(F.col("new"), F.col("id")).alias("component"))
    )
    return moved.unionByName(fresh)


def streaming_components(
    spark: SparkSession, edges_source: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Connected-component labels maintained while edge rows stream in.

    Each batch upserts the vertices whose label changed into
    ``{out_dir}/labels``; progress is kept in ``{out_dir}/checkpoint``.
    Returns the current ``id, component``.
    """
    out = out_dir.rstrip("/")
    stream = edge_table(file_stream(spark, edges_source, files_per_batch))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        labels = current(spark, f"{out}/labels", LABEL_SCHEMA, ["id"], before=batch_id)
        write_batch(merge_component_labels(labels, batch), f"{out}/labels", batch_id)
        snapshot_if_due(spark, f"{out}/labels", LABEL_SCHEMA, ["id"], batch_id)

    run_until_caught_up(stream, upsert, f"{out}/checkpoint")
    return current(spark, f"{out}/labels", LABEL_SCHEMA, ["id"])


def lower_distances(dist: DataFrame, pairs: DataFrame, new_pairs: DataFrame, source) -> DataFrame:
    """Distances that improve when ``new_pairs`` join the graph: ``id, distance``.

    ``dist`` holds the current distances of reached vertices; ``pairs`` is the
    whole graph including the new edges. The new edges' endpoints offer each
    other their distance plus the weight (and the source starts at 0 when it
    first appears); relaxation then spreads only from vertices that improved.
    """
    ends = new_pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    start = ends.where(F.col("id") == F.lit(source)).select("id", F.lit(0.0).alias("offer"))
    forward = new_pairs.join(dist.withColumnsRenamed({"id": "a"}), "a").select(
        F.col("b").alias("id"), (F.col("distance") + F.col("weight")).alias("offer")
    )
    backward = new_pairs.join(dist.withColumnsRenamed({"id": "b"}), "b").select(
        F.col("a").alias("id"), (F.col("distance") + F.col("weight")).alias("offer")
    )
    offers = start.unionByName(forward).unionByName(backward).groupBy("id").agg(F.min("offer").alias("offer"))
    better = F.col("offer") < F.coalesce(F.col("distance"), F.lit(float("inf")))
    seeded = dist.join(offers, "id", "full_outer").select(
        "id",
        F.when(better, F.col("offer")).otherwise(F.col("distance")).alias("distance"),
        F.coalesce(better, F.lit(False)).alias("improved"),
    )
    relaxed = graph.relax(graph.weighted_adjacency(pairs), seeded)
    changed = relaxed.join(dist.withColumnRenamed("distance", "before"), "id", "left").where(
        F.col("before").isNull() | (F.col("distance") < F.col("before"))
    )
    return changed.select("id", "distance")


def streaming_shortest_paths(
    spark: SparkSession, edges_source: str, out_dir: str, source=0, files_per_batch: int | None = None
) -> DataFrame:
    """Distances from ``source`` maintained while weighted edge rows stream in.

    Each batch sets its rejected rows aside in ``{out_dir}/rejected``, adds its
    usable pairs to ``{out_dir}/pairs`` and upserts the lowered distances into
    ``{out_dir}/distances``. Returns every vertex with its current distance
    (NULL when unreachable).
    """
    out = out_dir.rstrip("/")
    stream = file_stream(spark, edges_source, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(quarantine_weighted_edges(batch), f"{out}/rejected", batch_id)
        new_pairs = graph.undirected_min_weight_edges(usable_weighted_edges(batch)).select("a", "b", "weight")
        write_batch(new_pairs, f"{out}/pairs", batch_id)
        pairs = read_batches(spark, f"{out}/pairs", PAIR_SCHEMA).drop("batch_id")
        new_pairs = read_batches(spark, f"{out}/pairs", PAIR_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
        dist = current(spark, f"{out}/distances", DISTANCE_SCHEMA, ["id"], before=batch_id)
        if dist.isEmpty():
            # Nothing is reached yet: solve the whole graph at once, with the
            # chain contraction the batch algorithm uses.
            lowered = graph.shortest_paths(pairs, source).where(F.col("distance").isNotNull())
        else:
            lowered = lower_distances(dist, pairs, new_pairs, source)
        write_batch(lowered, f"{out}/distances", batch_id)
        snapshot_if_due(spark, f"{out}/distances", DISTANCE_SCHEMA, ["id"], batch_id)

    run_until_caught_up(stream, upsert, f"{out}/checkpoint")
    pairs = read_batches(spark, f"{out}/pairs", PAIR_SCHEMA)
    vertices = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    dist = current(spark, f"{out}/distances", DISTANCE_SCHEMA, ["id"])
    return vertices.join(dist, "id", "left").select("id", "distance")
