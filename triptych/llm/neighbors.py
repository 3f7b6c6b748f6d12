"""Nearest neighbours through balanced posting lists.

Centroids fitted on a sample divide the vectors into lists. A vector near the border
of its list is copied to the lists next to it, so that a query need not visit them
all. The nearest centroids are found by walking a graph that links each centroid to
its neighbours; a list is used if its centroid is at most a given ratio further away
than the nearest. Inside the lists distances are exact.

Every vector is in a list. Lists that the sample shows to be crowded are dealt out
in parts, and so are their queries, which bounds what a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.llm import words as W

# Vectors the lists are fitted on, vectors aimed at in a list, and the most lists:
# these bound what is gathered on the driver and broadcast.
SAMPLE_VECTORS = 20_000
LIST_VECTORS = 1_500
MAX_LISTS = 1_024
# A vector is copied to up to COPIES lists within COPY_RATIO of its nearest centroid.
COPIES = 4
COPY_RATIO = 1.05
# A query visits all lists within the first of these ratios that finds this share of
# the neighbours inside the sample.
VISIT_RATIOS = (1.02, 1.05, 1.08, 1.12, 1.18, 1.25, 1.35, 1.5, 2.0, 3.0)
SAMPLE_RECALL = 0.98
# Vectors, and queries, of a list that meet in one task.
PART_VECTORS = 100_000
PART_QUERIES = 10_000
LINKS = 16

_SPREAD = "bucket bigint, is_vector boolean, id bigint, embedding array<double>"
_FOUND = "query_id bigint, vec_id bigint, score double"


class Lists(NamedTuple):
    """Centroids, the graph over them, their usual distance to a vector and each one's share of the sample."""

    centroids: np.ndarray
    links: np.ndarray
    radius: float
    share: np.ndarray


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (y**2).sum(1)[None] - 2 * x @ y.T, 0))


def fit_lists(sample: np.ndarray, n_lists: int, rounds: int = 12) -> Lists:
    """Centroids by k-means; in each round, centroids of the smallest lists move into the largest."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.choice(len(sample), n_lists, replace=False)].copy()
    for turn in range(rounds):
        nearest = _distances(sample, centroids).argmin(1)
        size = np.bincount(nearest, minlength=n_lists)
        for i in np.flatnonzero(size):
            centroids[i] = sample[nearest == i].mean(0)
        if turn < rounds - 4:
            order = np.argsort(size, kind="stable")
            for small, large in zip(order, order[::-1]):
                if 4 * size[small] >= size[large] or small == large:
                    break
                centroids[small] = sample[rng.choice(np.flatnonzero(nearest == large))]
    apart = _distances(centroids, centroids)
    near = np.argsort(apart, axis=1, kind="stable")[:, 1 : LINKS + 1]
    far = rng.integers(0, n_lists, (n_lists, LINKS // 4))
    reach = _distances(sample, centroids)
    share = np.bincount(reach.argmin(1), minlength=n_lists) / len(sample)
    return Lists(centroids, np.concatenate([near, far], axis=1), float(reach.min(1).mean()), share)


def _within(distance: np.ndarray, ratio: float, radius: float) -> np.ndarray:
    least = distance.min(axis=1, keepdims=True)
    return distance <= least + (ratio - 1) * np.maximum(least, radius)


def _home_lists(distance: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``COPIES`` lists of each vector, nearest first, and which of them it is copied to."""
    order = np.argsort(distance, axis=1, kind="stable")[:, :COPIES]
    keep = _within(np.take_along_axis(distance, order, axis=1), COPY_RATIO, radius)
    keep[:, 0] = True
    return order, keep


def visit_ratio(lists: Lists, sample: np.ndarray, k: int) -> tuple[float, int]:
    """The ratio within which queries visit lists, and how many lists that usually is."""
    queries = sample[:300]
    apart = _distances(queries, sample)
    apart[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    near = np.argsort(apart, axis=1)[:, : min(k, len(sample) - 1)]
    order, keep = _home_lists(_distances(sample, lists.centroids), lists.radius)
    reach = _distances(queries, lists.centroids)
    for ratio in VISIT_RATIOS:
        visited = _within(reach, ratio, lists.radius)
        met = visited[np.arange(len(queries))[:, None, None], order[near]] & keep[near]
        if not near.size or met.any(axis=2).mean() >= SAMPLE_RECALL:
            break
    return ratio, int(np.percentile(visited.sum(axis=1), 90))


def nearest_lists(lists: Lists, x: np.ndarray, ratio: float, wanted: int) -> np.ndarray:
    """Distances to the centroids near each vector, found along the graph; all others are infinite.

    The walk goes on from the closest centroids met until the ``wanted`` closest have
    all been visited.
    """
    centroids, k = lists.centroids, len(lists.centroids)
    known = np.full((len(x), k), np.inf)
    start = np.unique(np.linspace(0, k - 1, min(k, 16)).astype(int))
    known[:, start] = _distances(x, centroids[start])
    visited = np.zeros(known.shape, dtype=bool)
    row = np.arange(len(x))
    while len(row):
        best = np.argsort(known[row], axis=1)[:, :wanted]
        ahead = ~visited[row[:, None], best] & np.isfinite(known[row[:, None], best])
        going = ahead.any(axis=1)
        row, best, ahead = row[going], best[going], ahead[going]
        if not len(row):
            break
        # The four closest that have not been visited.
        order = np.argsort(~ahead, axis=1, kind="stable")[:, :4]
        step = np.take_along_axis(best, order, axis=1)
        visited[row[:, None], step] = True
        near = lists.links[step].reshape(len(row), -1)
        gap = centroids[near] - x[row][:, None, :]
        known[row[:, None], near] = np.sqrt(np.einsum("nmd,nmd->nm", gap, gap))
    known[~_within(known, ratio, lists.radius)] = np.inf
    return known


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _spreader(lists: Lists, ratio: float, visits: int, n_vectors: int, n_queries: int):
    """Each vector to its lists and each query to the lists it visits, in parts where crowded."""
    parts = 1 + (COPIES * lists.share * n_vectors / PART_VECTORS).astype(np.int64)
    blocks = 1 + (visits * lists.share * n_queries / PART_QUERIES).astype(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                part = batch.slice(a, 1000)
                ids, is_query = part.column("id").to_numpy(), part.column("is_query").to_numpy(zero_copy_only=False)
                x = _matrix(part.column("embedding"))
                mixed = W.mix(ids.view(np.uint64)).view(np.int64) >> 8
                near = nearest_lists(lists, x, max(ratio, COPY_RATIO), visits + 8)
                order, keep = _home_lists(near, lists.radius)
                at, column = np.nonzero(keep)
                own = order[at, column]
                yield from _copies(part, at, own, mixed[at] % parts[own], None, blocks, True)
                at, own = np.nonzero(_within(near, ratio, lists.radius) & is_query[:, None])
                yield from _copies(part, at, own, None, mixed[at] % blocks[own], parts, False)

    return spread


def _copies(part, at, own, vector_part, query_block, others, is_vector: bool) -> Iterator[pa.RecordBatch]:
    # One row for each part or block on the other side, which all have to be met.
    times = others[own]
    other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at, own = np.repeat(at, times), np.repeat(own, times)
    side = np.repeat(vector_part if is_vector else query_block, times)
    bucket = (own << 40) | ((side if is_vector else other) << 20) | (other if is_vector else side)
    for a in range(0, len(at), 20_000):
        rows = pa.array(at[a : a + 20_000])
        yield pa.record_batch(
            {
                "bucket": bucket[a : a + 20_000],
                "is_vector": pa.array(np.full(len(rows), is_vector)),
                "id": part.column("id").take(rows),
                "embedding": part.column("embedding").take(rows),
            }
        )


def closest(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` nearest of ``x`` for each query but itself: query ids, ids, distances; ties to smaller ids."""
    rough = _distances(queries, x)
    rough[query_ids[:, None] == ids[None]] = np.inf
    if len(ids) > k:
        # Rounding must not decide between equal distances, so all that come close are measured.
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1 : k]
        near = rough <= limit + 1e-6 * (1 + limit)
    else:
        near = np.ones(rough.shape, dtype=bool)
    q, v = np.nonzero(near & np.isfinite(rough))
    exact = np.concatenate(
        [np.sqrt(((queries[q[i : i + 20_000]] - x[v[i : i + 20_000]]) ** 2).sum(1)) for i in range(0, len(q), 20_000)] or [np.zeros(0)]
    )
    order = np.lexsort((ids[v], exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    first = place < k
    return query_ids[q[first]], ids[v[first]], exact[first]


def _searcher(k: int):
    """Compare the queries of each bucket, which come first, with its vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, queries, query_ids = None, [], []
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            vectors = batch.column("is_vector").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(buckets) != 0) | (vectors[1:] != vectors[:-1])) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(buckets)]):
                if b == a:
                    continue
                if buckets[a] != bucket:
                    bucket, queries, query_ids = buckets[a], [], []
                x, ids = _matrix(batch.column("embedding").slice(a, b - a)), batch.column("id").to_numpy()[a:b]
                if not vectors[a]:
                    queries.append(x)
                    query_ids.append(ids)
                elif queries:
                    queries, query_ids = [np.concatenate(queries)], [np.concatenate(query_ids)]
                    for i in range(0, len(query_ids[0]), 500):
                        found = closest(queries[0][i : i + 500], query_ids[0][i : i + 500], x, ids, k)
                        yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), found)))

    return search


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda v: v != 0)


def nearest_neighbors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (numbers); ``is_query`` picks the
    rows to search for. ``score`` is the Euclidean distance in double precision; equal
    ones rank by ``vec_id``. A query gets all other vectors if there are fewer than ``k``.

    Null and all-zero embeddings, and those with null or non-finite components, take
    no part, nor do rows without an id or with another number of components than
    most of the sample. Rows that share an id are never each other's neighbours, and
    equal ones are found once. Other columns are not read.
    """
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where(F.col("id").isNotNull() & _usable(F.col("embedding")))
    sample = rows.select("id", "embedding").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lengths = sample.column("embedding").combine_chunks().value_lengths().to_numpy()
    size = int(np.bincount(lengths).argmax())
    x = _matrix(sample.column("embedding").combine_chunks().filter(pa.array(lengths == size)))
    rows = rows.where(F.size("embedding") == size)
    n_vectors, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).head()
    lists = fit_lists(x, int(np.clip(n_vectors // LIST_VECTORS, 1, min(MAX_LISTS, 1 + len(x) // 16))))
    found = (
        rows.mapInArrow(_spreader(lists, *visit_ratio(lists, x, k), n_vectors, n_queries), _SPREAD)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "is_vector")
        .mapInArrow(_searcher(k), _FOUND)
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def vector_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector, among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbors(vectors, F.col("vec_id") % 100 == 0)
