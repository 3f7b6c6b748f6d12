"""Groups of near-duplicate documents: MinHash bands find candidates, exact sets decide.

A document is its set of distinct five-word shingles. Documents with equal sets
are joined first, and one of them stands for all. Each such set gets a MinHash
signature; sets that agree on a whole band of it meet in a bucket. There, pairs
are compared a batch of hashes at a time, and a pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below the
chosen miss probability. Survivors are counted out on the full shingle sets.

A bucket sends on a spanning forest of its links, never its pairs. In a crowded
bucket, a document is compared only with those that share one of its rarest
shingles, which every similar pair does. Buckets with the same members are compared
once, and a bucket too large for one task is dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm import words as W
from triptych.operators.graph import component_links
from triptych.session import cut_lineage

SHINGLE = 5
BANDS = 32
ROWS = 4
HASHES = BANDS * ROWS
# Hashes compared between two looks at the posterior.
BATCH = 16
MISS_PROBABILITY = 1e-6
# Shingles of a bucket that one task compares with each other.
BLOCK_SHINGLES = 1_000_000
# Members from which on a bucket is searched by its rare shingles.
CROWDED = 64
# Shingles that a document counts for at least when blocks are cut, since short ones take time too.
LEAST_WEIGHT = 50

_FACTORS = W.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNED = "doc_id bigint, text_key bigint, n_shingles bigint, one bigint, two bigint, signature binary"
_LINKS = "a bigint, b bigint"


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text of fewer than ``size`` words is one shingle, a text without words none.
    """
    words = W.split(texts, lower=True)
    hashed = W.hashes(words)
    shingles = W.windows(hashed, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(shingles[a : b - size + 1]))
        else:
            sets.append(W.windows(hashed[a:b], b - a, seed=b - a) if b > a else shingles[:0])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set: ``HASHES`` 32-bit values."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            prints = [[int(W.mix(s ^ np.uint64(seed)).sum(dtype=np.uint64)) for s in sets] for seed in (0, 0x5BD1E995)]
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "text_key": part.column("text_key"),
                    "n_shingles": pa.array([len(s) for s in sets], type=pa.int64()),
                    "one": np.array(prints[0], dtype=np.uint64).view(np.int64),
                    "two": np.array(prints[1], dtype=np.uint64).view(np.int64),
                    "signature": pa.array([signature(s).tobytes() for s in sets], type=pa.binary()),
                }
            )


def least_matches(threshold: float, miss_probability: float) -> list[int]:
    """For each number of hashes compared, the matches a pair needs to stay in.

    With a uniform prior, the similarity of a pair with m matches in k hashes
    exceeds t with the probability that k + 1 draws of chance t succeed at most
    m times.
    """
    needed = []
    for k in range(HASHES + 1):
        reached = 0.0
        for m in range(k + 1):
            reached += comb(k + 1, m) * threshold**m * (1 - threshold) ** (k + 1 - m)
            if reached >= miss_probability:
                break
        needed.append(m)
    return needed


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())


class RareShingles:
    """Finds, for one set of a bucket, the later sets that may be similar enough to it.

    Order every set from its rarest shingle in the bucket to its most common one. Two
    sets that share ``percent`` per cent of their union share a shingle among the first
    ``size - ceil(size * percent / 100) + 1`` of each, so only those places are looked up.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.lexsort((shingle, count[shingle], owner))
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rare = order[(place < (sizes + 1 + (-sizes * percent) // 100)[owner]) & (count[shingle[order]] > 1)]
        by_shingle = rare[np.lexsort((owner[rare], shingle[rare]))]
        self._members = owner[by_shingle]
        # For every entry: where the later members with its shingle start and end.
        starts = np.arange(1, len(by_shingle) + 1)
        ends = np.searchsorted(shingle[by_shingle], shingle[by_shingle], side="right")
        by_owner = np.argsort(self._members, kind="stable")
        self._starts, self._ends = starts[by_owner], ends[by_owner]
        self._first = np.searchsorted(self._members[by_owner], np.arange(len(sets) + 1))

    def later(self, i: int, most: int) -> np.ndarray | None:
        """The later sets sharing a rare shingle with set ``i``; None if listing them takes over ``most`` steps."""
        here = slice(self._first[i], self._first[i + 1])
        starts, ends = self._starts[here], self._ends[here]
        if (ends - starts).sum() > most:
            return None
        return np.unique(np.concatenate([self._members[:0], *[self._members[a:b] for a, b in zip(starts, ends) if b > a]]))


def _linker(percent: int, miss_probability: float):
    needed = least_matches(percent / 100, miss_probability)

    def forest(sets: list[np.ndarray], signs: np.ndarray, side: np.ndarray, band: int) -> Iterator[tuple[int, int]]:
        """Links that connect all members that any links of this bucket connect."""
        label = np.arange(len(sets))
        blocks = side.any() and not side.all()
        rare = RareShingles(sets, percent) if len(sets) > CROWDED else None
        for i in range(len(sets) - 1):
            other = rare.later(i, len(sets) - i) if rare else None
            if other is None:
                other = np.arange(i + 1, len(sets))
            other = other[label[other] != label[i]]
            if blocks:
                other = other[side[other] != side[i]]
            matches = np.zeros(len(other), dtype=np.int64)
            for at in range(0, HASHES, BATCH):
                matches += (signs[other, at : at + BATCH] == signs[i, at : at + BATCH]).sum(axis=1)
                stays = matches >= needed[at + BATCH]
                other, matches = other[stays], matches[stays]
            if len(other):
                # A pair that also met in an earlier band is compared there.
                agree = (signs[other, : band * ROWS] == signs[i, : band * ROWS]).reshape(len(other), band, ROWS)
                other, matches = (x[~agree.all(axis=2).any(axis=1)] for x in (other, matches))
            for j in other[np.argsort(-matches, kind="stable")]:
                if label[j] != label[i]:
                    both = _overlap(sets[i], sets[j])
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        label[label == label[j]] = label[i]
                        yield i, j

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in W.slices(batch, "text"))
        for table in W.sorted_groups(parts, "bucket", 1):
            table = table.combine_chunks()
            bucket, doc, side, band = (table.column(c).to_numpy() for c in ("bucket", "doc_id", "side", "band"))
            sets = shingle_sets(table.column("text").chunk(0))
            signs = np.stack([signature(s) for s in sets])
            edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            found = [
                (doc[a + i], doc[a + j])
                for a, b in zip(edges, edges[1:])
                for i, j in forest(sets[a:b], signs[a:b], side[a:b], int(band[a]))
            ]
            if found:
                ends = np.sort(np.array(found, dtype=np.int64), axis=1)
                yield pa.record_batch({"a": ends[:, 0], "b": ends[:, 1]})

    return link


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    miss_probability: float = MISS_PROBABILITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when they share at least ``percent`` per cent of all
    their five-word shingles, A-Z and a-z being the same. ``component_id`` is the
    smallest ``doc_id`` that links lead to, ``kept`` marks the document with that id.

    Null, empty and blank texts have no shingles and stay alone. A row without a
    ``doc_id`` gets no component and is kept. Rows that share a ``doc_id`` are one
    document; all of them get the same verdict if their texts are equal. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("string").alias("text"),
    )
    signed = cut_lineage(texts.mapInArrow(_sign, _SIGNED))
    sets = cut_lineage(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("one", "two")
        .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "signature")).alias("first"))
        .select("one", "two", "first.*")
    )
    bands = sets.select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.posexplode(
            F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 4 * ROWS * b + 1, 4 * ROWS)) for b in range(BANDS)])
        ).alias("band", "bucket"),
    )
    buckets = (
        bands.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
            F.min("band").alias("band"),
            F.sum(F.greatest(F.col("n_shingles"), F.lit(LEAST_WEIGHT))).alias("weight"),
        )
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min(F.struct("band", "bucket", "weight")).alias("first"))
        .select("first.bucket", F.ceil(F.col("first.weight") / block_shingles).cast("int").alias("blocks"))
    )
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.col("other")
    members = (
        bands.join(buckets, "bucket")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "doc_id",
            "text_key",
            "band",
            F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias("bucket"),
            (own > other).alias("side"),
        )
    )
    links = (
        texts.join(members, ["doc_id", "text_key"])
        .select("bucket", "band", "side", "doc_id", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(_linker(percent, miss_probability), _LINKS)
    )
    roots = component_links(links).select(F.col("b").alias("first"), F.col("a").alias("root"))
    groups = (
        sets.select("one", "two", F.col("doc_id").alias("first"))
        .join(roots, "first", "left")
        .select("one", "two", F.coalesce("root", "first").alias("group"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "one", "two")
        .join(groups, ["one", "two"], "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it is the one to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
