"""Removing passages that an earlier document already holds, word for word.

A window is ``window`` consecutive words of one document. A word goes when a
window over it also occurs in a document with a smaller id.

Every window is filed under its minimiser, the least hash among its runs of
``seed`` words: equal windows always meet there. Consecutive windows mostly share
their minimiser, so they travel as one packed string of words (a super-k-mer),
about three times the text instead of fifty times, and only where the minimiser
occurs in two documents at all. In its bucket a string is taken apart into
windows again, which are sorted to find the first document of each.

A minimiser met very often, as in a notice under a third of all documents, would
make one bucket too large. The windows of such a bucket travel one by one as
128-bit fingerprints and are spread by fingerprint instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triptych.llm import words as W

WINDOW = 50
SEED = 10
# A bucket with more windows than this is spread over the cluster by fingerprint.
HOT_WINDOWS = 1_000_000
# Windows that a task sorts at once.
SORT_WINDOWS = 500_000

_PIECES = "doc_id bigint, text_key bigint, bucket bigint, start int, n int"
_PACKED = "bucket bigint, doc_id bigint, text_key bigint, start int, packed binary, fingerprint boolean"
_REPEATS = "doc_id bigint, text_key bigint, start int, n int"


def _windows_of(words: W.Words, size: int) -> np.ndarray:
    # Whether a window of ``size`` words that stays in its text begins at each word.
    n_words = len(words.start)
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(n_words) + size <= ends


def _cutter(window: int, seed: int):
    """Each text's runs of consecutive windows with one minimiser: bucket, first word, windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.split(part.column("text"))
                n = len(words.start) - window + 1
                if n <= 0:
                    continue
                least = W.sliding_min(W.windows(W.hashes(words), seed), window - seed + 1)
                row = np.repeat(np.arange(part.num_rows), np.diff(words.first))[:n]
                whole = np.flatnonzero(_windows_of(words, window)[:n])
                if not len(whole):
                    continue
                new = np.ones(len(whole), dtype=bool)
                new[1:] = (least[whole[1:]] != least[whole[:-1]]) | (row[whole[1:]] != row[whole[:-1]])
                begin = np.flatnonzero(new)
                at = whole[begin]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(row[at])),
                        "text_key": part.column("text_key").take(pa.array(row[at])),
                        "bucket": least[at].view(np.int64),
                        "start": (at - words.first[row[at]]).astype(np.int32),
                        "n": np.diff(np.append(begin, len(whole))).astype(np.int32),
                    }
                )

    return cut


def _fingerprints(words: W.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    hashed = W.hashes(words)
    return W.windows(hashed, window, 1), W.windows(hashed, window, 2)


def _packer(window: int):
    """The shared runs of each text as packed strings, or as fingerprints for hot buckets."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.split(part.column("text"))
                runs = part.column("runs")
                of = np.repeat(np.arange(part.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
                flat = runs.flatten()
                start, n, bucket, hot = (
                    flat.field(k).to_numpy(zero_copy_only=False) for k in ("start", "n", "bucket", "hot")
                )
                at = words.first[of] + start
                data = words.data.tobytes()
                cold = np.flatnonzero(~hot)
                begin, end = words.start[at[cold]], words.end[at[cold] + n[cold] + window - 2]
                yield _packed_rows(
                    part, of[cold], bucket[cold], start[cold], [data[a:b] for a, b in zip(begin.tolist(), end.tolist())], False
                )
                if hot.any():
                    one, two = _fingerprints(words, window)
                    hot = np.flatnonzero(hot)
                    inner = np.arange(n[hot].sum()) - np.repeat(np.cumsum(n[hot]) - n[hot], n[hot])
                    each = np.repeat(at[hot], n[hot]) + inner
                    both = np.stack([one[each], two[each]], axis=1)
                    yield _packed_rows(
                        part, np.repeat(of[hot], n[hot]), one[each].view(np.int64), np.repeat(start[hot], n[hot]) + inner,
                        [x.tobytes() for x in both], True,
                    )

    return pack


def _packed_rows(part, of, bucket, start, packed: list[bytes], fingerprint: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(bucket, type=pa.int64()),
            "doc_id": part.column("doc_id").take(pa.array(of)),
            "text_key": part.column("text_key").take(pa.array(of)),
            "start": pa.array(start.astype(np.int32)),
            "packed": pa.array(packed, type=pa.binary()),
            "fingerprint": pa.array(np.full(len(of), fingerprint)),
        }
    )


def _finder(window: int):
    """Windows that a smaller document holds too, in batches sorted by bucket and document.

    Between batches only the first document of each window of the bucket at hand
    is kept, so a window shared by any number of documents takes one entry.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=_SEEN)
        for batch in batches:
            for part in W.slices(batch, "packed", SORT_WINDOWS * 8):
                rows = _unpack(part, window)
                # Entries from before sort first among equal windows: they hold smaller ids.
                every = np.concatenate([seen, rows["key"]])
                order = np.lexsort((np.arange(len(every)), every["doc"], every["two"], every["one"], every["bucket"]))
                ranked = every[order]
                new = np.ones(len(ranked), dtype=bool)
                for name in ("bucket", "one", "two"):
                    new[1:] &= ranked[name][1:] == ranked[name][:-1]
                new[1:] = ~new[1:]
                first = ranked[new]
                repeated = np.zeros(len(every), dtype=bool)
                repeated[order] = ranked["doc"] > first["doc"][np.cumsum(new) - 1]
                seen = first[first["bucket"] == rows["key"]["bucket"][-1]] if len(rows["key"]) else seen
                found = np.flatnonzero(repeated[len(every) - len(rows["key"]) :])
                if len(found):
                    yield _as_runs(part, rows["row"][found], rows["start"][found])

    return find


_SEEN = np.dtype([("bucket", "i8"), ("one", "u8"), ("two", "u8"), ("doc", "i8")])


def _unpack(part: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """One entry per window of the packed rows, in row order."""
    packed, marked = part.column("packed"), part.column("fingerprint").to_numpy(zero_copy_only=False)
    is_text = np.flatnonzero(~marked)
    words = W.split(packed.take(pa.array(is_text)))
    one, two = _fingerprints(words, window)
    at = np.flatnonzero(_windows_of(words, window))
    owner = np.repeat(np.arange(len(is_text)), np.diff(words.first))[at]
    given = np.flatnonzero(marked)
    prints = np.frombuffer(b"".join(packed.take(pa.array(given)).to_pylist()), dtype=np.uint64).reshape(-1, 2)
    row = np.concatenate([is_text[owner], given])
    order = np.argsort(row, kind="stable")
    row = row[order]
    key = np.zeros(len(row), dtype=_SEEN)
    key["bucket"] = part.column("bucket").to_numpy()[row]
    key["one"] = np.concatenate([one[at], prints[:, 0]])[order]
    key["two"] = np.concatenate([two[at], prints[:, 1]])[order]
    key["doc"] = part.column("doc_id").to_numpy()[row]
    start = np.concatenate([at - words.first[owner], np.zeros(len(given), dtype=np.int64)])[order]
    return {"key": key, "row": row, "start": start + part.column("start").to_numpy()[row]}


def _as_runs(part: pa.RecordBatch, row: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(new)
    at = pa.array(row[begin])
    return pa.record_batch(
        {
            "doc_id": part.column("doc_id").take(at),
            "text_key": part.column("text_key").take(at),
            "start": start[begin].astype(np.int32),
            "n": np.diff(np.append(begin, len(row))).astype(np.int32),
        }
    )


def _remover(window: int):
    """Texts without the words that repeated windows cover, with word counts."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.split(part.column("text"))
                runs = part.column("runs")
                of = np.repeat(
                    np.arange(part.num_rows), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                )
                flat = runs.flatten()
                start, n = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("start", "n"))
                at = words.first[of] + start
                change = np.zeros(len(words.start) + 1, dtype=np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + n + window - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                before = np.concatenate([[0], np.cumsum(gone)])
                n_removed = before[words.first[1:]] - before[words.first[:-1]]
                texts = part.column("text").to_pylist()
                for t in np.flatnonzero(n_removed):
                    texts[t] = _kept_text(words, gone, words.first[t], words.first[t + 1])
                yield pa.record_batch(
                    {
                        "rest": part.column("rest"),
                        "text": pa.array(texts, type=pa.string()),
                        "n_words": np.diff(words.first),
                        "n_removed": n_removed,
                    }
                )

    return remove


def _kept_text(words: W.Words, gone: np.ndarray, a: int, b: int) -> str:
    # Kept words with the white space that follows them.
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8))) + a
    runs = [
        words.data[words.start[i] : words.start[j] if j < b else words.end[j - 1]].tobytes()
        for i, j in zip(edges[::2], edges[1::2])
    ]
    return b"".join(runs).decode("utf-8", "replace")


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, seed: int = SEED, hot_windows: int = HOT_WINDOWS
) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus ``n_words`` and ``n_removed`` (long).

    ``docs`` needs ``doc_id`` (integer) and ``text``. Windows are judged on the
    texts as given, so a passage always stays in the smallest document that holds
    it; a passage repeated only inside one document stays. Kept words keep the
    white space that follows them, and a text that loses nothing is unchanged.

    A null text stays null and has no words. A row without a ``doc_id`` is
    unchanged and takes nothing from others. Rows that share a ``doc_id`` are one
    document, so none of them loses words to another. Input columns called
    ``n_words`` or ``n_removed`` are replaced; all others pass through.
    """
    added = {"n_words", "n_removed"}
    rest = [c for c in docs.columns if c != "text" and c not in added]
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("string").alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"),
    )
    texts = keyed.select("doc_id", "text_key", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    pieces = texts.mapInArrow(_cutter(window, seed), _PIECES)
    shared = (
        pieces.groupBy("bucket")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("n").alias("windows"))
        .where("low < high")
        .select("bucket", (F.col("windows") > hot_windows).alias("hot"))
    )
    runs = (
        pieces.join(shared, "bucket")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "n", "bucket", "hot")).alias("runs"))
    )
    repeats = (
        texts.join(runs, ["doc_id", "text_key"])
        .mapInArrow(_packer(window), _PACKED)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(_finder(window), _REPEATS)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )
    result = StructType([keyed.schema["rest"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    done = keyed.join(repeats, ["doc_id", "text_key"], "left").mapInArrow(_remover(window), result)
    columns = [F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns if c not in added]
    return done.select(*columns, "n_words", "n_removed")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after repeated 50-word passages are removed: word counts and a digest of what is kept."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )
