"""Phrases that occur more often than their parts suggest, mined by partition.

The texts are mined shard by shard, each completely, at a support lowered to half
the share of ``min_count`` that the shard has of all bytes. A shard reports its support,
and by how much a phrase exceeds it. A phrase occurs at most as often as all supports and
its reports add up to, wherever its occurrences lie; those that may reach ``min_count``
become candidates, and a last pass counts each candidate in all texts, exactly.

Words are mined first, then pairs of words that are candidates, then longer phrases
of such pairs. So a shard never reports more than a few phrases for each of its words,
even when there are so many shards that a single occurrence exceeds its share.

Candidates are shared as a bitmap of fixed size. It may let others through, which
are counted as exactly and fall to ``min_count`` then; it never misses one. Reports
and counts travel packed, by parts of the phrases' hashes, not as a row each. Within
a part, a report names its phrase by 32 bits: parts do not grow with the input, so
few phrases share them however many there are.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.llm import bitmaps
from triptych.llm import words as W
from triptych.session import cut_lineage

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
# Text of a shard: what one task holds in memory.
SHARD_BYTES = 24 << 20
# The bitmap of candidates takes 32 MB at most, and a bit for each eight bytes of text before.
MAX_CELLS = 1 << 28

# Parts in which the phrases of a language are ranked before they meet.
PARTS = 32

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
# What tells phrases of a part from each other; the rest by a bitmap's size is the phrase's cell there.
_KEYS = 1 << 32
_REPORTS = "part int, share int, keys binary, beyond binary"
_PACKED = "part int, counts binary"
_COUNTS = "lang string, n_words int, phrase string, n bigint"


class Shard(NamedTuple):
    """Words in order, by their number in ``vocabulary``, and whether the next one continues a word's piece.

    Equal words of two languages are two entries of the vocabulary; ``lang`` has each entry's.
    """

    word: np.ndarray
    joined: np.ndarray
    vocabulary: pa.Array
    lang: np.ndarray
    langs: list[str]
    n_bytes: int


class Level(NamedTuple):
    """Distinct phrases of one length: how often each occurs, its hash, last word, and place of the rest in the level before."""

    count: np.ndarray
    hash: np.ndarray
    last: np.ndarray
    before: np.ndarray


class Slice(NamedTuple):
    """The part of a shard that one slice of texts makes: each word by number, and the words and languages numbered."""

    word: np.ndarray
    joined: np.ndarray
    vocabulary: pa.Array
    lang: np.ndarray


def _numbered(strings: pa.Array, lang: np.ndarray, n_langs: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    # A number for each distinct pair of word and language, in the least room.
    coded = strings.dictionary_encode()
    pairs, number = np.unique(coded.indices.to_numpy().astype(np.int64) * n_langs + lang, return_inverse=True)
    return number.astype(np.int32), coded.dictionary.take(pa.array(pairs // n_langs)), (pairs % n_langs).astype(np.int32)


def _slice(part: pa.RecordBatch, langs: dict[str, int]) -> Slice:
    words = W.split(part.column("text"), lower=True, between=_BETWEEN)
    row = np.repeat(np.arange(part.num_rows), np.diff(words.first))
    piece = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.start]
    joined = np.zeros(len(row), dtype=bool)
    joined[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    # The words without what is between them, as one Arrow column.
    offsets = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int64)
    data = words.data[~_BETWEEN[words.data]]
    strings = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(offsets), pa.py_buffer(data))
    lang = np.array([langs.setdefault(x, len(langs)) for x in part.column("lang").to_pylist()])
    number, vocabulary, lang = _numbered(strings, lang[row], len(langs))
    return Slice(number, joined, vocabulary, lang)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Shards of about ``SHARD_BYTES`` of text each, or of one text where that is longer."""
    held: list[Slice] = []
    langs: dict[str, int] = {}
    size = 0

    def done() -> Shard:
        lang = np.concatenate([s.lang for s in held])
        number, vocabulary, lang = _numbered(pa.concat_arrays([s.vocabulary for s in held]), lang, len(langs))
        first = np.cumsum([0, *(len(s.vocabulary) for s in held)])
        word = np.concatenate([number[at : at + len(s.vocabulary)][s.word] for at, s in zip(first, held)])
        return Shard(word, np.concatenate([s.joined for s in held]), vocabulary, lang, list(langs), size)

    for batch in batches:
        for part in W.slices(batch, "text"):
            held.append(_slice(part, langs))
            size += pc.sum(pc.binary_length(part.column("text"))).as_py()
            if size >= SHARD_BYTES:
                shard = done()
                held, langs, size = [], {}, 0
                yield shard
                del shard
    if held:
        yield done()


def _vocabulary_hashes(shard: Shard) -> np.ndarray:
    # The same for a word and language in every shard.
    ends = np.frombuffer(shard.vocabulary.buffers()[1], dtype=np.int64)[: len(shard.vocabulary) + 1]
    data = np.frombuffer(shard.vocabulary.buffers()[2] or b"", dtype=np.uint8)
    lang = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in shard.langs]
    return W.mix(W.hashes(W.Words(data, ends[:-1], ends[1:], ends)) ^ np.array(lang, dtype=np.uint64)[shard.lang])


def _levels(shard: Shard, max_words: int, stays: Callable[[Level, int], np.ndarray]) -> Iterator[Level]:
    """The phrases of one word, of two and so on that ``stays`` marks; others are not part of any longer one."""
    word_hash = _vocabulary_hashes(shard)
    n = len(word_hash)
    start, phrase = np.arange(len(shard.word), dtype=np.int32), shard.word
    level = Level(np.bincount(phrase, minlength=n), word_hash, np.arange(n), np.arange(n))
    for size in range(1, max_words + 1):
        kept = stays(level, size)
        shorter = Level(*(x[kept] for x in level))
        yield shorter
        if size == max_words:
            return
        number = np.cumsum(kept, dtype=np.int32) - 1
        there = kept[phrase]
        start, phrase = start[there], number[phrase[there]]
        # A longer phrase is made of two of this length, a word apart.
        begins = np.zeros(len(shard.word) + 1, dtype=bool)
        begins[start] = True
        longer = begins[start + 1] & shard.joined[start]
        start = start[longer]
        last = shard.word[start + size]
        pairs, phrase, count = np.unique(
            phrase[longer].astype(np.int64) * n + last, return_inverse=True, return_counts=True
        )
        before, last = pairs // max(n, 1), pairs % max(n, 1)
        level = Level(count, W.mix(shorter.hash[before] * _STEP + word_hash[last]), last, before)


def _by_part(hashes: np.ndarray, n_parts: int) -> Iterator[tuple[int, np.ndarray]]:
    part = (hashes % np.uint64(n_parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(cuts, cuts[1:]):
        yield int(part[order[a]]), order[a:b]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    # The rows of each part in turn, from batches sorted by it.
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, same in itertools.groupby(rows, key=lambda row: row["part"]):
        yield list(same)


def _reports(hashes: np.ndarray, counts: np.ndarray, share: int, n_parts: int) -> pa.RecordBatch:
    """What a shard reports of phrases found more than ``share`` times; every part learns the share."""
    # Rare phrases first: runs of equal counts take next to no room once compressed.
    order = np.argsort(counts, kind="stable")
    keys, beyond = bitmaps.cells_of(hashes, _KEYS).astype(np.uint32), (counts - share).astype(np.int32)
    found = {part: order[at] for part, at in _by_part(hashes[order], n_parts)}
    none = order[:0]
    rows = [(part, found.get(part, none)) for part in range(n_parts)]
    return pa.RecordBatch.from_pylist(
        [{"part": part, "share": share, "keys": keys[at].tobytes(), "beyond": beyond[at].tobytes()} for part, at in rows],
        _arrow(_REPORTS),
    )


def _may_reach(min_count: int, rows: list[dict]) -> np.ndarray:
    """The keys of phrases that may occur ``min_count`` times, from the reports of all shards on one part."""
    keys, beyond = (
        np.concatenate([np.frombuffer(row[c], dtype=kind) for row in rows])
        for c, kind in (("keys", np.uint32), ("beyond", np.int32))
    )
    phrases, which = np.unique(keys, return_inverse=True)
    unreported = sum(row["share"] for row in rows)
    return phrases[np.bincount(which, weights=beyond, minlength=len(phrases)) + unreported >= min_count]


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """Every phrase of one to ``max_words`` words that a language has ``min_count`` times: ``lang, n_words, phrase, n``.

    A row with 0 words and a null phrase holds the number of all words of a language.
    See :func:`collocations` for what words are.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = bitmaps.size_for(n_bytes // 8, 1, MAX_CELLS)
    n_parts = n_bytes // SHARD_BYTES + 1
    # Small partitions join into shards without a shuffle: the larger a shard, the less it reports in vain.
    texts = texts.coalesce(n_parts)
    send = docs.sparkSession.sparkContext.broadcast
    bits = np.zeros(size // 8, dtype=np.uint8)

    def miner(shortest: int, longest: int, known):
        def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _shards(batches):
                # Rounded, a support never reaches twice its value, so all of them stay below ``min_count``.
                share = round(min_count * shard.n_bytes / max(n_bytes, 1) / 2)

                def stays(level: Level, n_words: int) -> np.ndarray:
                    if n_words < shortest:
                        return bitmaps.holds(known.value, bitmaps.cells_of(level.hash, size))
                    return level.count > share

                levels = list(itertools.islice(_levels(shard, longest, stays), shortest - 1, None))
                hashes = np.concatenate([level.hash for level in levels])
                yield _reports(hashes, np.concatenate([level.count for level in levels]), share, n_parts)

        return mine

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            yield bitmaps.sent_cells(_may_reach(min_count, rows).astype(np.int64) % size, 1)

    for shortest, longest in ((1, 1), (2, 2), (3, max_words)):
        if shortest <= min(longest, max_words):
            reports = texts.mapInArrow(miner(shortest, longest, send(bits)), _REPORTS)
            sums = reports.repartition("part").sortWithinPartitions("part").mapInArrow(add_up, bitmaps.CELLS)
            bits = bits | bitmaps.gather(sums, size, hits=1)
    candidates = send(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            langs = pa.array(shard.langs, type=pa.string())
            n_all = np.bincount(shard.lang[shard.word], minlength=len(langs))
            yield _packed(0, _counted(langs, 0, pa.nulls(len(langs), pa.string()), n_all))
            known = lambda level, n_words: bitmaps.holds(candidates.value, bitmaps.cells_of(level.hash, size))
            phrases, hashes, counted = None, [], []
            for n_words, level in enumerate(_levels(shard, max_words, known), 1):
                words = shard.vocabulary.take(pa.array(level.last))
                if phrases is not None:
                    space = pa.scalar(" ", pa.large_string())
                    words = pc.binary_join_element_wise(phrases.take(pa.array(level.before)), words, space)
                phrases = words
                lang = langs.take(pa.array(shard.lang[level.last]))
                hashes.append(level.hash)
                counted.append(_counted(lang, n_words, phrases, level.count))
            table = pa.concat_tables(counted).combine_chunks()
            for part, at in _by_part(np.concatenate(hashes), n_parts):
                yield _packed(part, table.take(pa.array(at)))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            table = pa.concat_tables([_unpacked(row["counts"]) for row in rows])
            sums = table.group_by(["lang", "n_words", "phrase"], use_threads=False).aggregate([("n", "sum")])
            kept = sums.filter((pc.field("n_sum") >= min_count) | (pc.field("n_words") == 0))
            yield from kept.select(["lang", "n_words", "phrase", "n_sum"]).rename_columns(table.column_names).to_batches()

    packed = texts.mapInArrow(count, _PACKED)
    return packed.repartition("part").sortWithinPartitions("part").mapInArrow(total, _COUNTS)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def _counted(langs: pa.Array, n_words: int, phrases: pa.Array, counts: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "lang": langs,
            "n_words": pa.array(np.full(len(langs), n_words, dtype=np.int32)),
            "phrase": phrases.cast(pa.string()),
            "n": pa.array(counts, type=pa.int64()),
        }
    )


def _packed(part: int, table: pa.Table) -> pa.RecordBatch:
    # A few languages make up all rows.
    table = table.set_column(0, "lang", table["lang"].dictionary_encode())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return pa.RecordBatch.from_pylist([{"part": part, "counts": sink.getvalue().to_pybytes()}], _arrow(_PACKED))


def _unpacked(counts: bytes) -> pa.Table:
    table = pa.ipc.open_stream(counts).read_all()
    return table.set_column(0, "lang", table["lang"].cast(pa.string()))


def _first_of_each(scored: DataFrame, top: int) -> DataFrame:
    # Ranked in parts first, so that no task sorts all phrases of a common language.
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")
    parts = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    leading = parts.withColumn("rank", rank("lang", "part")).where(F.col("rank") <= top)
    return leading.withColumn("rank", rank("lang")).where(F.col("rank") <= top)


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP
) -> DataFrame:
    """Each language's ``top`` phrases by how much oftener they occur than their parts would by chance.

    Columns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a`` times, ``n``
    words are in its language, and ``score`` is the whole part of ``1000 * a * n / (l * r)``
    for the parts, found ``l`` and ``r`` times, into which it falls with the least score.
    A phrase that only ever occurs inside one longer phrase is left out.

    Words are what spaces and tabs part, A-Z lower-cased; phrases do not reach over
    ``. , ; : ! ?`` or line ends. Repeated rows count each. A null text is empty, a null
    language ``und``. Ties go to more occurrences, then to the phrase that sorts first.
    Without a phrase of two words or more there is no row. Other columns are not read.
    """
    counts = cut_lineage(phrase_counts(docs, min_count, max_words))
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("n_all"))
    phrases = counts.where("n_words > 1")
    # A phrase inside a longer one is also inside one that is longer by a single word.
    inner = [F.expr(f"substring_index(phrase, ' ', {side} * (n_words - 1))") for side in (1, -1)]
    holders = (
        phrases.where("n_words > 2")
        .select("lang", F.explode(F.array(*inner)).alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("n_longer"))
    )
    free = phrases.join(holders, ["lang", "phrase"], "left").where("n_longer IS NULL OR n_longer < n")
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = (
        free.select("lang", "phrase", "n_words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
        .withColumns(
            {
                "left": F.expr("substring_index(phrase, ' ', k)"),
                "right": F.expr("substring_index(phrase, ' ', k - n_words)"),
            }
        )
        .join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .join(totals, "lang")
    )
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n_all")}
    scored = (
        cuts.withColumns({"above": exact["a"] * exact["n_all"] * 1000, "under": exact["l"] * exact["r"]})
        .withColumn("score", F.expr("above div under"))
        .groupBy("lang", "phrase", "a", "n_all")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("n_all").alias("n"), "cut.score")
    )
    return _first_of_each(scored, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
