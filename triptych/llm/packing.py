"""Packing documents into training sequences of several lengths, with next to no padding.

Every document's tokens, closed by an end token, are cut into pieces of at most
the longest sequence. A piece is routed to the shortest tier of sequence lengths
that holds it. Tiers are packed from the longest down: each sequence starts with a
piece of its own tier, and what is left of it is filled with the largest pieces of
the shorter tiers that fit, the last one cut to measure.

Each task packs the rows it reads, a block of tokens at a time, and carries what
is left over to its next block, so nothing is shuffled and only a task's last few
sequences can have padding. Sequences are numbered by partition: the input must be
a stable read, such as a table of files, for a repeated task to give equal numbers.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.llm import words as W
from triptych.llm.bpe import WORD_FILE, encoder

TIERS = (256, 512, 1024, 2048)
# Tokens packed together; more gives better fits, fewer takes less memory.
BLOCK_TOKENS = 1_000_000
# Tokens of one training step; sequences of one length are grouped into such steps.
STEP_TOKENS = 65_536
END_TOKEN = 1

_PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "ids binary, sequence_length int, step_group bigint"
)
Piece = tuple[int, int, int]  # length, document, start


class Packer:
    """Packs pieces into sequences; ``take`` yields (sequence length, pieces) once full."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        # Pieces of each tier, shortest first.
        self.waiting: dict[int, list[Piece]] = {t: [] for t in self.tiers}
        self.tokens = 0

    def add(self, document: int, tokens: int) -> None:
        longest = self.tiers[-1]
        for start in range(0, tokens, longest):
            self._put((min(longest, tokens - start), document, start))
        self.tokens += tokens

    def _put(self, piece: Piece) -> None:
        insort(self.waiting[next(t for t in self.tiers if t >= piece[0])], piece)

    def _best(self, gap: int) -> Piece | None:
        """The longest piece of at most ``gap`` tokens; if all are longer, a cut of the shortest."""
        for tier in reversed(self.tiers):
            pieces = self.waiting[tier]
            at = bisect_right(pieces, (gap, 1 << 62, 0))
            if at:
                return pieces.pop(at - 1)
        for tier in self.tiers:
            if self.waiting[tier]:
                length, document, start = self.waiting[tier].pop(0)
                self._put((length - gap, document, start + gap))
                return gap, document, start
        return None

    def take(self, finish: bool = False) -> Iterator[tuple[int, list[Piece]]]:
        """Full sequences, longest tier first; with ``finish`` also the rest, of whatever length it has."""
        for tier in reversed(self.tiers):
            while self.waiting[tier] and self.tokens >= tier:
                first = self.waiting[tier].pop()
                sequence, gap = [first], tier - first[0]
                while gap:
                    piece = self._best(gap)
                    sequence.append(piece)
                    gap -= piece[0]
                self.tokens -= tier
                yield tier, sequence
        if not finish:
            return
        for tier in [*reversed(self.tiers), self.tokens % self.tiers[0]]:
            while self.tokens >= tier > 0:
                sequence, gap = [], tier
                while gap:
                    piece = self._best(gap)
                    sequence.append(piece)
                    gap -= piece[0]
                self.tokens -= tier
                yield tier, sequence


def _packer(file, tiers: tuple[int, ...], block_tokens: int, step_tokens: int, end_token: int):
    end = end_token.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = encoder(file.value), Packer(tiers)
        documents: dict[int, tuple[int | None, bytes]] = {}
        number = made = partition = 0
        steps = dict.fromkeys(packer.tiers, 0)

        def rows(finish: bool) -> pa.RecordBatch:
            nonlocal made
            out = []
            for length, sequence in packer.take(finish):
                step = steps.get(length, 0) // max(1, step_tokens // length)
                steps[length] = steps.get(length, 0) + 1
                offset = 0
                for n, document, start in sequence:
                    doc_id, ids = documents[document]
                    piece = ids[4 * start : 4 * (start + n)]
                    out.append((doc_id, start, n, len(ids) // 4, partition << 33 | made, offset, piece, length, partition << 33 | step))
                    offset += n
                made += 1
            waiting = {d for pieces in packer.waiting.values() for _, d, _ in pieces}
            for document in documents.keys() - waiting:
                del documents[document]
            names = [c.split()[0] for c in _PIECES.split(", ")]
            types = [pa.int64()] * 6 + [pa.binary(), pa.int32(), pa.int64()]
            return pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*out) if out else [[]] * 9, types)], names=names)

        fresh = 0
        for batch in batches:
            for part in W.slices(batch, "text"):
                partition = part.column("partition")[0].as_py()
                ids = coder.encode_many(part.column("text").to_pylist())
                for doc_id, own in zip(part.column("doc_id").to_pylist(), ids):
                    documents[number] = doc_id, own + end
                    packer.add(number, len(own) // 4 + 1)
                    fresh += len(own) // 4 + 1
                    number += 1
                if fresh >= block_tokens:
                    yield rows(False)
                    fresh = 0
        yield rows(True)

    return pack


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    tiers: tuple[int, ...] = TIERS,
    block_tokens: int = BLOCK_TOKENS,
    step_tokens: int = STEP_TOKENS,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece of a document: where it comes from, where it goes and its token ids.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length``; ``doc_tokens``, with the end token; ``sequence_id``; ``offset`` in the
    sequence; ``ids`` (binary, unsigned 32-bit little-endian); ``sequence_length``; and
    ``step_group``, which with ``sequence_length`` names a training step. All full steps
    hold ``step_tokens`` tokens, whatever the length of their sequences.

    Every token lies in one piece and sequences have no gaps. A null, empty or
    blank text is its end token alone. Repeated rows are packed each, a row
    without ``doc_id`` like any other. Other columns are not read.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.spark_partition_id().alias("partition"),
    )
    return rows.mapInArrow(_packer(shared, tiers, block_tokens, step_tokens, end_token), _PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of up to 2,048 tokens: pieces with checksums of their ids."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{WORD_FILE}").select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
        "step_group",
    )
