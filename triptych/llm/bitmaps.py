"""Bitmaps over hashed values: filled by many tasks, then small enough to send to all of them.

A value falls on a cell, its hash cut to the bitmap's size. Tasks send the cells
they met by blocks, and whoever gets a block turns it into bits, so no task holds
more than a block. The size is chosen by the caller, who thereby bounds what is
gathered and sent: an eighth of a byte for each cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triptych.llm import words as W

BLOCK_CELLS = 1 << 20
CELLS = "block int, cells binary"


def size_for(values: int, per_value: int, most: int) -> int:
    """A power of two, at least ``per_value`` cells for each value but no more than ``most``."""
    return min(most, 1 << max(20, (per_value * max(values, 1) - 1).bit_length()))


def sent_cells(cells: np.ndarray, at_most: int) -> pa.RecordBatch:
    """``cells`` grouped by block, each repeated ``at_most`` times at the most."""
    cells = np.sort(cells)
    if len(cells) > at_most:
        again = np.zeros(len(cells), dtype=bool)
        again[at_most:] = cells[at_most:] == cells[:-at_most]
        cells = cells[~again]
    block = cells // BLOCK_CELLS
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(cells)]
    inner = (cells % BLOCK_CELLS).astype(np.uint32)
    parts = [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]
    return pa.record_batch(
        {
            "block": pa.array([int(block[a]) for a, _ in parts], type=pa.int32()),
            "cells": pa.array([inner[a:b].tobytes() for a, b in parts], type=pa.binary()),
        }
    )


def gather(sent: DataFrame, size: int, hits: int) -> np.ndarray:
    """The bitmap of cells met ``hits`` times or more, from rows of :func:`sent_cells`."""

    def to_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, met = None, np.zeros(BLOCK_CELLS, dtype=np.uint8)

        def done() -> pa.RecordBatch:
            bits = np.packbits(met >= hits, bitorder="little").tobytes()
            return pa.record_batch({"block": pa.array([block], type=pa.int32()), "cells": pa.array([bits], type=pa.binary())})

        for batch in batches:
            for number, cells in zip(batch.column("block").to_pylist(), batch.column("cells")):
                if number != block:
                    if block is not None:
                        yield done()
                    block = number
                    met[:] = 0
                # A row repeats a cell no more than ``hits`` times.
                found, times = np.unique(np.frombuffer(cells.as_buffer(), dtype=np.uint32), return_counts=True)
                met[found] = np.minimum(met[found] + times, hits)
        if block is not None:
            yield done()

    bits = np.zeros(size // 8, dtype=np.uint8)
    # At most ``size`` bits, whatever the number of values.
    for row in sent.repartition("block").sortWithinPartitions("block").mapInArrow(to_bits, CELLS).toLocalIterator():
        at = row["block"] * (BLOCK_CELLS // 8)
        bits[at : at + BLOCK_CELLS // 8] = np.frombuffer(row["cells"], dtype=np.uint8)
    return bits


def holds(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each cell."""
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def cells_of(hashes: np.ndarray, size: int, row: int = 0) -> np.ndarray:
    """The cell of each 64-bit hash in one of several independent rows of ``size`` cells."""
    spread = W.mix(hashes ^ np.uint64(row * 0x9E3779B97F4A7C15 % (1 << 64)))
    return (spread & np.uint64(size - 1)).astype(np.int64) + row * size
