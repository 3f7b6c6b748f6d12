"""Words of many texts at once, found and hashed with array arithmetic inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts arrive as Arrow columns; all functions here work
on one slice of a few megabytes at a time, so memory does not depend on how many
or how long the texts are that a task reads, only on its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII character that is not a letter.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


class Words(NamedTuple):
    """The words of a column of texts, in order.

    ``data`` holds the texts' bytes; word ``i`` is ``data[start[i]:end[i]]`` and
    text ``t`` owns the words ``first[t]`` to ``first[t + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``max_bytes`` of ``column`` each."""
    if not batch.num_rows:
        return
    offsets, _ = _buffers(batch.column(column))
    part = (offsets[1:] - offsets[0]) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    found = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return found, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def split(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """The words of each text; a null text has none.

    ``lower`` turns A-Z into a-z; ``between`` marks the bytes that part words.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    offsets, data = _buffers(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    # Powers of the base and of its inverse modulo 2**64, kept between calls.
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        _powers = tuple(
            np.concatenate([np.ones(1, dtype=np.uint64), np.cumprod(np.full(size - 1, b, dtype=np.uint64))])
            for b in (_BASE, _INVERSE)
        )
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if not len(words.start):
        return np.zeros(0, dtype=np.uint64)
    length = words.end - words.start
    at = np.arange(int(length.sum()), dtype=np.int64)
    begin = np.cumsum(length) - length
    inner = at - np.repeat(begin, length)
    letters = words.data[inner + np.repeat(words.start, length)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * _powers_to(int(length.max()))[0][inner], begin))


def windows(values: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values, by their order."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers_to(len(values))
    values = mix(values + np.uint64((seed * 0xD1342543DE82EF95 + 1) % (1 << 64)))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * up)])
    return mix((total[size:] - total[:-size]) * down[:n])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str, max_rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of whole groups.

    Small groups share a table of up to about ``max_rows`` rows; a table never
    ends inside a group.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if rows >= max_rows:
            last = held[-1].column(key)[-1].as_py()
            cut = 0 if keys[0] != last else int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
            if cut < len(keys):
                if cut:
                    held.append(batch.slice(0, cut))
                yield pa.Table.from_batches(held)
                held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
