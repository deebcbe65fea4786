"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

A block of texts is hashed in a few passes over its bytes, so no Python
object is made per word.  Hashes are 64 bits wide and depend on the words
alone: every process, batch and cluster computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base))])
                        for base in (_BASE, _BASE_INVERSE))
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """Words of a block: hash, byte span in the block, and for text i the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def row_runs(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of ``limit`` units at most, or one row; row i spans ``offsets[i]:offsets[i + 1]``."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(stop, rows)
        row = stop


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for row, stop in row_runs(offsets, block_bytes):
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE, fold: bool = True) -> Words:
    """Words of a block; ``separators`` marks the bytes between words, ``fold`` lower-cases A-Z first."""
    data = _LOWER[data] if fold else data
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside & (~before | cut))
    end = np.flatnonzero(before & (~inside | cut))
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(hashes, start, end, np.searchsorted(start, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, the first word of each, and per text the range of its runs.

    A text of fewer words, but not none, has one run: its whole sequence.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    total = length.astype(np.uint64) * _PLACES[-1]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    whole = length == size
    for k in range(size):
        term = padded[at + k] * _PLACES[k]
        total += term if whole.all() else np.where(k < length, term, np.uint64(0))
    return mix(total), at, first


def full_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of exactly ``size`` words inside one text, and the first word of each."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    at = np.arange(counts.sum()) + np.repeat(words.first[:-1] - (np.cumsum(counts) - counts), counts)
    total = np.full(len(at), np.uint64(size) * _PLACES[-1])
    for k in range(size):
        total += words.hashes[at + k] * _PLACES[k]
    return mix(total), at
