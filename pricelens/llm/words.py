"""Word hashes of whole texts, computed for an Arrow batch at a time inside Spark tasks.

A word is a run of characters other than space and ``\\t`` to ``\\r``.  Hashes are 64-bit and
depend on the word's UTF-8 bytes alone, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=_U64)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, _U64), np.ones(1, _U64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, _U64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive entries, one per start."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    return _span_hashes(hashes, starts, starts + width)


class Words(NamedTuple):
    """The words of texts ``first`` to ``first + len(bounds) - 1`` of a batch."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray  # text k holds hashes[bounds[k]:bounds[k + 1]]

    def texts(self) -> Iterator[tuple[int, np.ndarray]]:
        for k in range(len(self.bounds) - 1):
            yield self.first + k, self.hashes[self.bounds[k]:self.bounds[k + 1]]


def text_slices(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive whole texts of about a megabyte in all: first row, UTF-8 bytes, bounds. NULL is empty."""
    text = text.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_words(text: pa.Array, lower: bool = False, gaps: np.ndarray = _IS_SPACE) -> Iterator[Words]:
    """Hash all words of a text column, some whole texts at a time.

    ``lower`` folds A-Z first; ``gaps`` says for each byte value whether it stands between words.
    """
    for first, data, offsets in text_slices(text):
        solid = ~gaps[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = ~solid[:-1], ~solid[1:]
        starts = np.flatnonzero(solid & (before | cut[:-1]))
        ends = np.flatnonzero(solid & (after | cut[1:])) + 1
        hashes = _span_hashes(_BYTE_VALUES[_LOWER[data] if lower else data], starts, ends)
        yield Words(first, hashes, np.searchsorted(starts, offsets))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in ascending order."""
    ordered = np.sort(hashes)
    keep = np.ones(len(ordered), bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    return ordered[keep]


def lists(values: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of longs, one list for each array of 64-bit values."""
    bounds = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))
