"""Whole texts of Arrow batches as numpy byte arrays, in slices of bounded size.

Spark hands a task its rows as Arrow batches.  The operators here work on the raw UTF-8 bytes
of many rows at once; a slice holds whole rows up to ``SLICE_BYTES`` of text (a longer text
makes a slice of its own), so the working memory of a task does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# ASCII white space: space and the control characters 0x09-0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Texts(NamedTuple):
    """Rows of one slice: their ids, joined UTF-8 bytes, the bounds of each text, and which were null."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    null: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes()


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The (id, text) rows of ``batches`` in slices; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        column = batch.column(1)
        null = column.is_null().to_numpy(zero_copy_only=False)
        column = column.fill_null("").cast(pa.large_string())
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(ids):
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            own = bounds[start : end + 1]
            yield Texts(ids[start:end], data[own[0] : own[-1]], own - own[0], null[start:end])
            start = end


def rows_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the row whose bounds hold each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds, 0 for an empty stretch."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words are runs of bytes other than ASCII white space and never cross rows."""
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


MIX = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all their bits (an invertible multiply-and-shift hash)."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


class Rolling:
    """Hashes of any stretch of a symbol sequence: the same symbols give the same 64-bit hash."""

    BASE = np.uint64(0xD6E8FEB86659FD93)
    INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))

    def __init__(self, symbols: np.ndarray) -> None:
        """``symbols``: 64-bit keys, one per position."""
        n = len(symbols)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * self._powers(self.BASE, n), out=self.total[1:])
        self.back = self._powers(self.INVERSE, n + 1)

    _kept: dict = {}

    @classmethod
    def _powers(cls, base: np.uint64, n: int) -> np.ndarray:
        kept = cls._kept.get(int(base))
        if kept is None or len(kept) < n:
            factors = np.full(max(n, SLICE_BYTES + 1024), base, np.uint64)
            factors[0] = 1
            kept = np.multiply.accumulate(factors)
            if n <= 2 * SLICE_BYTES:
                cls._kept[int(base)] = kept
        return kept[:n]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.back[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` symbols."""
        if len(self.total) <= width:
            return np.zeros(0, np.uint64)
        n = len(self.total) - width
        return mix((self.total[width:] - self.total[:n]) * self.back[:n])


def byte_keys(data: np.ndarray) -> np.ndarray:
    return _SYMBOL[data]


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of every word's bytes."""
    return Rolling(byte_keys(data)).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
