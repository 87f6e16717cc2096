"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, phrases are grouped into longer ones, and so on up to one
phrase for the whole text.  Where to cut follows from a few neighbouring symbols alone, by
deterministic coin tossing, so equal passages are cut alike wherever they stand and get the same
phrase names except at their edges.  A fingerprint keeps the smallest names of a text's longer
phrases; two fingerprints tell how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from bizlytics.llm.arrow import Rolling, Texts, byte_keys, rows_of, slices

SIZE = 64  # names in a fingerprint at most
LEAST = 6  # bytes of a phrase that counts; shorter ones are shared by unrelated texts


def toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 6 for the symbols (below 16 where equal symbols met), unlike on neighbours.

    Each round labels a symbol by the lowest bit in which it differs from the one before, and by
    that bit's value.  Unlike neighbours stay unlike, and a label depends on few symbols.
    """
    for _ in range(3 if symbols.dtype == np.uint8 else 4):
        kind = symbols.dtype.type
        before = np.roll(symbols, 1)
        before[first] = ~symbols[first]
        differ = symbols ^ before | kind(1 << 8 * symbols.dtype.itemsize - 1)
        place = np.bitwise_count((differ & -differ) - kind(1))
        symbols = place * np.uint8(2) + (symbols >> place.astype(kind) & kind(1)).astype(np.uint8)
    return symbols


def cuts(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where phrases start: at every row's first symbol and where labels are lowest; runs of one symbol stay whole."""
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[bounds[:-1]] = True
    at = np.flatnonzero(new)
    first = np.searchsorted(at, bounds[:-1])
    labels = toss(symbols[at], first)
    low = (labels < np.roll(labels, 1)) & (labels <= np.roll(labels, -1))
    low[np.append(first[1:], len(at)) - 1] = False
    low[first] = True
    return at[low]


def parse(t: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, name and length in bytes of the phrases of every level, until each text is one phrase; empty texts have none."""
    rows = np.flatnonzero(np.diff(t.bounds))
    symbols, keys = t.data, byte_keys(t.data)
    at, bounds, ends = np.arange(len(t.data)), np.append(t.bounds[rows], len(t.data)), t.bounds[rows + 1]
    while len(rows):
        starts = cuts(symbols, bounds)
        stops = np.append(starts[1:], len(symbols))
        own = rows_of(starts, bounds)
        keys = Rolling(keys).of(starts, stops)
        at = at[starts]
        close = np.append(at[1:], 0)
        firsts = np.searchsorted(own, np.arange(len(rows) + 1))
        close[firsts[1:] - 1] = ends
        yield rows[own], keys, close - at
        more = np.diff(firsts) > 1
        left = more[own]
        keys, at = keys[left], at[left]
        symbols, bounds = keys, np.cumsum([0, *np.diff(firsts)[more]])
        rows, ends = rows[more], ends[more]


def names(t: Texts, size: int = SIZE, least: int = LEAST) -> pa.ListArray:
    """The ``size`` smallest names, in ascending order, of every text's phrases of ``least`` bytes or more.

    A text shorter than that has the name of the whole text alone.
    """
    rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    least = np.minimum(least, np.diff(t.bounds))
    for row, key, length in parse(t):
        fits = length >= least[row]
        rows.append(row[fits])
        keys.append(key[fits])
    row, key = np.concatenate(rows), (np.concatenate(keys) >> np.uint64(33)).astype(np.int32)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    row, key = row[new], key[new]
    first = np.searchsorted(row, np.arange(len(t.ids) + 1))
    kept = np.arange(len(row)) - first[row] < size
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(np.minimum(np.diff(first), size))).astype(np.int32), key[kept])


def fingerprint(docs: DataFrame, texts: tuple[str, ...] = ("text",), size: int = SIZE, least: int = LEAST) -> DataFrame:
    """``docs`` with each column of ``texts`` replaced by its fingerprint, an array of up to ``size`` names.

    Equal texts have equal fingerprints; null and empty texts have an empty one.
    """
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            out = list(batch.columns)
            for name in texts:
                i = columns.index(name)
                one = pa.record_batch([pa.array(np.arange(batch.num_rows)), batch.column(i)], ["id", "text"])
                out[i] = pa.concat_arrays([names(t, size, least) for t in slices([one])])
            yield pa.record_batch(out, columns)

    return docs.mapInArrow(run, StructType([StructField(f.name, ArrayType(IntegerType())) if f.name in texts else f for f in docs.schema]))


def likeness(one: str, other: str, size: int = SIZE) -> Column:
    """Share, from 0 to 1, of phrases that two fingerprints have in common, from the smallest names of both; 1 for two empty ones."""
    least = F.slice(F.array_sort(F.array_union(one, other)), 1, size)
    shared = F.size(F.array_intersect(least, F.array_intersect(one, other)))
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(shared / F.size(least))


def as_text(names: str) -> Column:
    """A fingerprint as a string of eight hexadecimal digits for each name."""
    return F.array_join(F.transform(names, lambda n: F.lower(F.lpad(F.hex(n), 8, "0"))), "")
