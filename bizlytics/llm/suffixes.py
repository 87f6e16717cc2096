"""Remove byte strings that an earlier document holds too, by sorted suffixes.

Sampled splitters range-partition the suffixes of recurring passages by their leading bytes.  A
bucket sorts them, eight bytes at a time, and compares neighbours.  A splitter never
parts suffixes with the same leading bytes, so no twins lie on both sides of a boundary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm import repeats
from bizlytics.llm.repeats import Passages

WIDTH = 50
LEAD = 24
PAD = 0xFF  # in no UTF-8 text


def _eight(rows: np.ndarray, first: int) -> np.ndarray:
    """The eight bytes from column ``first`` of each row as one number that sorts as they do."""
    part = np.zeros((len(rows), 8), np.uint8)
    own = rows[:, first : first + 8]
    part[:, : own.shape[1]] = own
    return part.view(">u8").ravel().astype(np.uint64)


def _sorted_runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equal-length byte rows, and for each place in it whether a new value begins."""
    n, width = rows.shape
    # Multikey sort: by the first eight bytes, then only ties by the next, and so on.
    part = _eight(rows, 0)
    order = np.argsort(part, kind="stable")
    part = part[order]
    new = np.ones(n, bool)
    new[1:] = part[1:] != part[:-1]
    for first in range(8, width, 8):
        run = np.cumsum(new) - 1
        tied = np.flatnonzero(np.bincount(run)[run] > 1)
        if not len(tied):
            break
        part = _eight(rows, first)[order[tied]]
        inner = np.lexsort((part, run[tied]))
        order[tied], part = order[tied][inner], part[inner]
        new[tied[1:]] |= (part[1:] != part[:-1]) & (tied[1:] == tied[:-1] + 1)
    return order, new


def _side_by_side(passages: Passages, width: int, reach: int) -> np.ndarray:
    """A row of bytes for each passage, with its anchor in column ``reach`` and PAD beyond its ends."""
    size = reach + width
    rows = bytearray([PAD]) * (size * len(passages.texts))
    # Copied text by text: an index for each byte would take many times the room of the passages.
    for i, (text, before) in enumerate(zip(passages.texts, passages.before.tolist())):
        first = i * size + reach - before
        rows[first : first + len(text)] = text
    return np.frombuffer(rows, np.uint8).reshape(-1, size)


def earlier_document(passages: Passages, width: int, lead: int) -> np.ndarray:
    """Bit d: the window d bytes before the anchor also starts in a smaller document."""
    reach, n = width - lead, len(passages.docs)
    masks = np.zeros(n, np.int64)
    if not n:
        return masks
    rows = _side_by_side(passages, width, reach)
    # Suffixes first, then what stands before them: equal passages lie together, in runs of one lead.
    order, new = _sorted_runs(np.hstack([rows[:, reach:], rows[:, :reach]]))
    heads = np.flatnonzero(new)
    passage = np.empty(n, np.int64)
    passage[order] = np.cumsum(new) - 1
    least = np.minimum.reduceat(passages.docs[order], heads)
    rows = rows[order[heads]]
    lead_new = np.ones(len(heads), bool)
    lead_new[1:] = (rows[1:, reach : reach + lead] != rows[:-1, reach : reach + lead]).any(axis=1)
    run = np.cumsum(lead_new) - 1
    mixed = np.flatnonzero(np.bincount(run)[run] > 1)  # different passages around one lead
    rows = rows[mixed]
    for d in range(reach + 1):
        first = least.copy()
        if len(mixed):
            order, new = _sorted_runs(rows[:, reach - d : reach - d + width])
            first[mixed[order]] = np.minimum.reduceat(least[mixed[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
        masks |= (passages.docs > first[passage]).astype(np.int64) << d
    return masks


earlier_document.within = False  # a twin in the same document doesn't count


def remove_repeats(docs: DataFrame, width: int = WIDTH, text: str = "text", key: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``carry`` (``key`` by default), _text, starts and ends (bytes removed), kept (the rest, as bytes).

    A byte goes when a string of ``width`` bytes that covers it also starts in a document with a
    smaller ``key``, judged on the texts as given.  A null text is empty.
    """
    lead = min(LEAD, width)
    splitters = repeats.sample_splitters(docs, width, lead, text, key)
    return keep_rest(repeats.mark(docs, repeats.as_bytes, earlier_document, width, lead, text, key, carry, splitters))


def keep_rest(marked: DataFrame) -> DataFrame:
    """Add kept: the bytes of _text outside its spans."""
    pieces = F.transform(
        F.arrays_zip(F.concat(F.array(F.lit(0).cast("long")), "ends").alias("low"), F.concat("starts", F.array(F.octet_length("_text").cast("long"))).alias("high")),
        lambda p: F.substring(F.col("_text").cast("binary"), p["low"].cast("int") + 1, (p["high"] - p["low"]).cast("int")),
    )
    whole = F.col("_text").cast("binary")
    return marked.withColumn("kept", F.when(F.size("starts") == 0, whole).otherwise(F.aggregate(pieces, F.lit(b""), lambda a, b: F.concat(a, b))))
