"""Passages that repeat across a corpus, found exactly without comparing documents to each other.

Two equal windows of ``width`` symbols (bytes or words) choose the same anchor inside them: their
least ``lead`` symbols by hash.  So only anchors need to meet:

1. Documents are dealt to blocks.  Every block sends 32 bits of each anchor's hash to the bucket
   of that hash, and learns which anchors recur.
2. For recurring anchors a block sends the passage around them, once per different passage, to
   a bucket that holds every passage with the same lead.  A ``resolve`` function
   decides there which windows have an earlier twin.
3. The answers return to the block, which marks the covered symbols.

The texts are shuffled once: all three steps read the same exchange.  What travels for a
passage that millions of documents share is one row from each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from bizlytics.llm.arrow import Rolling, Texts, byte_keys, rows_of, slices, word_keys, words


SLICE = 1 << 18  # bytes of text at a time: some twenty numbers are held for each
FINER = 2  # buckets of passages for each shuffle partition: passages take more room than texts


class Passages(NamedTuple):
    """Passages of one bucket: the document and place of their anchors, and their symbols.

    ``before`` symbols stand before the anchor, fewer where the document begins.
    """

    docs: np.ndarray
    places: np.ndarray
    before: np.ndarray
    texts: list[bytes]


class Units(NamedTuple):
    """Symbols of a slice: their keys, the bounds of each document in them, and their bytes' bounds."""

    keys: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def as_bytes(t: Texts) -> Units:
    at = np.arange(len(t.data))
    return Units(byte_keys(t.data), t.bounds, at, at + 1)


def as_words(t: Texts) -> Units:
    starts, ends = words(t.data, t.bounds)
    return Units(word_keys(t.data, starts, ends), np.searchsorted(starts, t.bounds), starts, ends)


def anchors(u: Units, width: int, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions chosen by at least one window, and the hash of the ``lead`` symbols there."""
    n = len(u.keys) - lead + 1
    if len(u.keys) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = Rolling(u.keys).windows(lead)
    least, at, size, span = hashes, np.arange(n), 1, width - lead + 1
    while size < span:  # the leftmost least hash of every run, by doubling
        step = min(size, span - size)
        right = least[step:] < least[:-step]
        at = np.where(right, at[step:], at[:-step])
        least = np.where(right, least[step:], least[:-step])
        size += step
    ends = np.repeat(u.bounds[1:], np.diff(u.bounds))
    inside = np.arange(len(at)) + width <= ends[: len(at)]
    chosen = np.zeros(n, bool)
    chosen[at[inside]] = True
    found = np.flatnonzero(chosen)
    return found, hashes[found]


def _press(values: np.ndarray) -> bytes:
    """Compressed steps between 64-bit numbers, equal bytes of all numbers side by side."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return _zip(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _release(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_unzip(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def _zip(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + (pa.Codec("zstd", compression_level=3).compress(data, asbytes=True) if data else b"")


def _unzip(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""


def _ordered(table: pa.Table, columns: list[str]) -> pa.Table:
    """Some columns of a block, _key and _text among them, in an order that every reading of it repeats."""
    return table.select(columns).sort_by([("_key", "ascending"), ("_text", "ascending")])


def _slices(ordered: pa.Table) -> Iterator[tuple[Texts, int]]:
    """The slices of an ordered block, and how many bytes came before each."""
    before = 0
    for t in slices(ordered.select(["_key", "_text"]).to_batches(), SLICE):
        yield t, before
        before += len(t.data)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def mark(
    docs: DataFrame,
    units: Callable[[Texts], Units],
    resolve: Callable[[Passages, int, int], np.ndarray],
    width: int,
    lead: int,
    text: str = "text",
    key: str = "doc_id",
    carry: list[str] | None = None,
    splitters: np.ndarray | None = None,
) -> DataFrame:
    """``docs`` with spans: byte starts and ends of what windows with an earlier twin cover.

    ``resolve(passages, width, lead)`` returns a bit mask for each passage: bit d is set when
    the window that starts d symbols before the anchor has an earlier twin.  Result columns: ``carry``
    (``key`` by default), _text, starts, ends; one row per document.  There are two blocks for each of
    the session's shuffle partitions, so their size follows that setting.

    Passages meet by the hash of their lead, or with ``splitters`` (from ``sample_splitters``) in
    ranges of its first eight bytes.  Either way one lead is never split over buckets.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reach = width - lead
    carry = carry or [key]
    cased = F.coalesce(F.col(text), F.lit("")).alias("_text")
    blocks = docs.select(*carry, F.col(key).alias("_key"), cased, F.pmod(F.xxhash64(key), F.lit(2 * parts)).cast("int").alias("_block"))
    kept = docs.select(*carry).schema

    def send_hashes(table: pa.Table) -> pa.Table:
        found = [anchors(units(t), width, lead)[1] for t, _ in _slices(_ordered(table, ["_key", "_text"]))]
        hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
        bucket = _bucket(hashes, parts)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(parts + 1))
        low = hashes[order].astype(np.uint32)
        own = np.flatnonzero(np.diff(cuts))
        return pa.table({"block": pa.array(np.full(len(own), table["_block"][0].as_py(), np.int32)), "bucket": pa.array(own.astype(np.int32)), "data": pa.array([low[cuts[b] : cuts[b + 1]].tobytes() for b in own], pa.binary())})

    def recurring(table: pa.Table) -> pa.Table:
        parts_ = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["data"]]
        _, same, count = np.unique(np.concatenate(parts_), return_inverse=True, return_counts=True)
        flags = np.split((count > 1)[same], np.cumsum([len(x) for x in parts_])[:-1])
        return table.select(["block", "bucket"]).append_column("flags", pa.array([_zip(np.packbits(x).tobytes()) for x in flags], pa.binary()))

    def send_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        flags = {b: np.unpackbits(np.frombuffer(_unzip(x), np.uint8)) for b, x in zip(answers["bucket"].to_pylist(), answers["flags"].to_pylist())}
        used = dict.fromkeys(flags, 0)
        out: list[tuple] = []
        for t, before in _slices(_ordered(table, ["_key", "_text"])) if len(table) else ():
            u = units(t)
            at, hashes = anchors(u, width, lead)
            bucket = _bucket(hashes, parts)
            again = np.zeros(len(at), bool)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(parts + 1))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                n = cuts[b + 1] - cuts[b]
                again[order[cuts[b] : cuts[b + 1]]] = flags[b][used[b] : used[b] + n]
                used[b] += n
            at, bucket = at[again], bucket[again]
            if not len(at):
                continue
            bucket = _bucket(hashes[again], parts * FINER)
            if splitters is not None:
                bucket = np.searchsorted(splitters, _first_eight(t.data, at), "right")
            row = rows_of(at, u.bounds)
            first, last = np.maximum(at - reach, u.bounds[row]), np.minimum(at + width, u.bounds[row + 1])
            same = Rolling(u.keys).of(first, last) + (at - first).astype(np.uint64)
            out.append((t.ids[row], before + u.starts[at], at - u.bounds[row], at - first, last - at, same, bucket, [t.data[a:b].tobytes() for a, b in zip(u.starts[first], u.ends[last - 1])]))
        if not out:
            return pa.table({c: pa.array([], pa.int32() if c in ("block", "bucket") else pa.binary()) for c in PASSAGE_COLUMNS})
        docs_, starts, places, left, right, same, bucket = (np.concatenate([x[i] for x in out]) for i in range(7))
        texts = np.array([y for x in out for y in x[7]], object)
        # Copies of a passage within the block: the earliest is sent and answers for the others.
        order = np.lexsort((places, docs_, same))
        new = np.ones(len(order), bool)
        new[1:] = same[order][1:] != same[order][:-1]
        owner = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        sent = np.zeros(len(order), bool)
        sent[order[new]] = True
        twin_of = np.arange(len(order))
        twin_of[order] = owner
        columns: dict[str, list] = {c: [] for c in PASSAGE_COLUMNS}
        by_bucket = np.argsort(bucket, kind="stable")
        for members in np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1):
            b, own, rest = int(bucket[members[0]]), members[sent[members]], members[~sent[members]]
            values = (
                table["_block"][0].as_py(), b, _press(docs_[own]), _press(starts[own]), _press(places[own]), _zip(left[own].astype(np.uint8).tobytes()), _zip(right[own].astype(np.uint8).tobytes()),
                _zip(np.fromiter(map(len, texts[own]), np.uint32, len(own)).tobytes()), _zip(b"".join(texts[own])),
                _press(starts[rest]), _press(np.searchsorted(own, twin_of[rest])), _zip((docs_[rest] == docs_[twin_of[rest]]).tobytes()),
            )
            for c, v in zip(PASSAGE_COLUMNS, values):
                columns[c].append(v)
        return pa.table({c: pa.array(v, pa.int32() if c in ("block", "bucket") else pa.binary()) for c, v in columns.items()})

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        docs_, places = ([_release(r[c]) for r in rows] for c in ("docs", "places"))
        left = [np.frombuffer(_unzip(r["left"]), np.uint8) for r in rows]
        texts: list[bytes] = []
        for r in rows:
            ends = np.cumsum(np.frombuffer(_unzip(r["sizes"]), np.uint32), dtype=np.int64)
            whole = _unzip(r["texts"])
            texts += [whole[a:b] for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist())]
        found = resolve(Passages(np.concatenate(docs_), np.concatenate(places), np.concatenate(left).astype(np.int64), texts), width, lead)
        out = []
        for r, masks, own in zip(rows, np.split(found, np.cumsum([len(x) for x in docs_])[:-1]), left):
            right = np.frombuffer(_unzip(r["right"]), np.uint8)
            fits = _windows(own, right, width, reach)
            twins, within = _release(r["twins"]), np.frombuffer(_unzip(r["within"]), bool)
            # A copy's windows have the earlier passage for a twin, unless only other documents count.
            copies = np.where(within & (not resolve.within), masks[twins], fits[twins])
            starts = np.concatenate([_release(r["starts"]), _release(r["rest"])])
            masks = np.concatenate([masks & fits, copies & fits[twins]])
            some = masks != 0
            order = np.argsort(starts[some], kind="stable")
            out.append((r["block"], _press(starts[some][order]), _press(masks[some][order].astype(np.int64))))
        return pa.table({"block": pa.array([x[0] for x in out], pa.int32()), "starts": pa.array([x[1] for x in out], pa.binary()), "masks": pa.array([x[2] for x in out], pa.binary())})

    def cover(table: pa.Table, answers: pa.Table) -> pa.Table:
        starts = np.concatenate([np.zeros(0, np.int64), *map(_release, answers["starts"].to_pylist())])
        masks = np.concatenate([np.zeros(0, np.int64), *map(_release, answers["masks"].to_pylist())])
        order = np.argsort(starts, kind="stable")
        starts, masks = starts[order], masks[order]
        ordered = _ordered(table, list(dict.fromkeys([*carry, "_key", "_text"])))
        lows, highs = [], []
        for t, before in _slices(ordered):
            own = slice(*np.searchsorted(starts, [before, before + len(t.data)]))
            u = units(t)
            at = np.searchsorted(u.starts, starts[own] - before)
            depth = np.zeros(len(u.keys) + 1, np.int64)
            for d in range(reach + 1):
                first = at[(masks[own] >> d & 1) > 0] - d
                np.add.at(depth, first, 1)
                np.add.at(depth, first + width, -1)
            covered = np.cumsum(depth[:-1]) > 0
            edge = covered.copy()
            edge[1:] &= ~covered[:-1]
            firsts = u.bounds[:-1][u.bounds[:-1] < u.bounds[1:]]
            edge[firsts] = covered[firsts]
            begin = np.flatnonzero(edge)
            stop = covered.copy()
            stop[:-1] &= ~covered[1:] | edge[1:]
            end = np.flatnonzero(stop)
            row = rows_of(begin, u.bounds)
            cuts = np.searchsorted(row, np.arange(len(t.ids) + 1))
            low, high = u.starts[begin] - t.bounds[row], u.ends[end] - t.bounds[row]
            lows += [low[a:b] for a, b in zip(cuts, cuts[1:])]
            highs += [high[a:b] for a, b in zip(cuts, cuts[1:])]
        ordered = ordered.select([*carry, "_text"])
        return ordered.append_column("starts", pa.array(lows, pa.list_(pa.int64()))).append_column("ends", pa.array(highs, pa.list_(pa.int64())))

    by_block = blocks.groupBy("_block")
    hashes = by_block.applyInArrow(send_hashes, "block int, bucket int, data binary")
    flags = hashes.groupBy("bucket").applyInArrow(recurring, "block int, bucket int, flags binary")
    passages = by_block.cogroup(flags.groupBy("block")).applyInArrow(send_passages, ", ".join(f"{c} {'int' if c in ('block', 'bucket') else 'binary'}" for c in PASSAGE_COLUMNS))
    answers = passages.groupBy("bucket").applyInArrow(answer, "block int, starts binary, masks binary")
    out = StructType([*kept.fields, StructField("_text", StringType()), *(StructField(c, ArrayType(LongType())) for c in ("starts", "ends"))])
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cover, out)


def _first_eight(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts as they do."""
    out = np.zeros(len(at), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | data[at + i]
    return out


def sample_splitters(docs: DataFrame, width: int, lead: int, text: str = "text", key: str = "doc_id", rows: int = 2000) -> np.ndarray:
    """Bounds that deal the byte anchors of about ``rows`` documents evenly over the shuffle partitions.

    The sample only balances the buckets; it doesn't change a result.  ``lead`` is at least 8.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, rows / max(1, docs.count()))
    each = max(1, 200_000 // rows)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in slices(batches):
            at, _ = anchors(as_bytes(t), width, lead)
            row = rows_of(at, t.bounds)
            nth = np.arange(len(at)) - np.searchsorted(row, row)
            step = np.maximum(1, np.bincount(row, minlength=1)[row] // each) if len(row) else nth
            yield pa.record_batch({"lead": _first_eight(t.data, at[nth % step == 0]).view(np.int64)})

    picked = docs.where(F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select(key, text)
    found = np.sort(picked.mapInArrow(leads, "lead long").toPandas()["lead"].to_numpy(np.int64).view(np.uint64))
    buckets = parts * FINER
    return np.unique(found[np.arange(1, buckets) * len(found) // buckets]) if len(found) else found


PASSAGE_COLUMNS = ("block", "bucket", "docs", "starts", "places", "left", "right", "sizes", "texts", "rest", "twins", "within")


def _windows(left: np.ndarray, right: np.ndarray, width: int, reach: int) -> np.ndarray:
    """Mask of the windows that lie inside a passage with ``left`` symbols before its anchor and ``right`` from it on."""
    out = np.zeros(len(left), np.int64)
    for d in range(reach + 1):
        out |= ((left >= d) & (right.astype(np.int64) >= width - d)).astype(np.int64) << d
    return out
