"""Pack tokenised documents into training windows of near-equal length.

A task tokenises its documents, cuts each into short pieces and shares the pieces of many
documents out over windows by Karmarkar-Karp multiway differencing: partial partitions are
merged so that their imbalances cancel.  When a window would pass the capacity, the group is
shared out again over one more window.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.arrow import slices

CAPACITY = 2048
END = 1  # closes every document

# How byte-level BPE splits a text before merging: contractions, words, numbers, signs; then white space.
SPLIT = r"'(?:[sdmt]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


_encoders: dict[str, Callable[[str], list[int]]] = {}


def encoder(path: str) -> Callable[[str], list[int]]:
    """The tokenizer file's plain encoding (no special tokens added), loaded once per Python process.

    A byte-level vocabulary whose ids follow its merges runs in tiktoken, which gives the same ids
    several times faster; any other file, and any text that names a special token, runs in tokenizers.
    """
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        plain = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        _encoders[path] = _fast(json.loads(tokenizer.to_str()), plain) or plain
    return _encoders[path]


def _fast(spec: dict, plain: Callable[[str], list[int]]) -> Callable[[str], list[int]] | None:
    """tiktoken's encoding of the same vocabulary, or None when the file does more than byte-level merges."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer") or model["type"] != "BPE":
        return None
    special = {x["content"] for x in spec["added_tokens"]}
    merges = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
    if any(model["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    import tiktoken

    # Byte-level vocabularies print a byte as itself where it is visible, and the others from U+0100 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    general, single = (
        tiktoken.Encoding("bytes", pat_str=SPLIT + end, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for end in (r"|\s+(?!\S)|\s+", r"|\s+")
    )
    # Only two white-space characters in a row need the look-ahead, which is slow.
    marks, double = re.compile("|".join(map(re.escape, special)) or r"(?!)"), re.compile(r"\s\s")
    return lambda text: plain(text) if marks.search(text) else general(text) if double.search(text) else single(text)


def differencing(lengths: np.ndarray, windows: int) -> list[list[int]]:
    """Items of each window after Karmarkar-Karp differencing of ``lengths`` into ``windows`` parts.

    Every item starts as a partition with one filled part.  The two partitions with the largest
    spread are merged, the fullest part of one with the emptiest of the other, until one is left.
    Parts that are still empty are not stored.
    """
    heap = [(-int(n), i, [(int(n), [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    tie = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)  # both: parts by falling sum, without the empty ones
        alone = windows - len(b)
        merged = a[:alone] + b[: max(0, windows - len(a))]
        for (n, own), (m, other) in zip(a[alone:], reversed(b[max(0, windows - len(a)) :])):
            merged.append((n + m, own + other))
        merged.sort(key=lambda part: -part[0])
        least = merged[-1][0] if len(merged) == windows else 0
        # Take the common part away: only differences matter for later merges.
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
        tie += 1
    return [own for _, own in heap[0][2]] if heap else []


def share_out(lengths: np.ndarray, capacity: int = CAPACITY) -> list[list[int]]:
    """Windows of items with at most ``capacity`` in each; the window count rises until all fit."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        found = differencing(lengths, windows)
        if max(int(lengths[own].sum()) for own in found) <= capacity:
            return found
        windows += 1


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, piece: int = 128, group: int = 64, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece: where it comes from and where it lies in its sequence.

    Every document is its token ids and a closing id 1; a null text is that id alone.  Full
    windows are cut from long documents as they are.  What is left is cut into pieces of up to
    ``piece`` ids, which are shared out over about ``group`` windows at a time.  Nothing is
    shuffled: a task packs its own documents, and only its last group is smaller.
    ``capacity`` must be a power of two or at least larger than ``piece``.

    Columns: ``key``, start, length, ids_crc32 (ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id, offset, and ids when asked for by ``pack_ids``.
    """
    return _packed(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), tokenizer, capacity, piece, group, False).withColumnRenamed("doc_id", key)


def pack_ids(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, piece: int = 128, group: int = 64, text: str = "text", key: str = "doc_id") -> DataFrame:
    """As ``pack``, with the token ids of every piece in the column ids."""
    return _packed(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), tokenizer, capacity, piece, group, True).withColumnRenamed("doc_id", key)


def _packed(docs: DataFrame, tokenizer: str, capacity: int, piece: int, group: int, with_ids: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        waiting: list[tuple] = []
        held = 0

        def place(windows: list[list[tuple]]) -> None:
            nonlocal sequence
            for own in windows:
                offset = 0
                for doc, start, total, ids in own:
                    raw = ids.tobytes()
                    rows.append((doc, start, len(ids), zlib.crc32(raw), total, sequence, offset, ids if with_ids else None))
                    offset += len(ids)
                sequence += 1

        def settle() -> None:
            nonlocal waiting, held
            lengths = np.array([len(x[3]) for x in waiting])
            place([[waiting[i] for i in own] for own in share_out(lengths, capacity)])
            waiting, held = [], 0

        def full() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            out = {n: pa.array(c, pa.int64()) for n, c in zip(("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"), columns)}
            out["doc_id"] = pa.array(columns[0], kind)
            if with_ids:
                out["ids"] = pa.array(columns[7], pa.list_(pa.int64()))
            return pa.record_batch(out)

        kind = pa.int64()
        for t in slices(batches):
            kind = pa.from_numpy_dtype(t.ids.dtype)
            for i, doc in enumerate(t.ids.tolist()):
                ids = np.array([*encode(t.text(i).decode()), END], np.uint32)
                whole = len(ids) // capacity * capacity
                place([[(doc, at, len(ids), ids[at : at + capacity])] for at in range(0, whole, capacity)])
                for at in range(whole, len(ids), piece):
                    waiting.append((doc, at, len(ids), ids[at : at + piece]))
                held += len(ids) - whole
                # Just under a whole number of windows: room for the last differences.
                if held >= group * capacity - 2 * piece:
                    settle()
                if len(rows) > 20_000:
                    yield full()
        if waiting:
            settle()
        if rows:
            yield full()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<long>" * with_ids
    return docs.mapInArrow(run, schema)
