"""The trie of common beginnings of conversations, counted in flat node tables.

Conversations are sorted by their turns and dealt into ranges, so those with a common beginning
lie side by side and a popular beginning spreads over many tasks.  A task works through its
range in shards of one Arrow batch.  In a shard every distinct prefix gets a slot of its own, by a hash without
gaps or collisions; counts are scattered into arrays by slot and added up along parent slots,
deepest first.  Only nodes that cross a shard's edge have several parts, which are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.llm.arrow import MIX, Rolling, mix, rows_of
from bizlytics.sources.tables import reuse

ROOT = (0, 0)  # digests of the prefix without turns
PART = (
    "key long, other long, parent long, parent_other long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved long, first_end long, ends string"
)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id and path, its turns in order as two hashes and the length of the text.

    Turns are ordered by turn (null first), on a tie by role and then in a fixed order; a null role or
    text counts as empty.  A turn takes 20 bytes here, however long its text.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    step = F.struct("turn", said[0].alias("role"), F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), F.char_length(said[1]).alias("n"))
    rows = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return found.select("conv_id", F.transform("steps", lambda s: F.struct(s["a"].alias("a"), s["b"].alias("b"), s["n"].alias("n"))).alias("path"))


def _common(one: str, other: str):
    """Number of turns that two paths have in common from the start."""
    unlike = F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b))
    return F.when(F.col(one).isNotNull() & F.col(other).isNotNull(), F.coalesce(F.nullif(F.array_position(unlike, F.lit(True)), F.lit(0)) - 1, F.size(one)))


def _first_unlike(one: np.ndarray, other: np.ndarray) -> int:
    """As ``_common``, for two arrays of turns."""
    n = min(len(one), len(other))
    unlike = np.flatnonzero((one[:n] != other[:n]).any(axis=1))
    return int(unlike[0]) if len(unlike) else n


class Shard:
    """Prefixes of neighbouring conversations in flat arrays, with one entry for each distinct prefix; the root is entry 0."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, turns: np.ndarray, before: int, after: int) -> None:
        """``turns``: columns a, b, n; ``before`` and ``after``: turns shared with the conversation on either side (-1: none there)."""
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(len(ids)), sizes)
        depth = np.arange(len(turns)) - bounds[row] + 1
        digests = np.stack([Rolling(mix(turns[:, i].astype(np.uint64) + MIX)).of(bounds[row], bounds[row] + depth) for i in (0, 1)], 1)
        first, slot = self._slots(digests)
        self.keys = np.concatenate([np.array([ROOT], np.uint64), digests[first]])
        n = len(self.keys)
        self.depth = np.append(0, depth[first])
        self.parent = np.append(0, np.where(depth > 1, np.roll(slot, 1), 0)[first])
        self.convs = np.bincount(slot, minlength=n)
        self.smallest = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(self.smallest, slot, ids[row])
        self.convs[0], self.smallest[0] = len(ids), ids.min()

        # What an earlier shard has seen counts there: the first turns of the first conversation.
        new = np.append(before < 0, (row[first] > 0) | (depth[first] > before))
        self.saved = (self.convs - new) * np.append(0, turns[first, 2])
        self.children = np.bincount(self.parent[1:], new[1:], n).astype(np.int64)

        # A conversation ends in a leaf if the next one does not begin with all of it.
        self.last = np.zeros(len(ids), np.int64)
        self.last[sizes > 0] = slot[bounds[1:][sizes > 0] - 1]
        goes_on = sizes[:-1] == 0
        both = np.flatnonzero((sizes[:-1] > 0) & (sizes[:-1] <= sizes[1:]))
        goes_on[both] = self.last[both] == slot[bounds[both + 1] + sizes[both] - 1]
        self.leaves = np.bincount(self.last, ~np.append(goes_on, after == sizes[-1]), n).astype(np.int64)

        order = np.argsort(self.depth, kind="stable")
        level = np.searchsorted(self.depth[order], np.arange(1, self.depth.max() + 2)).tolist()
        for start, end in zip(level[-2::-1], level[:0:-1]):
            own = order[start:end]
            for total in (self.saved, self.leaves):
                np.add.at(total, self.parent[own], total[own])
        self.ids = ids

    @staticmethod
    def _slots(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place of every distinct prefix, and the slot of every place, from 1 without gaps.

        A slot is the rank of the first digest.  Should prefixes with other second digests meet in one, both digests are ranked.
        """
        _, first, slot = np.unique(digests[:, 0], return_index=True, return_inverse=True)
        if (digests[first, 1][slot] != digests[:, 1]).any():
            _, first, slot = np.unique(digests, axis=0, return_index=True, return_inverse=True)
        return first, slot.ravel() + 1

    def rows(self) -> pa.RecordBatch:
        """The entries as rows of ``PART``; ends are the ids of the conversations that end there, in ascending order."""
        order = np.argsort(self.last, kind="stable")
        at = np.flatnonzero(np.diff(self.last[order], prepend=-1))
        first_end, ends = np.full(len(self.keys), -1), np.full(len(self.keys), None, object)
        for slot, own in zip(self.last[order][at].tolist(), np.split(self.ids[order], at[1:])):
            first_end[slot], ends[slot] = own[0], ",".join(map(str, own.tolist()))
        keys = self.keys.view(np.int64)
        columns = [*keys.T, *keys[self.parent].T, self.depth, self.smallest, self.convs, self.children, self.leaves, self.saved, first_end]
        columns = [pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns]
        return pa.record_batch([*columns, pa.array(ends, pa.string())], [f.split()[0] for f in PART.split(", ")])


def _parts(dealt: DataFrame, edges: dict[int, tuple[int, int]]) -> DataFrame:
    """Rows of ``PART`` for every shard of the sorted conversations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            path = batch.column("path")
            bounds = path.offsets.to_numpy().astype(np.int64)
            turns = np.stack([path.values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], 1)[bounds[0] : bounds[-1]]
            bounds -= bounds[0]
            before, after = edges[batch.column("part")[0].as_py()]
            if held is not None:
                before = _first_unlike(held[2][held[1][-2] :], turns[: bounds[1]])
                yield Shard(*held, before).rows()
            held = (batch.column("conv_id").to_numpy(), bounds, turns, before)
        if held is not None:
            yield Shard(*held, after).rows()

    return dealt.mapInArrow(run, PART)


def _end_hashes(parts: DataFrame) -> DataFrame:
    """key, other and ends_sha256 of the prefixes that conversations end with.

    Shards hold ascending stretches of a prefix's ids; they are hashed one after the other, so no list is ever whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key == node:
                    digest.update(b",")
                elif node is not None:
                    done.append((*node, digest.hexdigest()))
                if key != node:
                    node, digest = key, hashlib.sha256()
                digest.update(text.encode())
            if done:
                yield pa.record_batch(list(map(pa.array, zip(*done))), ["key", "other", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([[node[0]], [node[1]], [digest.hexdigest()]], ["key", "other", "ends_sha256"])

    ends = parts.where("ends IS NOT NULL").select("key", "other", "ends", "first_end")
    ends = ends.repartition("key", "other").sortWithinPartitions("key", "other", "first_end")
    return ends.select("key", "other", "ends").mapInArrow(run, "key long, other long, ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further ones, that have no turns.  Ids are whole numbers.  Columns:
    conv_id (smallest conversation that begins so), depth (turns), parent_conv_id (of the
    beginning one turn shorter; null for the empty one), n_convs, n_children, n_leaves (longest
    beginnings under it), saved_chars (characters under it that need no second pass when each
    beginning is read once) and ends_sha256 (of the ascending ids of conversations that end there,
    joined by commas).  Without conversations there are no rows.
    """
    dealt = paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    dealt = reuse(dealt.withColumn("part", F.spark_partition_id()))
    order = Window.orderBy("part")  # one row for each partition
    outer = dealt.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    outer = outer.select("part", "low", "high", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    outer = outer.select("part", F.coalesce(_common("before", "low"), F.lit(-1)), F.coalesce(_common("high", "after"), F.lit(-1)))
    parts = reuse(_parts(dealt, {part: (before, after) for part, before, after in outer.collect()}))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    nodes = parts.groupBy("key", "other", "parent", "parent_other", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    above = nodes.select(F.col("key").alias("parent"), F.col("other").alias("parent_other"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(_end_hashes(parts), ["key", "other"], "left").join(above, ["parent", "parent_other"])
    return nodes.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
