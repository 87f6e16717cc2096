"""URL rules kept in a cascade of Bloom filters, exact over every key that the corpus can ask for.

The first filter holds the listed keys; the second those keys of the corpus that pass the first
by mistake; the third the listed keys that pass the second by mistake, and so on until no mistake is
left.  A key is listed when the first level that rejects it has an even number.  The cascade
is small enough to travel with the tasks, so judging a url needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 3


class Rule(NamedTuple):
    """``verdict`` for the host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block

    @property
    def key(self) -> str:
        return self.host + self.path


class Level(NamedTuple):
    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        step = keys * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        found = np.ones(len(keys), bool)
        for i in range(HASHES):
            found &= self.bits[(keys + np.uint64(i) * step >> np.uint64(11)) % np.uint64(len(self.bits))]
        return found

    @classmethod
    def of(cls, keys: np.ndarray, false_rate: float) -> Level:
        n = max(64, int(-HASHES * max(1, len(keys)) / np.log1p(-(false_rate ** (1 / HASHES)))))
        bits, step = np.zeros(n, bool), keys * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        for i in range(HASHES):
            bits[(keys + np.uint64(i) * step >> np.uint64(11)) % np.uint64(n)] = True
        return cls(bits)


class Cascade(NamedTuple):
    levels: list[Level]

    def listed(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key (a 64-bit hash) is listed; right for all keys of the universe."""
        answer, open_ = np.full(len(keys), len(self.levels) % 2 == 1), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            inside = level.holds(keys[open_])
            answer[open_[~inside]] = i % 2 == 1
            open_ = open_[inside]
        return answer


def build(listed: np.ndarray, universe: DataFrame, size: int) -> Cascade:
    """Cascade over ``universe`` (column key: different 64-bit hashes, ``size`` of them).

    The first level's error rate is the listed share of the universe, so about as many keys pass
    it by mistake as are listed: what reaches the driver is bounded by the list, not the corpus.
    """
    first = Level.of(listed, min(0.5, max(1, len(listed)) / max(2, size)))

    def pass_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            own = keys.view(np.uint64)
            yield pa.record_batch({"key": keys[first.holds(own) & ~np.isin(own, listed)]})

    wrong = universe.mapInArrow(pass_first, "key long").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    levels, inside, outside = [first], listed, wrong
    while len(outside):
        levels.append(Level.of(outside, 0.5))
        inside, outside = outside, inside[levels[-1].holds(inside)]
    return Cascade(levels)


def host_of(url: Column) -> Column:
    """What follows the first :// up to / ? # or the end, A-Z lower-cased; empty without ://."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ? # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule key that could fit a url: each parent domain with each start of the path that a rule may have, longest first."""
    labels = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)) if lengths else F.array().cast("array<string>")
    starts = F.array_compact(starts)
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.struct(F.length(F.concat(d, p)).alias("n"), F.length(d).alias("d"), F.concat(d, F.lit("\n"), p).alias("key")))))
    return F.transform(F.sort_array(pairs, asc=False), lambda x: x["key"])


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", key: str = "page_id", default: str = "allow") -> DataFrame:
    """One row per page: ``key``, host, path, rule (host and path of the longest fitting rule, or null) and verdict.

    Of rules with one length the longer host wins.  A url without a fitting rule gets
    ``default``; a null url, or one without ://, has an empty host and path and fits no rule.
    """
    lengths = sorted({len(r.path) for r in rules})
    parts = pages.select(F.col(key).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    asked = parts.withColumn("keys", F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(_keys(F.col("host"), F.col("path"), lengths)))
    universe = asked.select(F.explode("keys").alias("k")).select(F.xxhash64("k").alias("key")).distinct()
    spark = pages.sparkSession
    named = spark.createDataFrame([(f"{r.host}\n{r.path}", r.verdict) for r in rules], "k string, verdict string").select(F.xxhash64("k").alias("key"), "verdict").toPandas()
    every = named["key"].to_numpy(np.int64).view(np.uint64)
    blocked = every[(named["verdict"] == "block").to_numpy(bool)]
    listed = build(every, universe, universe.count())
    blocks = build(blocked, spark.createDataFrame(named[["key"]], "key long"), len(every))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("hashes")
            hashes = keys.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            at = np.flatnonzero(listed.listed(hashes))
            bounds = np.append(0, np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False)))
            first = np.searchsorted(at, bounds[:-1])
            fits = first < np.searchsorted(at, bounds[1:])
            hit = at[first[fits]]
            choice, block = np.full(len(fits), -1, np.int32), np.zeros(len(fits), bool)
            choice[fits], block[fits] = hit - bounds[:-1][fits], blocks.listed(hashes[hit])
            yield pa.record_batch([*batch.columns[:4], pa.array(choice), pa.array(block)], ["page", "host", "path", "keys", "choice", "block"])

    kind = pages.schema[key].dataType.simpleString()
    told = asked.select("page", "host", "path", "keys", F.transform("keys", lambda k: F.xxhash64(k)).alias("hashes")).mapInArrow(
        decide, f"page {kind}, host string, path string, keys array<string>, choice int, block boolean"
    )
    fits = F.col("choice") >= 0
    return told.select(
        F.col("page").alias(key),
        "host",
        "path",
        F.when(fits, F.replace(F.get("keys", F.col("choice")), F.lit("\n"), F.lit(""))).alias("rule"),
        F.when(~fits, F.lit(default)).when(F.col("block"), F.lit("block")).otherwise(F.lit("allow")).alias("verdict"),
    )
