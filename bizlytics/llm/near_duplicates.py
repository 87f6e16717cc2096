"""Near-duplicate documents by DartMinHash signatures and banded buckets.

A document is the weighted set of its five-word shingles.  Darts are thrown, by hash alone, at
the region that each shingle owns (as wide as its weight, as high as a rank limit that falls with
the document's size); every signature coordinate keeps the dart of lowest rank.  Two
documents agree in a coordinate with the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.llm.arrow import MIX, Texts, Rolling, mix, rows_of, slices, word_keys, words
from bizlytics.operators.lookup import small_lookup
from bizlytics.sources.tables import reuse

WORDS = 5
BANDS, ROWS = 30, 7
SIZE = BANDS * ROWS
GROWTH = 64  # times as many texts of a bucket are compared to the others in each step as in the one before
PARITY = 16  # 64-bit words of a parity sketch
DARTS = SIZE * (np.log(SIZE) + 5)  # on average in a document: leaves a coordinate empty once in 150 documents
SLICE = 1 << 18  # bytes of text at a time: its shingles and their darts take many times as much


def shingles(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every shingle occurrence; a repeated shingle gets another key each time.

    So the weight of a shingle is its count, in unit steps.  A text of one to four words is a
    single shingle.
    """
    starts, ends = words(t.data, t.bounds)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.searchsorted(starts, t.bounds)
    row = rows_of(starts, t.bounds)
    stop = np.minimum(np.arange(len(starts)) + WORDS, first[row + 1])
    own = (np.arange(len(starts)) + WORDS <= first[row + 1]) | (np.arange(len(starts)) == first[row])
    at = np.flatnonzero(own)
    row, keys = row[at], Rolling(word_keys(t.data, starts, ends)).of(at, stop[at])
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    place = np.arange(len(keys))
    return row, keys + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64) * MIX


def signatures(row: np.ndarray, cells: np.ndarray, n: int) -> np.ndarray:
    """Lowest dart of every coordinate for ``n`` documents, as 64-bit numbers (all ones: no dart)."""
    limit = (DARTS / np.maximum(1, np.bincount(row, minlength=n)))[row]
    best = np.full(n * SIZE, np.inf)
    rank, throw = np.zeros(len(cells)), 0
    while len(cells):
        # Ranks of the darts in a unit cell: steps between them are exponential.
        throw += 1
        dart = mix(cells + np.uint64(throw * 0xA24BAED4963EE407 % 2**64))
        rank = rank - np.log((dart >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
        inside = rank < limit
        row, cells, limit, rank, dart = row[inside], cells[inside], limit[inside], rank[inside], dart[inside]
        np.minimum.at(best, row * SIZE + (mix(dart) >> np.uint64(32)).astype(np.int64) % SIZE, rank)
    return best.reshape(n, SIZE).view(np.uint64)


def _fingerprints(docs: DataFrame, text: str, key: str) -> DataFrame:
    """doc, content (hash of the whole text), size (number of shingles) and bands (bucket keys)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(SIZE, dtype=np.uint64) * MIX
        for t in slices(batches, SLICE):
            row, keys = shingles(t)
            values = mix(signatures(row, keys, len(t.ids)) + place)
            bands = mix(values.reshape(len(t.ids), BANDS, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)
            yield pa.record_batch(
                {
                    "doc": t.ids,
                    "content": [hashlib.blake2b(t.text(i), digest_size=16).digest() for i in range(len(t.ids))],
                    "size": np.bincount(row, minlength=len(t.ids)),
                    "bands": pa.ListArray.from_arrays(np.arange(len(t.ids) + 1, dtype=np.int32) * BANDS, bands.ravel()),
                }
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"doc {kind}, content binary, size long, bands array<long>")


def parities(row: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """A bit for each of 64 * PARITY groups of shingles: whether the document holds an odd number of the group.

    Shared shingles cancel out, so two documents never differ in more bits than in shingles.
    """
    out = np.zeros(n * PARITY, np.uint64)
    np.bitwise_xor.at(out, row * PARITY + (keys >> np.uint64(32)).astype(np.int64) % PARITY, np.uint64(1) << (keys >> np.uint64(58)))
    return out.reshape(n, PARITY)


def _shingled(docs: DataFrame, text: str, key: str) -> DataFrame:
    """doc, parts (the keys of all its shingles, 8 bytes each) and its parity sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in slices(batches, SLICE):
            row, keys = shingles(t)
            parts = np.split(keys, np.searchsorted(row, np.arange(1, len(t.ids))))
            odd = parities(row, keys, len(t.ids)).view(np.int64).ravel()
            odd = pa.ListArray.from_arrays(np.arange(len(t.ids) + 1, dtype=np.int32) * PARITY, odd)
            yield pa.record_batch({"doc": t.ids, "parts": [x.tobytes() for x in parts], "odd": odd})

    return docs.select(key, text).mapInArrow(run, f"doc {docs.schema[key].dataType.simpleString()}, parts binary, odd array<long>")


def _similar(pairs: DataFrame, shingled: DataFrame, threshold: float) -> DataFrame:
    """The (a, b) pairs whose weighted Jaccard similarity, counted over all their shingles, reaches ``threshold``."""

    def alike(one: bytes, two: bytes) -> bool:
        small, large = sorted((len(one) // 8, len(two) // 8))
        if small < threshold * large - 1e-6:
            return False
        shared = np.intersect1d(np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64), assume_unique=True).size
        return not large or shared / (small + large - shared) >= threshold

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [alike(one.as_py(), two.as_py()) for one, two in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = shingled.schema["doc"].dataType.simpleString()
    both = pairs.join(shingled.select(F.col("doc").alias("a"), F.col("parts").alias("one")), "a")
    both = both.join(shingled.select(F.col("doc").alias("b"), F.col("parts").alias("two")), "b")
    return both.select("a", "b", "one", "two").mapInArrow(compare, f"a {kind}, b {kind}")


def components(edges: DataFrame) -> DataFrame:
    """(doc, class): the smallest document that each one is linked to, over any number of links.

    Alternates two steps until every document has one link, to the smallest of its class: every node hands its
    larger, then its smaller neighbours to the smallest one it knows.  Hubs are joined, never gathered.
    """

    edges = reuse(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("doc"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("b").alias("doc"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
        if ends.groupBy("doc").agg((F.sum("up") + F.max("down")).alias("n")).where("n > 1").isEmpty():
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("class"))
        turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.select(F.explode(F.array(F.struct("a", "b"), turned)).alias("e")).select("e.*")
        # One row for each link will do: a node that needs a link of its own gets it from the row of a smaller neighbour.
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").select(F.greatest("a", "b").alias("a"), F.col("m").alias("b")).where("a != b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = reuse(large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct())


def classes(docs: DataFrame, threshold: float = 0.8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key`` and ``class_id``, the smallest ``key`` among its near-duplicates.

    Two texts are linked when their shingles are at least ``threshold`` similar; buckets only say
    which to compare.  Copies of a text are judged once.  Each bucket first compares its texts to the one that meets
    most others over all buckets, which is the likely original.  Buckets that still hold several
    classes then compare more and more texts from outside their largest class to all others.  A bucket is done
    when it has compared all of those.  Null and empty texts are one class.

    From the second step on, pairs whose parity sketches differ in more bits than similar texts can
    differ in shingles are never formed.  That loses no link, and it keeps the pages of one template,
    or copies that were each edited too much, from meeting in every bucket.
    """
    full = reuse(_fingerprints(docs, text, key))
    one = full.groupBy("content").agg(F.min("doc").alias("doc"))
    met = full.join(one, ["content", "doc"], "left_semi").select("doc", "size", F.explode("bands").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = reuse(met.join(shared, "bucket").withColumn("fame", F.sum("n").over(Window.partitionBy("doc"))))
    shingled = reuse(_shingled(docs.join(small_lookup(met.select(F.col("doc").alias(key)).distinct()), key, "left_semi"), text, key))
    kind = met.schema["doc"].dataType
    # rest: how many of a bucket's texts are outside its largest class, main; before the first step, all but one.
    met = met.select("bucket", "doc", "fame", "size", F.lit(None).cast("array<long>").alias("odd"), F.col("doc").alias("class"), F.lit(None).cast(kind).alias("main"), (F.col("n") - 1).alias("rest"))

    groups, roots = docs.sparkSession.createDataFrame([], f"doc {kind.simpleString()}, class {kind.simpleString()}"), 1
    differ = sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(PARITY))
    alike = F.coalesce(differ, F.lit(0)) * (1 + threshold) <= (F.col("size") + F.col("size_b")) * (1 - threshold) + 1e-6
    while True:
        best = F.max(F.struct("fame", (-F.col("doc")).alias("low"), "class", "size", "odd")).alias("r")
        every = F.col("main").isNotNull() & (F.col("rest") <= roots)
        share = F.when(~every, F.pmod(F.xxhash64("doc"), F.lit(roots)))
        root = met.where(~F.col("class").eqNullSafe(F.col("main"))).groupBy("bucket", F.when(every, F.col("doc")), share).agg(best, F.max("rest").alias("rest"))
        root = reuse(root.select("bucket", (-F.col("r.low")).alias("b"), F.col("r.class").alias("other"), F.col("r.size").alias("size_b"), F.col("r.odd").alias("odd_b"), F.col("rest").alias("rest_b")))
        most = root.agg(F.max("rest_b")).first()[0]
        if most is None:
            break
        pairs = met.join(root, "bucket").where((F.col("class") != F.col("other")) & alike).select(F.greatest("doc", "b").alias("a"), F.least("doc", "b").alias("b")).distinct()
        links = reuse(_similar(pairs, shingled, threshold))
        if not links.isEmpty():  # every link joins two classes
            groups = components(groups.select(F.col("doc").alias("a"), F.col("class").alias("b")).union(links))
        if most <= roots:
            break
        met = met.where(F.col("rest") > roots).join(small_lookup(root.select("bucket", F.col("b").alias("doc"))), ["bucket", "doc"], "left_anti").drop("class", "main", "rest")
        met = met.join(small_lookup(groups), "doc", "left").withColumn("class", F.coalesce("class", "doc"))
        sizes = met.groupBy("bucket", "class").agg(F.count("*").alias("n"))
        main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class"))["class"].alias("main"), (F.sum("n") - F.max("n")).alias("rest")).where("rest > 0")
        met = met.join(main, "bucket")
        if roots == 1:
            met = met.drop("odd").join(shingled.select("doc", "odd"), "doc")
        met = reuse(met)
        roots *= GROWTH
    found = full.select("doc", "content").join(one.withColumnRenamed("doc", "first"), "content").join(groups.select(F.col("doc").alias("first"), "class"), "first", "left")
    return found.select(F.col("doc").alias(key), F.coalesce("class", "first").alias("class_id"))


def distinct(docs: DataFrame, threshold: float = 0.8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest ``key``."""
    rest = classes(docs, threshold, text, key).where(F.col(key) != F.col("class_id")).select(key)
    return docs.join(rest, key, "left_anti")
