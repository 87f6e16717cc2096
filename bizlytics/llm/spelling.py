"""Spelling variants: rare words one edit away from a much more frequent one, found by pivotal grams.

Every word is known by its rarest bigrams.  One edit can spoil only one of two bigrams that
don't overlap, so of two words one edit apart, a pivot of the word whose rare bigrams end
earlier in the common order also lies in the other word's prefix of rare bigrams.  The edit
is on one side of it, so its place is the same counted from the start or from the end, and all
that lies on that side is equal.  Joining pivots to prefixes by that side finds every pair; an
edit distance then settles each candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.sources.tables import reuse

LETTERS = r"([A-Za-zÀ-ÿ]+)"
GRAMS = 1 << 16  # bigrams are told apart by a hash of 16 bits, so their counts have a fixed size
PREFIX = 3  # one edit spoils at most two bigrams, so one of the three rarest survives


def words(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every run of Latin letters in the texts, A-Z lower-cased: one row (``key``, word) each; null texts have none."""
    runs = docs.select(key, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(1))).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return runs.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word")))


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bigram of every code point and its successor, and the bounds of each word (its last bigram crosses over)."""
    texts = column.to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    mixed = points * np.uint32(0x9E3779B1) ^ np.roll(points, -1) * np.uint32(0x85EBCA77)
    return (mixed >> np.uint32(16)).astype(np.int64), bounds


def _disjoint(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two bigrams of least total cost that don't overlap, by the cheapest one that ends before each."""
    best, found, cheapest, free = math.inf, (0, 0), None, 0
    for i, place in enumerate(places):
        while places[free] <= place - 2:
            cheapest = free if cheapest is None or costs[free] < costs[cheapest] else cheapest
            free += 1
        if cheapest is not None and costs[cheapest] + costs[i] < best:
            best, found = costs[cheapest] + costs[i], (cheapest, i)
    return found


def _gram_counts(vocabulary: DataFrame) -> np.ndarray:
    """How often each bigram stands in the vocabulary; ``GRAMS`` numbers however large that is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAMS, np.int64)
        for batch in batches:
            grams, bounds = _grams(batch.column(0))
            total += np.bincount(np.delete(grams, bounds[1:] - 1), minlength=GRAMS)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"gram": seen, "n": total[seen]})

    counts = np.zeros(GRAMS, np.int64)
    for r in vocabulary.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[r["gram"]] = r["n"]
    return counts


def _signed(vocabulary: DataFrame, counts: np.ndarray) -> DataFrame:
    """word, n, last (order of its last prefix bigram), letters, and keys of the sides of its prefix bigrams and pivots.

    A side is the word up to and with the bigram, or the word from the bigram on.  letters has a
    bit for every code point modulo 64, of which an edit changes two at most.
    """
    order = np.empty(GRAMS, np.int64)
    order[np.argsort(counts, kind="stable")] = np.arange(GRAMS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, bounds = _grams(batch.column(0))
            rank, lasts, letters, prefixes, pivots = order[grams], [], [], [], []
            for word, start, end in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), (bounds[1:] - 1).tolist()):
                own = rank[start:end]
                last = int(np.partition(own, PREFIX - 1)[PREFIX - 1])
                places = np.flatnonzero(own <= last).tolist()  # repeats of the last bigram belong to the prefix
                sides = [(crc32(word[: p + 2].encode()) * 2, crc32(word[p:].encode()) * 2 + 1) for p in places]
                lasts.append(last)
                letters.append(sum(1 << i for i in {ord(c) % 64 for c in word}))
                prefixes.append([key for pair in sides for key in pair])
                pivots.append([key for i in _disjoint(places, counts[grams[start:end][places]].tolist()) for key in sides[i]])
            kind = pa.list_(pa.int64())
            letters = pa.array(np.array(letters, np.uint64).view(np.int64))
            columns = [*batch.columns, pa.array(lasts, pa.int32()), letters, pa.array(prefixes, kind), pa.array(pivots, kind)]
            yield pa.record_batch(columns, ["word", "n", "last", "letters", "prefix", "pivots"])

    return vocabulary.select("word", "n").mapInArrow(sign, "word string, n long, last int, letters long, prefix array<long>, pivots array<long>")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every two words of ``vocabulary`` (word, n) that are one edit apart, once in each order: word, other, other_n.

    An edit inserts, deletes or replaces one code point.  Words need at least four code points.
    """
    signed = reuse(_signed(vocabulary, _gram_counts(vocabulary)))
    entry = signed.select("word", "n", "last", "letters", F.explode("prefix").alias("side"))
    probe = signed.select(*[F.col(c).alias(f"other_{c}") for c in ("word", "n", "last", "letters")], F.explode("pivots").alias("side"))
    # Few bytes, many comparisons: an explicit count keeps adaptive execution from joining them in one task.
    parts = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = entry.repartition(parts, "side").join(probe.repartition(parts, "side"), "side").where(
        "other_last <= last AND bit_count(letters ^ other_letters) <= 2 AND levenshtein(word, other_word, 1) = 1"
    )
    one = F.struct("word", F.col("other_word").alias("other"), "other_n")
    two = F.struct(F.col("other_word").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return met.select(F.explode(F.array(one, two)).alias("pair")).select("pair.*").distinct()


def variants(found: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of ``found`` (column word, one row per occurrence) by their likely spelling.

    Words count from ``min_length`` code points (four at least) and ``min_count`` occurrences on; null words
    are left out.  A word's form is its most frequent near word (on a tie the first in code-point
    order), if that is at least ``ratio`` times as frequent; its root is the last form in a row.
    Columns: word, n, n_near, form, form_n (both null without a form), root.
    """
    if min_length <= PREFIX or ratio < 2:
        raise ValueError("words need four code points at least, and a form must be twice as frequent or more")
    vocabulary = found.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = reuse(vocabulary)
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = vocabulary.join(near, "word", "left").withColumn("fits", -F.col("best.n") >= ratio * F.col("n"))
    known = reuse(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(F.col("fits"), F.col("best.word")).alias("form"), F.when(F.col("fits"), -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) with every link followed to its end; each round doubles the steps taken.

    Forms grow by a factor, so rows of links are short and have no circles.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reuse(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links
