"""Which languages a document is written in, and in what proportions.

Each language has a model of letter trigrams.  A document is a mixture: expectation-maximisation
estimates the share of every language from the likelihood of its short stretches, and the set of
languages is chosen by penalised likelihood, so a stray foreign word adds no language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.arrow import Texts, rows_of, slices, sums

BUCKETS = 1 << 16
STRETCH = 64  # letters whose language is judged together

# Letters keep their byte (ASCII lower-cased, all bytes of other scripts); everything else is a gap.
LETTER = np.full(256, 32, np.uint32)
LETTER[0x80:] = np.arange(0x80, 0x100)
LETTER[ord("a") : ord("z") + 1] = LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three letters that start at each byte (two fewer than there are bytes)."""
    x = LETTER[data]
    key = (x[:-2] * 65599 + x[1:-1]) * 65599 + x[2:]
    return (key * np.uint32(2654435761)) >> np.uint32(16)


def _inside(t: Texts) -> np.ndarray:
    """True where a trigram starts and ends in the same text and holds a letter."""
    keep = np.ones(max(0, len(t.data) - 2), bool)
    cut = t.bounds[1:-1]
    for back in (1, 2):
        at = cut - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    letter = LETTER[t.data] != 32
    return keep & (letter[:-2] | letter[1:-1] | letter[2:])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of every trigram bucket in each of them.

    Learns from about ``max_rows`` rows, picked by a hash of their key; rows without text or
    language teach nothing.  The counts are summed by Spark: at most one number for each
    language and bucket reaches the driver.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in sorted(set(names)):
                total = np.zeros(BUCKETS, np.int64)
                for t in slices([pa.record_batch([pa.array(np.arange((names == name).sum())), batch.column(1).filter(pa.array(names == name))], ["i", "t"])]):
                    if len(t.data) > 2:
                        total += np.bincount(trigrams(t.data)[_inside(t)], minlength=BUCKETS)
                at = np.flatnonzero(total)
                yield pa.record_batch({"lang": [name] * len(at), "bucket": at.astype(np.int32), "n": total[at]})

    counts = picked.select(lang, text).mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5, np.float32)
    for i, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[own["bucket"].to_numpy(), i] += own["n"].to_numpy()
    return names, np.log(table / table.sum(axis=0, keepdims=True))


def mixtures(t: Texts, table: np.ndarray, rounds: int = 8, penalty: float = 3.0) -> tuple[np.ndarray, np.ndarray]:
    """Share of each language in each text, and the number of languages kept.

    The languages join in the order of their share; the set with the best likelihood less
    ``penalty`` times its size times half the log of the number of stretches wins.
    """
    n, k = len(t.ids), table.shape[1]
    shares, kept = np.zeros((n, k)), np.zeros(n, np.int64)
    if len(t.data) < 3 or not k:
        return shares, kept
    at = np.flatnonzero(_inside(t))
    if not len(at):
        return shares, kept
    row = rows_of(at, t.bounds)
    first = np.searchsorted(row, np.arange(n + 1))
    stretch = np.flatnonzero((np.arange(len(at)) - first[row]) % STRETCH == 0)
    fit_of = np.add.reduceat(table[trigrams(t.data)[at]], stretch, axis=0).astype(np.float64)
    owner = row[stretch]
    bounds = np.searchsorted(owner, np.arange(n + 1))
    size = np.maximum(1, np.diff(bounds))
    best = fit_of.max(axis=1, keepdims=True)
    odds = np.exp(np.maximum(fit_of - best, -50))

    def settle(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mix = allowed / np.maximum(1, allowed.sum(axis=1, keepdims=True))
        for _ in range(rounds):
            part = odds * mix[owner] + 1e-300
            mix = sums(part / part.sum(axis=1, keepdims=True), bounds) / size[:, None] * allowed
            mix /= np.maximum(mix.sum(axis=1, keepdims=True), 1e-300)
        return mix, sums(np.log((odds * mix[owner]).sum(axis=1) + 1e-300), bounds)

    full, _ = settle(np.ones((n, k)))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    top = np.full(n, -np.inf)
    for m in range(1, k + 1):
        price = penalty * m * np.log(size + 1) / 2
        if (top >= -price).all():  # no log-likelihood is above 0, so no larger set can win
            break
        mix, fits = settle((rank < m).astype(float))
        fits = fits - price
        better = fits > top
        shares[better], kept[better], top[better] = mix[better], m, fits[better]
    shares[np.diff(bounds) == 0] = 0
    return shares, kept


def predict(docs: DataFrame, names: list[str], table: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, lang_pred, score (its share of the text), languages (all kept, largest first).

    A text that is null or has no letter is ``und`` with score 0.  One with letters but too short for
    a trigram gets the language with the most learned text, with the score of a guess.  Ties go to the language
    whose name sorts first.
    """
    usual = int(table.min(axis=0).argmin()) if len(names) else 0  # the more text, the less likely its unseen trigrams

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in slices(batches):
            shares, kept = mixtures(t, table)
            ascii_letters = sums(((LETTER[t.data] >= 97) & (LETTER[t.data] <= 122)).astype(np.int8), t.bounds)
            for i in np.flatnonzero((ascii_letters == 0) & (shares.sum(axis=1) > 0)):
                if not any(map(str.isalpha, t.text(i).decode())):
                    shares[i] = 0
            for i in np.flatnonzero((shares.sum(axis=1) == 0) & (np.diff(t.bounds) > 0)) if len(names) else ():
                if any(map(str.isalpha, t.text(i).decode())):
                    shares[i, usual], kept[i] = 1 / len(names), 1
            some = shares.sum(axis=1) > 0
            top = shares.argmax(axis=1) if len(names) else np.zeros(len(some), int)
            order = np.argsort(-shares, axis=1, kind="stable")
            yield pa.record_batch(
                {
                    "key": t.ids,
                    "lang_pred": [names[j] if s else "und" for j, s in zip(top, some)],
                    "score": np.clip(shares.max(axis=1, initial=0), 0, 1),
                    "languages": pa.array([[names[j] for j in o[:n]] if s else [] for o, n, s in zip(order, kept, some)], pa.list_(pa.string())),
                }
            )

    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(key, text).mapInArrow(judge, f"key {kind}, lang_pred string, score double, languages array<string>")
    return out.withColumnRenamed("key", key)
