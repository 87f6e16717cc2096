"""Find benchmark items inside training documents: BM25 retrieval with block maxima, then a word-for-word check.

The benchmark is the index, every passage of the corpus a query.  Scores are shares of an item's own
BM25 weight, so one threshold suits short and long items.  A passage is scored only where it can
reach the threshold: it needs a term that matters, then a block of items whose summed
maxima are high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.arrow import Rolling, slices, word_keys, words

SHINGLE = 5
BLOCK = 64
ITEMS = 20_000  # in one index, which travels with the tasks; a larger benchmark is searched in several


class Index:
    """Inverted index of benchmark items in blocks, with the greatest weight of each term in a block."""

    def __init__(self, texts: list[str], threshold: float, k1: float = 1.2, b: float = 0.75) -> None:
        split = [np.array(t.encode().split(), object) for t in texts]
        keys = [self._keys(w) for w in split]
        self.longest = max([len(k) for k in keys], default=1)
        self.widths = [min(SHINGLE, len(k)) for k in keys]
        self.shingles = [Rolling(k).windows(n) for k, n in zip(keys, self.widths)]
        self.vocabulary, ids = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
        ids = np.split(ids, np.cumsum([len(k) for k in keys])[:-1])
        found = np.zeros(len(self.vocabulary))
        for own in ids:
            found[np.unique(own)] += 1
        rarity = np.log1p((len(texts) - found + 0.5) / (found + 0.5))
        mean = np.mean([len(k) for k in keys] or [1])
        self.greatest = np.zeros(len(self.vocabulary))
        self.blocks = []
        for start in range(0, len(texts), BLOCK):
            own = ids[start : start + BLOCK]
            terms = np.unique(np.concatenate(own))
            weights = np.zeros((len(terms), len(own)), np.float32)
            for i, x in enumerate(own):
                at, count = np.unique(x, return_counts=True)
                weight = rarity[at] * count * (k1 + 1) / (count + k1 * (1 - b + b * len(x) / mean))
                weights[np.searchsorted(terms, at), i] = weight / weight.sum() if len(at) else 0
            slot = np.full(len(self.vocabulary), -1, np.int32)
            slot[terms] = np.arange(len(terms))
            self.blocks.append((start, slot, weights, weights.max(axis=1, initial=0)))
            self.greatest[terms] = np.maximum(self.greatest[terms], weights.max(axis=1, initial=0))
        # The lightest terms can't reach the threshold among themselves.
        order = np.argsort(self.greatest, kind="stable")
        self.matters = np.zeros(len(order), bool)
        self.matters[order[np.cumsum(self.greatest[order]) >= threshold]] = True
        self.threshold = threshold

    @staticmethod
    def _keys(split: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b" ".join(split.tolist()), np.uint8)
        return word_keys(data, *words(data, np.array([0, len(data)])))

    def search(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and score wherever the score reaches the threshold; ``passage`` is sorted, its terms differ."""
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start, slot, weights, most in self.blocks:
            own = slot[term]
            here = np.flatnonzero(own >= 0)
            if not len(here):
                continue
            names, first = np.unique(passage[here], return_index=True)
            bound = np.add.reduceat(most[own[here]], first)
            hopeful = np.repeat(bound >= self.threshold - 1e-6, np.diff(np.append(first, len(here))))
            here = here[hopeful]
            if not len(here):
                continue
            names, first = np.unique(passage[here], return_index=True)
            scores = np.add.reduceat(weights[own[here]], first, axis=0)
            at, item = np.nonzero(scores >= self.threshold - 1e-6)
            hits.append((names[at], start + item, scores[at, item]))
        return tuple(np.concatenate(x) for x in zip(*hits))


def _folded(text: str) -> Column:
    """Words without case and punctuation, which copies often change; signs inside a word part it."""
    return F.regexp_replace(F.upper(text), r"[^\p{L}\p{M}\p{N}]+", " ")  # upper case also makes ß and SS the same


def find(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8, text: str = "text", key: str = "doc_id", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Columns: ``key``, ``item``, score (share of the item's BM25 weight in the best passage), question and
    answer (shares of the five-word shingles of the item's first and second half that the document
    holds in sequence; both reach ``overlap``).  Passages overlap by half and are twice as long as the longest item,
    so that every item lies whole in one.  Case and punctuation don't count.  Null and wordless items match nothing.
    """
    known = items.select(F.col(item).alias("item"), _folded(item_text).alias("text")).where("trim(text) != ''")
    rounds = max(1, -(-known.count() // ITEMS))
    found = None
    for i in range(rounds):
        part = sorted(known.where(F.pmod(F.xxhash64("item"), F.lit(rounds)) == i).collect())
        own = _search(docs, [r["item"] for r in part], Index([r["text"] for r in part], threshold), overlap, text, key, items.schema[item].dataType.simpleString())
        found = own if found is None else found.union(own)
    return found.withColumnsRenamed({"key": key, "item": item})


def _search(docs: DataFrame, names: list, index: Index, overlap: float, text: str, key: str, item_type: str) -> DataFrame:
    stride = max(64, index.longest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in slices(batches):
            starts, ends = words(t.data, t.bounds)
            if not len(starts) or not len(index.vocabulary):
                continue
            keys = word_keys(t.data, starts, ends)
            bounds = np.searchsorted(starts, t.bounds)
            size = np.diff(bounds)
            term = np.minimum(np.searchsorted(index.vocabulary, keys), len(index.vocabulary) - 1)
            term[index.vocabulary[term] != keys] = -1
            row = np.repeat(np.arange(len(size)), size)
            # Strides are numbered over the slice; a passage is a stride and the next one of its document.
            before = np.cumsum(-(-size // stride)) - -(-size // stride)
            step = before[row] + (np.arange(len(keys)) - bounds[row]) // stride
            known = np.flatnonzero(term >= 0)
            real = np.zeros(step[-1] + 2, bool)
            real[step[known[index.matters[term[known]]]]] = True
            real[:-1] |= real[1:]  # passages that hold a term that matters
            first = np.zeros(len(real), bool)
            first[before[size > 0]] = True
            both = np.concatenate([known, known[~first[step[known]]]])
            passage = np.concatenate([step[known], step[known[~first[step[known]]]] - 1])
            keep = real[passage]
            pairs = np.unique(passage[keep] * len(index.vocabulary) + term[both[keep]])
            passage, item, score = index.search(pairs // len(index.vocabulary), pairs % len(index.vocabulary))
            if not len(passage):
                continue
            owner = row[np.searchsorted(step, passage)]
            order = np.lexsort((-score, item, owner))
            best = order[np.append(True, (np.diff(owner[order]) != 0) | (np.diff(item[order]) != 0))]
            rolling, out = Rolling(keys), []
            for i in best.tolist():
                a, b, parts = bounds[owner[i]], bounds[owner[i] + 1], index.shingles[item[i]]
                width = index.widths[item[i]]
                at = np.arange(a, b - width + 1)
                held = np.isin(parts, rolling.of(at, at + width))
                half = max(1, len(held) // 2)
                question, answer = held[:half].mean(), held[-half:].mean()
                if min(question, answer) >= overlap:
                    out.append((t.ids[owner[i]], names[item[i]], float(score[i]), float(question), float(answer)))
            if out:
                yield pa.record_batch({n: list(c) for n, c in zip(("key", "item", "score", "question", "answer"), zip(*out))})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, _folded(text)).mapInArrow(run, f"key {kind}, item {item_type}, score double, question double, answer double")
