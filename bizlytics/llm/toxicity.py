"""Toxicity by a support vector machine over a gapped-subsequence string kernel.

Two words are alike when they share three-letter subsequences; letters in between are allowed at
a discount, so 'idiooot' still resembles 'idiot'.  What signs between its letters take from a word's
likeness to its plain spelling is given back, so 'i.d.i.o.t' counts like 'idiot'.  A text is compared to a few
landmark words (Nystrom's approximation of the kernel): its features for each are the
resemblance of its closest word, and how common such words are in it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.arrow import Texts, rows_of, slices, word_keys, words

SPAN = 5  # letters that a subsequence may stretch over
DISCOUNT = 0.6  # for each letter skipped
STEPS = list(combinations(range(1, SPAN), 2))
WEAK = 0.35  # resemblances below this are chance
CLOSE = 0.8  # resemblances above this make a word common
CLOSE_MASKED = 0.6  # the same for words with a sign in place of a letter, whose resemblance is lower
COMMON = 100  # one close word in so many is halfway to the top
SLICE_BYTES = 1 << 18  # of text judged at once: a row for each word and a column for each landmark take many times as much

# a-z are 1 to 26 in either case, bytes of other scripts share 27 to 63, all else is 0 and only a gap.
LETTER = np.zeros(256, np.int64)
LETTER[ord("a") : ord("z") + 1] = LETTER[ord("A") : ord("Z") + 1] = np.arange(1, 27)
LETTER[0x80:] = 27 + np.arange(128) % 37

# Signs that stand for a letter, as in 'st*pid'; the others only part letters or words.
MASK = np.zeros(256, bool)
MASK[list(b"*#@$%&!?0123456789")] = True


def subsequences(data: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each gap pattern: start positions, code of the three letters, distance from the first to the last.  None crosses an ``owner``."""
    x = LETTER[data]
    for a, b in STEPS:
        if len(x) <= b:
            continue
        one, two, three = x[:-b], x[a : len(x) - b + a], x[b:]
        at = np.flatnonzero((owner[:-b] == owner[b:]) & (one > 0) & (two > 0) & (three > 0))
        yield at, one[at] << 12 | two[at] << 6 | three[at], b


def embed(word: str) -> dict[int, float]:
    data = np.frombuffer(word.encode(), np.uint8)
    out: dict[int, float] = {}
    for _, codes, far in subsequences(data, np.zeros(len(data))):
        for code in codes.tolist():
            out[code] = out.get(code, 0) + DISCOUNT ** (far - 2)
    return out


def _plain(size: np.ndarray) -> np.ndarray:
    """Kernel value of a word of ``size`` letters with itself, each subsequence standing for itself only."""
    return sum(np.maximum(0, size - far) * DISCOUNT ** (2 * far - 4) for _, far in STEPS)


def _masked(data: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where a sign stands for a letter: between two letters of one word."""
    letter = LETTER[data] > 0
    inner = MASK[data] & (np.append(0, letter[:-1]) > 0) & (np.append(letter[1:], 0) > 0)
    inner[1:] &= owner[1:] == owner[:-1]
    inner[:-1] &= owner[1:] == owner[:-1]
    return inner


class Landmarks:
    """Resemblance of words to the landmark words, 1 for a word that contains the landmark."""

    def __init__(self, names: list[str]) -> None:
        self.names = names
        entries = sorted((code, i, weight / sum(v * v for v in own.values())) for i, own in enumerate(map(embed, names)) for code, weight in own.items())
        self.codes = np.unique(np.array([e[0] for e in entries], np.int64))
        self.first = np.searchsorted([e[0] for e in entries], np.append(self.codes, 1 << 18))
        self.slot = np.zeros(1 << 18, np.int32)
        self.slot[self.codes] = np.arange(1, len(self.codes) + 1)
        self.mark = np.array([e[1] for e in entries], np.int64)
        self.weight = np.array([e[2] for e in entries])

    def resemblance(self, data: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Matrix of ``n`` words by landmarks; ``owner`` names the word of each byte."""
        out, own = np.zeros(n * len(self.names)), np.zeros(n)
        letter = LETTER[data] > 0
        place = np.cumsum(letter)
        for at, codes, far in subsequences(data, owner):
            weight = DISCOUNT ** (far - 2)
            own += np.bincount(owner[at], weight * DISCOUNT ** (place[at + far] - place[at] - 2.0), n)
            slot = self.slot[codes]
            hit = slot > 0
            slot, at = slot[hit] - 1, at[hit]
            size = self.first[slot + 1] - self.first[slot]
            ends = np.cumsum(size)
            entry = np.repeat(self.first[slot] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
            out += np.bincount(np.repeat(owner[at], size) * len(self.names) + self.mark[entry], self.weight[entry] * weight, len(out))
        size = np.bincount(owner[letter], minlength=n)
        masks = np.bincount(owner[_masked(data, owner)], minlength=n)
        size = size + np.where(2 * masks < size, masks, 0)  # signs after every letter stand for none
        back = np.where(own > 0, _plain(size) / np.maximum(own, 1e-9), 1)
        return np.minimum(out.reshape(n, len(self.names)) * back[:, None], 1)

    def features(self, t: Texts) -> np.ndarray:
        """For each text and landmark, the resemblance of the closest word; then, from 0 to 1, how common close words are."""
        out = np.zeros((len(t.ids), 2 * len(self.names)))
        starts, ends = words(t.data, t.bounds)
        if not len(starts) or not self.names:
            return out
        # Letters that stand alone in a row, as in 'i d i o t', are one word.
        alone = (ends - starts == 1) & (LETTER[t.data[starts]] > 0)
        joined = np.zeros(len(starts), bool)
        joined[1:] = alone[1:] & alone[:-1] & (starts[1:] == ends[:-1] + 1) & ~np.isin(starts[1:], t.bounds)
        starts, ends = starts[~joined], ends[np.append(~joined[1:], True)]
        _, one, same = np.unique(word_keys(t.data, starts, ends), return_index=True, return_inverse=True)
        size = (ends - starts)[one]  # every different word is judged once
        stop = np.cumsum(size)
        data = t.data[np.repeat(starts[one] - stop + size, size) + np.arange(stop[-1])]
        owner = np.repeat(np.arange(len(one)), size)
        found = self.resemblance(data, owner, len(one))
        close = np.full((len(one), 1), CLOSE)
        close[owner[_masked(data, owner)]] = CLOSE_MASKED
        found[found < WEAK] = 0
        strong = np.flatnonzero(found.any(axis=1)[same])
        row, near, total = rows_of(starts[strong], t.bounds), found[same[strong]], np.zeros((len(t.ids), len(self.names)))
        np.maximum.at(out[:, : len(self.names)], row, near)
        np.add.at(total, row, np.where(near > close[same[strong]], near, 0))
        size = np.bincount(rows_of(starts, t.bounds), minlength=len(t.ids))[:, None]
        out[:, len(self.names) :] = total / np.maximum(total + size / COMMON, 1e-9)
        return out


class Model(NamedTuple):
    landmarks: list[str]
    weights: np.ndarray  # two for each landmark, and the intercept, on the scale of log-odds


def _machine(x: np.ndarray, y: np.ndarray, kernel: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights and intercept of an SVM (squared hinge loss, both classes weighing the same), by Newton steps.

    The margin is a sum over landmarks, and ``kernel`` measures its size, as in Nystrom's feature
    space.  No landmark speaks for a text: those that get a negative weight are left out one round at a time.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(y > 0, 1.0, -1.0)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y == 0).sum())) * len(y) * cost
    ridge = np.zeros((x.shape[1], x.shape[1]))
    ridge[:-1, :-1] = kernel
    ridge += 1e-6 * np.eye(len(ridge))
    used = np.ones(x.shape[1], bool)
    while True:
        w, own_ridge, own_x = np.zeros(used.sum()), ridge[np.ix_(used, used)], x[:, used]
        for step in range(50):
            inside = sign * (own_x @ w) < 1
            own, s = own_x[inside], share[inside]
            new = np.linalg.solve((own * s[:, None]).T @ own + own_ridge, own.T @ (s * sign[inside]))
            if np.allclose(new, w, atol=1e-9):
                break
            w = (w + new) / 2 if step > 25 else new
        full = np.zeros(x.shape[1])
        full[used] = w
        if (full[:-1] >= 0).all():
            return full
        used[:-1] &= full[:-1] > 0


def _calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into log-odds (Platt's method, smoothed labels)."""
    p, n = (y > 0).sum(), (y == 0).sum()
    goal = np.where(y > 0, (p + 1) / (p + 2), 1 / (n + 2))
    x, w = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (chance * (1 - chance) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w + np.linalg.solve(curve, x.T @ (goal - chance) - 1e-3 * w)
    return float(max(w[0], 1e-3)), float(w[1])


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold a word beginning (or whole word) with at least one, two and three endings.

    Rows are a label and the different words of a text.  An insult is one word that only toxic texts
    hold, or a stem that takes several endings in them.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            found: Counter = Counter()
            for y, own in zip(*(column.to_pylist() for column in batch.slice(at, 500).columns)):
                stems = Counter(stem for w in own for stem in {w[:4], w[:5], w[:6], w[:7], w})
                found.update((w, k, y) for w, n in stems.items() for k in range(1, min(n, 3) + 1))
            w, k, y = zip(*found) if found else ((), (), ())
            yield pa.record_batch([pa.array(w, pa.string()), pa.array(k, pa.int32()), pa.array(y, pa.int32()), pa.array(found.values(), pa.int64())], ["w", "endings", "y", "n"])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", max_rows: int = 10_000, landmarks: int = 96) -> Model:
    """Learn from at most about ``max_rows`` labelled texts, picked by a hash of their key.

    Landmarks are the word beginnings (and whole words) that toxic texts hold far more often than
    others.  Without both kinds of label the model finds nothing toxic.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("doc"), F.col(label).cast("int").alias("y"))
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(picked), "doc")
    rows = rows.groupBy("text").agg(F.max("y").alias("y")).select("y", "text")  # copies are no further evidence
    each = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) > 3)
    stems = rows.select("y", each).mapInArrow(_stems, "w string, endings int, y int, n long")
    stems = stems.groupBy("w", "endings").agg(F.sum(F.col("y") * F.col("n")).alias("toxic"), F.sum("n").alias("n"))
    base = rows.agg(F.avg("y").alias("p")).first()["p"]
    if not base or base >= 1:
        return Model([], np.array([-5.0]))
    excess = (F.col("toxic") - base * F.col("n")) / F.sqrt(base * F.col("n") + 1)
    best = stems.withColumn("excess", excess).where("excess > 4 and toxic > 0.8 * n").orderBy(F.desc("excess"), F.desc(F.length("w")), "w", "endings").limit(2000).collect()
    # Words of a single toxic text stand far behind real insults.
    best = [row for row in best if row["excess"] >= 0.15 * best[0]["excess"]]
    names: list[str] = []
    plain: list[str] = []  # whole insults: one of them is enough
    for row in best:
        own = embed(row["w"])
        if len(names) < landmarks and own and not any(_alike(own, embed(x)) > 0.7 for x in names):
            names.append(row["w"])
            plain += [row["w"]] * (row["endings"] == 1)
    marks = Landmarks(names)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in slices(batches, SLICE_BYTES):
            x = marks.features(t).astype(np.float32)
            yield pa.record_batch({"y": t.ids.astype(np.int32), "x": pa.array(list(x), pa.list_(pa.float32()))})

    if not names:
        return Model([], np.array([np.log(base / (1 - base))]))
    sample = rows.mapInArrow(measure, "y int, x array<float>").toPandas()
    x, y = np.stack(sample["x"].to_numpy()).astype(float), sample["y"].to_numpy()
    if plain:
        # Toxic texts mostly hold several insults, which would leave each of them weak on its own.
        alone = [f"- - {name} - -".encode() for name in plain]
        bounds = np.cumsum([0, *map(len, alone)])
        own = marks.features(Texts(np.arange(len(alone)), np.frombuffer(b"".join(alone), np.uint8), bounds, np.zeros(len(alone), bool)))
        own = np.repeat(own, 1 + int(y.sum()) // (2 * len(plain)), axis=0)
        x, y = np.vstack([x, own]), np.append(y, np.ones(len(own), y.dtype))
    w = _machine(x, y, np.kron(np.eye(2), _kernel(list(map(embed, names)))))
    slope, shift = _calibrate(x @ w[:-1] + w[-1], y)
    return Model(names, np.append(w[:-1] * slope, w[-1] * slope + shift))


def _kernel(own: list[dict[int, float]]) -> np.ndarray:
    """Subsequence kernel of words with each other, 1 for a word with itself."""
    codes = sorted({code for word in own for code in word})
    table = np.array([[word.get(code, 0) for code in codes] for word in own])
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    return table @ table.T


def _alike(a: dict[int, float], b: dict[int, float]) -> float:
    return sum(v * b.get(k, 0) for k, v in a.items()) / min(sum(v * v for v in a.values()), sum(v * v for v in b.values()))


def score(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """``key`` and toxicity (0 to 1) of every whole text; a null text scores as an empty one.

    ``carry`` names the columns of ``docs`` to keep (``key`` alone by default), for filters that
    would otherwise have to join the scores back.
    """
    marks = Landmarks(model.landmarks)
    carry = carry or [key]
    sent = carry if text in carry else [*carry, text]  # the text goes to Python once
    place = sent.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in slices([pa.record_batch([pa.array(np.arange(batch.num_rows)), batch.column(place)], ["row", "text"])], SLICE_BYTES):
                odds = marks.features(t) @ model.weights[:-1] + model.weights[-1]
                own = batch.slice(int(t.ids[0]), len(t.ids)).columns[: len(carry)]
                yield pa.record_batch([*own, pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))], schema.names)

    schema = docs.select(*carry).schema.add("toxicity", "double")
    return docs.select(*sent).mapInArrow(judge, schema)
