"""Spelling variants against a comparison of all words with each other; all words are made up for the test."""

import collections
import random

import pytest

from bizlytics.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (n, len(near[w]), form[w], counts.get(form[w]), root)
    return out


def test_words_of_a_text(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ Grün-Tee 2x\nÎle", "k"), (2, None, "k"), (3, "", "k")], "doc_id long, text string, word string")
    assert [r["word"] for r in spelling.words(docs).collect()] == ["ÉtÉ", "grün", "tee", "x", "Île"]


def test_every_pair_is_found(spark):
    rng = random.Random(8)
    counts = {}
    for _ in range(150):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(6, 9)))
        counts[word] = rng.choice([5, 30, 400])
        for _ in range(4):  # neighbours of neighbours make chains of forms
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abcé") + word[i:], word[:i] + "a" + word[i + 1 :]])
            if len(word) >= 6:
                counts.setdefault(word, rng.choice([5, 6, 31, 2000]))
    counts |= {"a" * 3000: 5, "a" * 3001: 25, "aaaaaa": 7, "ababab": 9, "bababa": 9}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1), ("short", 1), ("seldom", 1)]
    found = spelling.variants(spark.createDataFrame(rows, "word string, n int").select("word"))
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()}
    assert got == expected(counts)
    assert len({v[4] for v in got.values()}) < len(got)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling.variants(spark.createDataFrame([], "word string"), min_length=3)


def test_pivots_do_not_overlap():
    assert spelling._disjoint([0, 1, 2], [1, 1, 9]) == (0, 2)
    assert collections.Counter(spelling._disjoint([0, 3, 4], [5, 1, 1])) == collections.Counter((0, 1))
