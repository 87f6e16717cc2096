"""Documents in many languages; the languages are made up for the test."""

import random

import pytest
from bizlytics.llm import languages

NAMES = ["l1", "l2", "l3", "l4", "l5", "l6"]


@pytest.fixture(scope="module")
def said():
    """Each language has its own letters."""
    rng = random.Random(1)
    letters = dict(zip(NAMES, ("abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx")))
    return {n: " ".join("".join(rng.choices(letters[n], k=5)) for _ in range(400 + 100 * (n == "l3"))) for n in NAMES}


def predict(spark, said, texts):
    known = spark.createDataFrame([(i, said[n], n) for i, n in enumerate(NAMES)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return languages.predict(docs, *languages.fit(known)).orderBy("doc_id").collect()


def test_every_language_of_a_document_is_listed(spark, said):
    mixed = " ".join(said[n] for n in NAMES)
    rare = said["l1"] * 8 + " " + said["l2"][:300]
    got = predict(spark, said, [mixed, rare, said["l4"]])
    assert [sorted(r["languages"]) for r in got] == [NAMES, ["l1", "l2"], ["l4"]]
    assert got[0]["score"] < 0.25


def test_texts_too_short_for_a_trigram(spark, said):
    got = predict(spark, said, ["A.", "é", "1.", "", None])
    assert [r["lang_pred"] for r in got] == ["l3", "l3", "und", "und", "und"]
    assert 0 < got[0]["score"] < 0.5 and got[0]["languages"] == ["l3"]
