"""Fingerprints from locally consistent phrases; all texts are made up for the test."""

import random

from pyspark.sql import functions as F

from bizlytics.llm import phrases


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghié") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_fingerprints(spark):
    rng = random.Random(6)
    text = prose(rng, 300)
    cases = {  # text, other text, least and largest likeness
        "equal": (text, text, 1, 1),
        "moved by an offset": (text, "xy" + text, 0.85, 1),
        "a third replaced": (text, text[: len(text) * 2 // 3] + prose(rng, 100), 0.3, 0.7),
        "unrelated": (text, prose(rng, 300), 0, 0.1),
        "both missing": (None, "", 1, 1),
        "one missing": (None, "a", 0, 0),
        "a run": ("x" * 5000, "x" * 5000, 1, 1),
        "one letter each": ("a", "b", 0, 0),
        "very long": (text * 400, text * 400 + "!", 0.5, 1),
    }
    rows = [(name, one, other, i) for i, (name, (one, other, _, _)) in enumerate(cases.items())]
    docs = spark.createDataFrame(rows, "name string, text string, other string, doc int").repartition(2)
    found = phrases.fingerprint(docs, ("text", "other"))
    assert found.columns == docs.columns
    got = {r["name"]: r["likeness"] for r in found.select("name", phrases.likeness("text", "other").alias("likeness")).collect()}
    assert all(low <= got[name] <= high for name, (_, _, low, high) in cases.items()), got
    text_of = found.where("name = 'both missing'").select(phrases.as_text("text").alias("t")).first()["t"]
    assert text_of == ""
    assert phrases.fingerprint(docs.where(F.lit(False))).count() == 0


def test_equal_texts_get_equal_fingerprints_in_any_company(spark):
    rng = random.Random(7)
    texts = [prose(rng, n) for n in (1, 2, 5, 40, 900)] + ["aab", "zz", "日本語のテキスト" * 3]
    alone = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(8)
    mixed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, prose(rng, 5000))], "doc_id int, text string").coalesce(1)
    one = {r["doc_id"]: r["text"] for r in phrases.fingerprint(alone).collect()}
    two = {r["doc_id"]: r["text"] for r in phrases.fingerprint(mixed).collect()}
    assert all(one[i] == two[i] and one[i] for i in one)
