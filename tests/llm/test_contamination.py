"""Benchmark items in documents that changed their case or punctuation."""

from bizlytics.llm import contamination

ITEM = "Which river runs through the old town, and who built the long Straße across it? The monks did."


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return sorted((r["doc_id"], r["item_id"]) for r in contamination.find(docs, known).collect())


def test_case_and_punctuation_do_not_hide_an_item(spark):
    copies = [ITEM.upper(), ITEM.lower(), ITEM.replace(" ", " - "), ITEM.replace(",", "").replace("?", "...")]
    assert leaks(spark, [*copies, "which river runs", None, "?!"], [ITEM, "?!", None]) == [(i, 0) for i in range(4)]


def test_items_of_few_words(spark):
    texts = ["we saw the blue heron fly over the quiet lake", "a heron that is blue", "Heron!"]
    assert leaks(spark, texts, ["Blue heron fly", "heron"]) == [(0, 0), (0, 1), (1, 1), (2, 1)]
