"""Insults with signs between or instead of their letters; all texts are made up for the test."""

import os
import random
import re

import numpy as np
import pyarrow as pa

from bizlytics.llm import queries, toxicity
from bizlytics.plans.inspect import plan_text


def test_spaced_out_and_masked_insults(spark):
    rng = random.Random(3)
    common = ["river", "garden", "window", "yellow", "market"]
    rows = [(i, " ".join(rng.choices(common, k=12) + ["idiot", "stupid"][i % 2 :][:1] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    rude = ["idiot", "i.d.i.o.t", "i*d*i*o*t", "I-D-I-O-T!", "s.t.u.p.i.d", "s*t*u*p*i*d", "st*pid"]
    fine = ["U.S.A.", "g.a.r.d.e.n", "r*ver", "state-of-the-art", "a.b.i.d.e", "don't", "w.i.d.e"]
    texts = spark.createDataFrame([(i, f"a {w} yellow") for i, w in enumerate(rude + fine)], "doc_id long, text string")
    found = toxicity.score(texts, model).orderBy("doc_id").collect()
    assert [w for w, r in zip(rude + fine, found) if r["toxicity"] >= 0.5] == rude


def test_held_out_texts_and_single_insults(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = queries.read(spark, folder, "documents"), queries.read(spark, folder, "labels").where("toxic IS NOT NULL")
    model = toxicity.fit(docs, labels.where(~queries.held_out()))
    scored = toxicity.score(docs, model).join(labels.where(queries.held_out()), "doc_id").select("toxic", "toxicity").collect()
    found = {label: [r["toxicity"] >= 0.5 for r in scored if r["toxic"] == label] for label in (0, 1)}
    assert sum(found[1]) >= 0.85 * len(found[1]) and sum(found[0]) <= 0.02 * len(found[0])
    # Sentences made up for the test around the insults of the labelled texts.
    insults = ["idiot", "moron", "trash", "worthless", "disgusting", "loser", "scum", "clown", "stupid", "pathetic", "i d i o t"]
    said = spark.createDataFrame([(i, f"you are {w} today") for i, w in enumerate(insults)], "doc_id long, text string")
    assert all(r["toxicity"] >= 0.5 for r in toxicity.score(said, model).collect())


def test_each_text_goes_to_python_once(spark):
    """However many columns are kept; copies of whole texts are what fills a task's memory."""
    docs = spark.createDataFrame([(1, "a calm text", "x"), (2, None, "y")], "doc_id long, text string, lang string")
    model = toxicity.Model([], np.array([-5.0]))
    found = toxicity.score(docs, model, carry=docs.columns)
    sent = re.search(r"MapInArrow judge\((.*?)\)", plan_text(found, "simple")).group(1)
    assert [x.split("#")[0] for x in sent.split(", ")] == docs.columns
    assert sorted(tuple(r)[:3] for r in found.collect()) == [(1, "a calm text", "x"), (2, None, "y")]
    assert toxicity.score(docs, model).columns == ["doc_id", "toxicity"]


def test_endings_of_a_stem_are_counted_by_text():
    batch = pa.record_batch({"y": [1, 0], "words": [["gardens", "gardener", "garden"], ["garden"]]})
    rows = {(r["w"], r["endings"], r["y"]): r["n"] for out in toxicity._stems([batch]) for r in out.to_pylist()}
    assert {k: n for k, n in rows.items() if k[0] == "garden"} == {("garden", 1, 1): 1, ("garden", 2, 1): 1, ("garden", 3, 1): 1, ("garden", 1, 0): 1}
