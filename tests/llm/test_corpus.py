"""The corpus operators against brute force on small made-up texts, odd rows included."""

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from bizlytics.llm import contamination, languages, licenses, near_duplicates, packing, quality, substrings, suffixes, toxicity, urls
from bizlytics.llm.repeats import Passages
from bizlytics.plans.inspect import plan_text

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, key string, doc string, bucket int"  # extra columns named like the operators' own


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "k", "d", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with shared passages, copies, periodic and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioubcdfgé") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (19, 20, 21, 60)]
    out = [prose(80) + "\n" + shared[i % 4] + " " + prose(i) for i in range(24)]
    out += [out[3], out[3], None, "", " \n", "one", "ab " * 300, "ab " * 40, "x" * 400, "x" * 49, "x" * 50, out[5].replace("a", "e", 1), "é" * 60]
    return out


def test_repeated_bytes(spark, texts):
    first, want = {}, {}
    for d, t in enumerate(texts):
        b = (t or "").encode()
        for i in range(len(b) - 49):
            first.setdefault(b[i : i + 50], d)
    for d, t in enumerate(texts):
        b = (t or "").encode()
        gone = {i + k for i in range(len(b) - 49) if first[b[i : i + 50]] < d for k in range(50)}
        want[d] = bytes(x for i, x in enumerate(b) if i not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffixes.remove_repeats(frame(spark, texts)).collect()}
    assert got == want
    assert suffixes.remove_repeats(frame(spark, [])).count() == 0


def test_repeated_bytes_memory():
    """Comparing passages takes a few times their own bytes, however many share a bucket."""
    n, rng = 20_000, random.Random(3)
    made_up = [rng.randbytes(38).hex().encode() for _ in range(n // 2)]
    passages = Passages(np.arange(n), np.zeros(n, np.int64), np.full(n, 26), made_up * 2)
    tracemalloc.start()
    try:
        masks = suffixes.earlier_document(passages, 50, 24)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (masks[: n // 2] == 0).all() and (masks[n // 2 :] == (1 << 27) - 1).all()
    assert peak < 8 * sum(map(len, passages.texts))


def test_repeated_words(spark, texts):
    first, want = {}, {}
    split = [(t or "").encode().split() for t in texts]
    for d, w in enumerate(split):
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i : i + 20]), (d, i))
    for d, w in enumerate(split):
        gone = {i + k for i in range(len(w) - 19) if first[tuple(w[i : i + 20])] < (d, i) for k in range(20)}
        left = b" ".join(x for i, x in enumerate(w) if i not in gone)
        want[d] = (len(w), len(gone), hashlib.sha256(left).hexdigest())
    got = substrings.kept_words(substrings.remove_repeats(frame(spark, texts))).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want


def test_near_duplicates(spark, texts):
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    edits = [" ".join(w if j != 37 * i else "new" for j, w in enumerate(base)) for i in range(1, 9)]
    docs = frame(spark, [" ".join(base), *edits, edits[2], " ".join(base[::-1]), None, ""])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    assert got == {**dict.fromkeys(range(10), 0), 10: 10, 11: 11, 12: 11}
    assert near_duplicates.distinct(docs).columns == docs.columns
    assert near_duplicates.classes(frame(spark, [])).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    """Made-up copies of three texts, edited from hardly to heavily."""
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(10**6)}" for _ in range(200)] for _ in range(3)]
    docs = [[f"e{rng.randrange(50)}" if rng.random() < i % 40 / 1000 else w for w in bases[i % 3]] for i in range(120)]
    parts = []
    for words in docs:
        counts = collections.Counter(tuple(words[i : i + 5]) for i in range(196))
        parts.append({(x, i) for x, n in counts.items() for i in range(n)})
    want = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if len(parts[a] & parts[b]) >= 0.8 * len(parts[a] | parts[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if x == high else x for x in want]
    assert 3 < len(set(want)) < len(docs)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(frame(spark, [" ".join(x) for x in docs])).collect()}
    assert got == dict(enumerate(want))


def test_parity_sketches_never_differ_in_more_bits_than_shingles():
    rng = np.random.default_rng(3)
    for n in (0, 1, 30, 500, 5000):
        keys = rng.integers(0, 2**63, n + 40, np.uint64)
        sets = keys[: n + 20], keys[20:]
        row = np.repeat([0, 1], [len(x) for x in sets])
        one, two = near_duplicates.parities(row, np.concatenate(sets), 2)
        assert sum(int(x).bit_count() for x in one ^ two) <= len(np.setxor1d(*sets))


def test_pages_of_one_template_are_no_near_duplicates(spark):
    """Every page shares 0.7 to 0.74 of its shingles with each other; the last is 0.9 similar to the one before."""
    rng = random.Random(4)
    frame_words = [f"t{i}" for i in range(340)]
    pages = [" ".join(frame_words + [f"p{rng.randrange(10**9)}" for _ in range(60 + i % 10)]) for i in range(400)]
    pages.append(pages[-1].rsplit(" ", 20)[0])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(frame(spark, pages)).collect()}
    assert got == {**{i: i for i in range(400)}, 400: 399}


def test_a_bucket_with_few_classes_is_compared_in_two_steps(spark, monkeypatch):
    """Forty made-up pages share 0.75 of their shingles with each other, so they meet but aren't linked."""
    steps, similar = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda *args: steps.append(1) or similar(*args))
    rng = random.Random(6)
    pages = [" ".join([f"t{i}" for i in range(340)] + [f"p{rng.randrange(10**9)}" for _ in range(55)]) for _ in range(40)]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(frame(spark, pages)).collect()}
    assert got == {i: i for i in range(40)}
    assert len(steps) == 2


def test_components(spark, monkeypatch):
    stored, reuse = [], near_duplicates.reuse
    monkeypatch.setattr(near_duplicates, "reuse", lambda df: stored.append(1) or reuse(df))
    found = lambda links: {r["doc"]: r["class"] for r in near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found([(3, 1), (1, 4), (4, 1), (7, 6), (5, 5)]) == {3: 1, 4: 1, 7: 6}
    assert len(stored) == 1  # every document has its one link already
    chain = [(i, i + 1) for i in range(20)]
    assert found([*chain, (30, 40), (50, 40), (50, 31)]) == {**dict.fromkeys(range(1, 21), 0), 31: 30, 40: 30, 50: 30}
    assert found([]) == {}


def test_components_hand_each_link_on_once(spark, monkeypatch):
    """Rows are only doubled to read a link from both its ends, not again in the two steps after that."""
    plans, reuse = [], near_duplicates.reuse
    monkeypatch.setattr(near_duplicates, "reuse", lambda df: plans.append(plan_text(df, "simple")) or reuse(df))
    links = spark.createDataFrame([(i, j) for i in range(1, 40) for j in (0, i // 2) if i != j], "a long, b long")
    assert {r["class"] for r in near_duplicates.components(links).collect()} == {0}
    made = [set(re.findall(r"Generate (explode\(.*?), false", re.sub(r"#\d+L?", "", p))) for p in plans]
    assert len(made) > 1 and all(len(x) == 1 for x in made[1:])


def test_packing_round_trip(spark, texts):
    docs = frame(spark, [*texts, "long text, " * 3000, "a <|endoftext|> b"])
    rows = packing.pack_ids(docs, TOKENIZER).collect()
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(TOKENIZER)
    pieces, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in docs.collect():
        joined = [i for _, ids in sorted(pieces[r["doc_id"]]) for i in ids]
        assert joined == encode.encode(r["text"] or "", add_special_tokens=False).ids + [1]
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 2048


def test_url_rules(spark):
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("a.org", "/x/", "block")]
    pages = [None, "a.org/x/", "http://A.org/x/1?q", "https://b.a.org/x/", "http://ba.org/x/", "http://a.org", "ftp://c.net/x/#f"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge(df, rules).collect()}
    none = ("", "", None, "allow")
    assert got == {
        0: none, 1: none, 2: ("a.org", "/x/1", "a.org/x/", "block"), 3: ("b.a.org", "/x/", "a.org/x/", "block"),
        4: ("ba.org", "/x/", "org/", "allow"), 5: ("a.org", "", None, "allow"), 6: ("c.net", "/x/", None, "allow"),
    }


def test_quality(spark):
    clean = " ".join(f"north{i} winds{i} carry{i} ships{i} home{i}." for i in range(12))
    shout = "\n".join(f"BUY{i} THESE{i} NOW{i} AND{i} SAVE{i} MUCH{i}!!" for i in range(12))
    got = {r["doc_id"]: r for r in quality.clean(frame(spark, [clean, shout, "a b c a b c\na b c a b c", None, ""])).collect()}
    assert [got[i]["kept"] for i in range(5)] == [True, False, False, False, False]
    assert (got[2]["n_words"], got[2]["n_repeat_words"], got[2]["n_dup_lines"]) == (12, 12, 1)


def test_benchmark_items(spark):
    item = "which river runs through the old town and who built the long stone bridge across it"
    docs = frame(spark, ["some words before " + item + " and some after", item[:40], None, "", "the river " * 50])
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in contamination.find(docs, items).collect()] == [(0, 7)]


def test_license_notices(spark):
    docs = frame(spark, ["a plain line of prose about rivers\nReleased under the MIT License.", "we walked under the bridge", None, ""])
    found = licenses.scan(docs, *licenses.fit(docs)).collect()
    assert [(r["doc_id"], r["line"], r["family"]) for r in found] == [(0, 1, "mit")]


def test_toxicity_and_language_models(spark):
    """Insults and foreign words here are made up for the test."""
    rng = random.Random(3)
    common = ["river", "garden", "window", "yellow", "market"]
    rows = [(i, " ".join(rng.choices(common, k=12) + ["grumblewort"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    odd = frame(spark, ["yellow market", "a grumblewort", "a g.rumblewwort", None, ""])
    assert [r["toxicity"] >= 0.5 for r in toxicity.score(odd, model).orderBy("doc_id").collect()] == [False, True, True, False, False]

    said = {"one": "the river and the garden ", "two": "zu fluß und zum garten "}
    known = spark.createDataFrame([(i, said[k] * 5, k) for i, k in enumerate(["one", "two"] * 10)], "doc_id long, text string, lang string")
    got = languages.predict(frame(spark, [said["one"], said["two"] * 9, None, "12 34", ""]), *languages.fit(known)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["one", "two", "und", "und", "und"]
