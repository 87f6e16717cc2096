"""The conversation trie against one built of plain Python lists; all turns are made up for the test."""

import collections
import hashlib
import random

import pytest

from bizlytics.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, key string"


def expected(talks: dict[int, list]) -> dict[tuple, tuple]:
    members = collections.defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, own in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(own) - 1) * len(k[-1][1]) if k else 0
    out = {}
    for k, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(k))
        parent = min(members[k[:-1]]) if k else None
        out[min(own), len(k)] = (parent, len(own), children[k], leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("batch", [3, 10_000])
def test_trie(spark, batch):
    """Shards of three conversations cut through groups of copies and through popular beginnings."""
    rng = random.Random(batch)
    talks = {}
    for c in range(120):
        size = rng.choice([0, 1, 2, 3, 6])
        talks[c * 7] = [("user" if d % 2 == 0 else "", rng.choice(["hi", "", "né"]) if d else "hello") for d in range(size)]
    talks |= {1000 + c: talks[21] for c in range(40)} | {5000: [("user", "hello")] + [("", "x")] * 300}
    rows = [(c, d, role or None, text or None, "k") for c, said in talks.items() for d, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, 7]], "conv_id long")
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = prefixes.trie(spark.createDataFrame(rows, TURNS), ids).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found} == expected(talks)


def test_odd_turns(spark):
    """A turn without number comes first; repeated turns count each time; without conversations there is nothing."""
    rows = [(1, 0, "user", "b", ""), (1, None, "user", "a", ""), (2, 0, "user", "a", ""), (2, 1, "user", "b", ""), (2, 1, "user", "b", "")]
    found = prefixes.trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {(r["conv_id"], r["depth"]): r["n_convs"] for r in found} == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}
    assert prefixes.trie(spark.createDataFrame([], TURNS)).count() == 0
