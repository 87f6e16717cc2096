"""Verdicts of the quality rules on single lines; all sentences are made up for the test."""

from pyspark.sql import functions as F

from bizlytics.llm import quality

GOOD = [
    "They settled the long dialog in the quiet room.", "The design upgrade was late.", "यह एक छोटा वाक्य है।", "هل هذا سؤال قصير؟",
    "これは短い文です。", "She said: “we will come back.”",
]
BAD = ["Please log in.", "Sign up today!", "Home About Contact", "Read more…", "BUY THESE NOW AND SAVE MUCH!", "# | # | #."]


def test_lines(spark):
    rows = spark.createDataFrame([(line,) for line in GOOD + BAD], "line string")
    words = F.filter(F.split("line", quality.SPACE), lambda w: w != "")
    got = {r["line"]: r["ok"] for r in rows.select("line", quality.line_passes(F.col("line"), words).alias("ok")).collect()}
    assert got == {**dict.fromkeys(GOOD, True), **dict.fromkeys(BAD, False)}


def test_counts_against_plain_python(spark):
    texts = ["a b c a b c a", "one two three four " * 30, "x\ny\nx\n\n \nx", "<p> 50% & #1 | $2", "né né né né né", "w\x85w w w", None, "", "\n"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    want = {}
    for i, text in enumerate(texts):
        split = lambda t: t.encode().translate(bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))).decode().split(" ")
        words = [w for w in split(text or "") if w]
        lines = [line for line in (text or "").split("\n") if any(split(line))]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        whole = "".join(words)
        want[i] = (len(words), len(whole), sum(c in "#*$%&|<>" for c in whole), len(lines) - len(set(lines)), len(repeated))
    got = {r["doc_id"]: tuple(r)[1:6] for r in quality.clean(docs).collect()}
    assert got == want
    assert quality.clean(docs.where("false")).count() == 0
