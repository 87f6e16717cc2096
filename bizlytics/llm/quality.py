"""Line-first cleaning: judge every line, drop the bad ones, then reject documents that lose too much.

All of it is built from Spark's own column functions; texts never leave the JVM and nothing is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Phrases of page furniture; a short line that holds one is no prose.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "forgot password", "log in", "lorem ipsum", "privacy policy", "read more", "sign up", "skip to content", "terms of use",
)
FURNITURE = r"(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE) + r")(?![\p{L}\p{N}])"
# Full stops, question and exclamation marks of Latin, CJK, Arabic, Urdu, Devanagari, Ethiopic, Armenian, Burmese and Khmer.
SENTENCE_END = r"""[.!?:;…。．｡！？؟۔।॥።፧։။៕]["'”’»)\]」』]*\s*$"""


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def line_passes(line: Column, words: Column, max_symbols: float = 0.1, min_distinct: float = 0.25, short: int = 12) -> Column:
    """The verdict on one line with at least one word.

    It fails as navigation or symbol noise (more than ``max_symbols`` signs a word), as shouting
    (five or more words, no lower-case letter), as a repetition (ten or more words, under
    ``min_distinct`` of them different), as an unfinished stub (under ``short`` words and no
    sentence end) or as page furniture (under ``short`` words with a known phrase).
    """
    n = F.size(words)
    noise = _count(line, SYMBOLS) > max_symbols * n
    shouting = (n >= 5) & (F.upper(line) == line) & (F.lower(line) != line)
    repeated = (n >= 10) & (F.size(F.array_distinct(words)) < min_distinct * n)
    stub = (n < short) & ~line.rlike(SENTENCE_END)
    furniture = (n < short) & F.lower(line).rlike(FURNITURE)
    return ~(noise | shouting | repeated | stub | furniture)


def _repeat_words(words: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words whose sequence occurs at least twice in the text."""
    windows = F.transform(
        F.arrays_zip(*(F.slice(words, i + 1, F.greatest(F.size(words) - width + 1, F.lit(0))).alias(f"w{i}") for i in range(width))),
        lambda x, i: F.struct(F.xxhash64(*(x[f"w{j}"] for j in range(width))).alias("h"), i.alias("i")),
    )
    beside = F.transform(F.array(F.sort_array(windows)), _with_next)[0]
    twins = F.filter(beside, lambda p: p["own"]["h"] == p["next"]["h"])
    starts = F.transform(F.array(twins), lambda t: F.sort_array(F.array_distinct(F.concat(t["own"]["i"], t["next"]["i"]))))[0]
    steps = F.transform(F.array(starts), _with_next)[0]
    return F.aggregate(steps, F.lit(0).cast("long"), lambda n, s: n + F.coalesce(F.least(F.lit(width), s["next"] - s["own"]), F.lit(width)))


def _with_next(items: Column) -> Column:
    """Every element beside its successor; the last one's is null."""
    return F.arrays_zip(items.alias("own"), F.slice(items, 2, F.size(items)).alias("next"))


def clean(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 50, max_repeats: int = 50, min_left: float = 0.5) -> DataFrame:
    """One row per document: its counts, the text of the lines that pass, and whether it is kept.

    Words are runs of characters other than ASCII white space.  ``base_failed`` marks documents
    under ``min_words`` words, or with more than ``max_repeats`` percent of their words in
    repeated three-word windows.  Of the others, a document is kept when the passing lines hold at
    least ``min_left`` of its words.  A null or empty text has no words and is not kept.
    """
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1), lambda l: F.struct(l.alias("line"), F.filter(F.split(l, SPACE), lambda w: w != "").alias("words")))
    full = docs.select(F.col(key), F.filter(lines, lambda l: F.size(l["words"]) > 0).alias("lines"))
    full = full.select(key, "lines", F.flatten("lines.words").alias("words"), F.filter("lines", lambda l: line_passes(l["line"], l["words"])).alias("passing"))
    whole = F.array_join("words", "")
    counts = full.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.length(whole).cast("long").alias("word_chars"),
        _count(whole, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines.line"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < 4, F.lit(0).cast("long")).otherwise(_repeat_words(F.col("words"))).alias("n_repeat_words"),
        F.aggregate("passing", F.lit(0).cast("long"), lambda n, l: n + F.size(l["words"])).alias("n_words_left"),
        F.array_join("passing.line", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeats * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= min_left * F.col("n_words")))
