"""The corpus operators over the standard tables of a data folder.

Each function takes (spark, data_dir), reads whole tables and returns one row per document (or
page, or piece), with the operator's production parameters.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm import contamination, languages, licenses, near_duplicates, packing, quality, substrings, suffixes, toxicity, urls
from bizlytics.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def fresh_name() -> str:
    """A folder name that no other run has."""
    return uuid.uuid4().hex


def held_out(key: str = "doc_id"):
    """True for the fifth of the documents that no model learns from, by CRC-32 of their id as text."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    names, table = languages.fit(docs.where(~held_out()))
    found = languages.predict(docs, names, table)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into sequences of at most 2048 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_path())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line-first cleaning keeps it."""
    found = quality.clean(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out()))
    found = toxicity.score(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's url."""
    return urls.judge(read(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its smallest member."""
    return near_duplicates.classes(read(spark, data_dir, "documents"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 20-word sequences that start earlier in the corpus."""
    return substrings.kept_words(substrings.remove_repeats(read(spark, data_dir, "documents")))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document holds."""
    found = suffixes.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, x: n + x["ends"] - x["starts"])
    return found.select(
        "doc_id",
        F.octet_length("_text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that is a licence notice, with its family."""
    docs = read(spark, data_dir, "documents")
    return licenses.scan(docs, *licenses.fit(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, question and answer."""
    return contamination.find(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
