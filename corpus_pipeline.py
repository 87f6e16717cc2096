"""From raw documents to packed training sequences, in stages that each work on what the last one kept.

    spark-submit corpus_pipeline.py /shared/raw /shared/out
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm import contamination, near_duplicates, packing, queries, suffixes, toxicity
from bizlytics.sources.tables import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    labels = queries.read(spark, data_dir, "labels").where(~queries.held_out())
    scores = toxicity.score(docs, toxicity.fit(docs, labels), carry=docs.columns)
    return scores.where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.distinct(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the passages that an earlier one holds; what is left empty goes.

    A character that a passage's edge splits goes with it.
    """
    # The operator hands each text back itself, a null one as empty; carried too, it would travel twice.
    others = [c for c in docs.columns if c != "text"]
    rest = suffixes.remove_repeats(docs.withColumn("_null", F.isnull("text")), carry=[*others, "_null"])
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", "")
    left = rest.withColumn("text", F.when(F.size("starts") > 0, text).when(~F.col("_null"), F.col("_text")))
    left = left.where((F.size("starts") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.size("starts") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = contamination.find(docs, queries.read(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 2048 tokens."""
    return packing.pack_ids(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``; each result is written before the next stage reads it."""
    docs = queries.read(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus", spark.sparkContext.applicationId, queries.fresh_name())
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
