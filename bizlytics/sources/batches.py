"""Exactly-once appends of a growing table in ordered batches, resumable after a stop.

Every run compares the source with the ledger, batch by batch, by row count and content.  Batches that
are new, or that gained late rows, are written into their own partition of the target table
(replacing it), then recorded.  A batch whose write finished but whose record did not is
written again, which replaces its partition instead of adding copies: a restart neither loses
nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.sources.tables import path_exists

# The key is a folder name; declaring it text keeps Spark from reading it as a date.
LEDGER_SCHEMA = "rows_appended bigint, content string, batch_key string"
NULL_KEY = "none"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def append_in_batches(
    spark: SparkSession,
    df: DataFrame,
    batch: Column,
    target_dir: str,
    batch_name: str = "batch",
    stop_after: int | None = None,
) -> DataFrame:
    """Bring the table under ``target_dir`` up to ``df``, one ``batch`` value after the other (NULL last).

    ``target_dir`` holds ``table`` (partitioned by ``batch_name``) and ``ledger``.  ``stop_after``
    ends the run after that many batches, as an interrupted run would.  The batches due are
    written by one job.  Returns the ledger: batch_key and rows_appended, one row per batch.
    """
    table, ledger = f"{target_dir}/table", f"{target_dir}/ledger"
    keyed = df.withColumn("_key", F.coalesce(batch.cast("string"), F.lit(NULL_KEY)))
    content = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string")
    source = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("rows_appended"), content.alias("content"))
    known = {r["batch_key"]: (r["rows_appended"], r["content"]) for r in _ledger(spark, ledger).collect()}
    due = [r for r in source.collect() if known.get(r["_key"]) != (r["rows_appended"], r["content"])]
    due = sorted(due, key=lambda r: (r["_key"] == NULL_KEY, r["_key"]))[:stop_after]
    if due:
        rows = keyed.where(F.col("_key").isin([r["_key"] for r in due])).drop("_key").withColumn(batch_name, batch)
        _replace_partitions(rows, table, batch_name)
        done = spark.createDataFrame([(r["rows_appended"], r["content"], r["_key"]) for r in due], LEDGER_SCHEMA)
        _replace_partitions(done.coalesce(1), ledger, "batch_key")
    return _ledger(spark, ledger).select("batch_key", "rows_appended")
