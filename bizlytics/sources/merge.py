"""Upsert of a batch into a Parquet table by key, without a transactional table format.

Every merge writes a new numbered version folder.  The current version is the one with the highest
number whose write was completed, found by listing: no separate pointer can be lost, readers
never see a half-written table, and a failed run leaves the previous version in place.
Rows of the batch replace table rows with the same key; keys new to the table are
inserted; a key repeated within the batch keeps the row with the largest preference values.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.sources.tables import list_folder, path_exists

VERSION = re.compile(r"v-(\d+)-[0-9a-f]+")


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Number and name of every version folder, complete or not, in ascending order."""
    names = list_folder(spark, table_dir) if path_exists(spark, table_dir) else []
    return sorted((int(m[1]), name) for name in names if (m := VERSION.fullmatch(name)))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version, or None when no merge has ever finished."""
    for _, name in reversed(_versions(spark, table_dir)):
        if path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{table_dir}/{name}")
    return None


def latest_per_key(batch: DataFrame, keys: list[str], prefer: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``prefer`` values (compared in order, NULL lowest).

    A max over a struct, so Spark combines it map-side and a key with many rows never sits
    in one task as raw rows.
    """
    others = [c for c in batch.columns if c not in keys and c not in prefer]
    best = batch.groupBy(*keys).agg(F.max(F.struct(*prefer, *others)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in prefer + others]).select(*batch.columns)


def write_version(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``table_dir`` and return it as read back."""
    spark = df.sparkSession
    number = max([n for n, _ in _versions(spark, table_dir)], default=0) + 1
    target = f"{table_dir}/v-{number:08d}-{uuid.uuid4().hex}"
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def merge_by_key(spark: SparkSession, table_dir: str, batch: DataFrame, keys: list[str], prefer: list[str]) -> DataFrame:
    """Upsert ``batch`` into the table at ``table_dir`` and return the new current version."""
    updates = latest_per_key(batch, keys, prefer)
    current = read_current(spark, table_dir)
    merged = updates
    if current is not None:
        merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    return write_version(merged, table_dir)
