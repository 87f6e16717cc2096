"""Top-k and share-of-total shapes.

Windows here always run over already-aggregated rows (one per group value), never over raw
fact rows, so the rows of one partition are bounded by the number of distinct values rather
than by how many facts a hot key holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows in the given order (Spark plans a distributed take-ordered)."""
    return df.orderBy(*order).limit(n)


def keep_group_max(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` in their group (ties all kept)."""
    w = Window.partitionBy(*group)
    return df.withColumn("_max", F.max(value).over(w)).where(F.col(value) == F.col("_max")).drop("_max")


def with_total(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """Add the sum of ``value`` over all rows of a small aggregated frame."""
    return df.withColumn(name, F.sum(value).over(Window.partitionBy()))
