"""Schema-checked loads of raw tables into domain tables, with a report of flagged rows.

A load reads each raw table with its declared schema, writes it unchanged (no trimming,
case change or de-duplication: equal fact rows are separate units) over any earlier copy,
and reports per table how many rows were read, written and flagged.  Flagged rows are
still written; the flags describe rows that later analyses will not be able to match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.sources.tables import replace_table

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_flagged bigint"


@dataclass
class LoadStep:
    """One table of a load.

    ``df`` is written to ``target`` as it is; ``checked`` is the same rows with extra columns
    (for example a lookup of the referenced key) over which ``fault`` is evaluated.
    """

    name: str
    df: DataFrame
    target: str
    fault: Column
    checked: DataFrame | None = None


def run_load(spark: SparkSession, steps: list[LoadStep]) -> DataFrame:
    """Write every step's table over its target and return the load report."""
    rows = []
    for step in steps:
        replace_table(step.df, step.target)
        checked = step.checked if step.checked is not None else step.df
        counted = checked.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(step.fault, F.lit(1))).alias("flagged"),
        ).first()
        written = spark.read.parquet(step.target).count()
        rows.append((step.name, int(counted["n"]), int(written), int(counted["flagged"])))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def flag_unknown(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str) -> DataFrame:
    """``df`` plus a boolean ``_unknown_<key>``: True when a non-null ``key`` has no lookup row.

    Every row of ``df`` is kept exactly once (the lookup keys are de-duplicated first).
    """
    flag = f"_unknown_{key}"
    known = lookup.select(F.col(lookup_key).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    joined = df.join(known, df[key] == known["_known"], "left")
    return joined.withColumn(flag, F.col(key).isNotNull() & F.col("_known").isNull()).drop("_known")
