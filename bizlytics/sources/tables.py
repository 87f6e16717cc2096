"""Declared schemas, reads of raw tables and replace-writes of domain tables.

Every raw table is a Parquet file or folder named ``<table>.parquet`` inside a data folder.
Reads project the declared columns and cast them to the declared types, so an input that
stores an id as int or a price as bigint still yields the documented schema; when the
stored type already matches, Spark drops the cast and filters still reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of every raw table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    # restaurant loyalty
    "menu": "product_id bigint, product_name string, price int",
    "dish_sales": "customer_id string, order_date date, product_id bigint",
    "members": "customer_id string, join_date date",
    # pizza delivery
    "runners": "runner_id bigint, registration_date date",
    "customer_orders": (
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, "
        "order_time timestamp_ntz"
    ),
    "runner_orders": (
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
        "cancellation string"
    ),
    "pizza_names": "pizza_id bigint, pizza_name string",
    "pizza_recipes": "pizza_id bigint, toppings string",
    "pizza_toppings": "topping_id bigint, topping_name string",
    "topping_costs": "topping_id bigint, unit_cost decimal(5,2)",
    # subscriptions
    "plans": "plan_id bigint, plan_name string, price decimal(5,2)",
    "subscriptions": "customer_id bigint, plan_id bigint, start_date date",
    # weekly retail sales
    "weekly_sales": (
        "week_date string, region string, platform string, segment string, customer_type string, "
        "transactions bigint, sales bigint"
    ),
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds a type that cannot be cast to it."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def declared_fields(name: str) -> list[tuple[str, str]]:
    fields = []
    for item in re.split(r",(?![^()]*\))", SCHEMAS[name]):
        col, dtype = item.strip().split(" ", 1)
        fields.append((col, dtype.strip()))
    return fields


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``, casting where needed."""
    present = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for col, dtype in declared_fields(name):
        if col.lower() not in present:
            raise SchemaMismatch(f"table {name!r} has no column {col!r}")
        source = present[col.lower()]
        cols.append(F.col(source).cast(dtype).alias(col))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy (a rerun gives the same table)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and read it back with its declared types, however few rows it has."""
    replace_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; a store that can't be read raises."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder at ``path``."""
    files, target = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(target)]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables a job writes, under the session's shared checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; jobs put their tables
    below it so every executor can read them back.  A local session without that setting
    gets a fresh temporary folder, which is then also used as its checkpoint folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        base = tempfile.mkdtemp(prefix="bizlytics-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    if base.startswith("file:"):
        base = base[len("file:") :]
    path = os.path.join(base, "bizlytics", *parts) if "://" not in base else "/".join([base.rstrip("/"), "bizlytics", *parts])
    return path


def dataset_key(data_dir: str) -> str:
    """A short stable name for a data folder, so state kept for one input is never reused for another."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def reuse(df: DataFrame) -> DataFrame:
    """Materialise ``df`` for reuse with a reliable checkpoint in the shared checkpoint folder.

    Used for intermediate results that a job reads several times: it is computed once, its
    lineage is cut (a lost executor re-reads the checkpoint instead of replaying the scan and
    shuffles behind it), and later plans start from the written files.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
