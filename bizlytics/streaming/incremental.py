"""Building blocks for incremental (Structured Streaming) jobs over Parquet tables.

* ``stream_table`` reads a raw table as a file stream with its declared schema.
* ``write_batch`` stores one micro-batch's rows in their own ``_batch=<id>`` partition with
  dynamic partition overwrite.  A micro-batch replayed after a failure rewrites the same
  partition, so output is exactly once without a transactional table format.
* ``read_batches`` reads such a log back with its declared columns, also before anything was
  written; ``read_latest`` keeps the row from the latest batch per key.
* ``run_to_completion`` processes everything available and stops (``availableNow``), which
  is how a scheduled incremental job runs; the checkpoint makes the next run resume.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.sources.tables import conform, table_path, path_exists

BATCH = "_batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw table ``name`` from ``data_dir`` (a file or a folder of files), with its declared schema."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return conform(stream, name)


def write_batch(df: DataFrame, path: str, batch_id: int, *outer: str) -> None:
    """Write ``df`` as the ``_batch=<batch_id>`` partition of ``path``, replacing that partition only.

    Columns named in ``outer`` become folders around it.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*outer, BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything written by ``write_batch``, with the columns of ``schema`` and the batch; no rows before the first write."""
    declared = f"{schema}, {BATCH} bigint"
    return spark.read.schema(declared).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], declared)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest written row per key of a batch log, with the columns of ``schema``."""
    log = read_batches(spark, path, schema)
    columns = [c for c in log.columns if c != BATCH]
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def read_owned(spark: SparkSession, path: str, owner: str, schema: str) -> DataFrame:
    """The rows that the latest batch with an ``owner`` wrote for it: each batch replaces all rows of its owners."""
    log = read_batches(spark, path, schema)
    latest = log.groupBy(owner).agg(F.max(BATCH).alias(BATCH))
    return log.join(latest, [owner, BATCH]).select(*[c for c in log.columns if c != BATCH])


def run_to_completion(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Run ``process`` on every micro-batch of what is available now, then stop.

    State goes to RocksDB (off-heap, spills to disk) unless the session chose a store of its own.
    """
    conf = stream.sparkSession.conf
    usual = conf.get(STATE_STORE, None)
    if usual in (None, IN_MEMORY):
        conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.unset(STATE_STORE) if usual is None else conf.set(STATE_STORE, usual)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
