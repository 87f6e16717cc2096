"""Ordered-sequence shapes that stay balanced when one key holds a large share of the rows.

A window partitioned only by a customer sends all of that customer's rows to one task.  The
shapes here window within (key, time bucket) partitions instead and carry what crosses a
bucket boundary through a second window over one row per (key, bucket), whose size is
bounded by the time span rather than by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.sources.tables import reuse


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    bucket: str = "HOUR",
) -> DataFrame:
    """Map every distinct (key, ts) to the start of its session.

    A session starts at a key's first timestamp and at every timestamp more than
    ``gap_seconds`` after the previous distinct timestamp of the same key (a gap of exactly
    ``gap_seconds`` continues the session).  Rows with a NULL ``ts`` are left out.
    Returns (key, ts, session_start).
    """
    gap_us = gap_seconds * 1_000_000
    points = events.select(key, ts).where(F.col(ts).isNotNull()).distinct()
    points = reuse(points.withColumn("_bucket", F.date_trunc(bucket, F.col(ts))))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    across = Window.partitionBy(key).orderBy("_bucket")

    bucket_last = points.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    bucket_last = bucket_last.select(key, "_bucket", F.lag("_last").over(across).alias("_prev_bucket_last"))

    flagged = (
        points.join(bucket_last, [key, "_bucket"])
        .withColumn("_prev", F.coalesce(F.lag(ts).over(in_bucket), F.col("_prev_bucket_last")))
        .withColumn(
            "_start",
            F.col("_prev").isNull() | (F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col(ts)) > gap_us),
        )
        .withColumn(
            "_start_here",
            F.max(F.when(F.col("_start"), F.col(ts))).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    bucket_starts = flagged.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_start"), F.col(ts))).alias("_ls"))
    carried = bucket_starts.select(
        key, "_bucket", F.max("_ls").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    return flagged.join(carried, [key, "_bucket"]).select(
        key, ts, F.coalesce(F.col("_start_here"), F.col("_carry")).alias("session_start")
    )
