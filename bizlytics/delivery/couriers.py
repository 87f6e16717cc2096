"""Couriers under way: how many at once, and which orders were placed while their courier was out.

A trip lasts from its pickup time up to, but not including, pickup time plus duration.  Rows
whose pickup time or duration doesn't read are no trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.functions.text import duration_minutes, pickup_timestamp


# The shortest time bucket in minutes, as a power of two.
LEAST_SIZE = 7


def _end() -> Column:
    return F.timestamp_add("MINUTE", F.col("minutes"), F.col("start"))


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trip rows with a readable start and duration: order_id, runner_id, start, minutes, end."""
    read = trips.select("order_id", "runner_id", pickup_timestamp("pickup_time").alias("start"), duration_minutes("duration").alias("minutes"))
    read = read.where(F.col("start").isNotNull() & F.col("minutes").isNotNull())
    return read.withColumn("end", _end())


def peak_load(trips: DataFrame) -> DataFrame:
    """Largest number of trips under way at once on each day with a pickup, and the first moment it was reached.

    Starts and ends are changes of +1 and -1, added up per second before anything is ordered.  A running
    sum within the day, on top of what the days before left under way, gives the load at each change.
    -> trip_date, trips, peak_trips, peak_at.
    """
    timed = timed_trips(trips.distinct())
    day = F.to_date("at").alias("trip_date")
    # The start of a pickup's day is a moment of its own: the day may begin with its peak.
    moments = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("picked")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("picked")),
        F.struct(F.to_date("start").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("picked")),
    )
    changes = timed.select(F.explode(moments).alias("m")).select("m.*").groupBy(day, "at").agg(F.sum("change").alias("change"), F.sum("picked").alias("picked"))
    days = changes.groupBy("trip_date").agg(F.sum("change").alias("_net"), F.sum("picked").alias("trips"))
    carried = F.coalesce(F.sum("_net").over(Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("trip_date", "trips", carried.alias("_carried")).where("trips > 0")
    running = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    load = changes.select("trip_date", "at", running.alias("_load"))
    # Of equal loads the earliest moment wins: its distance to the day's end is largest.
    best = load.groupBy("trip_date").agg(F.max("_load").alias("_load"), F.min_by("at", F.struct(-F.col("_load"), F.col("at"))).alias("peak_at"))
    return days.join(best, "trip_date").select("trip_date", "trips", (F.col("_load") + F.col("_carried")).alias("peak_trips"), "peak_at")


def busy_courier_orders(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Orders placed while their courier was on a trip for another order.

    An interval join by time buckets.  A trip is filed under a bucket size, a power of two of minutes, and lies in
    nine buckets at most, usual ones in one or two; an order looks up one bucket of every size in use.
    Sizes grow eightfold and all trips of up to 17 hours share the least, so that orders are rarely looked up twice.
    Rows are dealt by order once, and by courier and bucket once.
    -> order_id, runner_id, placed_at, other_orders, free_at, picked_up_at.
    """
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("placed_at")).where(F.col("placed_at").isNotNull())
    pickup = trips.select("order_id", "runner_id", pickup_timestamp("pickup_time").alias("_at")).repartition("order_id")
    pickups = pickup.groupBy("order_id", "runner_id").agg(F.min("_at").alias("picked_up_at"))
    orders = pickups.join(placed, "order_id")

    minute = lambda c: F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c)) / 60)
    length = F.log2(F.timestamp_diff("MINUTE", F.col("start"), F.col("end")))
    steps = F.greatest(F.ceil((length - LEAST_SIZE) / 3) - 1, F.lit(0))
    timed = timed_trips(trips).where("end > start").withColumn("_size", (LEAST_SIZE + 3 * steps).cast("int"))
    sizes = [r[0] for r in timed.select("_size").distinct().collect()]  # 8 at most: a duration is a 32-bit number
    bucket = lambda c, size: F.floor(minute(c) / F.pow(F.lit(2), size)).cast("bigint")
    filed = timed.select(
        F.col("order_id").alias("_other"), "runner_id", "start", "minutes", "_size",
        F.explode(F.sequence(bucket("start", F.col("_size")), bucket("end", F.col("_size")))).alias("_bucket"),
    )
    looked = orders.withColumn("_size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    looked = looked.withColumn("_bucket", bucket("placed_at", F.col("_size")))
    # The end is worked out again where rows meet: the minutes take less room on the way.
    met = looked.join(filed, ["runner_id", "_size", "_bucket"]).withColumn("end", _end())
    met = met.where("placed_at >= start AND placed_at < end AND order_id != _other")
    return met.groupBy("order_id", "runner_id", "placed_at", "picked_up_at").agg(
        F.count_distinct("_other").alias("other_orders"), F.max("end").alias("free_at")
    ).select("order_id", "runner_id", "placed_at", "other_orders", "free_at", "picked_up_at")
