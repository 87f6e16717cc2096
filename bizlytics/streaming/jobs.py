"""Incremental jobs that keep result tables current as raw rows arrive.

Each job reads its raw table as a file stream, processes whatever has arrived since the last
run, updates its result table and stops; the checkpoint (under the session's shared
checkpoint folder) makes the next run resume where this one ended.  No watermark discards data:
every row counts however late it arrives, or is kept in a table of late rows.

* ``daily_spend`` - per (order date, customer) units and spend (a streaming aggregation).
* ``current_plans`` - each subscriber's latest plan (a streaming aggregation keeping the
  maximum (date, plan) per customer, so an older late event never replaces a newer one).
* ``hourly_orders`` - lines, pizzas and distinct orders per hour of order time.  Distinct
  counts are not incremental, so each micro-batch stores its (hour, order) contributions and
  recomputes only the hours it touched.
* ``trips_clean`` - typed courier trips and quarantined rows, exact repeats written once
  across micro-batches.
* ``customer_sessions`` - order sessions per customer; each micro-batch recomputes the
  sessions of the customers it touched from their stored (time, order) contributions, so a
  late order that bridges two sessions merges them.
* ``order_status`` - one status per order from the streams of order lines and courier rows.
* ``active_customers`` - distinct customers over any range of days, from daily sketches that merge.
* ``closed_sessions`` - order sessions published once they can't change, with late lines kept apart.
* ``plan_history`` - the plan periods of each subscriber, rebuilt for those with new events.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.delivery.analyses import TRIP_COLUMNS, split_trips, typed_trips
from bizlytics.functions.dates import hour_start, month_start
from bizlytics.functions.text import is_delivered, pickup_timestamp
from bizlytics.operators.lookup import small_lookup
from bizlytics.operators.sequences import sessionize
from bizlytics.sources.tables import dataset_key, path_exists, read_table, reuse, work_dir
from bizlytics.streaming.incremental import BATCH, read_batches, read_latest, read_owned, run_to_completion, stream_table, write_batch
from bizlytics.subscriptions.billing import counted_events, plan_periods

TRIPS = (
    "order_id bigint, runner_id bigint, pickup_time timestamp_ntz, distance_km decimal(10,2), duration_min int, "
    "cancellation string, delivered boolean"
)


SKETCH_BITS = 14  # an error of 0.8 % in two of three estimates; 16 KB a day at most


def _folders(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or work_dir(spark, "streams", job, dataset_key(data_dir))
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def daily_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running units and spend per (order date, customer) over matched sales -> order_date, customer_id, units, spend."""
    output, checkpoint = _folders(spark, "daily_spend", data_dir, out_dir)
    menu = small_lookup(read_table(spark, data_dir, "menu").select("product_id", "price"))
    sales = stream_table(spark, data_dir, "dish_sales", max_files_per_trigger)
    totals = (
        sales.where(F.col("order_date").isNotNull())
        .join(menu, "product_id")
        .groupBy("order_date", "customer_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast("bigint").alias("spend"))
    )
    run_to_completion(totals, lambda df, bid: write_batch(df, output, bid), checkpoint, "update")
    return read_latest(spark, output, ["order_date", "customer_id"], "order_date date, customer_id string, units bigint, spend bigint")


def current_plans(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each subscriber's latest valid plan and number of valid events.

    -> customer_id, plan_id, plan_name, start_date, events.
    """
    output, checkpoint = _folders(spark, "current_plans", data_dir, out_dir)
    plans = read_table(spark, data_dir, "plans")
    known = small_lookup(plans.select("plan_id"))
    events = stream_table(spark, data_dir, "subscriptions", max_files_per_trigger)
    latest = (
        events.where(F.col("start_date").isNotNull())
        .join(known, "plan_id")
        .groupBy("customer_id")
        .agg(F.max(F.struct("start_date", "plan_id")).alias("_s"), F.count(F.lit(1)).alias("events"))
        .select("customer_id", F.col("_s.plan_id").alias("plan_id"), F.col("_s.start_date").alias("start_date"), "events")
    )
    run_to_completion(latest, lambda df, bid: write_batch(df, output, bid), checkpoint, "update")
    table = read_latest(spark, output, ["customer_id"], "customer_id bigint, plan_id bigint, start_date date, events bigint")
    named = table.join(small_lookup(plans.select("plan_id", "plan_name")), "plan_id")
    return named.select("customer_id", "plan_id", "plan_name", "start_date", "events")


def hourly_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines, pizzas and distinct orders per hour window of order time -> window_start, lines, pizzas, orders."""
    output, checkpoint = _folders(spark, "hourly_orders", data_dir, out_dir)
    contributions = os.path.join(output, "contributions")
    totals = os.path.join(output, "totals")
    lines = stream_table(spark, data_dir, "customer_orders", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.where(F.col("order_time").isNotNull()).withColumn(
            "window_start", hour_start("order_time")
        )
        parts = hourly.groupBy("window_start", "order_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count("pizza_id").alias("pizzas")
        ).withColumn("month", month_start("window_start"))
        # A task holds one stretch of time, so it writes to few months.
        write_batch(parts.repartitionByRange("window_start"), contributions, batch_id, "month")
        written = read_batches(spark, contributions, "window_start timestamp_ntz, order_id bigint, lines bigint, pizzas bigint, month date")
        touched = written.where(F.col(BATCH) == batch_id).select("month", "window_start").distinct()
        affected = written.where(F.col(BATCH) <= batch_id).join(touched, ["month", "window_start"], "left_semi")
        fresh = affected.groupBy("window_start").agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("pizzas").cast("bigint").alias("pizzas"),
            F.count_distinct("order_id").alias("orders"),
        )
        write_batch(fresh, totals, batch_id)

    run_to_completion(lines, process, checkpoint)
    return read_latest(spark, totals, ["window_start"], "window_start timestamp_ntz, lines bigint, pizzas bigint, orders bigint")


def trips_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed courier trips as rows arrive, unreadable rows quarantined, exact repeats written once.

    The rows seen are kept as state: repeats are dropped without reading what was written before.
    Streams begun when rows were still known by a hash go on with the hashes in their checkpoint.
    -> order_id, runner_id, pickup_time, distance_km, duration_min, cancellation, delivered.
    """
    output, hashed = _folders(spark, "trips_clean", data_dir, out_dir)
    typed_path = os.path.join(output, "trips")
    raw = stream_table(spark, data_dir, "runner_orders", max_files_per_trigger)
    if path_exists(spark, hashed):
        checkpoint, rows = hashed, raw.withColumn("_row", F.sha2(F.to_json(F.struct("*")), 256)).dropDuplicates(["_row"])
    else:
        checkpoint, rows = f"{hashed}_rows", raw.dropDuplicates()

    def process(batch: DataFrame, batch_id: int) -> None:
        # Both tables come from one pass over the state; executors keep the new rows on disk in between.
        new = batch.select(*raw.columns).persist(StorageLevel.DISK_ONLY)
        try:
            good, bad = split_trips(typed_trips(new), raw.columns)
            write_batch(good, typed_path, batch_id)
            write_batch(bad, os.path.join(output, "quarantine"), batch_id)
        finally:
            new.unpersist()

    run_to_completion(rows, process, checkpoint)
    return read_batches(spark, typed_path, TRIPS).select(*TRIP_COLUMNS)


def customer_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Order sessions per customer kept current as lines arrive.

    -> customer_id, session_start, session_end, orders, pizzas.
    """
    output, checkpoint = _folders(spark, "customer_sessions", data_dir, out_dir)
    contributions = os.path.join(output, "contributions")
    sessions_path = os.path.join(output, "sessions")
    lines = stream_table(spark, data_dir, "customer_orders", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = (
            batch.where(F.col("order_time").isNotNull())
            .groupBy("customer_id", "order_time", "order_id")
            .agg(F.count("pizza_id").alias("pizzas"))
        )
        write_batch(parts, contributions, batch_id)
        touched = parts.select("customer_id").distinct()
        written = read_batches(spark, contributions, "customer_id bigint, order_time timestamp_ntz, order_id bigint, pizzas bigint")
        history = written.where(F.col(BATCH) <= batch_id).join(touched, "customer_id", "left_semi")
        starts = sessionize(history, "customer_id", "order_time", gap_minutes * 60)
        tagged = history.join(starts, ["customer_id", "order_time"])
        fresh = tagged.groupBy("customer_id", "session_start").agg(
            F.max("order_time").alias("session_end"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("pizzas").cast("bigint").alias("pizzas"),
        )
        write_batch(fresh, sessions_path, batch_id)

    run_to_completion(lines, process, checkpoint)
    return read_owned(
        spark, sessions_path, "customer_id", "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, orders bigint, pizzas bigint"
    )


def order_status(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each order's status from two streams, order lines and courier rows, whichever arrives first.

    Both streams feed one aggregation by order of minima, sums and flags, so the order of arrival doesn't matter.
    status: unknown (no lines), waiting (no courier row), delivered or cancelled.
    -> order_id, ordered_at, pizzas, picked_up_at, status.
    """
    output, checkpoint = _folders(spark, "order_status", data_dir, out_dir)
    lines = stream_table(spark, data_dir, "customer_orders", max_files_per_trigger)
    lines = lines.select("order_id", F.col("order_time").alias("ordered_at"), F.col("pizza_id").isNotNull().cast("bigint").alias("pizzas"), F.lit(True).alias("_line"))
    trips = stream_table(spark, data_dir, "runner_orders", max_files_per_trigger)
    trips = trips.select("order_id", pickup_timestamp("pickup_time").alias("picked_up_at"), is_delivered("pickup_time").alias("_delivered"))
    orders = lines.unionByName(trips, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"),
        F.coalesce(F.sum("pizzas"), F.lit(0)).alias("pizzas"),
        F.min("picked_up_at").alias("picked_up_at"),
        F.max("_line").alias("_line"),
        F.max("_delivered").alias("_delivered"),
    )
    status = (
        F.when(F.col("_line").isNull(), "unknown").when(F.col("_delivered").isNull(), "waiting").when(F.col("_delivered"), "delivered").otherwise("cancelled")
    )
    named = orders.select("order_id", "ordered_at", "pizzas", "picked_up_at", status.alias("status"))
    run_to_completion(named, lambda df, bid: write_batch(df, output, bid), checkpoint, "update")
    return read_latest(
        spark, output, ["order_id"], "order_id bigint, ordered_at timestamp_ntz, pizzas bigint, picked_up_at timestamp_ntz, status string"
    )


def plan_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Which plan each subscriber held from when to when, corrected as later events arrive.

    A batch is stored as one event per customer and day.  The periods of the customers in it are then
    built anew from all their stored days and replace their earlier ones, so any split into
    batches ends in the same history.
    -> customer_id, plan_id, valid_from, valid_to.
    """
    output, checkpoint = _folders(spark, "plan_history", data_dir, out_dir)
    days, periods = os.path.join(output, "days"), os.path.join(output, "periods")
    plans = read_table(spark, data_dir, "plans")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(counted_events(batch, plans), days, batch_id)
        written = read_batches(spark, days, "customer_id bigint, start_date date, plan_id bigint").where(F.col(BATCH) <= batch_id)
        touched = written.where(F.col(BATCH) == batch_id).select("customer_id").distinct()
        known = written.join(touched, "customer_id", "left_semi").groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
        write_batch(plan_periods(known), periods, batch_id)

    run_to_completion(stream_table(spark, data_dir, "subscriptions", max_files_per_trigger), process, checkpoint)
    return read_owned(spark, periods, "customer_id", "customer_id bigint, plan_id bigint, valid_from date, valid_to date")


SUMMARIES = "order_date date, customers binary"


def customer_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored summaries of each day's ordering customers, brought up to date with new order lines.

    A summary is a HyperLogLog sketch of a fixed size.  Every batch adds its own sketches and days may have several:
    they merge, so late lines reach their day without reading others again.  -> order_date, customers.
    """
    output, checkpoint = _folders(spark, "customer_summaries", data_dir, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        daily = batch.where(F.col("order_time").isNotNull()).groupBy(F.to_date("order_time").alias("order_date"))
        write_batch(daily.agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")), output, batch_id)

    run_to_completion(stream_table(spark, data_dir, "customer_orders", max_files_per_trigger), process, checkpoint)
    return read_batches(spark, output, SUMMARIES).groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """About how many different customers ordered from ``first`` to ``last``, both included -> customers."""
    chosen = summaries.where(F.col("order_date").between(first, last))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, days: int = 28
) -> DataFrame:
    """About how many different customers ordered in the ``days`` up to each day with an order -> order_date, active_customers."""
    summaries = customer_summaries(spark, data_dir, out_dir, max_files_per_trigger)
    recent = Window.orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0)  # one row for each day
    return summaries.select("order_date", F.hll_sketch_estimate(F.hll_union_agg("customers").over(recent)).alias("active_customers"))


LINE = "customer_id bigint, order_id bigint, pizza_id bigint, order_time timestamp_ntz"
CLOSED = "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, orders bigint, pizzas bigint, lines bigint"


def closed_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    gap_minutes: int = 30,
    delay_minutes: int = 1440,
) -> DataFrame:
    """Each order session once, as soon as no line can change it any more.

    Lines may come up to ``delay_minutes`` after the latest order time seen before their batch; later ones go to
    the table ``late``.  A session is closed when the next line of its customer could only start another
    one; until then its lines wait in the table ``open``.  Every timed line is in a closed session, open or late.
    -> customer_id, session_start, session_end, orders, pizzas, lines.
    """
    output, checkpoint = _folders(spark, "closed_sessions", data_dir, out_dir)
    closed, waiting, late = (os.path.join(output, name) for name in ("closed", "open", "late"))
    marks = os.path.join(output, "marks")

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("order_time").isNotNull()).select("customer_id", "order_id", "pizza_id", "order_time")
        latest = lambda rows: rows.agg(F.max("order_time")).first()[0]
        before = latest(read_batches(spark, marks, "order_time timestamp_ntz").where(F.col(BATCH) < batch_id))
        newest = max(filter(None, [before, latest(lines)]), default=None)
        write_batch(spark.createDataFrame([(newest,)], "order_time timestamp_ntz"), marks, batch_id)
        if newest is None:
            return
        delay = dt.timedelta(minutes=delay_minutes)
        on_time = F.lit(True) if before is None else F.col("order_time") >= F.lit(before - delay)
        write_batch(lines.where(~on_time), late, batch_id)
        held = read_batches(spark, waiting, LINE).where(F.col(BATCH) == batch_id - 1).drop(BATCH)
        rows = held.union(lines.where(on_time))
        starts = sessionize(rows, "customer_id", "order_time", gap_minutes * 60)
        tagged = reuse(rows.join(starts, ["customer_id", "order_time"]))
        sessions = tagged.groupBy("customer_id", "session_start").agg(
            F.max("order_time").alias("session_end"), F.count_distinct("order_id").alias("orders"),
            F.count("pizza_id").alias("pizzas"), F.count(F.lit(1)).alias("lines"),
        )
        done = F.col("session_end") < F.lit(newest - delay - dt.timedelta(minutes=gap_minutes))
        write_batch(sessions.where(done), closed, batch_id)
        still = sessions.where(~done).select("customer_id", "session_start")
        write_batch(tagged.join(still, ["customer_id", "session_start"], "left_semi").select(*lines.columns), waiting, batch_id)

    run_to_completion(stream_table(spark, data_dir, "customer_orders", max_files_per_trigger), process, checkpoint)
    return read_batches(spark, closed, CLOSED).drop(BATCH)
