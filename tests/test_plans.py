"""Plans of the batch jobs hold no all-pairs joins, no Python evaluation and no global windows over raw rows."""

import os
import re

import pytest

from bizlytics.catalog import JOBS
from bizlytics.delivery import jobs as delivery
from bizlytics.plans.inspect import plan_text, problems, pushed_filters, read_schemas
from bizlytics.subscriptions import jobs as subscriptions
from conftest import data_root

# Jobs that write tables, run streams or fit models are checked by their own tests.
SIDE_EFFECTS = {
    "loyalty_tables_load", "delivery_tables_load", "subs_tables_load", "subs_events_append", "delivery_trips_upsert",
    "delivery_ratings", "delivery_report", "delivery_trips_clean", "delivery_lines_clean", "weekly_clean",
    "loyalty_daily_spend_stream", "delivery_hourly_stream", "delivery_trips_stream_clean", "subs_current_plan_stream",
    "delivery_order_status_stream", "subs_plan_history",
    "subs_plan_steady_state", "subs_churn_propensity",
}
BATCH = sorted(k for k in JOBS if k not in SIDE_EFFECTS)


@pytest.mark.parametrize("name", BATCH)
def test_plan_scales(spark, name):
    df = JOBS[name](spark, os.path.join(data_root(), "sf0.01"))
    assert problems(df) == []


def test_filters_reach_the_scan(spark):
    df = subscriptions.events_after_year(spark, os.path.join(data_root(), "sf0.01"))
    assert any("start_date" in f for f in pushed_filters(df))


def test_only_needed_columns_are_read(spark):
    df = delivery.orders_by_runner(spark, os.path.join(data_root(), "sf0.01"))
    schemas = read_schemas(df)
    assert schemas and all("distance" not in s and "duration" not in s for s in schemas)


@pytest.mark.parametrize("job", [delivery.ingredient_lists, delivery.ingredient_usage], ids=lambda j: j.__name__)
def test_lines_are_scanned_once_and_shuffled_twice(spark, job):
    plan = plan_text(job(spark, os.path.join(data_root(), "sf0.01")), "extended").split("== Physical Plan ==")[-1]
    assert len(re.findall(r"FileScan .*customer_orders", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) <= 3  # the third one deals out the trips


def test_checks_catch_bad_plans(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from bizlytics.sources.tables import read_table

    lines = read_table(spark, os.path.join(data_root(), "sf0.01"), "customer_orders")
    global_window = lines.withColumn("n", F.row_number().over(Window.orderBy("order_id")))
    assert any("single-partition" in p for p in problems(global_window))
    pairs = lines.select("order_id").crossJoin(lines.select(F.col("customer_id").alias("c")))
    assert any("pairs" in p for p in problems(pairs))


def test_ingredient_lists_make_no_row_per_ingredient(spark):
    plan = plan_text(delivery.ingredient_lists(spark, os.path.join(data_root(), "sf0.001")), "extended").split("== Physical Plan ==")[-1]
    assert "Generate" not in plan


def test_usual_trips_share_one_bucket_size(spark):
    """Orders are looked up once, not once for every length of trip."""
    from bizlytics.delivery.couriers import busy_courier_orders

    lines = spark.sql("SELECT id AS order_id, timestamp_ntz'2024-01-01 10:00:00' AS order_time FROM range(1, 8)")
    trips = spark.sql("SELECT id AS order_id, 1L AS runner_id, '2024-01-01 09:59:00' AS pickup_time, concat(CAST(pow(2, id - 1) AS INT), ' minutes') AS duration FROM range(1, 8)")
    busy = busy_courier_orders(lines, trips)
    sizes = re.findall(r"explode\(\[([\d,\s]+)\]\)", plan_text(busy, "extended").split("== Physical Plan ==")[-1])
    assert sizes == ["7"]
    # The trip of one minute is over at ten o'clock.
    assert sorted((r["order_id"], r["other_orders"]) for r in busy.collect()) == [(1, 6)] + [(i, 5) for i in range(2, 8)]


def test_ingredient_lists_join_only_pizzas_that_share_a_name(spark):
    """Pizzas 1 and 2 share a name, 5 has two recipes and 6 a name that is missing; the others need no second grouping."""
    from bizlytics.delivery.analyses import ingredient_lists

    lines = spark.createDataFrame(
        [(1, 1, "1", None), (1, 2, None, "3, 3"), (1, 3, "null", ""), (1, 3, None, "1"), (2, 4, None, "2"), (2, 5, None, "1"), (2, 6, None, None), (2, None, None, "1"), (2, 9, None, None), (None, 3, "1, 2", None)],
        "order_id bigint, pizza_id bigint, exclusions string, extras string",
    )
    names = spark.createDataFrame([(1, "Sea"), (2, "Sea"), (3, "Hill"), (4, "Bare"), (5, "Twin"), (6, None)], "pizza_id bigint, pizza_name string")
    recipes = spark.createDataFrame([(1, "1, 2"), (2, "1"), (3, "1, 2"), (5, "2"), (5, "3"), (6, "1")], "pizza_id bigint, toppings string")
    toppings = spark.createDataFrame([(1, "basil"), (2, "Anchovy"), (3, "Corn"), (3, "basil"), (2, None)], "topping_id bigint, topping_name string")
    lists = ingredient_lists(lines, names, recipes, toppings)
    assert sorted(map(tuple, lists.collect()), key=str) == [
        (1, "Hill: 2X Anchovy, 3X basil"),
        (1, "Sea: Anchovy, 3X basil, 2X Corn"),
        (2, "Bare: Anchovy"),
        (2, "Twin: Anchovy, 3X basil, Corn"),
        (2, None),
        (None, "Hill: "),
    ]
    by_name = re.compile(r"ObjectHashAggregate\(keys=\[order_id#\w+, pizza_name")
    physical = lambda df: plan_text(df, "extended").split("== Physical Plan ==")[-1]
    assert by_name.search(physical(lists))
    assert not by_name.search(physical(ingredient_lists(lines, names.where("pizza_id IN (2, 3, 4)"), recipes, toppings)))


def test_long_trips_need_no_second_lookup(spark):
    """Trips of up to 1024 minutes are found by one lookup for each order, in whichever of their buckets it falls."""
    from bizlytics.delivery.couriers import busy_courier_orders

    # Made-up trips: courier 1 is out from 10:00 for 1024 minutes, courier 2 for 100000; the others only take orders meanwhile.
    lines = spark.sql("SELECT id AS order_id, timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(0, 0, CAST(id * 64 AS INT)) AS order_time FROM range(0, 20)")
    out = spark.sql("SELECT * FROM VALUES (100L, 1L, '2024-01-01 10:00:00', '1024 minutes'), (101L, 2L, '2024-01-01 10:00:00', '100000') AS t(order_id, runner_id, pickup_time, duration)")
    taken = spark.sql("SELECT id AS order_id, r AS runner_id, CAST(NULL AS STRING) AS pickup_time, '5 mins' AS duration FROM range(0, 20), (VALUES (1L), (2L)) AS v(r)")
    for runner, found, sizes in ((1, 16, "7"), (2, 20, "16")):
        busy = busy_courier_orders(lines, out.union(taken).where(f"runner_id = {runner}"))
        assert re.findall(r"explode\(\[([\d,\s]+)\]\)", plan_text(busy, "extended").split("== Physical Plan ==")[-1]) == [sizes]
        assert sorted((r["order_id"], r["other_orders"]) for r in busy.collect()) == [(i, 1) for i in range(found)]
