"""Pizza delivery jobs: each reads the raw tables from a data folder and returns a result.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds customer_orders, runner_orders,
runners and the three pizza lookups as ``<table>.parquet``.  Jobs that store a table write it
under ``out_dir`` (default: a folder below the session's shared checkpoint folder), replacing
any earlier copy, and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.delivery import analyses as a
from bizlytics.delivery import costs, couriers
from bizlytics.operators.lookup import small_lookup
from bizlytics.sources.loads import LoadStep, flag_unknown, run_load
from bizlytics.sources.merge import merge_by_key
from bizlytics.sources.tables import dataset_key, read_table, replace_table, store_table, work_dir


def _lines(spark, d):
    return read_table(spark, d, "customer_orders")


def _trips(spark, d):
    return read_table(spark, d, "runner_orders")


def _names(spark, d):
    return read_table(spark, d, "pizza_names")


def _recipes(spark, d):
    return read_table(spark, d, "pizza_recipes")


def _toppings(spark, d):
    return read_table(spark, d, "pizza_toppings")


def item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.item_count(_lines(spark, data_dir))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.order_count(_lines(spark, data_dir))


def orders_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.orders_by_runner(_trips(spark, data_dir))


def items_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.items_by_product(_lines(spark, data_dir), _trips(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.product_mix(_lines(spark, data_dir), _names(spark, data_dir))


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.largest_order(_lines(spark, data_dir))


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.change_counts(_lines(spark, data_dir), _trips(spark, data_dir))


def both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.both_changes(_lines(spark, data_dir), _trips(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.hourly_volume(_lines(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.weekday_volume(_lines(spark, data_dir))


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.weekly_signups(read_table(spark, data_dir, "runners"))


def pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.pickup_minutes(_lines(spark, data_dir), _trips(spark, data_dir))


def pickup_minutes_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.pickup_minutes_by_order(_lines(spark, data_dir), _trips(spark, data_dir))


def prep_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.prep_by_size(_lines(spark, data_dir), _trips(spark, data_dir))


def customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.customer_distance(_lines(spark, data_dir), _trips(spark, data_dir))


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.duration_range(_trips(spark, data_dir))


def speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.speed(_trips(spark, data_dir))


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.success_rate(_trips(spark, data_dir))


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.runner_scorecard(read_table(spark, data_dir, "runners"), _trips(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.daily_kpis(_lines(spark, data_dir), _trips(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.customer_value(_lines(spark, data_dir), _trips(spark, data_dir))


def runner_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.runner_daily(_lines(spark, data_dir), _trips(spark, data_dir))


def daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.daily_customers(_lines(spark, data_dir))


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.duration_quantiles(_trips(spark, data_dir))


def duration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.duration_fit(_trips(spark, data_dir))


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.customer_sessions(_lines(spark, data_dir))


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.standard_ingredients(_recipes(spark, data_dir), _toppings(spark, data_dir))


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.top_extra(_lines(spark, data_dir), _toppings(spark, data_dir))


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.top_exclusion(_lines(spark, data_dir), _toppings(spark, data_dir))


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.order_labels(_lines(spark, data_dir), _names(spark, data_dir), _toppings(spark, data_dir))


def ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.ingredient_lists(
        _lines(spark, data_dir), _names(spark, data_dir), _recipes(spark, data_dir), _toppings(spark, data_dir)
    )


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.ingredient_usage(
        _lines(spark, data_dir), _trips(spark, data_dir), _recipes(spark, data_dir), _toppings(spark, data_dir)
    )


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.revenue(_lines(spark, data_dir), _trips(spark, data_dir), _names(spark, data_dir))


def revenue_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.revenue_extras(_lines(spark, data_dir), _trips(spark, data_dir), _names(spark, data_dir))


def revenue_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.revenue_premium(_lines(spark, data_dir), _trips(spark, data_dir), _names(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.net_revenue(_lines(spark, data_dir), _trips(spark, data_dir))


def ingredient_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.ingredient_cost(
        _lines(spark, data_dir), _trips(spark, data_dir), _recipes(spark, data_dir), _toppings(spark, data_dir),
        read_table(spark, data_dir, "topping_costs"),
    )


def profit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.profit_by_month(
        _lines(spark, data_dir), _trips(spark, data_dir), _names(spark, data_dir), _recipes(spark, data_dir), _toppings(spark, data_dir),
        read_table(spark, data_dir, "topping_costs"),
    )


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return couriers.peak_load(_trips(spark, data_dir))


def busy_courier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return couriers.busy_courier_orders(_lines(spark, data_dir), _trips(spark, data_dir))


def ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the runner ratings table (replacing any earlier one) and return it."""
    target = f"{out_dir or work_dir(spark, 'delivery', dataset_key(data_dir))}/runner_ratings"
    return store_table(a.ratings(_trips(spark, data_dir)), target)


def report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the delivered-order report table and return it."""
    target = f"{out_dir or work_dir(spark, 'delivery', dataset_key(data_dir))}/delivery_report"
    return store_table(a.report(_lines(spark, data_dir), _trips(spark, data_dir)), target)


def trips_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed trips and quarantined raw rows; return the typed trips table."""
    base = out_dir or work_dir(spark, "delivery", dataset_key(data_dir))
    good, bad = a.trips_clean(_trips(spark, data_dir))
    replace_table(bad, f"{base}/trips_quarantine")
    return store_table(good, f"{base}/trips")


def lines_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed order lines and quarantined raw lines; return the typed lines table."""
    base = out_dir or work_dir(spark, "delivery", dataset_key(data_dir))
    good, bad = a.lines_clean(_lines(spark, data_dir), _names(spark, data_dir), _toppings(spark, data_dir))
    replace_table(bad, f"{base}/lines_quarantine")
    return store_table(good, f"{base}/lines")


def trips_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the courier rows, typed, into the trips table by order id and return the merged table.

    The table starts empty on the first run; later runs update trips whose order id is
    already present and insert the rest, so rerunning with the same rows changes nothing.
    Within one batch an order's latest pickup (then the highest runner id) wins.
    """
    target = f"{out_dir or work_dir(spark, 'delivery', dataset_key(data_dir))}/trips_by_order"
    good, _ = a.trips_clean(_trips(spark, data_dir))
    return merge_by_key(
        spark,
        target,
        good,
        keys=["order_id"],
        prefer=["pickup_time", "runner_id", "delivered", "distance_km", "duration_min", "cancellation"],
    )


def load_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the six delivery tables into domain tables under ``out_dir`` and report flagged rows.

    Flags: an order line with a NULL or unknown pizza or a NULL order time; a trip whose order
    has no lines or whose runner is not registered; a runner with a NULL registration date.
    """
    base = out_dir or work_dir(spark, "delivery", "tables", dataset_key(data_dir))
    lines, trips = _lines(spark, data_dir), _trips(spark, data_dir)
    runners = read_table(spark, data_dir, "runners")
    names, recipes, toppings = _names(spark, data_dir), _recipes(spark, data_dir), _toppings(spark, data_dir)

    checked_lines = flag_unknown(lines, "pizza_id", small_lookup(names.select("pizza_id")), "pizza_id")
    line_fault = F.col("pizza_id").isNull() | F.col("_unknown_pizza_id") | F.col("order_time").isNull()
    checked_trips = flag_unknown(
        flag_unknown(trips, "order_id", lines.select("order_id"), "order_id"),
        "runner_id", runners.select("runner_id"), "runner_id",
    )
    trip_fault = F.col("_unknown_order_id") | F.col("_unknown_runner_id")
    never = F.lit(False)
    return run_load(
        spark,
        [
            LoadStep("runners", runners, f"{base}/runners", F.col("registration_date").isNull()),
            LoadStep("customer_orders", lines, f"{base}/customer_orders", line_fault, checked_lines),
            LoadStep("runner_orders", trips, f"{base}/runner_orders", trip_fault, checked_trips),
            LoadStep("pizza_names", names, f"{base}/pizza_names", never),
            LoadStep("pizza_recipes", recipes, f"{base}/pizza_recipes", never),
            LoadStep("pizza_toppings", toppings, f"{base}/pizza_toppings", never),
        ],
    )
