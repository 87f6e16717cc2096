"""Pizza delivery analyses over order lines, courier trips and the pizza lookups.

Inputs (raw text kept as the order systems send it):

* ``lines`` (customer_orders): one row per pizza, no line id; equal rows are two pizzas.
* ``trips`` (runner_orders): the courier leg of an order, all attributes as text.  A trip
  is delivered when its pickup text is neither NULL nor 'null'.
* ``names``, ``recipes``, ``toppings``: small pizza lookups; ``runners``: courier sign-ups.

"Pairs" are (line, trip row) matches on order_id, so a repeated delivered trip row counts
its order's lines twice, as the source reports do.

Scale notes.  Lines are the largest table and one corporate customer holds a tenth of them,
so joins between lines and trips always key on order_id (orders are small and evenly
spread) and per-customer results are plain aggregates, which Spark combines map-side.
Where only a count of an order's delivered trips matters, trips are first reduced to one
row per order.  Lookups are broadcast behind a size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlytics.functions.dates import week_monday, weekday_sunday_zero
from bizlytics.functions.hashing import keyed_rating
from bizlytics.functions.numbers import rounded_ratio, rounded_ratio_small
from bizlytics.functions.text import (
    distance_centikm,
    distance_km,
    duration_minutes,
    id_pieces,
    is_delivered,
    is_missing,
    is_present,
    leading_whole_number,
    pickup_timestamp,
    seconds_between,
    split_trimmed,
)
from bizlytics.operators.lookup import small_lookup
from bizlytics.operators.ranking import top_n
from bizlytics.operators.sequences import sessionize

O = "order_id"


# ---------------------------------------------------------------------------------------
# shared building blocks


def delivered_trips(trips: DataFrame) -> DataFrame:
    return trips.where(is_delivered("pickup_time"))


def delivered_counts(trips: DataFrame) -> DataFrame:
    """One row per order with at least one delivered trip row: order_id, k (its delivered rows)."""
    return delivered_trips(trips).groupBy(O).agg(F.count(F.lit(1)).alias("k"))


def _price(pizza_id: Column, prices: Mapping[int, int], default_price: int) -> Column:
    expr = F.lit(default_price)
    for pid, price in sorted(prices.items(), reverse=True):
        expr = F.when(pizza_id == F.lit(pid), F.lit(price)).otherwise(expr)
    return expr


def _sorted_names(pairs: Column) -> Column:
    """Names from an array of struct(lower-cased name, name), ordered by lower case then bytes."""
    return F.transform(F.sort_array(pairs), lambda s: s["name"])


def _name_key(name: Column) -> Column:
    return F.struct(F.lower(name).alias("low"), name.alias("name"))


def _list_keys(lines: DataFrame) -> DataFrame:
    """``lines`` with their lists as ``_x`` (extras) and ``_e`` (exclusions), '' when missing: few distinct values."""
    text = lambda c: F.when(is_present(c), F.col(c)).otherwise(F.lit(""))
    return lines.withColumn("_x", text("extras")).withColumn("_e", text("exclusions"))


def _names_by_key(rows: DataFrame, keys: list[str], ids: Column, toppings: DataFrame, name: str) -> DataFrame:
    """For every distinct value of ``keys``: the topping names of ``ids``, worked out once, repeats kept, unknown ids left out."""
    pieces = rows.select(*keys, ids.alias("_ids")).distinct().select(*keys, F.explode("_ids").alias("topping_id"))
    named = pieces.join(small_lookup(toppings), "topping_id")
    return named.groupBy(*keys).agg(F.sort_array(F.collect_list(_name_key(F.col("topping_name")))).alias(name))


# ---------------------------------------------------------------------------------------
# order metrics


def item_count(lines: DataFrame) -> DataFrame:
    """Pizzas ordered, delivered or not -> total_pizzas_ordered."""
    return lines.agg(F.count("pizza_id").alias("total_pizzas_ordered"))


def order_count(lines: DataFrame) -> DataFrame:
    """Distinct orders -> unique_orders."""
    return lines.agg(F.count_distinct(O).alias("unique_orders"))


def orders_by_runner(trips: DataFrame) -> DataFrame:
    """Delivered trip rows per runner -> runner_id, orders_delivered."""
    return delivered_trips(trips).groupBy("runner_id").agg(F.count(F.lit(1)).alias("orders_delivered"))


def items_by_product(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered pairs per pizza id (NULL and unknown ids included) -> pizza_id, pizzas_delivered."""
    pairs = lines.select(O, "pizza_id").join(delivered_counts(trips), O)
    return pairs.groupBy("pizza_id").agg(F.sum("k").cast("bigint").alias("pizzas_delivered"))


def product_mix(lines: DataFrame, names: DataFrame, vegetarian_id: int = 2, meat_id: int = 1) -> DataFrame:
    """Ordered lines per customer of the vegetarian and the meat pizza -> customer_id, vegetarian, meatlovers."""
    known = lines.join(small_lookup(names.select("pizza_id")), "pizza_id")
    return known.groupBy("customer_id").agg(
        F.count_if(F.col("pizza_id") == vegetarian_id).alias("vegetarian"),
        F.count_if(F.col("pizza_id") == meat_id).alias("meatlovers"),
    )


def largest_order(lines: DataFrame, n: int = 1, trips: DataFrame | None = None) -> DataFrame:
    """Orders with the most pizzas, ties to the smallest order id -> order_id, pizzas_ordered.

    Delivery is not checked, as the source does; passing ``trips`` keeps delivered orders only.
    """
    if trips is not None:
        lines = lines.join(delivered_trips(trips).select(O), O, "left_semi")
    counts = lines.groupBy(O).agg(F.count("pizza_id").alias("pizzas_ordered"))
    return top_n(counts, [F.desc("pizzas_ordered"), F.asc(O)], n)


def change_counts(lines: DataFrame, trips: DataFrame, null_is_unchanged: bool = False) -> DataFrame:
    """Delivered pairs per customer with any modifier, and with both lists spelled empty.

    A pair with a NULL list and no present list is in neither count, as the source compares
    with NULL using '='; ``null_is_unchanged=True`` counts it as unchanged.
    -> customer_id, changed, not_changed.
    """
    pairs = lines.select(O, "customer_id", "exclusions", "extras").join(delivered_counts(trips), O)
    changed = is_present("exclusions") | is_present("extras")
    unchanged = is_missing("exclusions") & is_missing("extras")
    if not null_is_unchanged:
        unchanged = unchanged & F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return pairs.groupBy("customer_id").agg(
        F.sum(F.when(changed, F.col("k")).otherwise(0)).cast("bigint").alias("changed"),
        F.sum(F.when(unchanged, F.col("k")).otherwise(0)).cast("bigint").alias("not_changed"),
    )


def both_changes(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered pizzas with an exclusion and an extra -> pizza_count."""
    both = lines.where(F.col("pizza_id").isNotNull() & is_present("exclusions") & is_present("extras"))
    pairs = both.select(O).join(delivered_counts(trips), O)
    return pairs.agg(F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("pizza_count"))


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Pizzas per hour of day of the order time, NULL hour included -> day_hour, pizza_count."""
    return lines.groupBy(F.hour("order_time").cast("int").alias("day_hour")).agg(
        F.count("pizza_id").alias("pizza_count")
    )


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Pizzas per weekday of the order time, Sunday 0 -> day_of_week, pizza_count."""
    return lines.groupBy(weekday_sunday_zero("order_time").alias("day_of_week")).agg(
        F.count("pizza_id").alias("pizza_count")
    )


# ---------------------------------------------------------------------------------------
# runner and customer experience


def weekly_signups(runners: DataFrame, label_offset: int = 4, anchor=None) -> DataFrame:
    """Sign-ups per Monday-based week, labelled Monday + ``label_offset`` days -> week_period, runner_count.

    With ``anchor`` (a date) weeks start on the anchor's weekday instead and are labelled by
    their first day, so for example weeks counted from 2021-01-01 start on Fridays.
    """
    if anchor is not None:
        d = F.col("registration_date")
        start = F.lit(anchor if not isinstance(anchor, str) else dt.date.fromisoformat(anchor))
        week = F.date_sub(d, F.pmod(F.datediff(d, start), F.lit(7)))
    else:
        week = F.date_add(week_monday("registration_date"), label_offset)
    return runners.groupBy(week.alias("week_period")).agg(F.count(F.lit(1)).alias("runner_count"))


def _timed_counts(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered pairs by order, runner and wait from order to pickup in seconds, as counts.

    Lines and trips collapse to counts per order before they meet: ``_n`` pairs, ``_pizzas`` of them with a pizza.
    """
    placed = lines.groupBy(O, "order_time").agg(F.count(F.lit(1)).alias("_lines"), F.count("pizza_id").alias("_pizzas"))
    taken = delivered_trips(trips).groupBy(O, "runner_id", pickup_timestamp("pickup_time").alias("_pickup")).agg(F.count(F.lit(1)).alias("_k"))
    return placed.join(taken, O).select(
        O, "runner_id", seconds_between("order_time", "_pickup").alias("_wait"),
        (F.col("_lines") * F.col("_k")).alias("_n"), (F.col("_pizzas") * F.col("_k")).alias("_pizzas"),
    )


def pickup_minutes(lines: DataFrame, trips: DataFrame, grain: str = "line", total_minutes: bool = False) -> DataFrame:
    """Minute field (not total minutes) of each runner's mean wait over delivered pairs -> runner_id, avg_time.

    ``grain='order'`` counts each delivered trip row once (wait from its order's first line)
    instead of once per pizza line; ``total_minutes=True`` reports whole elapsed minutes.
    """
    m = F.col("_m")
    if total_minutes:
        minutes = F.when(m >= 0, F.floor(m / 60)).otherwise(-F.floor(-m / 60))
    else:
        minutes = F.when(m >= 0, F.pmod(F.floor(m / 60), 60)).otherwise(-F.pmod(F.floor(-m / 60), 60))
    if grain == "order":
        first = lines.groupBy(O).agg(F.min("order_time").alias("order_time"))
        timed = delivered_trips(trips).select(O, "runner_id", pickup_timestamp("pickup_time").alias("_pickup")).join(first, O)
        timed = timed.withColumn("_wait", seconds_between("order_time", "_pickup")).withColumn("_n", F.lit(1))
    elif grain == "line":
        timed = _timed_counts(lines, trips)
    else:
        raise ValueError("grain must be 'line' or 'order'")
    pairs = F.sum(F.when(F.col("_wait").isNotNull(), F.col("_n")))
    means = timed.groupBy("runner_id").agg((F.sum(F.col("_wait") * F.col("_n")) / pairs).alias("_m"))
    return means.select("runner_id", minutes.cast("int").alias("avg_time"))


def pickup_minutes_by_order(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean elapsed minutes from order to pickup per runner, each distinct trip once -> runner_id, avg_minutes."""
    first_order = lines.groupBy(O).agg(F.min("order_time").alias("_ordered"))
    distinct_trips = delivered_trips(trips).distinct()
    timed = distinct_trips.join(first_order, O, "left").select(
        "runner_id", (seconds_between("_ordered", pickup_timestamp("pickup_time")) / 60.0).alias("_minutes")
    )
    return timed.groupBy("runner_id").agg(F.avg("_minutes").alias("avg_minutes"))


def prep_by_size(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean of each delivered order's longest wait, by the order's number of pizza pairs.

    -> no_of_pizzas, avg_prep_seconds.
    """
    per_order = _timed_counts(lines, trips).groupBy(O).agg(F.sum("_pizzas").alias("no_of_pizzas"), F.max("_wait").alias("_prep"))
    return per_order.groupBy("no_of_pizzas").agg(F.avg("_prep").alias("avg_prep_seconds"))


def customer_distance(lines: DataFrame, trips: DataFrame, grain: str = "line") -> DataFrame:
    """Mean km per customer over delivered pairs, 2 places -> customer_id, avg_distance_travelled.

    ``grain='order'`` counts each delivered trip row once per ordering customer instead of
    once per pizza line.
    """
    distances = delivered_trips(trips).groupBy(O).agg(F.sum(distance_centikm("distance")).alias("_cm"), F.count(distance_centikm("distance")).alias("_k"))
    weight = F.lit(1) if grain == "order" else F.count(F.lit(1))
    owners = lines.groupBy(O, "customer_id").agg(weight.cast("bigint").alias("_lines"))
    sums = owners.join(distances, O).groupBy("customer_id").agg(
        F.sum(F.col("_cm") * F.col("_lines")).alias("_s"), F.sum(F.col("_k") * F.col("_lines")).alias("_n")
    )
    return sums.select(
        "customer_id",
        rounded_ratio(F.col("_s"), F.col("_n") * 100, 2).cast("decimal(10,2)").alias("avg_distance_travelled"),
    )


def duration_range(trips: DataFrame) -> DataFrame:
    """Longest minus shortest leading minute count over trips with a duration -> time_diff."""
    minutes = trips.where(F.col("duration").isNotNull() & (F.col("duration") != "null")).select(
        leading_whole_number("duration").alias("_d")
    )
    return minutes.agg((F.max("_d") - F.min("_d")).cast("bigint").alias("time_diff"))


def _speed_hundredths(trips: DataFrame) -> DataFrame:
    """Trips with the speed in km per minute rounded to 2 places (NULL when unreadable).

    Distance and duration are parsed once into columns before the rounding uses them.
    """
    parsed = trips.withColumn("_cm", distance_centikm("distance")).withColumn("_min", duration_minutes("duration").cast("bigint"))
    return parsed.withColumn("_speed", F.when(F.col("_min") > 0, rounded_ratio_small("_cm", F.col("_min") * 100, 2)))


def speed(trips: DataFrame) -> DataFrame:
    """Largest km-per-minute speed per delivered (runner, order), 2 places -> runner_id, order_id, speed."""
    speeds = _speed_hundredths(delivered_trips(trips))
    return speeds.groupBy("runner_id", O).agg(F.max("_speed").cast("decimal(10,2)").alias("speed"))


def success_rate(trips: DataFrame) -> DataFrame:
    """Delivered share of each runner's trip rows as a whole percent -> runner_id, successful_delivery_percentage."""
    counts = trips.groupBy("runner_id").agg(
        F.count_if(is_delivered("pickup_time")).alias("_d"), F.count(F.lit(1)).alias("_n")
    )
    return counts.select(
        "runner_id",
        rounded_ratio("_d", "_n", 0, scale=100).cast("decimal(10,2)").alias("successful_delivery_percentage"),
    )


def runner_scorecard(runners: DataFrame, trips: DataFrame, seed: int = 42) -> DataFrame:
    """One row per registered runner with trips, deliveries, success share, distance, speed and rating.

    Trips are distinct trip rows -> runner_id, registration_date, trips, delivered, success_pct,
    avg_distance_km, avg_speed, avg_rating.
    """
    registered = runners.groupBy("runner_id").agg(F.min("registration_date").alias("registration_date"))
    t = (
        trips.distinct()
        .withColumn("_delivered", is_delivered("pickup_time"))
        .withColumn("_km", distance_km("distance").cast("double"))
        .withColumn("_minutes", duration_minutes("duration"))
        .withColumn("_rating", keyed_rating(O, seed).cast("int"))
    )
    delivered, km, minutes = F.col("_delivered"), F.col("_km"), F.col("_minutes")
    per_runner = t.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(delivered).alias("delivered"),
        F.avg(F.when(delivered, km)).alias("avg_distance_km"),
        F.avg(F.when(delivered & (minutes > 0), km / minutes)).alias("avg_speed"),
        F.avg(F.when(delivered, F.col("_rating"))).alias("avg_rating"),
    )
    out = registered.join(per_runner, "runner_id", "left")
    trips_n = F.coalesce(F.col("trips"), F.lit(0))
    return out.select(
        "runner_id",
        "registration_date",
        trips_n.alias("trips"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        F.when(trips_n > 0, F.col("delivered") * 100.0 / trips_n).alias("success_pct"),
        "avg_distance_km",
        "avg_speed",
        "avg_rating",
    )


def runner_daily(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Per runner and order date: trips, deliveries, kilometres and minutes driven, and speed.

    Trips are distinct trip rows dated by their order's earliest order time; trips of orders
    without a dated line are left out.  km and drive_minutes sum readable distances and
    durations of delivered trips; avg_speed_kmh is km per hour over the delivered trips with
    both readable, rounded half away from zero to 2 places (NULL without such minutes).  Order lines are reduced to one
    date per order before the join.
    -> runner_id, order_date, trips, delivered, km, drive_minutes, avg_speed_kmh.
    """
    dates = lines.where(F.col("order_time").isNotNull()).groupBy(O).agg(F.to_date(F.min("order_time")).alias("order_date"))
    t = trips.distinct().join(dates, O).withColumn("_delivered", is_delivered("pickup_time"))
    delivered = F.col("_delivered")
    cm, minutes = distance_centikm("distance"), duration_minutes("duration")
    both = delivered & cm.isNotNull() & minutes.isNotNull()
    per_day = t.groupBy("runner_id", "order_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(delivered).alias("delivered"),
        F.sum(F.when(delivered, cm)).alias("_cm"),
        F.sum(F.when(delivered, minutes)).alias("drive_minutes"),
        F.sum(F.when(both, cm)).alias("_cm_timed"),
        F.sum(F.when(both, minutes)).alias("_timed"),
    )
    return per_day.select(
        "runner_id", "order_date", "trips", F.col("delivered").cast("bigint").alias("delivered"),
        (F.col("_cm").cast("decimal(22,0)") / 100).cast("decimal(20,2)").alias("km"),
        F.col("drive_minutes").cast("bigint").alias("drive_minutes"),
        F.when(F.col("_timed") > 0, rounded_ratio("_cm_timed", F.col("_timed") * 100, 2, scale=60)).alias("avg_speed_kmh"),
    )


def daily_kpis(
    lines: DataFrame, trips: DataFrame, prices: Mapping[int, int] = {1: 12}, default_price: int = 10
) -> DataFrame:
    """Per order date: orders, pizzas, delivered orders and their revenue (each line once).

    -> order_date, orders, pizzas, delivered_orders, delivered_revenue.
    """
    revenue = F.when(F.col("pizza_id").isNotNull(), _price(F.col("pizza_id"), prices, default_price))
    per_order = (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(O, F.to_date("order_time").alias("order_date"))
        .agg(F.count("pizza_id").alias("_pizzas"), F.sum(revenue).alias("_revenue"))
    )
    delivered = delivered_trips(trips).select(O).distinct().withColumn("_delivered", F.lit(True))
    flagged = per_order.join(delivered, O, "left")
    return flagged.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_pizzas").cast("bigint").alias("pizzas"),
        F.count("_delivered").alias("delivered_orders"),
        F.coalesce(F.sum(F.when(F.col("_delivered"), F.col("_revenue"))), F.lit(0)).cast("bigint").alias(
            "delivered_revenue"
        ),
    )


def customer_value(
    lines: DataFrame,
    trips: DataFrame,
    prices: Mapping[int, int] = {1: 12},
    default_price: int = 10,
    extra_fee: int = 1,
) -> DataFrame:
    """Per customer, what their delivered orders were worth and how often they came back.

    An order counts once, whatever number of delivered trip rows it has; its lines count once
    each (repeats included): ``prices`` by pizza id, ``default_price`` for any other non-null
    id, plus ``extra_fee`` per extra piece.  avg_basket is revenue per delivered order and
    avg_days_between_orders the span from the first to the last delivered order date divided
    by the gaps between dated orders (NULL with fewer than two), both to 2 places.  Lines are
    summed per order before anything is joined, so a customer's or an order's size never
    reaches a single task.
    -> customer_id, delivered_orders, delivered_pizzas, revenue, avg_basket, first_order_date,
    last_order_date, avg_days_between_orders.
    """
    price = F.when(F.col("pizza_id").isNotNull(), _price(F.col("pizza_id"), prices, default_price)).otherwise(F.lit(0))
    line_value = price + F.lit(extra_fee) * F.size(id_pieces("extras"))
    per_order = lines.groupBy(O, "customer_id").agg(
        F.count("pizza_id").alias("_pizzas"),
        F.sum(line_value).alias("_revenue"),
        F.to_date(F.min("order_time")).alias("_day"),
    )
    delivered = delivered_trips(trips).select(O).distinct()
    orders = per_order.join(delivered, O, "left_semi")
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("_pizzas").cast("bigint").alias("delivered_pizzas"),
        F.sum("_revenue").cast("bigint").alias("revenue"),
        F.min("_day").alias("first_order_date"),
        F.max("_day").alias("last_order_date"),
        F.count("_day").alias("_dated"),
    )
    return per_customer.select(
        "customer_id", "delivered_orders", "delivered_pizzas", "revenue",
        rounded_ratio("revenue", "delivered_orders", 2).alias("avg_basket"),
        "first_order_date", "last_order_date",
        rounded_ratio(F.datediff("last_order_date", "first_order_date"), F.col("_dated") - 1, 2).alias(
            "avg_days_between_orders"
        ),
    )


def daily_customers(lines: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Distinct ordering customers per order date -> order_date, customers.

    By default the count is exact: Spark aggregates distinct (date, customer) pairs map-side,
    so the shuffle is bounded by those pairs.  With ``relative_error`` it uses HyperLogLog++
    sketches instead (constant memory per day); on days with only a few customers a single
    register collision can then exceed a few percent.
    """
    dated = lines.where(F.col("order_time").isNotNull())
    count = (
        F.count_distinct("customer_id") if relative_error is None
        else F.approx_count_distinct("customer_id", relative_error)
    )
    return dated.groupBy(F.to_date("order_time").alias("order_date")).agg(count.alias("customers"))


def duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per runner -> runner_id, n, p50, p90."""
    minutes = delivered_trips(trips).select("runner_id", leading_whole_number("duration").alias("_d"))
    q = minutes.where(F.col("_d").isNotNull()).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_d", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("runner_id", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))


def duration_fit(trips: DataFrame) -> DataFrame:
    """Least-squares line duration = intercept + slope * distance over distinct delivered trips.

    Uses Spark's mergeable co-moment aggregates, numerically stable at any row count.
    With equal distances (or a single trip) there is no line: intercept, slope and r2 are NULL.
    -> n, intercept, slope, r2.
    """
    t = delivered_trips(trips).distinct()
    xy = t.select(distance_km("distance").cast("double").alias("x"), duration_minutes("duration").cast("double").alias("y"))
    xy = xy.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = xy.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    slope = F.try_divide("_cxy", "_vx")
    return stats.select(
        "n",
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy")).alias("r2"),
    )


def customer_sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's orders grouped into sessions split by gaps of more than ``gap_minutes``.

    -> customer_id, session_start, session_end, orders, pizzas.
    """
    timed = lines.where(F.col("order_time").isNotNull())
    starts = sessionize(timed, "customer_id", "order_time", gap_minutes * 60)
    tagged = timed.select("customer_id", "order_time", O, "pizza_id").join(starts, ["customer_id", "order_time"])
    return tagged.groupBy("customer_id", "session_start").agg(
        F.max("order_time").alias("session_end"),
        F.count_distinct(O).alias("orders"),
        F.count("pizza_id").alias("pizzas"),
    )


# ---------------------------------------------------------------------------------------
# ingredients


def recipe_ids(recipes: DataFrame) -> DataFrame:
    """Recipes as pizza_id, toppings_ids (array of bigint, repeats kept)."""
    ids = F.filter(F.transform(split_trimmed("toppings"), lambda p: p.try_cast("bigint")), lambda x: x.isNotNull())
    return recipes.select("pizza_id", ids.alias("topping_ids"))


def standard_ingredients(recipes: DataFrame, toppings: DataFrame, min_count: int = 2, per_product: bool = False) -> DataFrame:
    """Toppings listed at least ``min_count`` times over all recipes -> topping_name.

    ``per_product=True`` lists every recipe's toppings instead -> pizza_id, topping_name.
    """
    if per_product:
        ids = recipes.select("pizza_id", F.explode(split_trimmed("toppings")).alias("_p"))
        ids = ids.select("pizza_id", F.col("_p").try_cast("bigint").alias("topping_id")).distinct()
        return ids.join(small_lookup(toppings), "topping_id").select("pizza_id", "topping_name")
    pieces = recipes.select(F.explode(split_trimmed("toppings")).alias("_p"))
    counts = pieces.select(F.col("_p").try_cast("bigint").alias("topping_id")).groupBy("topping_id").count()
    frequent = counts.where(F.col("count") >= min_count)
    return frequent.join(small_lookup(toppings), "topping_id").select("topping_name")


def top_extra(lines: DataFrame, toppings: DataFrame, n: int = 1) -> DataFrame:
    """The most added extra over all lines, named after the top-k pick -> most_added_extra."""
    pieces = lines.select(F.explode(id_pieces("extras")).alias("topping_id"))
    counts = pieces.groupBy("topping_id").agg(F.count(F.lit(1)).alias("_n"))
    top = top_n(counts, [F.desc("_n"), F.asc("topping_id")], n)
    return top.join(small_lookup(toppings), "topping_id").select(F.col("topping_name").alias("most_added_extra"))


def top_exclusion(lines: DataFrame, toppings: DataFrame, n: int = 1, min_count: int = 2) -> DataFrame:
    """The most excluded known topping, if excluded at least ``min_count`` times -> topping_name."""
    pieces = lines.select(F.explode(id_pieces("exclusions")).alias("topping_id"))
    known = pieces.join(small_lookup(toppings), "topping_id")
    counts = known.groupBy("topping_id", "topping_name").agg(F.count(F.lit(1)).alias("_n"))
    top = top_n(counts.where(F.col("_n") >= min_count), [F.desc("_n"), F.asc("topping_id")], n)
    return top.select("topping_name")


EXTRA, EXCLUSION, LINE = 1, 0, 2


def _modifier_counts(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Modifier pieces of the lines that have any, counted per (keys, kind, topping_id).

    ``kind`` is EXTRA or EXCLUSION and ``_n`` the number of pieces.  Lines without
    modifiers are not exploded at all, and the count combines map-side, so a key holding a
    large share of the lines never reaches one task as raw rows.
    """
    mods = F.concat(
        F.transform(id_pieces("extras"), lambda t: F.struct(F.lit(EXTRA).alias("kind"), t.alias("topping_id"))),
        F.transform(id_pieces("exclusions"), lambda t: F.struct(F.lit(EXCLUSION).alias("kind"), t.alias("topping_id"))),
    )
    modified = lines.where(is_present("extras") | is_present("exclusions"))
    rows = modified.select(*keys, F.explode(mods).alias("_m"))
    return rows.groupBy(*keys, F.col("_m.kind").alias("kind"), F.col("_m.topping_id").alias("topping_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )


def _pooled(lines: DataFrame) -> DataFrame:
    """Lines pooled per (order_id, pizza_id): line count, exclusion set and extra counts.

    -> keys, _lines, _excl (distinct excluded ids), _extras (array of struct(topping_id, n), an id may repeat).
    Lines with equal lists are counted first and lists are read afterwards, so that only short
    rows are shuffled, and a group holds no more than its different lists.
    """
    keys = (O, "pizza_id")
    counts = _list_keys(lines).groupBy(*keys, "_x", "_e").agg(F.count(F.lit(1)).alias("n"))
    # Dealt by order alone, so that later groups and joins of an order need no further shuffle.
    pooled = counts.repartition(O).groupBy(*keys).agg(F.sum("n").alias("_lines"), F.collect_list(F.struct("_x", "_e", "n")).alias("_lists"))
    extras = lambda l: F.transform(id_pieces(l["_x"]), lambda t: F.struct(t.alias("topping_id"), l["n"].alias("n")))
    return pooled.select(
        *keys,
        "_lines",
        F.array_distinct(F.flatten(F.transform("_lists", lambda l: id_pieces(l["_e"])))).alias("_excl"),
        F.flatten(F.transform("_lists", extras)).alias("_extras"),
    )


def order_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame, grain: str = "order") -> DataFrame:
    """'Name - Extra a, b - Exclude c' per ordered pizza, modifiers pooled per (order, pizza).

    Extras keep repeats, exclusions are distinct names; unknown topping ids are left out.
    ``grain='line'`` labels every line by its own lists, one row per line.
    -> order_id, order_item.
    """
    if grain == "line":
        keyed = _list_keys(lines).join(small_lookup(names), "pizza_id")
        extras = _names_by_key(keyed, ["_x"], id_pieces("_x"), toppings, "_xs")
        excluded = _names_by_key(keyed, ["_e"], id_pieces("_e"), toppings, "_es")
        per_line = keyed.join(small_lookup(extras), "_x", "left").join(small_lookup(excluded), "_e", "left")
        x, e = (F.transform(c, lambda n: n["name"]) for c in (F.col("_xs"), F.array_distinct("_es")))
        return per_line.select(
            O,
            F.concat(
                F.col("pizza_name"),
                F.when(F.size(x) > 0, F.concat(F.lit(" - Extra "), F.array_join(x, ", "))).otherwise(F.lit("")),
                F.when(F.size(e) > 0, F.concat(F.lit(" - Exclude "), F.array_join(e, ", "))).otherwise(F.lit("")),
            ).alias("order_item"),
        )
    known = lines.join(small_lookup(names.select("pizza_id")), "pizza_id")
    keys = (O, "pizza_id")
    counts = _modifier_counts(known, keys).join(small_lookup(toppings), "topping_id")
    entry = F.struct(F.lower("topping_name").alias("low"), F.col("topping_name").alias("name"), F.col("_n").alias("n"))
    named = counts.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("kind") == EXTRA, entry)).alias("_x"),
        F.collect_set(F.when(F.col("kind") == EXCLUSION, _name_key(F.col("topping_name")))).alias("_e"),
    )
    grouped = known.select(*keys).distinct().join(named, list(keys), "left").select(
        *keys,
        F.coalesce(F.col("_x"), F.array().cast(named.schema["_x"].dataType)).alias("_x"),
        F.coalesce(F.col("_e"), F.array().cast(named.schema["_e"].dataType)).alias("_e"),
    )
    extras = F.flatten(F.transform(F.sort_array("_x"), lambda s: F.array_repeat(s["name"], s["n"].cast("int"))))
    labelled = grouped.join(small_lookup(names), "pizza_id").select(
        O,
        F.concat(
            F.col("pizza_name"),
            F.when(F.size("_x") > 0, F.concat(F.lit(" - Extra "), F.array_join(extras, ", "))).otherwise(F.lit("")),
            F.when(F.size("_e") > 0, F.concat(F.lit(" - Exclude "), F.array_join(_sorted_names(F.col("_e")), ", ")))
            .otherwise(F.lit("")),
        ).alias("order_item"),
    )
    return labelled.distinct()


def _bag(pooled: DataFrame, recipes: DataFrame) -> DataFrame:
    """``pooled`` with ``_bag``: recipe toppings per line not excluded, plus extras, as array of struct(topping_id, n)."""
    with_recipe = pooled.join(small_lookup(recipe_ids(recipes)), "pizza_id", "left")
    kept = F.filter(F.coalesce("topping_ids", F.array().cast("array<bigint>")), lambda t: ~F.array_contains("_excl", t))
    recipe_part = F.transform(kept, lambda t: F.struct(t.alias("topping_id"), F.col("_lines").alias("n")))
    return with_recipe.withColumn("_bag", F.concat(recipe_part, "_extras")).drop("topping_ids", "_lines", "_excl", "_extras")


def _bag_entries(pooled: DataFrame, recipes: DataFrame, weight: str | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The entries of ``_bag`` as rows: order_id, pizza_id, topping_id, n (times ``weight`` if given)."""
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    entries = _bag(pooled, recipes).select(O, "pizza_id", *carry, w.alias("_w"), F.explode("_bag").alias("_e"))
    return entries.select(O, "pizza_id", *carry, "_e.topping_id", (F.col("_e.n") * F.col("_w")).alias("n"))


def _line_bag(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Each line with ``_bag``: its recipe ids not in its own exclusions, plus its own extras."""
    with_recipe = lines.join(small_lookup(recipe_ids(recipes)), "pizza_id", "left")
    excl = id_pieces("exclusions")
    recipe_part = F.filter(F.coalesce(F.col("topping_ids"), F.array().cast("array<bigint>")), lambda t: ~F.array_contains(excl, t))
    return with_recipe.withColumn("_bag", F.concat(recipe_part, id_pieces("extras")))


def ingredient_lists(lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame, grain: str = "order") -> DataFrame:
    """Per (order, pizza name): 'Name: 2X Bacon, Beef, ...' after exclusions and extras.

    Bags of an order's pizzas that share a name merge; all others are listed row by row, so that no
    task has to hold and sort them.  Equal lines are counted first; an order's lines then meet as short
    arrays, and no row per ingredient is ever made or shuffled.
    ``grain='line'`` lists every line by its own lists, one row per line.
    -> order_id, ingredient_list.
    """
    if grain == "line":
        bag = _line_bag(_list_keys(lines).join(small_lookup(names), "pizza_id"), recipes)
        keys = ["pizza_id", "_x", "_e"]
        bag = bag.join(small_lookup(_names_by_key(bag, keys, F.col("_bag"), toppings, "_names")), keys, "left")

        def text(n: Column) -> Column:
            k = F.size(F.filter("_names", lambda m: m == n))
            return F.when(k > 1, F.concat(k.cast("string"), F.lit("X "), n["name"])).otherwise(n["name"])

        items = F.coalesce(F.array_join(F.transform(F.array_distinct("_names"), text), ", "), F.lit(""))
        return bag.select(O, F.concat(F.col("pizza_name"), F.lit(": "), items).alias("ingredient_list"))
    # All names in their order in a list, and the places there of every topping id; the toppings are a small lookup.
    known = toppings.where("topping_id IS NOT NULL AND topping_name IS NOT NULL")
    names_in_order = known.agg(_sorted_names(F.collect_set(_name_key(F.col("topping_name"))))).scalar()
    places = known.groupBy("topping_id").agg(F.collect_list(F.array_position(names_in_order, F.col("topping_name"))).alias("places"))
    places_of = places.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "places")))).scalar()

    def bags(some: DataFrame) -> DataFrame:
        ordered = lines.join(small_lookup(some.select("pizza_id").distinct()), "pizza_id", "left_semi")
        return _bag(_pooled(ordered), recipes).join(small_lookup(some), "pizza_id").select(O, "pizza_name", "_bag")

    # The pizzas that are alone with their name, and have no second recipe, are done one by one; only the others must meet.
    menu = names.join(recipes.select("pizza_id"), "pizza_id", "left").groupBy("pizza_name")
    alone = menu.agg(F.count(F.lit(1)).alias("_n"), F.first("pizza_id").alias("pizza_id")).where("_n = 1").select(*names.columns)
    shared = names.exceptAll(alone)
    merged = bags(alone)
    if not shared.isEmpty():
        merged = merged.union(bags(shared).groupBy(O, "pizza_name").agg(F.flatten(F.collect_list("_bag")).alias("_bag")))
    merged = merged.withColumn("_of", places_of).withColumn("_names", names_in_order)
    entry = lambda e: lambda p: F.struct(p.alias("place"), e["n"].alias("n"))
    none = F.array().cast("array<bigint>")
    entries = F.flatten(F.transform("_bag", lambda e: F.transform(F.coalesce(F.col("_of")[e["topping_id"]], none), entry(e))))
    merged = merged.select(O, "pizza_name", "_names", entries.alias("_l"))

    def text(p: Column) -> Column:
        n = F.aggregate(F.filter("_l", lambda m: m["place"] == p), F.lit(0).cast("bigint"), lambda a, m: a + m["n"])
        name = F.element_at("_names", p.cast("int"))
        return F.transform(F.array(n), lambda n: F.when(n > 1, F.concat(n.cast("string"), F.lit("X "), name)).otherwise(name))[0]

    items = F.array_join(F.transform(F.sort_array(F.array_distinct("_l.place")), text), ", ")
    return merged.select(O, F.concat(F.col("pizza_name"), F.lit(": "), items).alias("ingredient_list"))


def ingredient_usage(lines: DataFrame, trips: DataFrame, recipes: DataFrame, toppings: DataFrame, grain: str = "order") -> DataFrame:
    """Ingredient entries over delivered orders, once per delivered trip row -> topping_name, n.

    Lines are first pooled per (order, pizza) into a line count, the set of excluded ids and
    per-id extra counts (map-side combined, bounded by distinct ids), then meet the order's
    delivered trip count; each pooled group expands to at most recipe-length plus distinct
    extra ids entries.  ``grain='line'`` applies each line's own exclusions and extras instead.
    """
    delivered = lines.join(delivered_counts(trips), O)
    if grain == "line":
        entries = _line_bag(delivered, recipes).select("k", F.explode("_bag").alias("topping_id"))
        named = entries.join(small_lookup(toppings), "topping_id")
        return named.groupBy("topping_name").agg(F.sum("k").cast("bigint").alias("n"))
    pooled = _pooled(lines).join(delivered_counts(trips), O)
    named = _bag_entries(pooled, recipes, weight="k").join(small_lookup(toppings), "topping_id")
    return named.groupBy("topping_name").agg(F.sum("n").cast("bigint").alias("n")).orderBy(F.desc("n"), "topping_name")


# ---------------------------------------------------------------------------------------
# pricing and ratings


def _priced_pairs(lines: DataFrame, trips: DataFrame, names: DataFrame, prices, default_price) -> DataFrame:
    known = small_lookup(names.select("pizza_id").distinct().withColumn("_known", F.lit(True)))
    priced = lines.select(O, "pizza_id", "extras").join(known, "pizza_id", "left")
    base = F.when(F.col("_known"), _price(F.col("pizza_id"), prices, default_price))
    return priced.withColumn("_base", base).join(delivered_counts(trips), O)


def revenue(
    lines: DataFrame, trips: DataFrame, names: DataFrame, prices: Mapping[int, int] = {1: 12}, default_price: int = 10
) -> DataFrame:
    """Base price of delivered pairs of known pizzas -> total_revenue."""
    pairs = _priced_pairs(lines, trips, names, prices, default_price)
    return pairs.agg(F.sum(F.col("_base") * F.col("k")).cast("bigint").alias("total_revenue"))


def revenue_extras(
    lines: DataFrame,
    trips: DataFrame,
    names: DataFrame,
    prices: Mapping[int, int] = {1: 12},
    default_price: int = 10,
    extra_fee: int = 1,
    fee_overrides: Mapping[int, int] | None = None,
) -> DataFrame:
    """Base price plus a fee per extra piece over delivered pairs -> total_revenue.

    ``fee_overrides`` maps topping ids to their own fee (for example extra cheese at 2).
    """
    pairs = _priced_pairs(lines, trips, names, prices, default_price)
    overrides = fee_overrides or {}

    def fee(t: Column) -> Column:
        expr = F.lit(extra_fee)
        for tid, f in sorted(overrides.items()):
            expr = F.when(t == F.lit(tid), F.lit(f)).otherwise(expr)
        return expr.cast("bigint")

    charges = F.aggregate(id_pieces("extras"), F.lit(0).cast("bigint"), lambda acc, t: acc + fee(t))
    per_pair = F.coalesce(F.col("_base"), F.lit(0)) + charges
    return pairs.agg(F.sum(per_pair * F.col("k")).cast("bigint").alias("total_revenue"))


def revenue_premium(
    lines: DataFrame,
    trips: DataFrame,
    names: DataFrame,
    prices: Mapping[int, int] = {1: 12},
    default_price: int = 10,
    fee_overrides: Mapping[int, int] = {4: 2},
) -> DataFrame:
    """Base price plus 1 per extra, with extra cheese (topping 4) at 2 -> total_revenue."""
    return revenue_extras(lines, trips, names, prices, default_price, 1, fee_overrides)


def ratings(trips: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable rating '1'..'5' per delivered trip row, from a hash of the order id -> order_id, runner_id, rating."""
    return delivered_trips(trips).select(O, "runner_id", keyed_rating(O, seed).alias("rating"))


def report(lines: DataFrame, trips: DataFrame, seed: int = 42) -> DataFrame:
    """One row per delivered, rated order and trip: customer, runner, rating, times, wait, speed, pizzas.

    Triples of (line, delivered trip row, rating row) share an order; an order's rating rows
    are its delivered trip rows, so each pair is weighted by that count instead of joining
    the ratings table back in.
    -> customer_id, order_id, runner_id, rating, order_time, pickup_time, pickup_wait_seconds,
    duration, avg_speed, total_pizzas.
    """
    t = delivered_trips(trips).groupBy(
        O, "runner_id", "duration",
        pickup_timestamp("pickup_time").alias("pickup_time"),
        distance_centikm("distance").alias("_cm"),
        duration_minutes("duration").alias("_min"),
    ).agg(F.count(F.lit(1)).alias("_same")).join(delivered_counts(trips), O)
    placed = lines.groupBy(O, "customer_id", "order_time").agg(F.count(F.lit(1)).alias("_lines"), F.count("pizza_id").alias("_pizzas"))
    weight = F.col("_same") * F.col("k")
    readable = F.col("_cm").isNotNull() & (F.col("_min") > 0)
    keys = ["customer_id", O, "runner_id", "order_time", "pickup_time", "duration"]
    grouped = placed.join(t, O).groupBy(*keys).agg(
        F.sum(F.when(readable, F.col("_cm") * F.col("_lines") * weight)).alias("_cm_sum"),
        F.sum(F.when(readable, F.col("_lines") * weight)).alias("_w"),
        F.first("_min").alias("_min"),
        F.sum(F.col("_pizzas") * weight).cast("bigint").alias("total_pizzas"),
    )
    return grouped.select(
        "customer_id",
        O,
        "runner_id",
        keyed_rating(O, seed).alias("rating"),
        "order_time",
        "pickup_time",
        seconds_between("order_time", "pickup_time").alias("pickup_wait_seconds"),
        "duration",
        rounded_ratio(F.col("_cm_sum"), F.col("_w") * F.col("_min") * 100, 2).cast("decimal(10,2)").alias("avg_speed"),
        "total_pizzas",
    )


def net_revenue(
    lines: DataFrame,
    trips: DataFrame,
    prices: Mapping[int, int] = {1: 12},
    default_price: int = 10,
    per_km: str = "0.30",
    grain: str = "line",
) -> DataFrame:
    """Revenue of delivered pairs minus runner pay per km, charged once per pair -> left_over_money.

    Lines are reduced to one row per order (pizza count and revenue) before meeting trips.
    ``grain='order'`` pays each delivered trip row once instead of once per pizza line.
    """
    per_order = lines.groupBy(O).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(_price(F.col("pizza_id"), prices, default_price)).alias("_rev"),
    )
    t = delivered_trips(trips).select(O, distance_km("distance").alias("_km")).join(per_order, O)
    trips_paid = F.lit(1) if grain == "order" else F.col("_lines")
    pay = F.col("_km") * F.lit(per_km).cast("decimal(10,2)") * trips_paid
    totals = t.agg(F.sum(F.col("_rev")).cast("decimal(38,2)").alias("_r"), F.sum(pay).alias("_p"))
    money = F.col("_r") - F.coalesce(F.col("_p"), F.lit(0))
    return totals.select(money.cast("decimal(20,2)").alias("left_over_money"))


# ---------------------------------------------------------------------------------------
# typed tables


TRIP_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "cancellation", "delivered"]
LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]


def typed_trips(trips: DataFrame) -> DataFrame:
    """Raw trip rows with parsed columns and a ``_readable`` flag (raw columns kept for quarantine)."""
    def present(c: str) -> Column:
        return F.when(~is_missing(c), F.col(c))

    texts = trips.select(
        *[F.col(c) for c in trips.columns],
        present("pickup_time").alias("_pt"),
        present("distance").alias("_dt"),
        present("duration").alias("_ut"),
    )
    pickup, distance, duration = F.col("_pt"), F.col("_dt"), F.col("_ut")
    parsed = texts.select(
        "*",
        pickup_timestamp(pickup).alias("_pickup"),
        distance_km(distance).alias("_km"),
        duration_minutes(duration).alias("_min"),
    )
    readable = (
        (pickup.isNull() | F.col("_pickup").isNotNull())
        & (distance.isNull() | F.col("_km").isNotNull())
        & (duration.isNull() | F.col("_min").isNotNull())
    )
    return parsed.withColumn("_readable", readable)


def split_trips(typed: DataFrame, raw_columns: list[str], carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split ``typed_trips`` output into typed rows and raw quarantine rows, keeping ``carry`` columns."""
    good = typed.where(F.col("_readable")).select(
        *carry,
        "order_id",
        "runner_id",
        F.col("_pickup").alias("pickup_time"),
        F.col("_km").alias("distance_km"),
        F.col("_min").alias("duration_min"),
        F.when(~is_missing("cancellation"), F.trim("cancellation")).alias("cancellation"),
        is_delivered("pickup_time").alias("delivered"),
    )
    bad = typed.where(~F.col("_readable")).select(*carry, *raw_columns)
    return good, bad


def trips_clean(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct trip rows typed, and the unreadable rows with their raw values.

    Returns (typed trips, quarantine).  Typed columns: order_id, runner_id, pickup_time,
    distance_km, duration_min, cancellation, delivered.
    """
    return split_trips(typed_trips(trips.distinct()), trips.columns)


def _as_ids(c: str) -> Column:
    """A present list as its trimmed pieces cast to bigint (order and repeats kept), else empty."""
    return F.when(is_present(c), F.transform(split_trimmed(c), lambda p: p.try_cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )


def _list_validity(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """``lines`` plus ``_lists_ok``: every piece of both lists is a known topping id."""
    # Validity depends only on the list text, so check each distinct text once.
    texts = (
        lines.select(F.col("exclusions").alias("_t")).union(lines.select(F.col("extras").alias("_t")))
        .where(is_present("_t")).distinct()
    )
    pieces = texts.select("_t", F.explode(split_trimmed("_t")).alias("_p"))
    known_ids = toppings.select(F.col("topping_id").alias("_id"), F.lit(True).alias("_hit")).distinct()
    checked = pieces.join(known_ids, F.col("_p").try_cast("bigint") == F.col("_id"), "left")
    per_text = checked.groupBy("_t").agg(
        F.bool_and(F.col("_p").rlike("^[0-9]+$") & F.coalesce(F.col("_hit"), F.lit(False))).alias("_ok")
    )
    per_text = small_lookup(per_text)
    with_excl = lines.join(per_text.select(F.col("_t").alias("exclusions"), F.col("_ok").alias("_ok_x")), "exclusions", "left")
    with_both = with_excl.join(per_text.select(F.col("_t").alias("extras"), F.col("_ok").alias("_ok_e")), "extras", "left")
    ok = F.when(is_present("exclusions"), F.col("_ok_x")).otherwise(True) & F.when(
        is_present("extras"), F.col("_ok_e")
    ).otherwise(True)
    return with_both.withColumn("_lists_ok", F.coalesce(ok, F.lit(False))).drop("_ok_x", "_ok_e")


def lines_clean(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines with exclusions and extras as topping id arrays, and the unusable lines.

    A line is quarantined when a list piece is not a known topping id, its pizza is NULL or
    unknown, or its order time is NULL.  Returns (typed lines, quarantine with raw values).
    """
    known_pizzas = small_lookup(names.select("pizza_id").distinct().withColumn("_pizza_ok", F.lit(True)))
    checked = _list_validity(lines, toppings).join(known_pizzas, "pizza_id", "left")
    usable = F.col("_lists_ok") & F.coalesce(F.col("_pizza_ok"), F.lit(False)) & F.col("order_time").isNotNull()
    flagged = checked.withColumn("_usable", F.coalesce(usable, F.lit(False)))
    good = flagged.where(F.col("_usable")).select(
        O, "customer_id", "pizza_id", _as_ids("exclusions").alias("exclusions"), _as_ids("extras").alias("extras"), "order_time"
    )
    bad = flagged.where(~F.col("_usable")).select(*lines.columns)
    return good, bad
