"""Restaurant loyalty analyses over sales, menu and members.

Inputs:

* ``sales`` (customer_id, order_date, product_id): one row per unit bought; equal rows are
  separate units.
* ``menu`` (product_id, product_name, price): unique product ids; names may repeat.
* ``members`` (customer_id, join_date): loyalty sign-ups; a customer may have several rows.

A sale "matches" the menu row with its product_id; sales with a NULL or unknown product
match nothing.  Customer codes are compared exactly.

Scale notes.  Purchases are heavily skewed to a few regulars, so nothing here windows or
joins raw sale rows per customer.  Aggregates are computed directly (Spark combines them
map-side), and analyses that need joins to members or per-customer ordering first collapse
sales into (customer, date, product) unit counts, whose size per customer is bounded by
dates times dishes however many units a customer buys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.operators.lookup import small_lookup
from bizlytics.operators.ranking import keep_group_max, top_n
from bizlytics.operators.units import count_units, expand_units
from bizlytics.sources.tables import reuse

C, D, P = "customer_id", "order_date", "product_id"


def matched_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales with their menu name and price; unmatched sales drop out."""
    return sales.join(small_lookup(menu.select(P, "product_name", "price")), P, "inner")


def matched_units(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Matched sales collapsed to (customer_id, order_date, product_id) with a ``units`` count."""
    units = count_units(sales, [C, D, P])
    return units.join(small_lookup(menu.select(P, "product_name", "price")), P, "inner")


def member_rows(members: DataFrame) -> DataFrame:
    """Members collapsed to (customer_id, join_date) with the number of equal rows ``m``."""
    return count_units(members, [C, "join_date"], "m")


def _points_rate(name: Column, rate: int, bonus_products: Sequence[str], multiplier: int) -> Column:
    return F.when(name.isin(*bonus_products), F.lit(rate * multiplier)).otherwise(F.lit(rate))


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of each customer's matched sales -> customer_id, total_amount_spent."""
    return matched_sales(sales, menu).groupBy(C).agg(F.sum("price").cast("bigint").alias("total_amount_spent"))


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct non-null order dates per customer, all sales counted -> customer_id, days_visited."""
    return sales.groupBy(C).agg(F.count_distinct(D).alias("days_visited"))


def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every matched unit bought on the customer's first order date -> customer_id, product_name.

    When all of a customer's matched sales have a NULL date, all of them are kept.
    """
    units = matched_units(sales, menu)
    first = F.min(D).over(Window.partitionBy(C))
    kept = units.withColumn("_first", first).where(F.col(D).eqNullSafe(F.col("_first")))
    return expand_units(kept.select(C, "product_name", "units"))


def top_item(sales: DataFrame, menu: DataFrame, n: int = 1) -> DataFrame:
    """The most bought product names; ties go to the name first in byte order -> product_name, purchase_count."""
    counts = matched_sales(sales, menu).groupBy("product_name").agg(F.count(F.lit(1)).alias("purchase_count"))
    return top_n(counts, [F.desc("purchase_count"), F.asc("product_name")], n)


def favourite_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought product names, ties kept -> customer_id, product_name."""
    counts = matched_sales(sales, menu).groupBy(C, "product_name").agg(F.count(F.lit(1)).alias("_n"))
    return keep_group_max(counts, [C], "_n").select(C, "product_name")


def _member_bounds(members: DataFrame) -> DataFrame:
    return members.groupBy(C).agg(F.min("join_date").alias("_first_join"), F.max("join_date").alias("_last_join"))


def first_after_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The earliest matched purchase strictly after a member's (earliest) join date.

    Ties on the date go to the smallest product_id -> customer_id, product_name.
    """
    units = matched_units(sales, menu)
    pairs = units.join(_member_bounds(members), C).where(F.col(D) > F.col("_first_join"))
    pick = pairs.groupBy(C).agg(F.min(F.struct(D, P, "product_name")).alias("_s"))
    return pick.select(C, F.col("_s.product_name").alias("product_name"))


def last_purchase(sales: DataFrame, menu: DataFrame, members: DataFrame, side: str = "after") -> DataFrame:
    """A member's latest matched purchase on one side of joining -> customer_id, product_name.

    ``side='after'`` keeps purchases strictly after the earliest join date; ``side='before'``
    keeps purchases strictly before the latest join date.  Ties on the date go to the
    smallest product_id.
    """
    units = matched_units(sales, menu).join(_member_bounds(members), C)
    if side == "after":
        pairs = units.where(F.col(D) > F.col("_first_join"))
    elif side == "before":
        pairs = units.where(F.col(D) < F.col("_last_join"))
    else:
        raise ValueError("side must be 'after' or 'before'")
    pick = pairs.groupBy(C).agg(F.max(F.struct(F.col(D), (-F.col(P)).alias("_neg"), "product_name")).alias("_s"))
    return pick.select(C, F.col("_s.product_name").alias("product_name"))


def pre_join_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Units and spend from pairs of a matched sale and a member row dated after it.

    A sale before two member rows of the customer counts twice -> customer_id, total_items, total_amount.
    """
    units = matched_units(sales, menu)
    pairs = units.join(member_rows(members), C).where(F.col(D) < F.col("join_date"))
    weight = F.col("units") * F.col("m")
    return pairs.groupBy(C).agg(
        F.sum(weight).cast("bigint").alias("total_items"),
        F.sum(F.col("price") * weight).cast("bigint").alias("total_amount"),
    )


def points(
    sales: DataFrame,
    menu: DataFrame,
    rate: int = 10,
    bonus_products: Sequence[str] = ("sushi",),
    multiplier: int = 2,
) -> DataFrame:
    """Points per customer: price times ``rate``, times ``multiplier`` for bonus dishes -> customer_id, points."""
    m = matched_sales(sales, menu)
    earned = F.col("price") * _points_rate(F.col("product_name"), rate, bonus_products, multiplier)
    return m.groupBy(C).agg(F.sum(earned).cast("bigint").alias("points"))


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rate: int = 10,
    bonus_products: Sequence[str] = ("sushi",),
    multiplier: int = 2,
    promo_days: int = 7,
    through_month: int = 1,
    as_of=None,
) -> DataFrame:
    """Members' points for purchases in months 1..``through_month`` of any year.

    Every purchase earns ``multiplier`` times in the ``promo_days`` from the join day; outside
    them only bonus dishes do; the bonus never stacks -> customer_id, points.  With ``as_of``
    (a date) purchases up to that date count instead of the month rule.
    """
    units = matched_units(sales, menu)
    if as_of is not None:
        cutoff = as_of if not isinstance(as_of, str) else dt.date.fromisoformat(as_of)
        units = units.where(F.col(D) <= F.lit(cutoff))
    else:
        units = units.where(F.month(D) <= through_month)
    pairs = units.join(member_rows(members), C)
    in_promo = F.col(D).between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    factor = (
        F.when(F.col("join_date").isNotNull() & in_promo, F.lit(rate * multiplier))
        .otherwise(_points_rate(F.col("product_name"), rate, bonus_products, multiplier))
    )
    earned = F.col("price") * factor * F.col("units") * F.col("m")
    return pairs.groupBy(C).agg(F.sum(earned).cast("bigint").alias("points"))


def _ledger_counts(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    units = matched_units(sales, menu)
    joined = units.join(member_rows(members), C, "left")
    member = F.when(F.col("join_date") <= F.col(D), F.lit("Y")).otherwise(F.lit("N"))
    return joined.select(
        C, D, "product_name", "price", member.alias("member"),
        (F.col("units") * F.coalesce(F.col("m"), F.lit(1))).alias("units"),
    )


def member_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each matched sale with its dish and price, flagged 'Y' when bought on or after a join date.

    A sale appears once per member row of its customer (once if there is none)
    -> customer_id, order_date, product_name, price, member.
    """
    return expand_units(_ledger_counts(sales, menu, members))


def member_ranking(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The member ledger plus the date rank of each 'Y' row within its customer (NULL on 'N' rows).

    Rank = 1 + the number of the customer's 'Y' rows with a strictly earlier date, a range
    window over the customer's counted ledger rows (bounded by its dates and dishes).
    """
    ledger = _ledger_counts(sales, menu, members)
    day = F.datediff(F.col(D), F.lit("1970-01-01"))
    earlier = Window.partitionBy(C).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    y_units = F.when(F.col("member") == "Y", F.col("units"))
    rank = F.coalesce(F.sum(y_units).over(earlier), F.lit(0)) + 1
    ranked = ledger.withColumn("ranking", F.when(F.col("member") == "Y", rank).cast("int"))
    return expand_units(ranked.select(C, D, "product_name", "price", "member", "ranking", "units"))


def customer_summary(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rate: int = 10,
    bonus_products: Sequence[str] = ("sushi",),
    multiplier: int = 2,
) -> DataFrame:
    """One profile row per customer in ``sales``.

    -> customer_id, units, spend, visit_days, points, is_member, first_join_date.
    """
    priced = sales.join(
        small_lookup(menu.select(P, "product_name", "price").withColumn("_matched", F.lit(True))), P, "left"
    )
    earned = F.col("price") * _points_rate(F.col("product_name"), rate, bonus_products, multiplier)
    daily = priced.groupBy(C, D).agg(
        F.count("_matched").alias("units"),
        F.sum("price").alias("spend"),
        F.sum(earned).alias("points"),
    )
    per_customer = daily.groupBy(C).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("spend").cast("bigint").alias("spend"),
        F.count(D).alias("visit_days"),
        F.sum("points").cast("bigint").alias("points"),
    )
    joined = members.groupBy(C).agg(F.min("join_date").alias("first_join_date"), F.lit(True).alias("is_member"))
    out = per_customer.join(joined, C, "left")
    return out.select(
        C, "units", "spend", "visit_days", "points",
        F.coalesce(F.col("is_member"), F.lit(False)).alias("is_member"),
        "first_join_date",
    )


def heavy_customers(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all sale rows, with their row counts.

    Counts are exact: a map-side combined count per customer and one scalar total.
    -> customer_id, rows.
    """
    basis_points = int(round(min_share * 10_000))
    total = sales.select(F.count(F.lit(1))).scalar()
    counts = sales.groupBy(C).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") * F.lit(10_000) >= F.lit(basis_points) * total)


def customer_segments(sales: DataFrame, menu: DataFrame, bands: int = 3) -> DataFrame:
    """Segment every customer by spend and visit frequency.

    Each measure is cut into ``bands`` bands at approximate quantiles computed over all
    customers (one pass, mergeable sketches); the segment is 'spend S / visits V' with bands
    numbered from 1 (lowest).  Customers without a matched sale have spend 0.
    -> customer_id, spend, visit_days, spend_band, visit_band, segment.
    """
    priced = sales.join(small_lookup(menu.select(P, "price")), P, "left")
    daily = priced.groupBy(C, D).agg(F.sum("price").alias("spend"))
    profile = daily.groupBy(C).agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend"),
        F.count(D).alias("visit_days"),
    )
    probs = [i / bands for i in range(1, bands)]
    cuts = profile.select(
        F.percentile_approx("spend", probs, 10000).alias("s"),
        F.percentile_approx("visit_days", probs, 10000).alias("v"),
    )

    def band(value: str, edges: str) -> Column:
        above = [(F.col(value) > cuts.select(F.col(edges)[i]).scalar()).cast("int") for i in range(len(probs))]
        return sum(above, F.lit(1)).cast("int")

    out = profile.withColumn("spend_band", band("spend", "s")).withColumn("visit_band", band("visit_days", "v"))
    return out.withColumn(
        "segment", F.format_string("spend %d / visits %d", F.col("spend_band"), F.col("visit_band"))
    )


def dish_pairs(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes bought on the same visit (a customer's day), most frequent pair first.

    Repeated units collapse to the set of a visit's dishes, and equal sets to one row with a count,
    before dishes are paired.  lift compares the visits with both dishes to what chance would give.
    -> dish_a, dish_b (dish_a first by bytes), visits, lift.
    """
    bought = matched_sales(sales, menu).where(F.col(D).isNotNull()).select(C, D, "product_name").distinct()
    visits = bought.groupBy(C, D).agg(F.array_sort(F.collect_list("product_name")).alias("dishes"))
    found = _shared_baskets(visits.groupBy("dishes").agg(F.count(F.lit(1)).alias("n")))
    lift = F.col("both").cast("double") * F.col("all") / (F.col("own").cast("double") * F.col("other"))
    found = found.select(F.col("a").alias("dish_a"), F.col("b").alias("dish_b"), F.col("both").alias("visits"), lift.alias("lift"))
    return found.orderBy(F.desc("visits"), "dish_a", "dish_b")


def _shared_baskets(baskets: DataFrame) -> DataFrame:
    """Of ``baskets`` (sorted dishes, n), those with both dishes of every pair, with either, and all of them.

    -> a, b (a first by bytes), both, own (with a), other (with b), all.
    """
    nobody = F.lit(None).cast("string")
    # A dish paired with itself stands for its own baskets, NULL for all of them.
    later = lambda d, i: F.transform(F.slice("dishes", i + 1, F.size("dishes")), lambda e: F.struct(d.alias("a"), e.alias("b")))
    pairs = F.concat(F.flatten(F.transform("dishes", later)), F.array(F.struct(nobody.alias("a"), nobody.alias("b"))))
    counts = baskets.select(F.explode(pairs).alias("p"), "n").groupBy("p.a", "p.b").agg(F.sum("n").alias("both"))
    counts = counts.withColumn("all", F.max(F.when(F.col("a").isNull(), F.col("both"))).over(Window.partitionBy()))
    single = small_lookup(counts.where("a = b").select("a", F.col("both").alias("own")))
    return counts.where("a < b").join(single, "a").join(single.select(F.col("a").alias("b"), F.col("own").alias("other")), "b")


def dish_suggestions(sales: DataFrame, menu: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` dishes that each customer never bought and that buyers of the same dishes like best.

    Two dishes are alike by the cosine of their buyers; a dish scores the sum of its likeness to all that the
    customer bought.  Customers with the same dishes get the same suggestions, so these are worked out once for
    each set of dishes.  Customers who bought everything, or only dishes that nobody combines, get none.
    -> customer_id, place (1 is best), dish, score.
    """
    bought = matched_sales(sales, menu).select(C, "product_name").distinct()
    customers = reuse(bought.groupBy(C).agg(F.array_sort(F.collect_list("product_name")).alias("dishes")))
    baskets = reuse(customers.groupBy("dishes").agg(F.count(F.lit(1)).alias("n")))
    alike = _shared_baskets(baskets).select("a", "b", (F.col("both") / F.sqrt(F.col("own").cast("double") * F.col("other"))).alias("likeness"))
    alike = alike.union(alike.select("b", "a", "likeness"))
    scores = baskets.select("dishes", F.explode("dishes").alias("a")).join(small_lookup(alike), "a").where(~F.array_contains("dishes", F.col("b")))
    scores = scores.groupBy("dishes", F.col("b").alias("dish")).agg(F.round(F.sum("likeness"), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("dishes").orderBy(F.desc("score"), "dish"))
    best = scores.withColumn("place", place).where(F.col("place") <= n)
    return customers.join(best, "dishes").select(C, "place", "dish", "score")


def join_uplift(sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = 30) -> DataFrame:
    """Units and spend of each member in the ``days`` before joining and in as many from the join day on.

    Members join on their earliest date.  Sales are summed per customer and date before they meet members.
    -> customer_id, join_date, units_before, spend_before, units_after, spend_after, spend_change.
    """
    joined = members.groupBy(C).agg(F.min("join_date").alias("join_date")).where(F.col("join_date").isNotNull())
    daily = matched_sales(sales, menu).groupBy(C, D).agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast("bigint").alias("spend"))
    since = F.datediff(D, "join_date")
    windows = {"before": since.between(-days, -1), "after": since.between(0, days - 1)}
    sums = [
        F.coalesce(F.sum(F.when(inside, F.col(value))), F.lit(0)).cast("bigint").alias(f"{value}_{name}")
        for name, inside in windows.items()
        for value in ("units", "spend")
    ]
    found = joined.join(daily, C, "left").groupBy(C, "join_date").agg(*sums)
    return found.withColumn("spend_change", F.col("spend_after") - F.col("spend_before"))
