"""Hand-derived answers on small inputs built here (the rows are made up for these tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from bizlytics.delivery import analyses as dl
from bizlytics.loyalty import analyses as ly
from bizlytics.subscriptions import analyses as sb
from bizlytics.weekly import analyses as wk


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


# ----------------------------------------------------------------------------- loyalty


@pytest.fixture(scope="module")
def shop(spark):
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)], "product_id bigint, product_name string, price int")
    members = spark.createDataFrame([("A", d("2021-01-07")), ("B", d("2021-01-09"))], "customer_id string, join_date date")
    buys = {
        "A": [("2021-01-01", 1), ("2021-01-01", 2), ("2021-01-07", 2), ("2021-01-10", 3), ("2021-01-11", 3), ("2021-01-11", 3)],
        "B": [("2021-01-01", 2), ("2021-01-02", 2), ("2021-01-04", 1), ("2021-01-11", 1), ("2021-01-16", 3), ("2021-02-01", 3)],
        "C": [("2021-01-01", 3), ("2021-01-01", 3), ("2021-01-07", 3)],
    }
    sales = spark.createDataFrame(
        [(c, d(day), p) for c, rows in buys.items() for day, p in rows], "customer_id string, order_date date, product_id bigint"
    )
    return sales, menu, members


def test_loyalty_spend_visits_points(shop):
    sales, menu, members = shop
    assert as_map(ly.customer_spend(sales, menu), "customer_id", "total_amount_spent") == {"A": 76, "B": 74, "C": 36}
    assert as_map(ly.visit_days(sales), "customer_id", "days_visited") == {"A": 4, "B": 6, "C": 2}
    assert as_map(ly.points(sales, menu), "customer_id", "points") == {"A": 860, "B": 940, "C": 360}
    assert as_map(ly.promo_points(sales, menu, members), "customer_id", "points") == {"A": 1370, "B": 820}


def test_loyalty_first_top_favourite(shop):
    sales, menu, _ = shop
    first = sorted((r[0], r[1]) for r in ly.first_items(sales, menu).collect())
    assert first == [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen"), ("C", "ramen")]
    assert [tuple(r) for r in ly.top_item(sales, menu).collect()] == [("ramen", 8)]
    fav = sorted(tuple(r) for r in ly.favourite_items(sales, menu).collect())
    assert fav == [("A", "ramen"), ("B", "curry"), ("B", "ramen"), ("B", "sushi"), ("C", "ramen")]


def test_loyalty_membership_sides(shop):
    sales, menu, members = shop
    assert as_map(ly.first_after_join(sales, menu, members), "customer_id", "product_name") == {"A": "ramen", "B": "sushi"}
    assert as_map(ly.last_purchase(sales, menu, members), "customer_id", "product_name") == {"A": "ramen", "B": "ramen"}
    assert as_map(ly.last_purchase(sales, menu, members, side="before"), "customer_id", "product_name") == {"A": "sushi", "B": "sushi"}
    pre = {r[0]: (r[1], r[2]) for r in ly.pre_join_spend(sales, menu, members).collect()}
    assert pre == {"A": (2, 25), "B": (3, 40)}


def test_loyalty_ledger_and_ranking(shop):
    sales, menu, members = shop
    ledger = ly.member_ledger(sales, menu, members).collect()
    assert len(ledger) == 15 and sum(r["member"] == "Y" for r in ledger) == 7
    ranks = ly.member_ranking(sales, menu, members).collect()
    by_customer = {}
    for r in sorted(ranks, key=lambda r: (r["customer_id"], r["order_date"])):
        if r["member"] == "Y":
            by_customer.setdefault(r["customer_id"], []).append(r["ranking"])
        else:
            assert r["ranking"] is None
    assert by_customer == {"A": [1, 2, 3, 3], "B": [1, 2, 3]}


# ----------------------------------------------------------------------------- delivery

ORDERS = [
    # order, customer, time, lines (pizza, exclusions, extras), runner, pickup, distance, duration
    (1, 101, "2020-01-01 18:05:02", [(1, "", "")], 1, "2020-01-01 18:15:34", "20km", "32 minutes"),
    (2, 101, "2020-01-01 19:00:52", [(1, "", "")], 1, "2020-01-01 19:10:54", "20km", "27 minutes"),
    (3, 102, "2020-01-02 23:51:23", [(1, "", ""), (2, "", None)], 1, "2020-01-03 00:12:37", "13.4km", "20 mins"),
    (4, 103, "2020-01-04 13:23:46", [(1, "4", ""), (1, "4", ""), (2, "4", "")], 2, "2020-01-04 13:53:03", "23.4", "40"),
    (5, 104, "2020-01-08 21:00:29", [(1, "null", "1")], 3, "2020-01-08 21:10:57", "10", "15"),
    (6, 101, "2020-01-08 21:03:13", [(2, "null", "null")], 3, "null", "null", "null"),
    (7, 105, "2020-01-08 21:20:29", [(2, "null", "1")], 2, "2020-01-08 21:30:45", "25km", "25mins"),
    (8, 102, "2020-01-09 23:54:33", [(1, "null", "null")], 2, "2020-01-10 00:15:02", "23.4 km", "15 minute"),
    (9, 103, "2020-01-10 11:22:59", [(1, "4", "1, 5")], 2, "null", "null", "null"),
    (10, 104, "2020-01-11 18:34:49", [(1, "null", "null"), (1, "2, 6", "1, 4")], 1, "2020-01-11 18:50:20", "10km", "10minutes"),
]
TOPPINGS = ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions", "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce"]


@pytest.fixture(scope="module")
def pizzas(spark):
    lines = spark.createDataFrame(
        [(o, c, p, ex, xt, ts(t)) for o, c, t, ls, *_ in ORDERS for p, ex, xt in ls],
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz",
    )
    trips = spark.createDataFrame(
        [(o, r, pk, dist, dur, None) for o, _, _, _, r, pk, dist, dur in ORDERS],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
    )
    names = spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], "pizza_id bigint, pizza_name string")
    recipes = spark.createDataFrame([(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")], "pizza_id bigint, toppings string")
    toppings = spark.createDataFrame(list(enumerate(TOPPINGS, start=1)), "topping_id bigint, topping_name string")
    runners = spark.createDataFrame(
        [(i, d(day)) for i, day in enumerate(["2021-01-01", "2021-01-03", "2021-01-08", "2021-01-15"], start=1)],
        "runner_id bigint, registration_date date",
    )
    return lines, trips, names, recipes, toppings, runners


def test_delivery_order_metrics(pizzas):
    lines, trips, names, *_ = pizzas
    assert dl.item_count(lines).first()[0] == 14
    assert dl.order_count(lines).first()[0] == 10
    assert as_map(dl.orders_by_runner(trips), "runner_id", "orders_delivered") == {1: 4, 2: 3, 3: 1}
    assert as_map(dl.items_by_product(lines, trips), "pizza_id", "pizzas_delivered") == {1: 9, 2: 3}
    mix = {r[0]: (r[1], r[2]) for r in dl.product_mix(lines, names).collect()}
    assert mix == {101: (1, 2), 102: (1, 2), 103: (1, 3), 104: (0, 3), 105: (1, 0)}
    assert tuple(dl.largest_order(lines).first()) == (4, 3)
    changes = {r[0]: (r[1], r[2]) for r in dl.change_counts(lines, trips).collect()}
    assert changes == {101: (0, 2), 102: (0, 2), 103: (3, 0), 104: (2, 1), 105: (1, 0)}
    assert dl.both_changes(lines, trips).first()[0] == 1
    assert as_map(dl.hourly_volume(lines), "day_hour", "pizza_count") == {11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}
    assert as_map(dl.weekday_volume(lines), "day_of_week", "pizza_count") == {3: 5, 4: 3, 5: 1, 6: 5}


def test_delivery_runner_experience(pizzas):
    lines, trips, _, _, _, runners = pizzas
    assert as_map(dl.weekly_signups(runners), "week_period", "runner_count") == {d("2021-01-01"): 2, d("2021-01-08"): 1, d("2021-01-15"): 1}
    assert as_map(dl.pickup_minutes(lines, trips), "runner_id", "avg_time") == {1: 15, 2: 23, 3: 10}
    prep = as_map(dl.prep_by_size(lines, trips), "no_of_pizzas", "avg_prep_seconds")
    assert prep == pytest.approx({1: 741.4, 2: 1102.5, 3: 1757.0})
    distance = as_map(dl.customer_distance(lines, trips), "customer_id", "avg_distance_travelled")
    assert distance == {101: Decimal("20.00"), 102: Decimal("16.73"), 103: Decimal("23.40"), 104: Decimal("10.00"), 105: Decimal("25.00")}
    assert dl.duration_range(trips).first()[0] == 30
    speeds = {r["order_id"]: r["speed"] for r in dl.speed(trips).collect()}
    expected = {1: "0.63", 2: "0.74", 3: "0.67", 4: "0.59", 5: "0.67", 7: "1.00", 8: "1.56", 10: "1.00"}
    assert speeds == {k: Decimal(v) for k, v in expected.items()}
    rate = as_map(dl.success_rate(trips), "runner_id", "successful_delivery_percentage")
    assert rate == {1: Decimal("100.00"), 2: Decimal("75.00"), 3: Decimal("50.00")}


def test_delivery_ingredients(pizzas):
    lines, trips, names, recipes, toppings, _ = pizzas
    assert sorted(r[0] for r in dl.standard_ingredients(recipes, toppings).collect()) == ["Cheese", "Mushrooms"]
    assert [r[0] for r in dl.top_extra(lines, toppings).collect()] == ["Bacon"]
    assert [r[0] for r in dl.top_exclusion(lines, toppings).collect()] == ["Cheese"]
    labels = dl.order_labels(lines, names, toppings).collect()
    assert len(labels) == 12
    assert {r[1] for r in labels if r[0] == 9} == {"Meatlovers - Extra Bacon, Chicken - Exclude Cheese"}
    lists = dl.ingredient_lists(lines, names, recipes, toppings).collect()
    assert len(lists) == 12
    assert {r[1] for r in lists if r[0] == 10} == {"Meatlovers: 3X Bacon, 2X Beef, 3X Cheese, 2X Chicken, 2X Pepperoni, 2X Salami"}
    usage = as_map(dl.ingredient_usage(lines, trips, recipes, toppings), "topping_name", "n")
    assert usage == {
        "Bacon": 12, "Cheese": 10, "Mushrooms": 10, "Beef": 9, "Chicken": 9, "Pepperoni": 9, "Salami": 9,
        "BBQ Sauce": 7, "Onions": 3, "Peppers": 3, "Tomatoes": 3, "Tomato Sauce": 3,
    }


def test_delivery_pricing(pizzas):
    lines, trips, names, *_ = pizzas
    base = dl.revenue(lines, trips, names).first()[0]
    extras = dl.revenue_extras(lines, trips, names).first()[0]
    premium = dl.revenue_premium(lines, trips, names).first()[0]
    assert (base, extras, premium) == (138, 142, 143)
    assert dl.ratings(trips).count() == 8
    assert dl.report(lines, trips).count() == 8
    assert dl.net_revenue(lines, trips).first()[0] == Decimal("73.38")


# ----------------------------------------------------------------------------- subscriptions

JOURNEYS = {
    1: [("2020-08-01", 0), ("2020-08-08", 1)],
    2: [("2020-09-20", 0), ("2020-09-27", 3)],
    11: [("2020-11-19", 0), ("2020-11-26", 4)],
    13: [("2020-12-15", 0), ("2020-12-22", 1), ("2021-03-29", 2)],
    15: [("2020-03-17", 0), ("2020-03-24", 2), ("2020-04-29", 4)],
    16: [("2020-05-31", 0), ("2020-06-07", 1), ("2020-10-21", 3)],
    18: [("2020-07-06", 0), ("2020-07-13", 2)],
    19: [("2020-06-22", 0), ("2020-06-29", 2), ("2020-08-29", 3)],
}


@pytest.fixture(scope="module")
def subs_sample(spark):
    subs = spark.createDataFrame(
        [(c, p, d(day)) for c, rows in JOURNEYS.items() for day, p in rows], "customer_id bigint, plan_id bigint, start_date date"
    )
    plans = spark.createDataFrame(
        [(0, "trial", Decimal("0.00")), (1, "basic monthly", Decimal("9.90")), (2, "pro monthly", Decimal("19.90")),
         (3, "pro annual", Decimal("199.00")), (4, "churn", None)],
        "plan_id bigint, plan_name string, price decimal(5,2)",
    )
    return subs, plans


def test_subscription_sample(subs_sample):
    subs, plans = subs_sample
    assert sb.journeys(subs, plans).count() == 20
    assert sb.customer_count(subs).first()[0] == 8
    assert tuple(sb.churn_rate(subs, plans).first()) == (2, 25.0)
    assert tuple(sb.trial_churn(subs, plans).first()) == (1, 12)
    assert tuple(sb.trial_churn(subs, plans, rounding="nearest").first()) == (1, 13)
    mix = as_map(sb.plan_mix_at(subs, plans), "plan_name", "cust_count")
    assert mix == {"trial": 8, "basic monthly": 3, "pro monthly": 3, "pro annual": 3, "churn": 2}
    current = as_map(sb.current_plan_mix(subs, plans), "plan_name", "cust_count")
    assert current == {"basic monthly": 2, "pro monthly": 1, "pro annual": 3, "churn": 2}
    assert sb.days_to_annual(subs).first()[0] == 27
    assert sb.days_to_annual(subs, converted_only=True).first()[0] == 72
    buckets = as_map(sb.conversion_buckets(subs), "days_period", "cust_count")
    assert buckets == {"0-30 days": 1, "60-90 days": 1, "120-150 days": 1}
    assert sb.downgrades(subs).first()[0] == 0


# ----------------------------------------------------------------------------- weekly


@pytest.fixture(scope="module")
def flat_weeks(spark):
    start = d("2020-03-23")
    rows = []
    for i in range(25):
        day = start + dt.timedelta(weeks=i)
        rows.append((f"{day.day}/{day.month}/{day.year % 100}", "ASIA", "Retail", "C3", "New", 3, 100))
    raw = spark.createDataFrame(
        rows, "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint"
    )
    return wk.clean(raw)


def test_weekly_exploration(flat_weeks):
    rows = flat_weeks.collect()
    assert len(rows) == 25 and {(r["age_band"], r["demographic"]) for r in rows} == {("Retirees", "Couples")}
    assert {r["avg_transactions"] for r in rows} == {Decimal("33.00")}
    assert [r[0] for r in wk.weekdays(flat_weeks).collect()] == ["monday   "]
    assert sorted(r[0] for r in wk.missing_weeks(flat_weeks).collect()) == list(range(1, 13)) + list(range(38, 53))
    assert wk.yearly_transactions(flat_weeks).first()[1] == 75
    months = {r[1]: r[2] for r in wk.region_month_sales(flat_weeks).collect()}
    assert months == {3: 200, 4: 400, 5: 400, 6: 500, 7: 400, 8: 500, 9: 100}
    share = wk.platform_share(flat_weeks).collect()
    assert {(r["retail_sales_percent"], r["shopify_sales_percent"]) for r in share} == {(Decimal("100.00"), Decimal("0.00"))}
    demo = wk.demographic_share(flat_weeks).first()
    assert demo["families_sales_percent"] is None and demo["couples_sales_percent"] is None
    assert wk.segment_contribution(flat_weeks).first()["sales_percent"] == Decimal("100.00")
    assert wk.transaction_size(flat_weeks).first()["avg_transaction_size"] == Decimal("33.00")
    periods = [r["period"] for r in wk.period_split(flat_weeks).collect()]
    assert periods.count("before") == 12 and periods.count("after") == 13


def test_weekly_impact_windows(flat_weeks):
    assert tuple(wk.impact(flat_weeks, weeks=4).first()) == (500, 500, 0.0)
    assert tuple(wk.impact(flat_weeks, weeks=12).first()) == (1300, 1300, 0.0)
    y4 = wk.yearly_impact(flat_weeks, weeks=4).first()
    y12 = wk.yearly_impact(flat_weeks, weeks=12).first()
    assert (y4["before_sales"], y4["after_sales"]) == (300, 500) and y4["percent_change"] == pytest.approx(66.6667, rel=1e-4)
    assert (y12["before_sales"], y12["after_sales"]) == (1100, 1300) and y12["percent_change"] == pytest.approx(18.1818, rel=1e-4)
    balanced = {r["weeks"]: (r["before_sales"], r["after_sales"], r["sales_change"]) for r in wk.impact_balanced(flat_weeks).collect()}
    assert balanced == {4: (400, 400, 0), 12: (1200, 1200, 0)}
    yearly = {r["weeks"]: (r["before_sales"], r["after_sales"]) for r in wk.yearly_impact_balanced(flat_weeks).collect()}
    assert yearly == {4: (400, 400), 12: (1200, 1200)}


# ----------------------------------------------------------------------------- options


def test_options_give_the_intended_answers(pizzas, subs_sample, flat_weeks, spark):
    lines, trips, names, recipes, toppings, runners = pizzas
    changes = {r[0]: (r[1], r[2]) for r in dl.change_counts(lines, trips, null_is_unchanged=True).collect()}
    assert changes[102] == (0, 3)
    assert as_map(dl.pickup_minutes(lines, trips, grain="order"), "runner_id", "avg_time") == {1: 14, 2: 20, 3: 10}
    assert as_map(dl.customer_distance(lines, trips, grain="order"), "customer_id", "avg_distance_travelled")[102] == Decimal("18.40")
    assert dl.net_revenue(lines, trips, grain="order").first()[0] == Decimal("94.44")
    assert tuple(dl.largest_order(lines, trips=trips).first()) == (4, 3)
    weeks = as_map(dl.weekly_signups(runners, anchor="2021-01-01"), "week_period", "runner_count")
    assert weeks == {d("2021-01-01"): 2, d("2021-01-08"): 1, d("2021-01-15"): 1}
    recipe = dl.standard_ingredients(recipes, toppings, per_product=True).collect()
    assert len(recipe) == 14
    subs, plans = subs_sample
    starts = as_map(sb.monthly_trials(subs, plans, by_month_start=True), "month_start", "monthly_distribution")
    assert sum(starts.values()) == 8 and d("2020-08-01") in starts
    assert {r["avg_transactions"] for r in wk.clean(spark.createDataFrame(
        [("6/4/20", "ASIA", "Retail", "C3", "New", 3, 100)],
        "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint"),
        exact=True).collect()} == {Decimal("33.33")}
    assert wk.transaction_size(flat_weeks, exact=True).first()["avg_transaction_size"] == Decimal("33.33")
    assert tuple(wk.impact(flat_weeks, weeks=4, balanced=True).first()) == (400, 400, 0, 0.0)
    assert tuple(wk.yearly_impact(flat_weeks, weeks=12, balanced=True).first())[1:4] == (1200, 1200, 0)


def test_line_grain_ingredients(pizzas):
    lines, trips, names, recipes, toppings, _ = pizzas
    assert dl.order_labels(lines, names, toppings, grain="line").count() == 14
    per_line = dl.ingredient_lists(lines, names, recipes, toppings, grain="line").collect()
    assert len(per_line) == 14
    assert {r[1] for r in per_line if r[0] == 10} == {
        "Meatlovers: Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami",
        "Meatlovers: 2X Bacon, Beef, 2X Cheese, Chicken, Pepperoni, Salami",
    }
    usage = as_map(dl.ingredient_usage(lines, trips, recipes, toppings, grain="line"), "topping_name", "n")
    assert usage["Mushrooms"] == 11 and usage["BBQ Sauce"] == 8
