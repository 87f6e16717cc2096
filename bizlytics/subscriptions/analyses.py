"""Subscription lifecycle analyses over plan-change events.

Inputs:

* ``subs`` (customer_id, plan_id, start_date): plan-change events; repeats and same-day
  events occur, plan ids may be NULL or unknown and dates NULL.
* ``plans`` (plan_id, plan_name, price): the small plan list (trial, monthly and annual
  plans, churn).

"Joined events" are events whose plan_id is in ``plans``.  "Valid events" are distinct
joined events with a non-null date; a customer's plan on a date is its valid event with the
latest date on or before it, the largest plan id winning a same-day tie.

Scale notes.  Ordering logic (next event, rank by date) runs on events first collapsed to
distinct (customer, date, plan) rows, so a window partition holds at most one row per
distinct date and plan of a customer.  Pair counts between two event kinds are computed
from per-customer sums and running counts instead of emitting all pairs, and month-end
states are built from the dates where a customer's plan changes (one +1/-1 pair per
change) rather than from a customer-by-month grid.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.numbers import rounded_ratio, truncated_ratio
from bizlytics.operators.lookup import small_lookup
from bizlytics.operators.ranking import with_total
from bizlytics.sources.tables import reuse

C, P, D = "customer_id", "plan_id", "start_date"
TRIAL, CHURN = 0, 4
PAYING = (1, 2, 3)


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def joined_events(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Events with a known plan, with plan_name and price."""
    return subs.join(small_lookup(plans.select(P, "plan_name", "price")), P)


def valid_events(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct events with a known plan and a non-null date: customer_id, plan_id, start_date."""
    known = small_lookup(plans.select(P))
    return subs.where(F.col(D).isNotNull()).join(known, P).select(C, P, D).distinct()


def _day_number(c: Column) -> Column:
    return F.datediff(c, F.lit(dt.date(1970, 1, 1))).cast("bigint")


def journeys(subs: DataFrame, plans: DataFrame, customer_ids: Sequence[int] = (1, 2, 11, 13, 15, 16, 18, 19)) -> DataFrame:
    """Plan history of chosen customers -> customer_id, plan_name, price, start_date."""
    chosen = subs.where(F.col(C).isin(*customer_ids))
    return joined_events(chosen, plans).select(C, "plan_name", "price", D)


def customer_count(subs: DataFrame) -> DataFrame:
    """Distinct customers ever -> total_customer."""
    return subs.agg(F.count_distinct(C).alias("total_customer"))


def monthly_trials(subs: DataFrame, plans: DataFrame, plan: str = "trial", by_month_start: bool = False) -> DataFrame:
    """Starts of the named plan per month number, years merged -> month_num, monthly_distribution.

    ``by_month_start=True`` keeps years apart and groups by the month's first day -> month_start, monthly_distribution.
    """
    ev = joined_events(subs, plans).where(F.col("plan_name") == plan)
    key = F.trunc(D, "month").alias("month_start") if by_month_start else F.month(D).cast("int").alias("month_num")
    return ev.groupBy(key).agg(
        F.count(F.lit(1)).alias("monthly_distribution")
    )


def events_after_year(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """Events dated after ``year`` per plan -> plan_name, event_count."""
    later = subs.where(F.col(D) >= F.lit(dt.date(year + 1, 1, 1)))
    return joined_events(later, plans).groupBy("plan_name").agg(F.count(F.lit(1)).alias("event_count"))


def _customer_flags(subs: DataFrame, plans: DataFrame, flag: Column) -> DataFrame:
    """One row per customer in ``subs`` with ``_f`` = 1 when any joined event satisfies ``flag``."""
    ev = subs.join(small_lookup(plans.select(P, "plan_name")), P, "left")
    return ev.groupBy(C).agg(F.max(F.when(flag, 1).otherwise(0)).alias("_f"))


def churn_rate(subs: DataFrame, plans: DataFrame, plan: str = "churn") -> DataFrame:
    """Customers who ever had the named plan, and their percent of all customers (1 place).

    -> cust_count, cust_percent.
    """
    flags = _customer_flags(subs, plans, F.col("plan_name") == plan)
    totals = flags.agg(F.sum("_f").alias("_n"), F.count(F.lit(1)).alias("_all"))
    return totals.select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("cust_count"),
        rounded_ratio("_n", "_all", 1, scale=100).cast("double").alias("cust_percent"),
    )


def _ordered_distinct(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct joined events with their next distinct event's plan name, per customer.

    Order is start_date (NULL first), then plan_id.  Copies of one event are adjacent, so
    only the last copy can be followed by a different event; counting distinct rows counts
    exactly those transitions.
    """
    ev = joined_events(subs, plans).select(C, P, D, "plan_name").distinct()
    w = Window.partitionBy(C).orderBy(F.col(D).asc_nulls_first(), F.col(P).asc())
    return ev.withColumn("_next", F.lead("plan_name").over(w))


def trial_churn(subs: DataFrame, plans: DataFrame, from_plan: str = "trial", to_plan: str = "churn", rounding: str = "floor") -> DataFrame:
    """Trial events directly followed by churn, and their share of all customers.

    The percent is rounded down as the source does; ``rounding='nearest'`` rounds half up.
    -> cust_count, cust_percent.
    """
    moves = _ordered_distinct(subs, plans).where((F.col("plan_name") == from_plan) & (F.col("_next") == to_plan))
    n = moves.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    total = subs.agg(F.count_distinct(C)).scalar()
    percent = (
        truncated_ratio(n * F.lit(100), total) if rounding == "floor"
        else rounded_ratio(n, total, 0, scale=100).cast("bigint")
    )
    return subs.sparkSession.range(1).select(n.alias("cust_count"), percent.alias("cust_percent"))


def post_trial_mix(subs: DataFrame, plans: DataFrame, step: int = 2) -> DataFrame:
    """Plan mix of events ranked ``step`` by date within their customer (ties share a rank).

    -> plan_name, cust_count_after_trial, cust_percent_after_trial.
    """
    ev = joined_events(subs, plans)
    per_date = ev.groupBy(C, D).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(C).orderBy(F.col(D).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_date.withColumn("_rank", F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1)
    dates = ranked.where(F.col("_rank") == step).select(C, F.col(D).alias("_d"))
    picked = ev.join(dates, (ev[C] == dates[C]) & ev[D].eqNullSafe(dates["_d"]), "left_semi")
    counts = picked.groupBy("plan_name").agg(F.count(F.lit(1)).alias("cust_count_after_trial"))
    return with_total(counts, "cust_count_after_trial", "_t").select(
        "plan_name",
        "cust_count_after_trial",
        (F.col("cust_count_after_trial") * 100.0 / F.col("_t")).alias("cust_percent_after_trial"),
    )


def plan_mix_at(subs: DataFrame, plans: DataFrame, as_of="2020-12-31") -> DataFrame:
    """Events up to ``as_of`` per plan with their percent of all events to that date (2 places).

    The total counts every event to the date, unknown plans included -> plan_name, cust_count, cust_percent.
    """
    upto = subs.where(F.col(D) <= F.lit(_date(as_of)))
    ev = upto.join(small_lookup(plans.select(P, "plan_name")), P, "left")
    counts = with_total(ev.groupBy("plan_name").agg(F.count(F.lit(1)).alias("cust_count")), "cust_count", "_t")
    return counts.where(F.col("plan_name").isNotNull()).select(
        "plan_name", "cust_count", rounded_ratio("cust_count", "_t", 2, scale=100).cast("decimal(10,2)").alias("cust_percent")
    )


def annual_upgrades(subs: DataFrame, plans: DataFrame, plan_id: int = 3, year: int = 2020) -> DataFrame:
    """Starts of ``plan_id`` in ``year``; NULL when the year has no joined event -> cust_count."""
    in_year = subs.where(F.col(D).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    ev = joined_events(in_year, plans)
    return ev.agg(F.sum(F.when(F.col(P) == plan_id, 1).otherwise(0)).cast("bigint").alias("cust_count"))


def _pair_sums(subs: DataFrame, from_id: int, to_id: int) -> DataFrame:
    """Per customer: counts and day-number sums of from-events and to-events, split by NULL date."""
    ev = subs.where(F.col(P).isin(from_id, to_id))
    day = _day_number(F.col(D))
    is_from, is_to = F.col(P) == from_id, F.col(P) == to_id
    return ev.groupBy(C).agg(
        F.count_if(is_from & F.col(D).isNotNull()).alias("tn"),
        F.count_if(is_from & F.col(D).isNull()).alias("tz"),
        F.sum(F.when(is_from, day)).alias("ts"),
        F.count_if(is_to & F.col(D).isNotNull()).alias("an"),
        F.count_if(is_to & F.col(D).isNull()).alias("az"),
        F.sum(F.when(is_to, day)).alias("as"),
    )


def days_to_annual(subs: DataFrame, from_id: int = TRIAL, to_id: int = 3, converted_only: bool = False) -> DataFrame:
    """Mean days from trial to annual plan over trial x annual pairs, truncated to a whole number.

    By default every trial counts, one without an annual event as 0 days (as the source
    does); ``converted_only=True`` averages only pairs with both dates.  The pair sums come
    from per-customer counts and date sums, so no pairs are materialised.
    -> avg_days_for_annual_plans.
    """
    s = _pair_sums(subs, from_id, to_id)
    days = F.coalesce(F.col("tn") * F.col("as") - F.col("an") * F.col("ts"), F.lit(0))
    if converted_only:
        rows = F.col("tn") * F.col("an")
    else:
        trials = F.col("tn") + F.col("tz")
        annuals = F.col("an") + F.col("az")
        rows = F.when(annuals > 0, trials * annuals).otherwise(trials)
    totals = s.agg(F.sum(days).alias("_days"), F.sum(rows).alias("_rows"))
    return totals.select(truncated_ratio("_days", "_rows").alias("avg_days_for_annual_plans"))


def conversion_buckets(subs: DataFrame, from_id: int = TRIAL, to_id: int = 3, width: int = 30) -> DataFrame:
    """Trial x annual pairs per ``width``-day bucket of days taken (truncated toward zero).

    Pairs are formed between a customer's distinct trial dates and distinct annual dates,
    each weighted by the number of events on that date -> days_period, cust_count.
    """
    ev = subs.where(F.col(P).isin(from_id, to_id))
    dates = ev.groupBy(C, P, D).agg(F.count(F.lit(1)).alias("_n"))
    t = dates.where(F.col(P) == from_id).select(C, F.col(D).alias("_t"), F.col("_n").alias("_nt"))
    a = dates.where(F.col(P) == to_id).select(C, F.col(D).alias("_a"), F.col("_n").alias("_na"))
    pairs = t.join(a, C).withColumn("_days", F.datediff("_a", "_t"))
    bucket = F.expr(f"_days div {int(width)}")
    b = pairs.withColumn("_b", bucket)
    label = F.concat_ws(
        "", (F.col("_b") * width).cast("string"), F.lit("-"), (F.col("_b") * width + width).cast("string"), F.lit(" days")
    )
    return b.groupBy(label.alias("days_period")).agg(F.sum(F.col("_nt") * F.col("_na")).cast("bigint").alias("cust_count"))


def downgrades(subs: DataFrame, from_id: int = 2, to_id: int = 1, year: int = 2020) -> DataFrame:
    """Pairs of a ``from_id`` start and a strictly later ``to_id`` start of one customer in ``year``.

    Counted as, for every to-event, the number of the customer's earlier from-events (a
    running count over the customer's distinct dates) -> cust_count.
    """
    in_year = subs.where(
        F.col(D).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))) & F.col(P).isin(from_id, to_id)
    )
    per_date = in_year.groupBy(C, D).agg(
        F.count_if(F.col(P) == from_id).alias("_from"), F.count_if(F.col(P) == to_id).alias("_to")
    )
    w = Window.partitionBy(C).orderBy(D).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_from").over(w), F.lit(0))
    pairs = per_date.select((F.col("_to") * earlier).alias("_p"))
    return pairs.agg(F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("cust_count"))


def current_plans(subs: DataFrame, plans: DataFrame, as_of=None) -> DataFrame:
    """Each customer's plan on ``as_of`` (latest valid event; all events when None) -> customer_id, plan_id, start_date."""
    ev = valid_events(subs, plans)
    if as_of is not None:
        ev = ev.where(F.col(D) <= F.lit(_date(as_of)))
    last = ev.groupBy(C).agg(F.max(F.struct(D, P)).alias("_s"))
    return last.select(C, F.col("_s.plan_id").alias(P), F.col("_s.start_date").alias(D))


def current_plan_mix(subs: DataFrame, plans: DataFrame, as_of="2020-12-31") -> DataFrame:
    """Customers per plan held on ``as_of`` with their percent (2 places) -> plan_name, cust_count, cust_percent."""
    cur = current_plans(subs, plans, as_of).join(small_lookup(plans.select(P, "plan_name")), P)
    counts = with_total(cur.groupBy("plan_name").agg(F.count(F.lit(1)).alias("cust_count")), "cust_count", "_t")
    return counts.select(
        "plan_name", "cust_count", rounded_ratio("cust_count", "_t", 2, scale=100).cast("decimal(10,2)").alias("cust_percent")
    )


def moves(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Consecutive valid events of each customer -> customer_id, from_plan_id, to_plan_id, days."""
    ev = valid_events(subs, plans)
    w = Window.partitionBy(C).orderBy(D, P)
    nxt = ev.withColumn("_np", F.lead(P).over(w)).withColumn("_nd", F.lead(D).over(w))
    return nxt.where(F.col("_np").isNotNull()).select(
        C, F.col(P).alias("from_plan_id"), F.col("_np").alias("to_plan_id"), F.datediff("_nd", D).cast("bigint").alias("days")
    )


def plan_transitions(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Moves between consecutive plans with their count and lower median of days between.

    The median comes from a per-(move, days) histogram and a running count, so no group's
    values are ever collected in one place -> from_plan_id, to_plan_id, moves, median_days.
    """
    hist = moves(subs, plans).groupBy("from_plan_id", "to_plan_id", "days").agg(F.count(F.lit(1)).alias("_n"))
    key = ["from_plan_id", "to_plan_id"]
    cum = F.sum("_n").over(Window.partitionBy(*key).orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_n").over(Window.partitionBy(*key))
    ranked = hist.withColumn("_cum", cum).withColumn("moves", total)
    median = ranked.where(F.col("_cum") * 2 >= F.col("moves")).groupBy(*key).agg(
        F.min("days").alias("median_days"), F.first("moves").alias("moves")
    )
    return median.select(*key, F.col("moves").cast("bigint"), "median_days")


def _month_states(valid: DataFrame) -> DataFrame:
    """Per customer and month with an event: the plan held at that month's end and the next such month."""
    ev = valid.withColumn("_m", F.trunc(D, "month"))
    last = ev.groupBy(C, "_m").agg(F.max(F.struct(D, P)).alias("_s"))
    w = Window.partitionBy(C).orderBy("_m")
    return last.select(C, "_m", F.col("_s.plan_id").alias(P), F.lead("_m").over(w).alias("_next"))


def _month_calendar(valid: DataFrame) -> DataFrame:
    """Every month (first day) from the earliest to the latest valid event -> _m."""
    bounds = valid.agg(
        F.trunc(F.min(D), "month").alias("_lo"), F.trunc(F.max(D), "month").alias("_hi")
    )
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    )


def monthly_status(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Month-end counts of customers on trial, paying and churned over the event history.

    Each stretch of months in which a customer holds one plan adds +1 at its first month and
    -1 after its last; running sums of those changes give the month-end counts.
    -> month_end, trial_customers, paying_customers, churned_customers.
    """
    valid = reuse(valid_events(subs, plans))
    states = _month_states(valid)
    cats = {"t": F.col(P) == TRIAL, "p": F.col(P).isin(*PAYING), "c": F.col(P) == CHURN}
    starts = states.select(F.col("_m").alias("_at"), *[F.when(cond, 1).otherwise(0).alias(k) for k, cond in cats.items()])
    ends = states.where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("_at"), *[F.when(cond, -1).otherwise(0).alias(k) for k, cond in cats.items()]
    )
    deltas = starts.unionByName(ends).groupBy("_at").agg(*[F.sum(k).alias(k) for k in cats])
    cal = _month_calendar(valid).join(deltas, F.col("_m") == F.col("_at"), "left")
    run = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    return cal.select(
        F.last_day("_m").alias("month_end"),
        F.sum(F.coalesce(F.col("t"), F.lit(0))).over(run).cast("bigint").alias("trial_customers"),
        F.sum(F.coalesce(F.col("p"), F.lit(0))).over(run).cast("bigint").alias("paying_customers"),
        F.sum(F.coalesce(F.col("c"), F.lit(0))).over(run).cast("bigint").alias("churned_customers"),
    )


def _billing_months(plan_name: Column) -> Column:
    """Months one payment covers: 12 for a plan named annual, else 1 (the plan list has no period column)."""
    return F.when(F.lower(plan_name).contains("annual"), F.lit(12)).otherwise(F.lit(1))


def revenue_by_month(subs: DataFrame, plans: DataFrame, through=None) -> DataFrame:
    """Revenue recognised per plan and calendar month from the plan each customer holds each day.

    A customer holds a plan from its start date until their next event (same-day events are
    ordered by plan id, so the last one holds the day), and the latest plan until ``through``
    (default: the last day of the month of the latest event).  A month earns
    ``price * customer_days / (days_in_month * billing_months)``, rounded half away from zero to
    2 places: monthly plans bill their price per month, annual plans one twelfth of it.  Plans
    without a price (churn) earn nothing and are left out; trials show their days at 0.

    Each holding stretch adds its exact days to its first and last month and marks the whole
    months between with +1 and -1, so no customer is expanded month by month; running sums
    over the plan-by-month calendar then count whole months.  The next event is found within
    each customer's month and carried over from the customer's next month with events, so a
    customer with a long history is spread over many tasks.
    -> month_start, plan_id, plan_name, customer_days, recognised_revenue.
    """
    valid = reuse(valid_events(subs, plans))
    if through is None:
        latest = valid.agg(F.max(D)).first()[0]
        if latest is None:
            return _empty_revenue(subs.sparkSession)
        through = (dt.date(latest.year, latest.month, 1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    through = _date(through)
    horizon = F.lit(through + dt.timedelta(days=1))
    ev = valid.where(F.col(D) <= F.lit(through)).withColumn("_m", F.trunc(D, "month"))
    next_in_month = F.lead(D).over(Window.partitionBy(C, "_m").orderBy(D, P))
    firsts = ev.groupBy(C, "_m").agg(F.min(D).alias("_first"))
    carry = firsts.select(C, "_m", F.lead("_first").over(Window.partitionBy(C).orderBy("_m")).alias("_carry"))
    stretches = ev.select(C, P, D, "_m", next_in_month.alias("_e")).join(carry, [C, "_m"]).select(
        P, F.col(D).alias("_s"), F.coalesce("_e", "_carry", horizon).alias("_e")
    ).where(F.col("_e") > F.col("_s"))

    first_month = F.trunc("_s", "month")
    last_month = F.trunc(F.date_sub("_e", 1), "month")
    second_month = F.add_months(first_month, 1)

    def part(at: Column, days: Column, full: int) -> Column:
        return F.struct(at.alias("_at"), days.cast("bigint").alias("_days"), F.lit(full).cast("bigint").alias("_full"))

    parts = F.when(first_month == last_month, F.array(part(first_month, F.datediff("_e", "_s"), 0))).otherwise(
        F.array(
            part(first_month, F.datediff(second_month, "_s"), 0),
            part(last_month, F.datediff("_e", last_month), 0),
            part(second_month, F.lit(0), 1),
            part(last_month, F.lit(0), -1),
        )
    )
    sums = reuse(
        stretches.select(P, F.inline(parts)).groupBy(P, "_at").agg(F.sum("_days").alias("_days"), F.sum("_full").alias("_full"))
    )
    months = sums.groupBy(P).agg(F.min("_at").alias("_lo")).select(
        P, F.explode(F.sequence("_lo", F.lit(through.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("_m")
    )
    running = Window.partitionBy(P).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    dim = F.dayofmonth(F.last_day("_m")).cast("bigint")
    daily = months.join(sums.withColumnRenamed("_at", "_m"), [P, "_m"], "left").select(
        P, "_m", F.coalesce("_days", F.lit(0)).alias("_days"), F.coalesce("_full", F.lit(0)).alias("_full")
    ).select(P, "_m", (F.col("_days") + F.sum("_full").over(running) * dim).alias("customer_days"), dim.alias("_dim"))
    priced = daily.where(F.col("customer_days") > 0).join(
        small_lookup(plans.select(P, "plan_name", "price").where(F.col("price").isNotNull())), P
    )
    cents = (F.col("price") * 100).cast("bigint")
    return priced.select(
        F.col("_m").alias("month_start"), P, "plan_name", F.col("customer_days").cast("bigint").alias("customer_days"),
        rounded_ratio(cents * F.col("customer_days"), F.col("_dim") * _billing_months(F.col("plan_name")) * 100, 2).alias(
            "recognised_revenue"
        ),
    )


def mrr_movements(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly recurring revenue at each month end and how it moved since the month before.

    A customer's plan at a month end is their latest event up to then (same-day events ordered
    by plan id).  It brings its price per month (a twelfth of it for annual plans; trials,
    churn and plans without a price bring 0).  new_mrr comes from customers who paid nothing
    at the previous month end (new or returning), expansion_mrr and contraction_mrr from paying
    customers whose amount rose or fell, churned_mrr from customers who stopped paying.  Amounts
    are summed in twelfths of a cent and rounded half away from zero to 2 places at the end.

    Only months with an event change a customer's amount, so the movements come from one row
    per customer and month with an event; running sums over the month calendar give the month-
    end totals.
    -> month_end, mrr, new_mrr, expansion_mrr, contraction_mrr, churned_mrr, paying_customers.
    """
    valid = reuse(valid_events(subs, plans))
    twelfths = (F.col("price") * 100).cast("bigint") * (F.lit(12) / _billing_months(F.col("plan_name"))).cast("bigint")
    rates = small_lookup(plans.select(P, twelfths.alias("_rate")))
    ends = valid.withColumn("_m", F.trunc(D, "month")).groupBy(C, "_m").agg(F.max(F.struct(D, P)).alias("_s"))
    held = ends.select(C, "_m", F.col("_s.plan_id").alias(P)).join(rates, P, "left")
    now = held.select(C, "_m", F.coalesce("_rate", F.lit(0)).cast("bigint").alias("_now"))
    steps = now.select(
        "_m", "_now", F.coalesce(F.lag("_now").over(Window.partitionBy(C).orderBy("_m")), F.lit(0)).alias("_was")
    )
    now_c, was_c = F.col("_now"), F.col("_was")
    moved = steps.groupBy("_m").agg(
        F.sum(now_c - was_c).alias("_net"),
        F.sum(F.when((was_c == 0) & (now_c > 0), now_c)).alias("_new"),
        F.sum(F.when((was_c > 0) & (now_c > was_c), now_c - was_c)).alias("_up"),
        F.sum(F.when((now_c > 0) & (now_c < was_c), was_c - now_c)).alias("_down"),
        F.sum(F.when((was_c > 0) & (now_c == 0), was_c)).alias("_lost"),
        F.sum(F.when((was_c == 0) & (now_c > 0), 1).when((was_c > 0) & (now_c == 0), -1).otherwise(0)).alias("_payers"),
    )
    cal = _month_calendar(valid).join(moved, "_m", "left")
    run = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)

    def money(c: Column) -> Column:
        return rounded_ratio(F.coalesce(c, F.lit(0)), F.lit(1200), 2)

    return cal.select(
        F.last_day("_m").alias("month_end"),
        money(F.sum(F.coalesce(F.col("_net"), F.lit(0))).over(run)).alias("mrr"),
        money(F.col("_new")).alias("new_mrr"),
        money(F.col("_up")).alias("expansion_mrr"),
        money(F.col("_down")).alias("contraction_mrr"),
        money(F.col("_lost")).alias("churned_mrr"),
        F.sum(F.coalesce(F.col("_payers"), F.lit(0))).over(run).cast("bigint").alias("paying_customers"),
    )


def _empty_revenue(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "month_start date, plan_id bigint, plan_name string, customer_days bigint, recognised_revenue decimal(20,2)"
    )


def trial_cohort_retention(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Share of each monthly trial cohort not churned at each later month end.

    -> cohort_month, months_since, cohort_size, active, active_share.
    """
    valid = reuse(valid_events(subs, plans))
    cohorts = valid.where(F.col(P) == TRIAL).groupBy(C).agg(F.trunc(F.min(D), "month").alias("_cohort"))
    states = _month_states(valid).join(cohorts, C)
    active = F.col(P).isin(TRIAL, *PAYING)
    overlap = active & (F.col("_next").isNull() | (F.col("_next") > F.col("_cohort")))
    plus = states.where(overlap).select("_cohort", F.greatest("_m", "_cohort").alias("_at"), F.lit(1).alias("_d"))
    minus = states.where(overlap & F.col("_next").isNotNull()).select("_cohort", F.col("_next").alias("_at"), F.lit(-1).alias("_d"))
    deltas = plus.unionByName(minus).groupBy("_cohort", "_at").agg(F.sum("_d").alias("_d"))
    last_month = valid.agg(F.trunc(F.max(D), "month")).scalar()
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.sequence(F.col("_cohort"), last_month, F.expr("INTERVAL 1 MONTH"))
    grid = sizes.select("_cohort", "cohort_size", F.explode(months).alias("_m"))
    joined = grid.join(deltas, (grid["_cohort"] == deltas["_cohort"]) & (grid["_m"] == deltas["_at"]), "left").select(
        grid["_cohort"], "cohort_size", "_m", "_d"
    )
    run = Window.partitionBy("_cohort").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("active", F.sum(F.coalesce(F.col("_d"), F.lit(0))).over(run).cast("bigint"))
    return out.select(
        F.col("_cohort").alias("cohort_month"),
        F.months_between("_m", "_cohort").cast("int").alias("months_since"),
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("active_share"),
    )


def plan_steady_state(spark: SparkSession, subs: DataFrame, plans: DataFrame, tolerance: float = 1e-12, max_steps: int = 100_000) -> DataFrame:
    """Long-run plan shares from repeatedly applying the observed plan-to-plan move rates.

    Move counts and first-plan shares are aggregated by Spark; the iteration itself runs on
    the resulting plans-by-plans matrix, whose size is bounded by the plan list.
    -> plan_id, share, steps.
    """
    plan_ids = [r[0] for r in plans.select(P).distinct().orderBy(P).collect()]
    counts = {
        (r["from_plan_id"], r["to_plan_id"]): r["n"]
        for r in moves(subs, plans).groupBy("from_plan_id", "to_plan_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    first = valid_events(subs, plans).groupBy(C).agg(F.min(F.struct(D, P)).alias("_s"))
    starts = {r[0]: r[1] for r in first.groupBy(F.col("_s.plan_id")).agg(F.count(F.lit(1))).collect()}
    customers = sum(starts.values())
    x = [starts.get(p, 0) / customers if customers else 0.0 for p in plan_ids]
    rates = []
    for i in plan_ids:
        out = sum(counts.get((i, j), 0) for j in plan_ids)
        rates.append([(counts.get((i, j), 0) / out) if out else (1.0 if i == j else 0.0) for j in plan_ids])
    steps = 0
    while steps < max_steps:
        nxt = [sum(x[a] * rates[a][b] for a in range(len(plan_ids))) for b in range(len(plan_ids))]
        steps += 1
        change = max((abs(u - v) for u, v in zip(nxt, x)), default=0.0)
        x = nxt
        if change <= tolerance:
            break
    return spark.createDataFrame([(p, float(s), steps) for p, s in zip(plan_ids, x)], "plan_id bigint, share double, steps int")
