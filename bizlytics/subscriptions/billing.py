"""What subscribers hold and owe over time: plan periods, the payment ledger and the survival curve.

A customer's counted event of a day is the valid one with the largest plan id.  Counting first
collapses repeated rows, so a customer's rows are bounded by their days, not by how often they
were sent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.operators.lookup import small_lookup
from bizlytics.subscriptions.analyses import CHURN, C, D, P


def _by_date():
    return Window.partitionBy(C).orderBy(D)


def counted_events(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """One event per customer and day, with a known plan and a date: customer_id, start_date, plan_id."""
    known = subs.where(F.col(D).isNotNull()).join(small_lookup(plans.select(P)), P)
    return known.groupBy(C, D).agg(F.max(P).alias(P))


def plan_periods(events: DataFrame) -> DataFrame:
    """Which plan each customer held from when to when, from their counted events.

    valid_to is the first day of the next period, NULL for the last one.
    -> customer_id, plan_id, valid_from, valid_to.
    """
    changes = events.withColumn("_before", F.lag(P).over(_by_date())).where(~F.col(P).eqNullSafe(F.col("_before")))
    return changes.select(C, P, F.col(D).alias("valid_from"), F.lead(D).over(_by_date()).alias("valid_to"))


def payments(subs: DataFrame, plans: DataFrame, through: dt.date = dt.date(2021, 12, 31), annual_plans: Sequence[int] = (3,)) -> DataFrame:
    """Every charge due up to and including ``through``: a period's first day and every month (year) after it.

    Dates are counted from the first day; a day that a month lacks becomes its last one.
    -> customer_id, payment_date, plan_id, amount, payment_number.
    """
    periods = counted_events(subs, plans).withColumn("_next", F.lead(D).over(_by_date()))
    priced = periods.join(small_lookup(plans.where("price > 0").select(P, "price")), P)
    last = F.least(F.date_sub("_next", 1), F.lit(through))
    months = F.when(F.col(P).isin(*annual_plans), F.lit(12)).otherwise(F.lit(1))
    due = priced.withColumn("_last", last).withColumn("_months", months).where(F.col(D) <= F.col("_last"))
    steps = F.ceil(F.months_between("_last", D) / F.col("_months")).cast("int")
    charges = due.withColumn("_step", F.explode(F.sequence(F.lit(0), steps)))
    charges = charges.withColumn("payment_date", F.add_months(D, F.col("_step") * F.col("_months"))).where(F.col("payment_date") <= F.col("_last"))
    number = F.row_number().over(Window.partitionBy(C).orderBy("payment_date")).cast("bigint")
    return charges.select(C, "payment_date", P, F.col("price").alias("amount"), number.alias("payment_number"))


def survival_curve(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Share of subscribers not yet churned after each number of days (Kaplan-Meier estimate).

    Customers without a churn event are watched until the latest event of all.  Only days on which someone
    churned have a row.  -> days, at_risk, churned, survival.
    """
    valid = subs.where(F.col(D).isNotNull()).join(small_lookup(plans.select(P)), P)
    lives = valid.groupBy(C).agg(F.min(D).alias("_from"), F.min(F.when(F.col(P) == CHURN, F.col(D))).alias("_end"), F.max(D).alias("_last"))
    # Customers still there are counted by first day; how long they were watched follows from the last day of all.
    counts = lives.groupBy(F.coalesce(F.datediff("_end", "_from"), F.lit(-1)).alias("_days"), F.when(F.col("_end").isNull(), F.col("_from")).alias("_from"))
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.max("_last").alias("_last"))
    ended = F.col("_days") >= 0
    latest = F.max("_last").over(Window.partitionBy())
    watched = counts.select("n", ended.alias("_ended"), F.when(ended, F.col("_days")).otherwise(F.datediff(latest, "_from")).alias("days"))
    daily = watched.groupBy("days").agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("_ended"), F.col("n"))), F.lit(0)).alias("churned"))
    falling, rising = Window.orderBy(F.desc("days")), Window.orderBy("days")
    risk = daily.select("days", "churned", F.sum("n").over(falling).alias("at_risk")).where("churned > 0")
    stay = F.product(1 - F.col("churned") / F.col("at_risk")).over(rising)
    return risk.select(F.col("days").cast("int"), F.col("at_risk").cast("bigint"), F.col("churned").cast("bigint"), stay.alias("survival"))
