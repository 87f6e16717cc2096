"""Subscription jobs: each reads ``subscriptions`` and ``plans`` from a data folder and returns a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.operators.lookup import small_lookup
from bizlytics.sources.batches import append_in_batches
from bizlytics.sources.loads import LoadStep, flag_unknown, run_load
from bizlytics.sources.tables import dataset_key, read_table, work_dir
from bizlytics.subscriptions import analyses as a
from bizlytics.subscriptions import billing, churn_model


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "plans")


def journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.journeys(*_tables(spark, data_dir))


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.customer_count(read_table(spark, data_dir, "subscriptions"))


def monthly_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.monthly_trials(*_tables(spark, data_dir))


def events_after_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.events_after_year(*_tables(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.churn_rate(*_tables(spark, data_dir))


def trial_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.trial_churn(*_tables(spark, data_dir))


def post_trial_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.post_trial_mix(*_tables(spark, data_dir))


def plan_mix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.plan_mix_at(*_tables(spark, data_dir))


def annual_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.annual_upgrades(*_tables(spark, data_dir))


def days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.days_to_annual(read_table(spark, data_dir, "subscriptions"))


def days_to_annual_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.days_to_annual(read_table(spark, data_dir, "subscriptions"), converted_only=True)


def conversion_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.conversion_buckets(read_table(spark, data_dir, "subscriptions"))


def downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.downgrades(read_table(spark, data_dir, "subscriptions"))


def current_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.current_plan_mix(*_tables(spark, data_dir))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.plan_transitions(*_tables(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.revenue_by_month(*_tables(spark, data_dir))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.mrr_movements(*_tables(spark, data_dir))


def monthly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.monthly_status(*_tables(spark, data_dir))


def trial_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.trial_cohort_retention(*_tables(spark, data_dir))


def plan_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.plan_steady_state(spark, *_tables(spark, data_dir))


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_model.churn_propensity(*_tables(spark, data_dir))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.payments(*_tables(spark, data_dir))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.survival_curve(*_tables(spark, data_dir))


def load_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load plans and subscriptions into domain tables and report flagged events.

    An event is flagged when its plan is NULL or unknown or its date is NULL.
    """
    base = out_dir or work_dir(spark, "subscriptions", "tables", dataset_key(data_dir))
    subs, plans = _tables(spark, data_dir)
    checked = flag_unknown(subs, "plan_id", small_lookup(plans.select("plan_id")), "plan_id")
    fault = F.col("plan_id").isNull() | F.col("_unknown_plan_id") | F.col("start_date").isNull()
    return run_load(
        spark,
        [
            LoadStep("plans", plans, f"{base}/plans", F.lit(False)),
            LoadStep("subscriptions", subs, f"{base}/subscriptions", fault, checked),
        ],
    )


def events_append(spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Append subscription events to the events table in monthly batches, exactly once.

    Batches are calendar months of start_date in ascending order, then the rows without a
    date.  A rerun (or a run after a stop) skips months already recorded and unchanged; new
    months, and months that gained late rows, are written.  -> batch_month, rows_appended.
    """
    base = out_dir or work_dir(spark, "subscriptions", "events_append", dataset_key(data_dir))
    subs = read_table(spark, data_dir, "subscriptions")
    ledger = append_in_batches(spark, subs, F.trunc("start_date", "month"), base, "batch_month", stop_after)
    return ledger.select(
        F.when(F.col("batch_key") != "none", F.col("batch_key")).cast("date").alias("batch_month"),
        "rows_appended",
    )
