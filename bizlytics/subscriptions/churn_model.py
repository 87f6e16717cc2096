"""Churn propensity: a logistic model of churn learned from customers' plan histories.

Features describe a customer's history up to (not including) their first churn event, so a
churned customer is described as they looked before leaving and the churn event itself never
leaks into the features.  The model is fitted with Spark MLlib (distributed gradient
descent over the customer feature table) and scores every customer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.sources.tables import reuse
from bizlytics.subscriptions.analyses import CHURN, TRIAL, valid_events

FEATURES = ["events", "tenure_days", "started_with_trial", "changes", "last_plan_vec", "first_month"]


def churn_features(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per customer with a valid event: pre-churn history features and the churn label.

    -> customer_id, churned (0/1), events, tenure_days, started_with_trial, changes, last_plan, first_month.
    """
    ev = reuse(valid_events(subs, plans))
    first_churn = ev.where(F.col("plan_id") == CHURN).groupBy("customer_id").agg(F.min("start_date").alias("_churned_on"))
    hist = ev.join(first_churn, "customer_id", "left")
    before = hist.where(F.col("_churned_on").isNull() | (F.col("start_date") < F.col("_churned_on")))
    per = before.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.datediff(F.max("start_date"), F.min("start_date")).cast("double").alias("tenure_days"),
        F.min(F.struct("start_date", "plan_id")).alias("_first"),
        F.max(F.struct("start_date", "plan_id")).alias("_last"),
        F.count_distinct("plan_id").alias("changes"),
    )
    labels = ev.groupBy("customer_id").agg(F.max(F.when(F.col("plan_id") == CHURN, 1).otherwise(0)).alias("churned"))
    out = labels.join(per, "customer_id", "left")
    return out.select(
        "customer_id",
        "churned",
        F.coalesce(F.col("events"), F.lit(0)).cast("double").alias("events"),
        F.coalesce(F.col("tenure_days"), F.lit(0.0)).alias("tenure_days"),
        F.coalesce((F.col("_first.plan_id") == TRIAL).cast("double"), F.lit(0.0)).alias("started_with_trial"),
        F.coalesce(F.col("changes"), F.lit(0)).cast("double").alias("changes"),
        F.coalesce(F.col("_last.plan_id"), F.lit(CHURN)).cast("double").alias("last_plan"),
        F.coalesce(F.month("_first.start_date"), F.lit(0)).cast("double").alias("first_month"),
    )


def churn_pipeline() -> Pipeline:
    encoder = OneHotEncoder(inputCols=["last_plan"], outputCols=["last_plan_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encoder, assembler, model])


def churn_propensity(subs: DataFrame, plans: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Score every customer with a model that has not seen them.

    Two models each learn from one half of the customers and score the other; with ``train``, both
    learn from that instead.  Where the data show only one outcome, its rate is the score.

    -> customer_id, churned, churn_score (probability of churn).
    """
    features = reuse(churn_features(subs, plans))
    half = F.pmod(F.xxhash64("customer_id"), F.lit(2))
    parts = []
    for i in (0, 1):
        own, other = features.where(half == i), features.where(half != i)
        # Churn as the first event leaves no history to learn from.
        rows = (train if train is not None else other).where("events > 0")
        parts.append((churn_pipeline().fit(rows) if len(rows.select("churned").distinct().take(2)) == 2 else None, own))
    if any(model is None for model, _ in parts):
        rate = features.agg(F.avg("churned")).scalar()
        return features.select("customer_id", "churned", rate.cast("double").alias("churn_score"))
    scored = parts[0][0].transform(parts[0][1]).unionByName(parts[1][0].transform(parts[1][1]))
    return scored.select("customer_id", "churned", vector_to_array("probability")[1].alias("churn_score"))
