"""Predicts which streamers will go live again in the coming week, to identify those at risk of churn.

A logistic regression is trained at a cutoff one week earlier, where the labels are already known, and
applied at the current cutoff. Features are rates, so they are comparable across both cutoffs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.plans.learning.evaluation import (
    TrainingResult,
    area_under_roc,
    report_training_result,
)
from castmart.plans.measures import WEEK, last_week_start, snapshot_date
from castmart.runtime import materialize
from castmart.sources.dataset import read_fact

PRIOR_PROBABILITY = 0.5


def forecast_returns(fact: DataFrame) -> TrainingResult:
    """Predict the probability that each previously seen streamer returns in the last week, with the actual outcome."""
    cutoff = last_week_start(fact).cast("date")
    daily_activity = materialize(
        fact.dropna(subset="user_id").groupBy("user_id", snapshot_date()).count()
    )
    history = daily_activity.filter(F.col("snapshot_date") < cutoff)
    train_df = materialize(
        _build_streamer_features(history, F.date_sub(cutoff, WEEK.days))
    )
    test_df = _build_streamer_features(daily_activity, cutoff)
    if train_df.isEmpty():
        model = None
        probability = F.lit(PRIOR_PROBABILITY)
    else:
        labelled = train_df.withColumn("label", F.col("returned").cast("double"))
        model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
            labelled
        )
        test_df = model.transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    columns = [
        "user_id",
        "active_days",
        "last_active_date",
        "returned",
        probability.alias("return_probability"),
    ]
    predictions = materialize(test_df.select(*columns))
    metrics = {
        "area_under_roc": area_under_roc(predictions, "return_probability", "returned")
    }
    return report_training_result("streamer returns", predictions, model, metrics)


def _build_streamer_features(daily_activity: DataFrame, cutoff: Column) -> DataFrame:
    """Build `features` from each streamer's activity before `cutoff` and label whether they `returned` since."""
    days_ago = F.col("days_ago")
    is_past = days_ago > 0
    active_days = F.count_if(is_past)
    recency = F.min(F.when(is_past, days_ago))
    tenure = F.max(days_ago)
    features = {
        "absence": F.log(recency),
        "active_share": F.try_divide(active_days, tenure),
        "recent_days": F.count_if(days_ago.between(1, WEEK.days)),
        "missed_broadcasts": F.log1p(
            (recency - 1) * active_days / (tenure - recency + WEEK.days)
        ),
        "daily_airtime": F.log(F.avg(F.when(is_past, F.col("count")))),
    }
    streamers = (
        daily_activity.withColumn("days_ago", F.datediff(cutoff, "snapshot_date"))
        .groupBy("user_id")
        .agg(
            active_days.alias("active_days"),
            F.date_sub(cutoff, recency).alias("last_active_date"),
            F.bool_or(~is_past).alias("returned"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("active_days > 0")
    )
    return (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(streamers)
        .drop(*features)
    )


def streamer_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previously seen streamer's probability of going live in the last week, and whether they did."""
    return forecast_returns(read_fact(spark, data_dir)).rows
