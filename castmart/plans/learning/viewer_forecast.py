"""Forecasts a live broadcast's viewer count at its next snapshot.

A linear model predicts the change in log viewers from lagged changes and the broadcast's age: new
broadcasts ramp up, and jumps partly revert, especially for smaller, noisier audiences.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import seconds_between
from castmart.operators.ordered import with_previous_rows
from castmart.plans.learning.evaluation import TrainingResult, report_training_result
from castmart.plans.measures import last_week_start
from castmart.runtime import staged
from castmart.sources.dataset import read_fact

RAMP_UP_MINUTES = (15, 60)
# Caps the predicted log change so that a model fitted on very few rows can't extrapolate to infinity.
MAX_LOG_STEP = 5.0


def forecast_next_viewers(
    fact: DataFrame, max_log_step: float = MAX_LOG_STEP
) -> TrainingResult:
    """Train on data before the last week and forecast each snapshot in that week except a broadcast's first.

    The metrics are the root mean squared log errors (RMSLE) of the model and of a last-value baseline.
    """
    features = _feature_columns()
    in_last_week = F.col("snapshot_timestamp") >= last_week_start(fact)
    snapshots = fact.filter(
        F.col("stream_id").isNotNull() & (F.col("viewer_count") >= 0)
    ).select(
        "stream_id",
        "snapshot_timestamp",
        F.col("viewer_count").alias("viewers"),
        seconds_between(F.col("started_at_timestamp"), F.col("snapshot_timestamp"))
        .cast("double")
        .alias("age"),
    )
    features_df = staged(
        with_previous_rows(
            snapshots, ["stream_id"], "snapshot_timestamp", ["viewers", "age"], depth=3
        )
        .filter(F.col("previous").isNotNull())
        .select(
            "stream_id",
            "snapshot_timestamp",
            F.col("previous.viewers").alias("previous_viewers"),
            F.col("viewers").alias("actual_viewers"),
            *(F.zeroifnull(feature).alias(name) for name, feature in features.items()),
        ),
        "viewer-steps",
    )
    log_previous = F.log1p("previous_viewers")
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    train_df = features_df.filter(~in_last_week).withColumn(
        "label", F.log1p("actual_viewers") - log_previous
    )
    test_df = features_df.filter(in_last_week)
    if train_df.isEmpty():
        model = None
        forecast = F.col("previous_viewers").cast("double")
    else:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        test_df = model.transform(test_df)
        log_step = F.least(F.col("prediction"), F.lit(max_log_step))
        forecast = F.greatest(F.expm1(log_previous + log_step), F.lit(0.0))
    predictions = test_df.select(
        "stream_id",
        "snapshot_timestamp",
        "previous_viewers",
        "actual_viewers",
        forecast.alias("predicted_viewers"),
    )
    errors = predictions.agg(
        _rmsle("predicted_viewers").alias("model_error"),
        _rmsle("previous_viewers").alias("baseline_error"),
    )
    return report_training_result(
        "next snapshot viewers", predictions, model, errors.collect()[0].asDict()
    )


def _feature_columns() -> dict[str, Column]:
    """Build the feature expressions. None uses the current snapshot's viewer count, to avoid target leakage."""
    lag_1, lag_2, lag_3 = (
        F.log1p(f"{lag_col}.viewers")
        for lag_col in ("previous", "previous_2", "previous_3")
    )
    noise = F.exp(-lag_1 / 2)

    def remaining_ramp_up(age_col: str, minutes: int) -> Column:
        return F.exp(-F.when(F.col(age_col) >= 0, F.col(age_col)) / (60 * minutes))

    return {
        "level": lag_1,
        "noise": noise,
        "last_step": lag_1 - lag_2,
        "last_step_noise": (lag_1 - lag_2) * noise,
        "earlier_step": lag_2 - lag_3,
        "earlier_step_noise": (lag_2 - lag_3) * noise,
        "is_second_reading": lag_2.isNull().cast("double"),
        "is_early_reading": lag_3.isNull().cast("double"),
        **{
            f"ramp_up_{minutes}": remaining_ramp_up("previous.age", minutes)
            - remaining_ramp_up("age", minutes)
            for minutes in RAMP_UP_MINUTES
        },
    }


def _rmsle(prediction_col: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.log1p(prediction_col) - F.log1p("actual_viewers"), 2)))


def next_snapshot_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual viewer counts for each snapshot in the last week."""
    return forecast_next_viewers(read_fact(spark, data_dir)).rows
