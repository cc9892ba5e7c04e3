"""Clusters streamers by audience size, regularity and daily airtime."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.plans.learning.evaluation import TrainingResult, report_training_result
from castmart.plans.measures import snapshot_date
from castmart.runtime import aggregate_value, materialize
from castmart.sources.dataset import read_fact


def segment_streamers(
    fact: DataFrame, num_segments: int = 5, seed: int = 7
) -> TrainingResult:
    """Assign each streamer to a k-means segment using three log-scaled, standardized features.

    The metrics give each segment's size and centroid, in the features' original units.
    """
    streamers = materialize(
        fact.filter(F.col("user_id").isNotNull() & (F.col("viewer_count") >= 0))
        .select("user_id", "viewer_count", snapshot_date())
        .groupBy("user_id")
        .agg(
            F.avg("viewer_count").alias("avg_viewers"),
            F.count_distinct("snapshot_date").alias("active_days"),
            (F.count("*") / F.count_distinct("snapshot_date")).alias(
                "snapshots_per_day"
            ),
        )
    )
    audience, regularity, airtime = features = [
        F.log1p("avg_viewers"),
        F.log("active_days"),
        F.log("snapshots_per_day"),
    ]
    if scaled_features := _standardize_features(streamers, features):
        train_df = streamers.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(train_df)
        assignments = model.transform(train_df).drop("features")
    else:
        model = None
        assignments = streamers.withColumn("segment", F.lit(0))
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("streamers"),
        F.expm1(F.avg(audience)).alias("avg_viewers"),
        F.exp(F.avg(regularity)).alias("active_days"),
        F.exp(F.avg(airtime)).alias("snapshots_per_day"),
    )
    metrics = {
        "segments": [centroid.asDict() for centroid in sorted(centroids.collect())]
    }
    return report_training_result("streamer segments", assignments, model, metrics)


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over `df`, dropping constant ones."""
    moments = aggregate_value(
        df,
        F.array(
            *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
        ),
    )
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if (stddev or 0) > 1e-12
    ]


def streamer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streamer's features and their assignment to one of five segments."""
    return segment_streamers(read_fact(spark, data_dir)).rows
