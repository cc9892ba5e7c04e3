"""Predicts the game from a stream's title, to suggest categories for uncategorized streams.

The model is a table of weights per term and game. It is applied with a join, so neither the
vocabulary nor the set of games has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.text import distinct_terms, is_non_empty
from castmart.operators.joins import as_lookup
from castmart.operators.ranking import keep_first
from castmart.plans.learning.evaluation import TrainingResult, report_training_result
from castmart.plans.measures import last_week_start
from castmart.runtime import aggregate_value, materialize
from castmart.sources.dataset import read_fact

# Drop a term-game pair if the game accounts for less than this share of the titles containing the term.
MIN_TERM_SHARE = 0.02
# Downweights terms that appear in very few titles.
SHRINKAGE = 2


def learn_term_weights(
    titles: DataFrame, min_share: float = MIN_TERM_SHARE
) -> DataFrame:
    """Compute the `weight` of each `term` for each game from distinct (`stream_title`, `game_id`) rows.

    The weight is the squared share of the term's titles that belong to the game, so one discriminative
    term outweighs several ambiguous ones.
    """
    counts = titles.select(
        "game_id", F.explode(distinct_terms(F.col("stream_title"))).alias("term")
    )
    counts = counts.groupBy("term", "game_id").count()
    return (
        counts.join(counts.groupBy("term").agg(F.sum("count").alias("titles")), "term")
        .filter(F.col("count") >= min_share * F.col("titles"))
        .select(
            "term",
            "game_id",
            F.pow(F.col("count") / (F.col("titles") + SHRINKAGE), 2).alias("weight"),
        )
    )


def predict_games(titles: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `predicted_game_id` for each distinct `stream_title` with a term in the model's vocabulary."""
    # Titles can be very long, so key the exploded terms by a hash instead of the full title.
    titles = titles.select(
        "stream_title", F.unhex(F.md5("stream_title")).alias("digest")
    ).distinct()
    scores = (
        titles.select(
            "digest", F.explode(distinct_terms(F.col("stream_title"))).alias("term")
        )
        .join(weights, "term")
        .groupBy("digest", "game_id")
        # Sum as integers so that floating-point summation order can't affect tie-breaking.
        .agg(F.sum((F.col("weight") * 1e9).cast("bigint")).alias("score"))
    )
    top_games = keep_first(scores, ["digest"], [F.desc("score"), F.asc("game_id")])
    return titles.join(top_games, "digest").select(
        "stream_title", F.col("game_id").alias("predicted_game_id")
    )


def classify_titles(
    fact: DataFrame, min_share: float = MIN_TERM_SHARE
) -> TrainingResult:
    """Train on data before the last week and predict a game for each distinct title-game pair in that week.

    A title with no known terms falls back to the majority class, the game with the most training rows. The
    metrics are the accuracies of the model and the majority-class baseline on the categorized rows.
    """
    in_last_week = (F.col("snapshot_timestamp") >= last_week_start(fact)).alias(
        "in_last_week"
    )
    titles = materialize(
        fact.dropna(subset=["stream_title", "game_id"])
        .groupBy("stream_title", "game_id", in_last_week)
        .count()
    )
    train_df = titles.filter(~F.col("in_last_week") & is_non_empty("game_id"))
    rows_per_game = train_df.groupBy("game_id").agg(F.sum("count").alias("rows"))
    majority_class = F.lit(
        aggregate_value(
            rows_per_game, F.min(F.struct(-F.col("rows"), "game_id"))["game_id"]
        )
    )
    test_df = titles.filter("in_last_week")
    weights = as_lookup(learn_term_weights(train_df, min_share))
    predictions = materialize(
        test_df.join(predict_games(test_df, weights), "stream_title", "left").select(
            "stream_title",
            "game_id",
            F.coalesce("predicted_game_id", majority_class).alias("predicted_game_id"),
        )
    )
    accuracies = predictions.filter(is_non_empty("game_id")).agg(
        F.avg((F.col("game_id") == F.col("predicted_game_id")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("game_id") == majority_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return report_training_result(
        "game from title", predictions, weights, accuracies.collect()[0].asDict()
    )


def game_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual game for every title in the last week."""
    return classify_titles(read_fact(spark, data_dir)).rows
