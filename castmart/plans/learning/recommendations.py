"""Recommends games a streamer hasn't streamed yet, using item-based collaborative filtering.

Each game in a streamer's history adds to the scores of its nearest neighbours, by the fraction of its streamers
who also stream the neighbour. If this yields too few new games, the list falls back to the most popular ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.operators.joins import as_lookup
from castmart.operators.ranking import top_n_per_group
from castmart.operators.similarity import find_nearest_items
from castmart.plans.graphs.games import game_memberships
from castmart.plans.learning.evaluation import TrainingResult, report_training_result
from castmart.plans.measures import last_week_start
from castmart.runtime import run_concurrently, materialize
from castmart.sources.dataset import read_fact

# The k of the k-nearest-neighbour model. The neighbour search is exact and covers all games.
NUM_NEIGHBOURS = 20
# Downweights games with very few streamers, whose overlap fractions are mostly noise.
SHRINKAGE = 5

_USER_GAME_KEYS = ["user_id", "game_id"]


def recommend_games(
    fact: DataFrame, top_n: int = 5, num_neighbours: int = NUM_NEIGHBOURS
) -> TrainingResult:
    """Train on data before the last week and recommend `top_n` games to each streamer in the training set.

    The metrics are hit rates for the model and a popularity baseline: among those streamers who tried
    a new game in the last week, the fraction who tried a recommended one.
    """
    spark = fact.sparkSession
    in_last_week = F.col("snapshot_timestamp") >= last_week_start(fact)
    train_df, test_df = run_concurrently(
        spark,
        partial(game_memberships, fact.filter(~in_last_week)),
        partial(game_memberships, fact.filter(in_last_week)),
    )
    history = train_df.toDF("game_id", "user_id")
    popular, neighbour_scores = run_concurrently(
        spark,
        lambda: materialize(recommend_popular_games(history, top_n)),
        lambda: as_lookup(_compute_neighbour_scores(train_df, num_neighbours)),
    )
    candidates = (
        history.toDF("item", "user_id")
        .join(neighbour_scores, "item")
        .select(*_USER_GAME_KEYS, "score")
    )
    # Popularity scores are below any neighbour score, so they only order the fallbacks and break ties.
    fallbacks = popular.select(
        *_USER_GAME_KEYS, (1e-12 / F.col("popularity")).alias("score")
    )
    scored = (
        candidates.unionByName(fallbacks)
        .groupBy(*_USER_GAME_KEYS)
        .agg(F.sum(F.col("score").cast("decimal(28,20)")).cast("double").alias("score"))
        .join(history, _USER_GAME_KEYS, "left_anti")
    )
    ranked = top_n_per_group(
        scored, ["user_id"], [F.desc("score"), F.asc("game_id")], top_n
    )
    recommendations = materialize(ranked.select("user_id", "place", "game_id", "score"))
    new_user_games = test_df.toDF("game_id", "user_id").join(
        history, _USER_GAME_KEYS, "left_anti"
    )
    ground_truth = new_user_games.join(
        history.select("user_id").distinct(), "user_id", "left_semi"
    )
    return report_training_result(
        "game recommendations",
        recommendations,
        neighbour_scores,
        _compute_hit_rates(ground_truth, model=recommendations, baseline=popular),
    )


def recommend_popular_games(history: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` games by streamer count that each streamer hasn't streamed yet.

    For a streamer with n games in their history, only the first n + `top_n` ranks need to be considered.
    """
    # One row per game, so this unpartitioned window is no larger than the catalog.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "game_id"))
    game_ranks = (
        history.groupBy("game_id").count().select("game_id", rank.alias("popularity"))
    )
    candidate_ranks = F.explode(
        F.sequence(F.lit(1), (F.col("count") + top_n).cast("int"))
    )
    candidates = (
        history.groupBy("user_id")
        .count()
        .select("user_id", candidate_ranks.alias("popularity"))
    )
    unseen = candidates.join(as_lookup(game_ranks), "popularity").join(
        history, _USER_GAME_KEYS, "left_anti"
    )
    return top_n_per_group(unseen, ["user_id"], ["popularity"], top_n).select(
        *_USER_GAME_KEYS, "popularity"
    )


def _compute_neighbour_scores(memberships: DataFrame, num_neighbours: int) -> DataFrame:
    similarity = F.col("shared") / (F.col("item_size") + SHRINKAGE)
    neighbours = find_nearest_items(memberships, num_neighbours, by="shared")
    return neighbours.select(
        "item", F.col("other").alias("game_id"), similarity.alias("score")
    )


def _compute_hit_rates(
    ground_truth: DataFrame, **recommendations: DataFrame
) -> dict[str, float | int | None]:
    for name, recommended in recommendations.items():
        ground_truth = ground_truth.join(
            recommended.select(*_USER_GAME_KEYS, F.lit(1).alias(name)),
            _USER_GAME_KEYS,
            "left",
        )
    user_hits = ground_truth.groupBy("user_id").agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in recommendations)
    )
    hit_rates = user_hits.agg(
        F.count("*").alias("testable_streamers"),
        *(F.avg(name).alias(f"{name}_hit_rate") for name in recommendations),
    )
    return hit_rates.collect()[0].asDict()


def game_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new games to every streamer seen before the last week."""
    return recommend_games(read_fact(spark, data_dir)).rows
