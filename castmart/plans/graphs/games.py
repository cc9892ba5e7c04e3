"""Game similarity, communities and PageRank, based on shared streamers and game switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.operators.components import with_components
from castmart.operators.pagerank import page_rank
from castmart.operators.similarity import find_nearest_items
from castmart.plans.measures import filter_categorized
from castmart.plans.reports.broadcasts import with_previous_game
from castmart.runtime import materialize
from castmart.sources.dataset import read_fact


def game_memberships(fact: DataFrame) -> DataFrame:
    """Materialize the distinct (game, streamer) pairs as `item` and `member`."""
    return materialize(
        filter_categorized(fact, "user_id")
        .select("game_id", "user_id")
        .toDF("item", "member")
        .distinct()
    )


def find_similar_games(fact: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most similar games for each game, by the Jaccard index of their streamer sets."""
    return find_nearest_items(game_memberships(fact), k).select(
        F.col("item").alias("game_id"),
        "place",
        F.col("other").alias("other_game_id"),
        F.col("shared").alias("shared_streamers"),
        "jaccard",
    )


def find_game_communities(fact: DataFrame) -> DataFrame:
    """Link each game to its nearest neighbour and label the connected components as communities."""
    memberships = game_memberships(fact)
    edges = materialize(
        find_nearest_items(memberships, 1)
        .select("item", "other")
        .toDF("game_id", "nearest_game_id")
    )
    games = (
        memberships.select(F.col("item").alias("game_id"))
        .distinct()
        .join(edges, "game_id", "left")
    )
    return with_components(games, "game_id", edges).withColumnsRenamed(
        {"component_id": "community_id", "component_size": "community_size"}
    )


def rank_games_by_inflow(fact: DataFrame) -> DataFrame:
    """Return each game's PageRank in the game-switch graph, with its incoming and outgoing switch counts."""
    transitions = materialize(
        with_previous_game(fact)
        .groupBy(
            F.col("previous.game_id").alias("source"), F.col("game_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    switches = transitions.filter("source <> target")
    scores = page_rank(
        transitions.select(F.col("target").alias("node")).distinct(), switches
    )
    for node_col, count_col in (("target", "switches_in"), ("source", "switches_out")):
        totals = switches.groupBy(F.col(node_col).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        scores = scores.join(totals, "node", "left")
    return scores.fillna(0).select(
        F.col("node").alias("game_id"), "switches_in", "switches_out", "score"
    )


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar games for each game."""
    return find_similar_games(read_fact(spark, data_dir))


def game_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of games that share streamers."""
    return find_game_communities(read_fact(spark, data_dir))


def game_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games by PageRank, based on how often broadcasts switch to them directly or via other games."""
    return rank_games_by_inflow(read_fact(spark, data_dir))
