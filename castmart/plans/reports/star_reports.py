"""The two standard reports that join the fact table to its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.operators.joins import as_lookup
from castmart.operators.ranking import top_n_overall
from castmart.plans.star.staging import stage_games, stage_users
from castmart.sources.dataset import read_fact, read_raw


def rank_streamers_by_viewers(
    fact: DataFrame, streamers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top display names by viewers summed over all snapshots, combining streamers that share a name.

    The fact table is pre-aggregated to one row per streamer before the dimension join.
    """
    per_streamer = fact.groupBy("user_id").agg(
        F.sum("viewer_count").alias("viewers"), F.count("*").alias("snapshots")
    )
    per_name = (
        per_streamer.join(streamers.select("user_id", "display_name"), "user_id")
        .groupBy("display_name")
        .agg(
            F.sum("viewers").alias("total_viewers"),
            F.sum("snapshots").alias("snapshot_count"),
        )
        .dropna(subset="total_viewers")
    )
    ranked = top_n_overall(
        per_name, [F.desc("total_viewers"), F.asc_nulls_last("display_name")], top_n
    )
    return ranked.select("place", *per_name.columns)


def rank_games_by_streams(
    fact: DataFrame, games: DataFrame, streamers: DataFrame | None = None
) -> DataFrame:
    """Rank game names by distinct stream count, with average viewers.

    If `streamers` is given, only their streams are included and the report adds a distinct streamer count per
    game. The fact table is pre-aggregated to one row per game and stream before the dimension joins.
    """
    distinct_columns = {"unique_streams": "stream_id"} | (
        {} if streamers is None else {"streamers": "user_id"}
    )
    per_stream = fact.groupBy("game_id", *distinct_columns.values()).agg(
        F.sum("viewer_count").alias("viewers"),
        F.count("viewer_count").alias("readings"),
    )
    if streamers is not None:
        per_stream = per_stream.join(streamers.select("user_id"), "user_id")
    return (
        per_stream.join(as_lookup(games.select("game_id", "game_name")), "game_id")
        .groupBy("game_name")
        .agg(
            *(
                F.count_distinct(column).alias(name)
                for name, column in distinct_columns.items()
            ),
            F.try_divide(F.sum("viewers"), F.sum("readings")).alias("avg_viewers"),
        )
        .orderBy(F.desc("unique_streams"))
    )


def top_streamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten streamer names by total viewers."""
    streamers = stage_users(read_raw(spark, data_dir, "users"), ["display_name"])
    return rank_streamers_by_viewers(read_fact(spark, data_dir), streamers)


def popular_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all games ordered by distinct stream count, with average viewers."""
    games = stage_games(read_raw(spark, data_dir, "games"), ["game_name"])
    return rank_games_by_streams(read_fact(spark, data_dir), games).drop("streamers")
