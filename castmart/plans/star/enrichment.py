"""Enrich snapshots with streamer and game attributes, using current values or point-in-time joins."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import date_of
from castmart.operators.joins import as_lookup, join_as_of
from castmart.plans.star.history import profile_observations
from castmart.plans.star.models import BY_SNAPSHOT_DATE, GAME_COLUMNS
from castmart.plans.star.staging import (
    SNAPSHOT_KEY,
    stage_games,
    stage_streams,
    stage_users,
)
from castmart.runtime import run_concurrently
from castmart.sources.dataset import read_fact, read_raw
from castmart.sources.warehouse import TableSpec, Warehouse

STAR_WIDE = TableSpec(
    "star_wide",
    """stream_snapshot_id string, snapshot_date date, snapshot_timestamp timestamp_ntz, stream_id string,
        user_id string, display_name string, account_created_at timestamp_ntz, game_id string, game_name string,
        box_art_url string, viewer_count bigint, language string""",
    BY_SNAPSHOT_DATE,
)


def denormalize_fact(
    fact: DataFrame, streamers: DataFrame, games: DataFrame
) -> DataFrame:
    """Join fact rows to their current streamer and game attributes, dropping rows that lack either match."""
    profiles = streamers.select(
        "user_id", "display_name", F.col("created_at").alias("account_created_at")
    )
    profiles, games = run_concurrently(
        fact.sparkSession,
        partial(as_lookup, profiles),
        partial(as_lookup, games.select(*GAME_COLUMNS)),
    )
    fact_with_date = fact.withColumn("snapshot_date", date_of("snapshot_timestamp"))
    return fact_with_date.join(profiles, "user_id").join(games, "game_id")


def join_profiles_as_of(snapshots: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Join each snapshot to the login and display name from the latest profile loaded at or before it."""
    profiles = profile_observations(raw_users, ["user_login", "display_name"])
    return join_as_of(
        snapshots, profiles, "user_id", "snapshot_timestamp", "loaded_at"
    ).select(
        *snapshots.columns,
        "user_login",
        "display_name",
        F.col("loaded_at").alias("profile_loaded_at"),
    )


def star_wide_export(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the fact table joined to both dimensions as one wide table, partitioned by day, and return it."""
    streamers = stage_users(
        read_raw(spark, data_dir, "users"), ["display_name", "created_at"]
    )
    games = stage_games(read_raw(spark, data_dir, "games"))
    export = (target or Warehouse.scratch(spark)).table(STAR_WIDE)
    export.replace(denormalize_fact(read_fact(spark, data_dir), streamers, games))
    return export.read()


def point_in_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged snapshot with the streamer's profile as of the snapshot time."""
    columns = ["user_id", "viewer_count"]
    staged = stage_streams(read_raw(spark, data_dir, "streams"), columns).dropna(
        subset=SNAPSHOT_KEY
    )
    return join_profiles_as_of(
        staged.select(*SNAPSHOT_KEY, *columns), read_raw(spark, data_dir, "users")
    )
