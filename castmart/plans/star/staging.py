"""Staging models that flatten, cast and deduplicate the raw files.

Each model accepts the payload columns to read, since column pruning reduces parsing and shuffle costs.
Staged rows keep `file_path` and `list_position`; the registered views drop them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.landing_paths import pull_time
from castmart.functions.text import render_template
from castmart.operators.ranking import keep_first
from castmart.sources.dataset import BY_LOAD_DATE, read_raw
from castmart.sources.feeds import (
    EXTRA_STREAM_FIELDS,
    GAME_FIELDS,
    STREAM_FIELDS,
    USER_FIELDS,
    flatten,
    last_listed_first,
    most_recent_first,
    select_fields,
)

SNAPSHOT_KEY = ["stream_id", "snapshot_timestamp"]

# Size in pixels of the game box art shown on dashboards.
BOX_ART_SIZE = {"width": "288", "height": "384"}


def stream_elements(
    raw: DataFrame, columns: Iterable[str] = STREAM_FIELDS, *, strict: bool = False
) -> DataFrame:
    """Flatten stream records without deduplicating, using the load time as the snapshot timestamp."""
    streams_df = flatten(
        raw,
        select_fields(STREAM_FIELDS | EXTRA_STREAM_FIELDS, "stream_id", *columns),
        strict=strict,
    )
    return streams_df.withColumnRenamed("loaded_at", "snapshot_timestamp")


def game_elements(raw: DataFrame, columns: Iterable[str] = GAME_FIELDS) -> DataFrame:
    """Flatten game records without deduplicating, and fill in the size placeholders in their box art URLs."""
    fields = select_fields(GAME_FIELDS, "game_id", *columns)
    games_df = flatten(raw, fields)
    if "box_art_url" not in fields:
        return games_df
    return games_df.withColumn(
        "box_art_url", render_template(F.col("box_art_url"), BOX_ART_SIZE)
    )


def stage_streams(
    raw: DataFrame, columns: Iterable[str] = STREAM_FIELDS, *, strict: bool = False
) -> DataFrame:
    """One row per stream and snapshot. A filter on `snapshot_timestamp` reaches the raw scan."""
    return keep_first(
        stream_elements(raw, columns, strict=strict), SNAPSHOT_KEY, last_listed_first()
    )


def stage_users(
    raw: DataFrame, columns: Iterable[str] = USER_FIELDS, *, strict: bool = False
) -> DataFrame:
    """Return the most recently loaded profile for each user, without combining fields across records."""
    users_df = flatten(
        raw, select_fields(USER_FIELDS, "user_id", *columns), strict=strict
    )
    return keep_first(users_df, ["user_id"], most_recent_first())


def stage_games(raw: DataFrame, columns: Iterable[str] = GAME_FIELDS) -> DataFrame:
    """Return the most recently loaded record for each game, without combining fields across records."""
    return keep_first(game_elements(raw, columns), ["game_id"], most_recent_first())


STAGING_MODELS = {"streams": stage_streams, "users": stage_users, "games": stage_games}


def with_pull_time(raw: DataFrame, output_col: str = "pulled_at") -> DataFrame:
    """Add the pull time parsed from `file_path`, dropping rows whose path doesn't end in a valid timestamp."""
    return raw.withColumn(output_col, pull_time(F.col("file_path"))).filter(
        F.col(output_col).isNotNull()
    )


def stage_streams_by_pull(
    raw: DataFrame, columns: Iterable[str] = STREAM_FIELDS
) -> DataFrame:
    """Return one row per stream and pull time, so late or repeated loads don't merge or duplicate snapshots."""
    streams_df = flatten(
        with_pull_time(raw, "extracted_at"),
        select_fields(STREAM_FIELDS, "stream_id", *columns),
    )
    return keep_first(
        streams_df.dropna(subset="stream_id"),
        ["stream_id", "extracted_at"],
        most_recent_first(),
    )


def register_view(staged_df: DataFrame, view_name: str) -> DataFrame:
    """Register a staging model as the temporary view `view_name`, and return the view's DataFrame."""
    view_df = staged_df.drop("file_path", "list_position", BY_LOAD_DATE.column)
    view_df.createOrReplaceTempView(view_name)
    return view_df


def stg_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view with one typed row per stream and snapshot."""
    return register_view(
        stage_streams(read_raw(spark, data_dir, "streams")), "stg_streams"
    )


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view with the latest profile for each user."""
    staged_df = stage_users(read_raw(spark, data_dir, "users"))
    return register_view(staged_df.select(*USER_FIELDS, "loaded_at"), "stg_users")


def stg_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view with the latest record for each game."""
    staged_df = stage_games(read_raw(spark, data_dir, "games"))
    return register_view(staged_df.select(*GAME_FIELDS, "loaded_at"), "stg_games")


def snapshots_by_pull_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streams staged by the pull time in the file name instead of the load time."""
    columns = ["user_id", "game_id", "viewer_count"]
    staged_df = stage_streams_by_pull(read_raw(spark, data_dir, "streams"), columns)
    return staged_df.select(
        "stream_id", "extracted_at", *columns, "list_position", "loaded_at"
    )
