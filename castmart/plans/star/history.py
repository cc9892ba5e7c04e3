"""SCD Type 2 dimensions: every version of a streamer profile or game, with its validity interval."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import date_of
from castmart.operators.batching import time_quantile_bucket
from castmart.operators.joins import union_all
from castmart.operators.merge import upsert
from castmart.operators.ordered import collapse_runs
from castmart.operators.ranking import keep_first
from castmart.plans.star.staging import game_elements, with_pull_time
from castmart.runtime import materialize
from castmart.sources.dataset import read_raw
from castmart.sources.feeds import (
    USER_FIELDS,
    flatten,
    last_listed_first,
    most_recent_first,
    select_fields,
)
from castmart.sources.warehouse import Partitioning, TableSpec, Warehouse

TRACKED_PROFILE_COLUMNS = [
    "user_login",
    "display_name",
    "description",
    "profile_image_url",
]
TRACKED_GAME_COLUMNS = ["game_name", "box_art_url"]

STREAMER_HISTORY = TableSpec(
    "dim_streamers_history",
    """user_id string, version_no int, user_login string, display_name string, description string,
        profile_image_url string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean""",
)
GAME_HISTORY = TableSpec(
    "dim_games_history",
    """game_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, game_name string, box_art_url string,
        is_current boolean""",
)
# Observations are stored too: when a file arrives late, versions alone don't show when the old values next appeared.
GAME_SIGHTINGS = TableSpec(
    "game_sightings",
    """game_id string, pulled_at timestamp_ntz, game_name string, box_art_url string,
        loaded_at timestamp_ntz, file_path string, list_position int""",
    Partitioning.by_day("pull_date", "pulled_at"),
)


def build_scd2_versions(
    observations: DataFrame, key_col: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build numbered SCD2 versions with contiguous validity intervals from one observation per key and timestamp.

    Any change in a tracked column starts a new version, including a reversion to earlier values. The
    input is scanned twice.
    """
    return collapse_runs(observations, [key_col], time_col, tracked_cols).select(
        key_col,
        F.col("run_no").alias("version_no"),
        *tracked_cols,
        F.col("first_seen").alias("valid_from"),
        F.col("next_run_at").alias("valid_to"),
        F.col("next_run_at").isNull().alias("is_current"),
    )


def profile_observations(raw_users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one profile record per `user_id` and `loaded_at`, dropping rows where either is null."""
    key_cols = ["user_id", "loaded_at"]
    profiles_df = flatten(
        raw_users, select_fields(USER_FIELDS, "user_id", *columns)
    ).dropna(subset=key_cols)
    return keep_first(profiles_df, key_cols, last_listed_first()).select(
        *key_cols, *columns
    )


def rebuild_streamer_history(raw_users: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the streamer profile history from all loads, ordered by load time."""
    observations = materialize(profile_observations(raw_users, TRACKED_PROFILE_COLUMNS))
    warehouse.table(STREAMER_HISTORY).replace(
        build_scd2_versions(
            observations, "user_id", "loaded_at", TRACKED_PROFILE_COLUMNS
        )
    )


def merge_game_history(increment: DataFrame, warehouse: Warehouse) -> None:
    """Merge a batch of raw game loads into the history, which is versioned by pull time.

    Versions that started before the date of the batch's earliest pull are retained. Later ones are recomputed
    from the observations since that date, so a late-arriving file can split or shift them. The merge is
    idempotent, and batches may arrive in any order.
    """
    observation_table = warehouse.table(GAME_SIGHTINGS)
    history_table = warehouse.table(GAME_HISTORY)
    key_cols = ["game_id", "pulled_at"]
    deduplicate = partial(keep_first, keys=key_cols, order=most_recent_first())
    incoming_df = game_elements(with_pull_time(increment)).dropna(subset="game_id")
    added_parts, _ = upsert(
        observation_table, deduplicate(incoming_df), key_cols, resolve=deduplicate
    )
    if not added_parts:
        return
    cutoff = F.lit(min(part.partition for part in added_parts)).cast("date")
    recent_df = observation_table.read().filter(F.col("pull_date") >= cutoff)
    prior_df = (
        history_table.read()
        .filter(date_of("valid_from") < cutoff)
        .withColumnRenamed("valid_from", "pulled_at")
    )
    observations = union_all(
        df.select(*key_cols, *TRACKED_GAME_COLUMNS) for df in (prior_df, recent_df)
    )
    history_table.replace(
        build_scd2_versions(observations, *key_cols, TRACKED_GAME_COLUMNS)
    )


def streamer_history_scd2(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build and return the SCD2 history of streamer profiles from all loads."""
    warehouse = target or Warehouse.scratch(spark)
    rebuild_streamer_history(read_raw(spark, data_dir, "users"), warehouse)
    return warehouse.read(STREAMER_HISTORY)


def game_history_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Build and return the SCD2 history of games by merging the loads in incremental batches."""
    raw = read_raw(spark, data_dir, "games")
    warehouse = target or Warehouse.scratch(spark)
    batch_col = time_quantile_bucket(raw, "loaded_at", num_batches)
    for batch_index in range(num_batches):
        merge_game_history(raw.filter(batch_col == batch_index), warehouse)
    return warehouse.read(GAME_HISTORY)
