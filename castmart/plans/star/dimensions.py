"""SCD Type 1 dimensions: one row per streamer or game, with no history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmart.functions.clock import utc_now
from castmart.plans.star.models import (
    DIM_GAMES,
    DIM_STREAMERS,
    GAME_COLUMNS,
    STREAMER_COLUMNS,
)
from castmart.plans.star.staging import stage_games, stage_users
from castmart.sources.dataset import read_raw
from castmart.sources.warehouse import BatchId, Table, Warehouse


def to_dimension_rows(staged: DataFrame) -> DataFrame:
    """Rename the staged `loaded_at` to `source_loaded_at` and set `loaded_at` to the current build time."""
    return staged.withColumnRenamed("loaded_at", "source_loaded_at").withColumn(
        "loaded_at", utc_now()
    )


def rebuild_dimension(staged: DataFrame, dimension: Table) -> None:
    """Overwrite the dimension with the staged rows. On failure, the previous version stays readable."""
    dimension.replace(to_dimension_rows(staged))


def merge_into_dimension(
    staged: DataFrame, dimension: Table, batch: BatchId | None = None
) -> None:
    """Upsert one staged row per key; an older record never replaces a newer one.

    Only the staged rows are written. They are merged on read until the table is compacted.
    """
    dimension.append(to_dimension_rows(staged), batch)


def dim_streamers(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the streamer dimension from each user's latest profile, and return it."""
    dimension = (target or Warehouse.scratch(spark)).table(DIM_STREAMERS)
    rebuild_dimension(
        stage_users(read_raw(spark, data_dir, "users"), STREAMER_COLUMNS), dimension
    )
    return dimension.read().select(*STREAMER_COLUMNS)


def dim_games(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the game dimension from each game's latest record, and return it."""
    dimension = (target or Warehouse.scratch(spark)).table(DIM_GAMES)
    rebuild_dimension(stage_games(read_raw(spark, data_dir, "games")), dimension)
    return dimension.read().select(*GAME_COLUMNS)
