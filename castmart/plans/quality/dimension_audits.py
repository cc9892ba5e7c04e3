"""Compare the dimensions with the current data from the lookup endpoints.

Users and games are looked up only while a live stream references them, so the dimensions keep stale names
for offline streamers and never capture closed accounts or retired games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.text import render_template
from castmart.operators.joins import union_all
from castmart.plans.star.history import TRACKED_PROFILE_COLUMNS
from castmart.plans.star.models import DIM_GAMES, DIM_STREAMERS
from castmart.plans.star.staging import BOX_ART_SIZE, stage_games, stage_users
from castmart.sources.dataset import read_raw, read_table


def find_outdated_records(staged: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Find staged records that are missing from `current` (`gone`) or differ in any of its columns (`changed`)."""
    compare_columns = [column for column in current.columns if column != key]
    changed_columns = [
        F.when(~F.col(column).eqNullSafe(F.col(f"current.{column}")), column)
        for column in compare_columns
    ]
    is_deleted = F.col("current").isNull()
    return (
        staged.dropna(subset=key)
        .join(
            current.select(key, F.struct(*compare_columns).alias("current")),
            key,
            "left",
        )
        .select(
            F.col(key).alias("record_id"),
            F.when(is_deleted, "gone").otherwise("changed").alias("problem"),
            F.when(~is_deleted, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            "loaded_at",
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def outdated_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List streamers and games whose latest loaded record is stale and should be looked up again."""
    directory = read_table(spark, data_dir, "user_directory").withColumnRenamed(
        "login", "user_login"
    )
    catalog = read_table(spark, data_dir, "game_catalog")
    outdated_by_dimension = {
        DIM_STREAMERS.name: find_outdated_records(
            stage_users(read_raw(spark, data_dir, "users"), TRACKED_PROFILE_COLUMNS),
            directory.select("user_id", *TRACKED_PROFILE_COLUMNS),
            "user_id",
        ),
        DIM_GAMES.name: find_outdated_records(
            stage_games(read_raw(spark, data_dir, "games")),
            catalog.withColumn(
                "box_art_url", render_template(F.col("box_art_url"), BOX_ART_SIZE)
            ),
            "game_id",
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("dimension"), "*")
        for name, df in outdated_by_dimension.items()
    )
