"""Hourly viewer metrics per game, bucketed by pull time and updated from a stream of raw loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import HOUR, floor_time
from castmart.operators.joins import as_lookup
from castmart.plans.measures import filter_categorized
from castmart.plans.star.staging import stream_elements, with_pull_time
from castmart.sources.dataset import read_table
from castmart.sources.warehouse import BatchId, Partitioning, TableSpec, Warehouse
from castmart.streaming.runner import Job, replay

_BY_DAY = Partitioning.by_day("pull_date", "hour_start")
GAME_READINGS = TableSpec(
    "game_readings",
    "hour_start timestamp_ntz, game_id string, stream_id string, pulled_at timestamp_ntz, viewer_count bigint",
    _BY_DAY,
)
HOURLY_GAME_METRICS = TableSpec(
    "hourly_game_metrics",
    "hour_start timestamp_ntz, game_id string, readings bigint, total_viewers bigint, max_viewers bigint",
    _BY_DAY,
)


def update_hourly_metrics(raw: DataFrame, warehouse: Warehouse, batch: BatchId) -> None:
    """Append the batch's readings, then recompute only the affected hours from the readings table.

    Reloaded files produce duplicate readings and late files affect past hours, so totals can't simply be incremented.
    """
    readings_table = warehouse.table(GAME_READINGS)
    metrics_table = warehouse.table(HOURLY_GAME_METRICS)
    files = with_pull_time(raw).withColumn(
        "hour_start", floor_time(F.col("pulled_at"), HOUR)
    )
    affected_hours = as_lookup(files.select("hour_start").distinct())
    affected_days = metrics_table.partitions_of(affected_hours)
    if not affected_days:
        return
    new_readings = filter_categorized(
        stream_elements(files, ["game_id", "viewer_count"]), "stream_id", "viewer_count"
    )
    readings_table.append(new_readings, batch)
    recomputed_df = (
        readings_table.read(affected_days)
        .join(affected_hours, "hour_start", "left_semi")
        .groupBy("hour_start", "game_id", "stream_id", "pulled_at")
        .agg(F.max("viewer_count").alias("viewers"))
        .groupBy("hour_start", "game_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum("viewers").alias("total_viewers"),
            F.max("viewers").alias("max_viewers"),
        )
    )
    unchanged_df = (
        metrics_table.read(affected_days)
        .join(affected_hours, "hour_start", "left_anti")
        .drop("pull_date")
    )
    metrics_table.replace(unchanged_df.unionByName(recomputed_df), affected_days, batch)


HOURLY_METRICS_JOB = Job("hourly-metrics", "raw_streams", update_hourly_metrics)


def streaming_hourly_game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `raw_streams` as a stream and return hourly reading counts and viewer metrics per game."""
    warehouse = Warehouse.scratch(spark)
    replay(
        HOURLY_METRICS_JOB,
        read_table(spark, data_dir, "raw_streams"),
        "loaded_at",
        warehouse,
    )
    return warehouse.read(HOURLY_GAME_METRICS).drop("pull_date")
