"""Pre-aggregated tables that dashboards read instead of the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import time_literal
from castmart.functions.numbers import sum_or_zero
from castmart.plans.measures import snapshot_date
from castmart.plans.star.fact import filter_loads_after
from castmart.plans.star.models import BY_SNAPSHOT_DATE
from castmart.plans.star.staging import SNAPSHOT_KEY, stage_streams
from castmart.runtime import aggregate_value, run_concurrently, materialize
from castmart.sources.dataset import read_fact, read_raw
from castmart.sources.warehouse import Partitioning, Table, TableSpec, Warehouse

GAME_SNAPSHOT_METRICS = TableSpec(
    "game_snapshot_metrics",
    """snapshot_timestamp timestamp_ntz, game_id string, stream_count bigint, measured_streams bigint,
        total_viewers bigint, avg_viewers double, max_viewers bigint""",
    BY_SNAPSHOT_DATE,
)
STREAMER_DAILY_METRICS = TableSpec(
    "streamer_daily_metrics",
    """user_id string, snapshot_date date, snapshot_count bigint, broadcasts bigint, total_viewers bigint,
        peak_viewers bigint, avg_viewers double, fact_built_at timestamp_ntz""",
    Partitioning.by_day("snapshot_date", "snapshot_date"),
)
DASHBOARD_CUBE = TableSpec(
    "dashboard_cube",
    """rollup_level int, snapshot_date date, game_id string, language string, snapshot_count bigint,
        total_viewers bigint, unique_streams bigint, unique_streamers bigint""",
)


def aggregate_game_snapshot_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate streams and viewers per snapshot and game; the counts and sums are additive."""
    return fact.groupBy("snapshot_timestamp", "game_id").agg(
        F.count("*").alias("stream_count"),
        F.count("viewer_count").alias("measured_streams"),
        sum_or_zero("viewer_count").alias("total_viewers"),
        F.avg("viewer_count").alias("avg_viewers"),
        F.max("viewer_count").alias("max_viewers"),
    )


def aggregate_streamer_daily_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate airtime and viewers per streamer and day, skipping rows with a null user ID or viewer count."""
    return (
        fact.dropna(subset=["user_id", "viewer_count"])
        .groupBy("user_id", snapshot_date())
        .agg(
            F.count("*").alias("snapshot_count"),
            F.count_distinct("stream_id").alias("broadcasts"),
            F.sum("viewer_count").alias("total_viewers"),
            F.max("viewer_count").alias("peak_viewers"),
            F.max("built_at").alias("fact_built_at"),
        )
        .withColumn("avg_viewers", F.col("total_viewers") / F.col("snapshot_count"))
    )


def refresh_streamer_daily_metrics(
    fact: DataFrame, raw_streams: DataFrame, warehouse: Warehouse
) -> None:
    """Incrementally refresh the daily streamer metrics from the fact table and any newer raw loads.

    A missing table is first built from the fact table. Distinct stream counts aren't additive, so partitions
    with new loads, or with fact rows built since the last refresh, are recomputed and overwritten. Other
    partitions are unchanged, and the refresh is idempotent.
    """
    metrics = warehouse.table(STREAMER_DAILY_METRICS)
    new_snapshots, stale_dates = run_concurrently(
        warehouse.spark,
        partial(_stage_new_snapshots, fact, raw_streams),
        partial(_find_stale_dates, fact, metrics),
    )
    if dates := sorted({*stale_dates, *metrics.partitions_of(new_snapshots)}):
        recent = fact.filter(
            F.col("snapshot_timestamp") >= F.lit(dates[0]).cast("timestamp_ntz")
        )
        observations = recent.filter(snapshot_date().isin(dates)).unionByName(
            new_snapshots, allowMissingColumns=True
        )
        metrics.replace(aggregate_streamer_daily_metrics(observations), dates)


def _stage_new_snapshots(fact: DataFrame, raw_streams: DataFrame) -> DataFrame:
    columns = ["user_id", "viewer_count"]
    staged = stage_streams(
        filter_loads_after(
            raw_streams, aggregate_value(fact, F.max("snapshot_timestamp"))
        ),
        columns,
    )
    return materialize(staged.select(*SNAPSHOT_KEY, *columns, snapshot_date()).dropna())


def _find_stale_dates(fact: DataFrame, metrics: Table) -> list[str]:
    """Return the dates whose fact rows changed since the last refresh. If `metrics` is empty, populate it instead."""
    if not metrics.parts():
        metrics.replace(aggregate_streamer_daily_metrics(fact))
        return []
    watermark = time_literal(aggregate_value(metrics.read(), F.max("fact_built_at")))
    changed_rows = fact.filter(watermark.isNull() | (F.col("built_at") > watermark))
    return metrics.partitions_of(changed_rows.select(snapshot_date()))


def build_cube(fact: DataFrame) -> DataFrame:
    """Compute viewer totals and exact distinct counts for every grouping set of day, game and language.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for day, 2 for game and 1 for language. Snapshots
    are pre-aggregated per stream before the cube's eightfold expansion. Distinct counts are shuffled by
    ID, so even the grand total doesn't collect all IDs in a single task.
    """
    dimensions = ["snapshot_date", "game_id", "language"]
    per_stream = fact.groupBy(
        snapshot_date(), *dimensions[1:], "stream_id", "user_id"
    ).agg(F.count("*").alias("snapshots"), F.sum("viewer_count").alias("viewers"))
    return per_stream.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("snapshots").alias("snapshot_count"),
        sum_or_zero("viewers").alias("total_viewers"),
        F.count_distinct("stream_id").alias("unique_streams"),
        F.count_distinct("user_id").alias("unique_streamers"),
    )


def game_snapshot_metrics(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the table of streams and viewers per snapshot and game, and return it."""
    metrics = (target or Warehouse.scratch(spark)).table(GAME_SNAPSHOT_METRICS)
    metrics.replace(aggregate_game_snapshot_metrics(read_fact(spark, data_dir)))
    return metrics.read().drop("snapshot_date")


def streamer_daily_metrics_refresh(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the daily streamer metrics from the fact table, merge in newer raw loads, and return the result."""
    warehouse = target or Warehouse.scratch(spark)
    refresh_streamer_daily_metrics(
        read_fact(spark, data_dir), read_raw(spark, data_dir, "streams"), warehouse
    )
    return warehouse.read(STREAMER_DAILY_METRICS).drop("fact_built_at")


def dashboard_cube(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Write the cube over day, game and language, and return it."""
    cube = (target or Warehouse.scratch(spark)).table(DASHBOARD_CUBE)
    cube.replace(build_cube(read_fact(spark, data_dir)))
    return cube.read()
