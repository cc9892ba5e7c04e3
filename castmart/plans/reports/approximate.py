"""Approximate reports using sketches, which shuffle a few kilobytes per group instead of every distinct value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.text import language_label
from castmart.operators.merge import upsert
from castmart.plans.measures import filter_categorized, snapshot_date
from castmart.sources.dataset import read_fact
from castmart.sources.warehouse import Partitioning, TableSpec, Warehouse

# 2^13 HyperLogLog registers: at most 8 kB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13
# The percentile rank error is at most 1/1000 of a group's row count.
PERCENTILE_ACCURACY = 1000

DAILY_REACH = TableSpec(
    "game_daily_reach",
    "game_id string, snapshot_date date, streamers binary",
    Partitioning.by_day("snapshot_date", "snapshot_date"),
)


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def estimate_game_popularity(fact: DataFrame) -> DataFrame:
    """Compute each game's exact snapshot count and mean viewers, and approximate distinct streams and streamers."""
    return (
        filter_categorized(fact)
        .groupBy("game_id")
        .agg(
            F.count("*").alias("snapshot_count"),
            F.avg("viewer_count").alias("avg_viewers"),
            F.hll_sketch_estimate(distinct_sketch("stream_id")).alias("approx_streams"),
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_streamers"),
        )
    )


def estimate_viewer_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of viewer counts per day and language."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "viewer_count",
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        fact.dropna(subset="viewer_count")
        .groupBy(snapshot_date(), language_label(F.col("language")).alias("language"))
        .agg(
            F.count("*").alias("observations"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def store_daily_reach(fact: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a streamer sketch per game and day. `fact` must contain complete days; other days are unchanged."""
    by_game_and_date = filter_categorized(fact, "user_id").groupBy(
        "game_id", snapshot_date()
    )
    upsert(
        warehouse.table(DAILY_REACH),
        by_game_and_date.agg(distinct_sketch("user_id").alias("streamers")),
        ["game_id", "snapshot_date"],
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct streamers per game from `start_date` to `end_date`, inclusive."""
    return (
        sketches.filter(F.col("snapshot_date").between(start_date, end_date))
        .groupBy("game_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("streamers")).alias(
                "approx_streamers"
            )
        )
    )


def estimate_trailing_week_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct streamers for each stored game and date."""
    daily_estimate = F.when(
        F.col("days_later") == 0, F.hll_sketch_estimate("streamers")
    )
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "game_id", F.date_add("snapshot_date", "days_later").alias("snapshot_date")
        )
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.max(daily_estimate).alias("approx_daily_streamers"),
            F.hll_sketch_estimate(F.hll_union_agg("streamers")).alias(
                "approx_weekly_streamers"
            ),
        )
        .dropna(subset="approx_daily_streamers")
    )


def approx_popular_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report game popularity using approximate distinct counts."""
    return estimate_game_popularity(read_fact(spark, data_dir))


def approx_viewer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate viewer count percentiles per day and language."""
    return estimate_viewer_percentiles(read_fact(spark, data_dir))


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Store daily streamer sketches per game, then estimate trailing 7-day reach from the sketches alone."""
    warehouse = target or Warehouse.scratch(spark)
    store_daily_reach(read_fact(spark, data_dir), warehouse)
    return estimate_trailing_week_reach(warehouse.read(DAILY_REACH))
