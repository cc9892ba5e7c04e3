"""Detect data loss in the 15-minute schedule: missed pulls and snapshots skipped by every build."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.clock import ceil_time, floor_time, count_whole_intervals
from castmart.functions.landing_paths import parse_collector, parse_feed
from castmart.plans.star.staging import SNAPSHOT_KEY, stream_elements, with_pull_time
from castmart.sources.dataset import read_raw, read_table
from castmart.sources.feeds import PULL_INTERVAL


def find_pull_gaps(
    raw_streams: DataFrame, interval: timedelta = PULL_INTERVAL
) -> DataFrame:
    """Find runs of schedule slots with no streams file, between each collector's first and last pull."""
    path = F.col("file_path")
    slots = (
        with_pull_time(raw_streams.filter(parse_feed(path) == "streams"))
        .select(
            parse_collector(path).alias("collector"),
            floor_time(F.col("pulled_at"), interval).alias("slot"),
        )
        .distinct()
    )
    # Window partitions are bounded at one row per slot, regardless of the collector's file count.
    expected_slot = F.lag("slot").over(
        Window.partitionBy("collector").orderBy("slot")
    ) + F.lit(interval)
    return (
        slots.select(
            "collector",
            expected_slot.alias("gap_start"),
            F.col("slot").alias("gap_end"),
        )
        .withColumn(
            "missed_pulls",
            count_whole_intervals(F.col("gap_start"), F.col("gap_end"), interval),
        )
        .filter(F.col("missed_pulls") > 0)
    )


def find_skipped_snapshots(
    raw_streams: DataFrame, interval: timedelta = PULL_INTERVAL
) -> DataFrame:
    """Assign each snapshot to its first eligible build and flag those superseded by a newer one in that build."""
    snapshot_ts = F.col("snapshot_timestamp")
    return (
        stream_elements(raw_streams.dropna(subset="loaded_at"), [])
        .select(*SNAPSHOT_KEY)
        .distinct()
        .groupBy(snapshot_ts)
        .agg(F.count("*").alias("staged_rows"))
        .select(
            snapshot_ts,
            ceil_time(snapshot_ts, interval).alias("build_at"),
            "staged_rows",
        )
        .withColumn(
            "is_skipped",
            snapshot_ts < F.max(snapshot_ts).over(Window.partitionBy("build_at")),
        )
    )


def pull_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time ranges in which a collector's pulls are missing from the raw streams table."""
    return find_pull_gaps(read_table(spark, data_dir, "raw_streams"))


def skipped_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per snapshot, flagging snapshots that a latest-only fact build would never load."""
    return find_skipped_snapshots(read_raw(spark, data_dir, "streams"))
