"""Monitoring reports built on the load log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import (
    HOUR,
    date_of,
    floor_time,
    seconds_between,
    time_literal,
)
from castmart.functions.landing_paths import parse_collector, parse_feed
from castmart.functions.numbers import sum_or_zero
from castmart.operators.quantiles import rank_distinct_values, value_at_rank
from castmart.plans.star.staging import with_pull_time
from castmart.runtime import aggregate_value, materialize
from castmart.sources.dataset import read_table
from castmart.sources.feeds import FEEDS, PULL_INTERVAL

DAY = timedelta(hours=24)


def recent_attempts(
    load_log: DataFrame, lookback: timedelta = DAY, now: datetime | None = None
) -> DataFrame:
    """Return load attempts at or after `now - lookback`. `now` defaults to the time of the latest attempt."""
    now = now or aggregate_value(load_log, F.max("loaded_at"))
    return load_log.filter(F.col("loaded_at") >= time_literal(now and now - lookback))


def hourly_usage(attempts: DataFrame) -> DataFrame:
    """Aggregate files loaded, bytes loaded and failed attempts per feed and hour."""
    is_loaded = F.col("status") == "loaded"
    return attempts.groupBy(
        "feed", floor_time(F.col("loaded_at"), HOUR).alias("hour_start")
    ).agg(
        F.count_if(is_loaded).alias("files_loaded"),
        F.count_if(~is_loaded).alias("files_failed"),
        sum_or_zero(F.when(is_loaded, F.col("file_bytes"))).alias("bytes_loaded"),
    )


def daily_lag(load_log: DataFrame, late_after: timedelta = PULL_INTERVAL) -> DataFrame:
    """Summarize the lag from each file's pull to its first successful load, per feed and pull date."""
    group_keys = ["feed", "pull_date"]
    first_loads = load_log.groupBy("feed", "file_path").agg(
        F.min(F.when(F.col("status") == "loaded", F.col("loaded_at"))).alias(
            "loaded_at"
        )
    )
    lag = seconds_between(F.col("pulled_at"), F.col("loaded_at"))
    file_lags = materialize(
        with_pull_time(first_loads).select(
            "feed", date_of("pulled_at").alias("pull_date"), lag.alias("lag")
        )
    )
    lower, upper = (
        value_at_rank("lag", F.expr(f"(observations + {offset}) div 2"))
        for offset in (1, 2)
    )
    medians = (
        rank_distinct_values(file_lags, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(((lower + upper) / 2).cast("double").alias("median"))
    )
    counts = file_lags.groupBy(*group_keys).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("lag").isNull()).alias("never_loaded"),
        F.count_if(F.col("lag") > late_after.total_seconds()).alias("late_files"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )
    return counts.join(medians, group_keys, "left").select(
        *group_keys,
        "files",
        "never_loaded",
        "late_files",
        F.col("median").alias("median_lag_seconds"),
        "max_lag_seconds",
    )


def measure_freshness(
    load_log: DataFrame, stale_after: timedelta = HOUR, now: datetime | None = None
) -> DataFrame:
    """Return the latest loaded pull and its age at `now` (default: the latest attempt), per collector and feed.

    The status is `stale` past `stale_after`, `behind` past two pull intervals, otherwise `fresh` or `never_loaded`.
    """
    path = F.col("file_path")
    seconds_behind = F.col("seconds_behind")
    as_of = time_literal(now or aggregate_value(load_log, F.max("loaded_at")))
    status = (
        F.when(seconds_behind.isNull(), "never_loaded")
        .when(seconds_behind > stale_after.total_seconds(), "stale")
        .when(seconds_behind > 2 * PULL_INTERVAL.total_seconds(), "behind")
        .otherwise("fresh")
    )
    return (
        with_pull_time(
            load_log.filter(
                F.col("feed").isin(*FEEDS) & (parse_feed(path) == F.col("feed"))
            )
        )
        .groupBy(parse_collector(path).alias("collector"), "feed")
        .agg(
            F.max(F.when(F.col("status") == "loaded", F.col("pulled_at"))).alias(
                "last_pulled_at"
            )
        )
        .withColumn(
            "seconds_behind",
            seconds_between(F.col("last_pulled_at"), as_of).cast("double"),
        )
        .withColumn("status", status)
    )


def copy_history_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load attempts for streams files over the last 24 hours, with their outcomes."""
    return (
        recent_attempts(read_table(spark, data_dir, "load_log"))
        .filter(F.col("feed") == "streams")
        .drop("feed")
    )


def load_usage_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files and bytes loaded per feed and hour over the last 24 hours."""
    return hourly_usage(recent_attempts(read_table(spark, data_dir, "load_log")))


def load_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load lag per feed, with counts of late and never-loaded files."""
    return daily_lag(read_table(spark, data_dir, "load_log"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness per collector and feed to catch stopped collectors, which gap detection misses."""
    return measure_freshness(read_table(spark, data_dir, "load_log"))
