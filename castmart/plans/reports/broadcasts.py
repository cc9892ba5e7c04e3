"""Reports that track each broadcast across snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.clock import (
    HOUR,
    MICROSECOND,
    epoch_micros,
    count_whole_intervals,
)
from castmart.functions.text import is_non_empty
from castmart.operators.ordered import collapse_runs, with_previous_rows
from castmart.plans.measures import filter_categorized, hours_watched
from castmart.sources.dataset import read_fact
from castmart.sources.feeds import PULL_INTERVAL


def summarize_broadcasts(fact: DataFrame) -> DataFrame:
    """Return each broadcast's streamer, time range, game count, peak and mean viewers, and hours watched."""
    snapshot_ts = F.col("snapshot_timestamp")
    viewers = F.col("viewer_count")
    # Bitwise NOT reverses the sort order of viewer counts, so the minimum struct is the earliest peak.
    peak_sort_key = F.when(
        viewers.isNotNull(),
        F.struct(F.bitwise_not(viewers).alias("rank"), snapshot_ts.alias("at")),
    )
    first_user_id = F.min_by(
        "user_id", F.when(F.col("user_id").isNotNull(), F.col("first_seen"))
    )
    return (
        fact.dropna(subset="stream_id")
        .groupBy("stream_id", "user_id", "game_id")
        .agg(
            F.min(snapshot_ts).alias("first_seen"),
            F.max(snapshot_ts).alias("last_seen"),
            F.count("*").alias("snapshots"),
            F.count(viewers).alias("readings"),
            F.sum(viewers).alias("viewers"),
            F.min(peak_sort_key).alias("peak"),
        )
        .groupBy("stream_id")
        .agg(
            first_user_id.alias("user_id"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("snapshots").alias("snapshot_count"),
            F.count_distinct(F.when(is_non_empty("game_id"), F.col("game_id"))).alias(
                "games"
            ),
            F.bitwise_not(F.min("peak")["rank"]).alias("peak_viewers"),
            F.min("peak")["at"].alias("peak_at"),
            F.try_divide(F.sum("viewers"), F.sum("readings")).alias("avg_viewers"),
            hours_watched(F.sum("viewers")).alias("hours_watched"),
        )
    )


def split_into_game_segments(fact: DataFrame) -> DataFrame:
    """Split each broadcast into consecutive segments of the same game; uncategorized rows form segments too."""
    valid_df = fact.dropna(subset=["stream_id", "game_id"])
    measures = {
        "snapshot_count": F.lit(1),
        "viewers": F.col("viewer_count"),
        "readings": F.col("viewer_count").isNotNull().cast("int"),
    }
    return collapse_runs(
        valid_df, ["stream_id"], "snapshot_timestamp", ["game_id"], **measures
    ).select(
        "stream_id",
        F.col("run_no").alias("segment_no"),
        "game_id",
        "first_seen",
        "last_seen",
        "snapshot_count",
        F.try_divide("viewers", "readings").alias("avg_viewers"),
    )


def with_previous_game(fact: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Keep categorized rows and add a `previous` struct: the game and `extra_columns` of the broadcast's prior row."""
    return with_previous_rows(
        filter_categorized(fact, "stream_id"),
        ["stream_id"],
        "snapshot_timestamp",
        ["game_id", *extra_columns],
    )


def count_game_switches(fact: DataFrame) -> DataFrame:
    """Compute the switch count, distinct streamers and mean viewer change per (from, to) pair of games."""
    return (
        with_previous_game(fact, ["viewer_count"])
        .filter("previous.game_id <> game_id")
        .groupBy(
            F.col("previous.game_id").alias("from_game_id"),
            F.col("game_id").alias("to_game_id"),
        )
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("user_id").alias("streamers"),
            F.avg(F.col("viewer_count") - F.col("previous.viewer_count")).alias(
                "avg_viewer_change"
            ),
        )
    )


def find_viewer_spikes(
    fact: DataFrame, min_ratio: int = 3, min_increase: int = 100, min_rows: int = 2
) -> DataFrame:
    """Find rows whose viewer count is at least `min_ratio` times the baseline and `min_increase` above it.

    The baseline is the broadcast's mean over the preceding hour. Windows are partitioned by broadcast and day,
    with each day's last hour replicated into the next day's partition. The hourly total is the difference of
    two running sums, so its cost doesn't depend on the number of rows in the hour.
    """
    snapshot_ts = F.col("snapshot_timestamp")
    viewers = F.col("viewer_count")
    snapshot_day = snapshot_ts.cast("date")
    partition_days = F.array_distinct(
        F.array(snapshot_day, (snapshot_ts + F.lit(HOUR)).cast("date"))
    )
    window = Window.partitionBy("stream_id", "day").orderBy("micros")
    before_current = window.rangeBetween(Window.unboundedPreceding, -1)
    before_lookback = window.rangeBetween(
        Window.unboundedPreceding, -(HOUR // MICROSECOND) - 1
    )
    baseline_rows = F.col("baseline_rows")
    baseline_total = F.col("baseline_total")
    scaled_viewers = viewers.cast("decimal(38,0)") * baseline_rows
    return (
        fact.dropna(subset=["stream_id", "viewer_count"])
        .select(
            "stream_id",
            snapshot_ts,
            "user_id",
            viewers,
            epoch_micros(snapshot_ts).alias("micros"),
        )
        .withColumn("day", F.explode(partition_days))
        .withColumns(
            {
                "baseline_rows": F.count("*").over(before_current)
                - F.count("*").over(before_lookback),
                "baseline_total": F.sum(viewers).over(before_current)
                - F.zeroifnull(F.sum(viewers).over(before_lookback)),
            }
        )
        .filter((F.col("day") == snapshot_day) & (baseline_rows >= min_rows))
        .filter(
            (scaled_viewers >= baseline_total.cast("decimal(38,0)") * min_ratio)
            & (scaled_viewers - baseline_total >= baseline_rows * min_increase)
        )
        .select(
            "stream_id",
            snapshot_ts,
            "user_id",
            viewers,
            baseline_rows,
            (baseline_total / baseline_rows).alias("baseline_viewers"),
        )
    )


def aggregate_audience_by_stream_age(fact: DataFrame) -> DataFrame:
    """Compute mean viewers and mean share of the broadcast's peak, in 15-minute buckets of stream age."""
    started_at = F.col("started_at_timestamp")
    snapshot_ts = F.col("snapshot_timestamp")
    age_minutes = count_whole_intervals(started_at, snapshot_ts, PULL_INTERVAL) * (
        PULL_INTERVAL.seconds // 60
    )
    return (
        fact.filter(
            F.col("stream_id").isNotNull()
            & (F.col("viewer_count") >= 0)
            & (started_at <= snapshot_ts)
        )
        .groupBy("stream_id", age_minutes.alias("age_minutes"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("viewer_count").alias("viewers"),
            F.max("viewer_count").alias("most"),
        )
        # Pre-aggregation limits each broadcast's window partition to one row per 15-minute bucket.
        .withColumn("peak", F.max("most").over(Window.partitionBy("stream_id")))
        .filter(F.col("peak") > 0)
        .groupBy("age_minutes")
        .agg(
            F.sum("rows").alias("observations"),
            F.count("*").alias("streams"),
            (F.sum("viewers") / F.sum("rows")).alias("avg_viewers"),
            (F.sum(F.col("viewers") / F.col("peak")) / F.sum("rows")).alias(
                "avg_share_of_peak"
            ),
        )
    )


def estimate_missed_readings(fact: DataFrame) -> DataFrame:
    """Estimate the missing viewer readings and their hours watched for each broadcast with gaps.

    The time between consecutive readings is rounded to the nearest pull interval, and viewer counts are
    linearly interpolated across the gap.
    """
    time_column = "snapshot_timestamp"
    readings = fact.filter(
        F.col("stream_id").isNotNull() & (F.col("viewer_count") >= 0)
    )
    missed_count = (
        count_whole_intervals(
            F.col(f"previous.{time_column}"),
            F.col(time_column) + F.lit(PULL_INTERVAL / 2),
            PULL_INTERVAL,
        )
        - 1
    )
    mean_viewers = F.col("viewer_count") / 2 + F.col("previous.viewer_count") / 2
    return (
        with_previous_rows(
            readings, ["stream_id"], time_column, [time_column, "viewer_count"]
        )
        .filter(missed_count > 0)
        .groupBy("stream_id")
        .agg(
            F.count("*").alias("gaps"),
            F.sum(missed_count).alias("missed_readings"),
            F.max(missed_count).alias("longest_gap"),
            hours_watched(F.sum(missed_count * mean_viewers)).alias(
                "missed_hours_watched"
            ),
        )
    )


def broadcast_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up snapshots to one row per broadcast."""
    return summarize_broadcasts(read_fact(spark, data_dir))


def game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each broadcast's consecutive single-game segments."""
    return split_into_game_segments(read_fact(spark, data_dir))


def game_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report switches between games and the associated change in viewers."""
    return count_game_switches(read_fact(spark, data_dir))


def viewer_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshots where a broadcast's viewer count spikes above its mean for the preceding hour."""
    return find_viewer_spikes(read_fact(spark, data_dir))


def audience_by_stream_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean viewers by time since the start of the broadcast."""
    return aggregate_audience_by_stream_age(read_fact(spark, data_dir))


def broadcast_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each broadcast's undercount of hours watched due to missing snapshots and viewer counts."""
    return estimate_missed_readings(read_fact(spark, data_dir))
