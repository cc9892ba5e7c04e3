"""Platform-wide audience reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.numbers import sum_or_zero
from castmart.functions.text import language_label
from castmart.operators.ordered import with_previous_rows
from castmart.plans.measures import snapshot_date
from castmart.runtime import materialize
from castmart.sources.dataset import read_fact


def build_language_heatmap(fact: DataFrame) -> DataFrame:
    """Compute mean live streams and concurrent viewers per language, weekday and hour.

    Means are taken over all snapshots in that hour of the week. A snapshot without the language counts as
    zero, and missing snapshots are excluded.
    """
    slot_keys = ["weekday", "hour_of_day"]
    per_snapshot = materialize(
        fact.groupBy("snapshot_timestamp", "language")
        .agg(
            F.count("*").alias("streams"), sum_or_zero("viewer_count").alias("viewers")
        )
        .withColumns(
            {
                "language": language_label(F.col("language")),
                "weekday": F.weekday(snapshot_date()) + 1,
                "hour_of_day": F.hour("snapshot_timestamp"),
            }
        )
    )
    slot_totals = per_snapshot.groupBy(*slot_keys).agg(
        F.count_distinct("snapshot_timestamp").alias("snapshots"),
        F.sum("viewers").alias("all_viewers"),
    )
    return (
        per_snapshot.groupBy("language", *slot_keys)
        .agg(F.sum("streams").alias("streams"), F.sum("viewers").alias("viewers"))
        .join(slot_totals, slot_keys)
        .select(
            "language",
            *slot_keys,
            (F.col("streams") / F.col("snapshots")).alias("avg_live_streams"),
            (F.col("viewers") / F.col("snapshots")).alias("avg_concurrent_viewers"),
            F.try_divide("viewers", "all_viewers").alias("viewer_share"),
        )
    )


def measure_turnover(fact: DataFrame) -> DataFrame:
    """Count the streams that entered, stayed or left between consecutive snapshots, and their viewers.

    Each snapshot's streams are grouped by when they were last seen. The latest group counts as retained if it
    was last seen in the previous snapshot. Entries and exits are then derived from the two snapshots' totals.
    """
    time_column = "snapshot_timestamp"
    stream_viewers = fact.dropna(subset="stream_id").select(
        "stream_id", time_column, F.zeroifnull("viewer_count").alias("viewers")
    )
    snapshots = materialize(
        with_previous_rows(
            stream_viewers, ["stream_id"], time_column, [time_column, "viewers"]
        )
        .groupBy(time_column, F.col(f"previous.{time_column}").alias("last_seen"))
        .agg(
            F.count("*").alias("streams"),
            F.sum("viewers").alias("viewers"),
            F.sum("previous.viewers").alias("before"),
        )
        .groupBy(time_column)
        .agg(
            F.max(F.struct("last_seen", "streams", "viewers", "before")).alias(
                "latest"
            ),
            F.sum("streams").alias("streams"),
            F.sum("viewers").alias("viewers"),
        )
    )
    retained_streams, retained_viewers, previous_retained_viewers = (
        F.when(
            F.col("latest.last_seen") == F.col(f"previous.{time_column}"),
            F.col(f"latest.{name}"),
        ).otherwise(0)
        for name in ("streams", "viewers", "before")
    )
    return (
        with_previous_rows(
            snapshots, [], time_column, [time_column, "streams", "viewers"]
        )
        .filter(F.col("previous").isNotNull())
        .select(
            time_column,
            F.col(f"previous.{time_column}").alias("previous_timestamp"),
            (F.col("streams") - retained_streams).alias("entered_streams"),
            (F.col("previous.streams") - retained_streams).alias("left_streams"),
            retained_streams.alias("stayed_streams"),
            (F.col("viewers") - retained_viewers).alias("entered_viewers"),
            (F.col("previous.viewers") - previous_retained_viewers).alias(
                "left_viewers"
            ),
            (retained_viewers - previous_retained_viewers).alias("stayed_change"),
        )
    )


def language_weekly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean viewers and live streams per language for each hour of the week."""
    return build_language_heatmap(read_fact(spark, data_dir))


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each snapshot's change in total viewers by streams that entered, stayed or left."""
    return measure_turnover(read_fact(spark, data_dir))
