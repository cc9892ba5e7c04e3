"""Streamer rankings, cohort retention and activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.numbers import log_bucket, sum_or_zero
from castmart.functions.text import is_non_empty
from castmart.operators.joins import as_lookup
from castmart.operators.ordered import with_preceding_sums
from castmart.plans.measures import snapshot_date
from castmart.runtime import materialize
from castmart.sources.dataset import read_fact


def rank_all_streamers(fact: DataFrame) -> DataFrame:
    """Return each streamer's total viewers, rank, cumulative viewer share and most streamed game.

    Ranks are computed over bucketed distinct totals to avoid moving all streamers into a single partition.
    """
    top_game = F.min(
        F.when(is_non_empty("game_id"), F.struct(-F.col("snapshots"), "game_id"))
    )
    streamers = materialize(
        fact.dropna(subset=["user_id", "viewer_count"])
        .groupBy("user_id", "game_id")
        .agg(F.sum("viewer_count").alias("viewers"), F.count("*").alias("snapshots"))
        .groupBy("user_id")
        .agg(
            F.sum("viewers").alias("total_viewers"),
            top_game["game_id"].alias("main_game_id"),
        )
    )
    total = F.col("total_viewers")
    ties = (
        streamers.groupBy(total).count().withColumn("viewers", total * F.col("count"))
    )
    ranks = with_preceding_sums(
        ties,
        [],
        -log_bucket(total),
        total.desc(),
        ahead="count",
        viewers_ahead="viewers",
    )
    grand_total = streamers.agg(F.sum(total)).scalar()
    return streamers.join(as_lookup(ranks), "total_viewers").select(
        "user_id",
        total,
        (F.col("ahead") + 1).alias("overall_rank"),
        F.try_divide(F.col("viewers_ahead") + F.col("viewers"), grand_total).alias(
            "cumulative_share"
        ),
        "main_game_id",
    )


def compute_weekly_retention(fact: DataFrame) -> DataFrame:
    """Group streamers into cohorts by first-seen week and compute retention for that week and each later one."""
    # A streamer has at most one row per calendar week in this window.
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    activity = materialize(
        fact.dropna(subset="user_id")
        .select("user_id", F.trunc(snapshot_date(), "week").alias("week"))
        .distinct()
        .select(cohort_week.alias("cohort_week"), "week")
        .groupBy("cohort_week", "week")
        .count()
    )
    weeks = F.sequence("cohort_week", "last_week", F.expr("interval 7 days"))
    cohort_spine = (
        activity.filter("week = cohort_week")
        .withColumn("last_week", activity.agg(F.max("week")).scalar())
        .select(
            "cohort_week",
            F.col("count").alias("cohort_size"),
            F.posexplode(weeks).alias("week_offset", "week"),
        )
    )
    active_count = F.coalesce("count", F.lit(0))
    return cohort_spine.join(activity, ["cohort_week", "week"], "left").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        active_count.alias("active_streamers"),
        (active_count / F.col("cohort_size")).alias("retention"),
    )


def count_active_streamers(fact: DataFrame) -> DataFrame:
    """Compute exact daily, trailing-week, new and returning streamer counts per date, including inactive dates.

    Each active day keeps a streamer in the weekly count for seven days. Counting only the days not already
    covered by the streamer's previous active day turns the distinct count into a sum.
    """
    # A streamer has at most one row per calendar date in this window.
    streamer_window = Window.partitionBy("user_id").orderBy("snapshot_date")
    gap_days = F.datediff("snapshot_date", F.lag("snapshot_date").over(streamer_window))
    activity = materialize(
        fact.dropna(subset="user_id")
        .select("user_id", snapshot_date())
        .distinct()
        .select(F.col("snapshot_date").alias("active_date"), gap_days.alias("pause"))
        .groupBy("active_date", "pause")
        .count()
    )
    conditions = {
        "daily_active": "days_later = 0",
        "weekly_active": "pause is null or pause + days_later > 6",
        "new_streamers": "days_later = 0 and pause is null",
        "returning_streamers": "days_later = 0 and pause > 7",
    }
    counts = (
        activity.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("active_date", "days_later").alias("snapshot_date"))
        .agg(
            *(
                sum_or_zero(F.when(F.expr(cond), F.col("count"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    calendar = activity.agg(
        F.sequence(F.min("active_date"), F.max("active_date")).alias("dates")
    )
    return (
        calendar.select(F.explode("dates").alias("snapshot_date"))
        .join(counts, "snapshot_date", "left")
        .fillna(0)
    )


def streamer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streamers ranked by total viewers."""
    return rank_all_streamers(read_fact(spark, data_dir))


def streamer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamer retention by first-seen week."""
    return compute_weekly_retention(read_fact(spark, data_dir))


def rolling_active_streamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active, weekly active, new and returning streamer counts."""
    return count_active_streamers(read_fact(spark, data_dir))
