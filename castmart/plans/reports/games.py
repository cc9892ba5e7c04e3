"""Rankings, trends and viewer distributions per game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.numbers import sum_or_zero
from castmart.operators.quantiles import exact_percentile, rank_distinct_values
from castmart.operators.ranking import keep_first
from castmart.plans.measures import (
    WEEK,
    filter_categorized,
    hours_watched,
    last_week_start,
    snapshot_date,
)
from castmart.sources.dataset import read_fact, read_table


def rank_games_daily(fact: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most watched games, with their share of daily viewers and previous-day rank."""
    # The windows run on one row per game and day, so their size is bounded by the catalog.
    day_window = Window.partitionBy("snapshot_date")
    game_window = Window.partitionBy("game_id").orderBy("snapshot_date")
    ranked_previous_day = F.lag("snapshot_date").over(game_window) == F.date_sub(
        "snapshot_date", 1
    )
    return (
        filter_categorized(fact, "viewer_count")
        .groupBy(snapshot_date(), "game_id")
        .agg(F.sum("viewer_count").alias("viewers"))
        .withColumns(
            {
                "place": F.row_number().over(
                    day_window.orderBy(F.desc("viewers"), "game_id")
                ),
                "share": F.try_divide("viewers", F.sum("viewers").over(day_window)),
                "hours_watched": hours_watched(F.col("viewers")),
            }
        )
        .withColumn(
            "previous_place",
            F.when(ranked_previous_day, F.lag("place").over(game_window)),
        )
        .filter(F.col("place") <= top_n)
        .join(catalog.select("game_id", "game_name"), "game_id", "left")
        .select(
            "snapshot_date",
            "place",
            "game_id",
            "game_name",
            "hours_watched",
            "share",
            "previous_place",
        )
    )


def compare_last_two_weeks(fact: DataFrame) -> DataFrame:
    """Compare each game's hours watched and streamers in the last seven days with the prior seven days."""
    recent_start = last_week_start(fact)
    is_recent = F.col("snapshot_timestamp") >= recent_start
    per_streamer = (
        filter_categorized(fact, "viewer_count")
        .filter(F.col("snapshot_timestamp") >= recent_start - F.lit(WEEK))
        .groupBy("game_id", "user_id")
        .agg(
            F.sum(F.when(is_recent, F.col("viewer_count"))).alias("recent"),
            F.sum(F.when(~is_recent, F.col("viewer_count"))).alias("prior"),
        )
    )
    streamed_recently = F.col("user_id").isNotNull() & F.col("recent").isNotNull()
    recent_hours = hours_watched(sum_or_zero("recent"))
    prior_hours = hours_watched(sum_or_zero("prior"))
    return per_streamer.groupBy("game_id").agg(
        recent_hours.alias("recent_hours"),
        prior_hours.alias("prior_hours"),
        F.try_divide(recent_hours - prior_hours, prior_hours).alias("growth"),
        F.count_if(streamed_recently).alias("recent_streamers"),
        F.count_if(streamed_recently & F.col("prior").isNull()).alias(
            "gained_streamers"
        ),
    )


def find_daily_peaks(fact: DataFrame) -> DataFrame:
    """Return the snapshot with the most concurrent viewers per game and day, along with its top stream."""
    rows = filter_categorized(fact, "stream_id", "viewer_count")
    group_keys = ["game_id", "snapshot_timestamp"]
    snapshot_totals = (
        rows.groupBy(*group_keys)
        .agg(
            F.sum("viewer_count").alias("peak_viewers"),
            F.count("*").alias("live_streams"),
            F.min(F.struct(F.bitwise_not("viewer_count"), "stream_id"))[
                "stream_id"
            ].alias("top_stream_id"),
            F.max("viewer_count").alias("top_stream_viewers"),
        )
        .select(
            "game_id",
            snapshot_date(),
            "peak_viewers",
            F.col("snapshot_timestamp").alias("peak_at"),
            "live_streams",
            "top_stream_id",
            "top_stream_viewers",
        )
    )
    return keep_first(
        snapshot_totals,
        ["game_id", "snapshot_date"],
        [F.desc("peak_viewers"), "peak_at"],
    )


def viewer_percentiles_per_game(fact: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles and maximum of each game's viewer counts."""
    return (
        rank_distinct_values(filter_categorized(fact), ["game_id"], "viewer_count")
        .groupBy("game_id")
        .agg(
            F.sum("copies").alias("observations"),
            *(
                exact_percentile("viewer_count", percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
            F.max("viewer_count").alias("max_viewers"),
        )
    )


def measure_concentration(fact: DataFrame) -> DataFrame:
    """Compute, per game, the viewer share of the top ten streamers and the Gini coefficient over all streamers.

    The sum of pairwise differences needs no self-join: each total is added once for every smaller total
    and subtracted once for every larger one.
    """
    totals = (
        filter_categorized(fact, "user_id")
        .filter(F.col("viewer_count") >= 0)
        .groupBy("game_id", "user_id")
        .agg(F.sum("viewer_count").alias("total"))
    )
    total = F.col("total")
    frequency = F.col("copies")
    count_below = F.col("below")
    count_above = F.col("observations") - count_below - frequency
    count_in_top_ten = F.greatest(F.least(frequency, 10 - count_above), F.lit(0))
    streamer_count = F.sum(frequency)
    total_viewers = F.sum(total * frequency)
    pairwise_diff_sum = F.sum(
        total.cast("decimal(38,0)") * frequency * (count_below - count_above)
    ).cast("double")
    return (
        rank_distinct_values(totals, ["game_id"], "total")
        .groupBy("game_id")
        .agg(
            streamer_count.alias("streamers"),
            total_viewers.alias("total_viewers"),
            F.try_divide(F.sum(total * count_in_top_ten), total_viewers).alias(
                "top_ten_share"
            ),
            F.try_divide(pairwise_diff_sum / streamer_count, total_viewers).alias(
                "gini"
            ),
        )
    )


def daily_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched games for each day."""
    return rank_games_daily(
        read_fact(spark, data_dir), read_table(spark, data_dir, "game_catalog")
    )


def trending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's week-over-week growth for the latest week."""
    return compare_last_two_weeks(read_fact(spark, data_dir))


def daily_peak_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's daily peak concurrent viewers."""
    return find_daily_peaks(read_fact(spark, data_dir))


def game_viewer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact viewer percentiles per game, since a few very large streams skew the mean."""
    return viewer_percentiles_per_game(read_fact(spark, data_dir))


def audience_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each game's audience is among its top streamers."""
    return measure_concentration(read_fact(spark, data_dir))
