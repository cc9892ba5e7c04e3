"""Detects broadcasts with artificially inflated viewer counts, using two signals.

*Flat steps.* Real viewers join and leave independently, so between snapshots a count changes by at least about its
square root. A step is flat (counted in `still_steps`) if it changes far less, and a broadcast is suspect if it has
significantly more flat steps than expected by chance. Tiny audiences are naturally flat and don't raise this score.

*Plateaus.* An organic spike, such as a raid, decays over time. Purchased viewers, even with added jitter, show up as
an abrupt rise, a constant level, and an abrupt drop while the broadcast is still live.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import HOUR, seconds_between
from castmart.functions.numbers import sum_or_zero
from castmart.operators.joins import as_lookup
from castmart.operators.ordered import with_previous_rows
from castmart.plans.measures import hours_watched
from castmart.plans.reports.star_reports import rank_streamers_by_viewers
from castmart.plans.star.staging import stage_users
from castmart.runtime import materialize
from castmart.sources.dataset import read_fact, read_raw

# A step is flat if it is within this fraction of its expected standard deviation, or within this many viewers.
FLAT_STEP_SPREAD_FRACTION = 0.1
FLAT_STEP_VIEWER_TOLERANCE = 2
# The minimum ratio for an abrupt step, and the additive smoothing applied to both counts to dampen small audiences.
ABRUPT_FACTOR, CALMING_VIEWERS = 2.5, 20
# A plateau must end within this factor of its starting level.
MAX_PLATEAU_DRIFT = 1.25
# An organic audience reaches a flatness score of s with probability at most 10^-s.
INFLATION_SCORE_THRESHOLD = 4.0


def score_inflation(
    fact: DataFrame, threshold: float = INFLATION_SCORE_THRESHOLD
) -> DataFrame:
    """Return flat-step and plateau metrics, an inflation score and a flag for each broadcast with a viewer count."""
    snapshots = fact.filter(
        F.col("stream_id").isNotNull() & (F.col("viewer_count") >= 0)
    )
    viewers = F.col("viewer_count")
    previous_viewers = F.col("previous.viewer_count")
    stddev = F.sqrt(viewers.cast("double") + previous_viewers + 1)
    tolerance = F.greatest(
        F.floor(stddev * FLAT_STEP_SPREAD_FRACTION), F.lit(FLAT_STEP_VIEWER_TOLERANCE)
    )
    is_flat = F.abs(viewers - previous_viewers) <= tolerance
    # Tolerance width times the peak normal density. This overestimates the probability, which limits false positives.
    flat_probability = F.least(
        (2 * tolerance + 1) / (stddev * math.sqrt(2 * math.pi)), F.lit(1.0)
    )
    user_seen_at = F.when(F.col("user_id").isNotNull(), F.col("snapshot_timestamp"))
    steps = with_previous_rows(
        snapshots,
        ["stream_id"],
        "snapshot_timestamp",
        ["viewer_count", "snapshot_timestamp"],
    )
    flatness_score = _chernoff_score(
        F.col("still_steps"), F.col("expected_still_steps"), F.col("steps")
    )
    return (
        steps.groupBy("stream_id")
        .agg(
            F.min_by("user_id", user_seen_at).alias("user_id"),
            F.avg(viewers).alias("avg_viewers"),
            F.count(previous_viewers).alias("steps"),
            F.count_if(is_flat).alias("still_steps"),
            sum_or_zero(F.when(previous_viewers.isNotNull(), flat_probability)).alias(
                "expected_still_steps"
            ),
            hours_watched(sum_or_zero(F.when(is_flat, viewers))).alias(
                "still_hours_watched"
            ),
        )
        .join(_score_plateaus(steps), "stream_id", "left")
        .fillna(0.0, ["plateau_hours", "plateau_score"])
        .withColumn("inflation_score", F.greatest(flatness_score, "plateau_score"))
        .withColumn("is_inflated", F.col("inflation_score") >= threshold)
    )


def drop_inflated_broadcasts(
    fact: DataFrame, threshold: float = INFLATION_SCORE_THRESHOLD
) -> DataFrame:
    """Filter broadcasts flagged as inflated out of the fact table, for use in any ranking."""
    inflated = (
        score_inflation(fact, threshold).filter("is_inflated").select("stream_id")
    )
    return fact.join(as_lookup(inflated), "stream_id", "left_anti")


def _score_plateaus(steps: DataFrame) -> DataFrame:
    """Sum and score the time each broadcast spends between an abrupt rise and drop with no decay in between.

    Each half hour adds the log10 of the smaller jump ratio, so two hours at ten times the baseline score 4.
    """
    log_before, log_after = (
        F.log10(F.col(f"{prefix}viewer_count") + float(CALMING_VIEWERS))
        for prefix in ("previous.", "")
    )
    # Viewer counts are unknown during an outage, so a gap ends any candidate plateau without counting as a jump.
    is_contiguous = F.col("snapshot_timestamp") <= F.col(
        "previous.snapshot_timestamp"
    ) + F.lit(HOUR)
    jumps = materialize(
        steps.filter(
            ~is_contiguous
            | (F.abs(log_after - log_before) >= math.log10(ABRUPT_FACTOR))
        ).select(
            "stream_id",
            "snapshot_timestamp",
            F.col("previous.snapshot_timestamp").alias("held_until"),
            F.when(is_contiguous, log_before).alias("before"),
            F.when(is_contiguous, log_after).alias("after"),
        )
    )
    hours = (
        seconds_between(F.col("previous.snapshot_timestamp"), F.col("held_until"))
        / 3600
    ).cast("double")
    height = F.expr("least(previous.after - previous.before, before - after)")
    return (
        with_previous_rows(
            jumps,
            ["stream_id"],
            "snapshot_timestamp",
            ["snapshot_timestamp", "before", "after"],
        )
        .filter(
            (height > 0)
            & (
                F.abs(F.col("before") - F.col("previous.after"))
                <= math.log10(MAX_PLATEAU_DRIFT)
            )
        )
        .groupBy("stream_id")
        .agg(
            F.sum(hours).alias("plateau_hours"),
            F.sum(2 * hours * height).alias("plateau_score"),
        )
    )


def _chernoff_score(observed: Column, expected: Column, trials: Column) -> Column:
    """Return -log10 of the Chernoff bound on the probability of at least `observed` successes."""
    failures = trials - observed
    failure_term = F.when(
        failures > 0, failures * F.log10(failures / (trials - expected))
    ).otherwise(0)
    return F.when(
        observed > expected, observed * F.log10(observed / expected) + failure_term
    ).otherwise(0.0)


def inflated_audience_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every broadcast for viewer count inflation."""
    return score_inflation(read_fact(spark, data_dir))


def top_streamers_uninflated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten streamer names by total viewers, excluding inflated broadcasts."""
    streamers = stage_users(read_raw(spark, data_dir, "users"), ["display_name"])
    return rank_streamers_by_viewers(
        drop_inflated_broadcasts(read_fact(spark, data_dir)), streamers
    )
