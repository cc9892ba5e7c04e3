"""Monitor fact table volume over time to catch data loss and duplication that row-level tests miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.clock import floor_time, count_whole_intervals
from castmart.runtime import materialize
from castmart.sources.dataset import read_fact
from castmart.sources.feeds import PULL_INTERVAL

# A slot is anomalous if its row count deviates from the baseline by more than this fraction and by more than
# this many Poisson standard deviations. The second condition avoids false alerts in low-volume hours.
ANOMALY_RATIO_THRESHOLD = 0.5
ANOMALY_DEVIATION_THRESHOLD = 3


def detect_volume_anomalies(fact: DataFrame) -> DataFrame:
    """Return the row count and verdict for every schedule slot from the first snapshot to the last.

    The baseline, `usual_rows`, is the median for that time of day over the days with data in that slot.
    The verdict is `missing` (no rows), `thin` (too few), `swollen` (too many) or `normal`.
    """
    slot = F.col("slot")
    row_count = F.col("fact_rows")
    baseline = F.col("usual_rows")
    counts = materialize(
        fact.groupBy(
            floor_time(F.col("snapshot_timestamp"), PULL_INTERVAL).alias("slot")
        ).count()
    )
    schedule = (
        counts.agg(
            F.min(slot).alias("first"),
            count_whole_intervals(F.min(slot), F.max(slot), PULL_INTERVAL).alias(
                "steps"
            ),
        )
        .select("first", F.explode(F.sequence(F.lit(0), "steps")).alias("step"))
        .select((F.col("first") + F.lit(PULL_INTERVAL) * F.col("step")).alias("slot"))
    )
    tolerance = F.greatest(
        baseline * ANOMALY_RATIO_THRESHOLD,
        F.sqrt(baseline) * ANOMALY_DEVIATION_THRESHOLD,
    )
    verdict = (
        F.when(row_count == 0, "missing")
        .when(row_count < baseline - tolerance, "thin")
        .when(row_count > baseline + tolerance, "swollen")
        .otherwise("normal")
    )
    # Each window partition holds one row per calendar day.
    time_of_day_window = Window.partitionBy(F.hour(slot), F.minute(slot))
    return (
        schedule.join(counts, "slot", "left")
        .select(
            slot,
            F.zeroifnull("count").alias("fact_rows"),
            F.median("count").over(time_of_day_window).alias("usual_rows"),
        )
        .withColumn("verdict", verdict)
    )


def snapshot_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fact row count of each 15-minute slot with the baseline for that time of day."""
    return detect_volume_anomalies(read_fact(spark, data_dir))
