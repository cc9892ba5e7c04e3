"""Streaming hourly audience aggregates per language. Handles arbitrarily late fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import HOUR, floor_time
from castmart.functions.numbers import sum_or_zero
from castmart.functions.text import language_label
from castmart.operators.merge import upsert
from castmart.plans.measures import hours_watched
from castmart.sources.dataset import read_fact
from castmart.sources.warehouse import BatchId, Partitioning, TableSpec, Warehouse
from castmart.streaming.runner import Job, replay

HOURLY_LANGUAGE_AUDIENCE = TableSpec(
    "hourly_language_audience",
    "hour_start timestamp_ntz, language string, snapshot_count bigint, hours_watched double, max_viewers bigint",
    Partitioning.by_day("snapshot_date", "hour_start"),
)
_KEY = ["hour_start", "language"]


def add_to_language_hours(
    fact: DataFrame, warehouse: Warehouse, batch: BatchId
) -> None:
    """Aggregate a micro-batch by hour and language and add it to the stored totals.

    Fact rows are unique and each batch is committed exactly once, so the totals are the only state needed.
    """
    hour_start = floor_time(F.col("snapshot_timestamp"), HOUR)
    totals = fact.groupBy(
        hour_start.alias("hour_start"),
        language_label(F.col("language")).alias("language"),
    ).agg(
        F.count("*").alias("snapshot_count"),
        hours_watched(sum_or_zero("viewer_count")).alias("hours_watched"),
        F.max("viewer_count").alias("max_viewers"),
    )
    upsert(
        warehouse.table(HOURLY_LANGUAGE_AUDIENCE),
        totals,
        _KEY,
        resolve=_aggregate_totals,
        batch=batch,
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("snapshot_count", "hours_watched")
    )
    return totals.groupBy(*_KEY).agg(
        *sum_exprs, F.max("max_viewers").alias("max_viewers")
    )


LANGUAGE_AUDIENCE_JOB = Job("language-audience", "fact_history", add_to_language_hours)


def streaming_language_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return snapshot counts and hours watched by hour and language."""
    warehouse = Warehouse.scratch(spark)
    fact = read_fact(spark, data_dir).select(
        "language", "snapshot_timestamp", "viewer_count"
    )
    replay(LANGUAGE_AUDIENCE_JOB, fact, "snapshot_timestamp", warehouse)
    return warehouse.read(HOURLY_LANGUAGE_AUDIENCE).drop("snapshot_date")
