"""Measures and filters shared by reports, models and streaming jobs."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmart.functions.clock import HOUR, date_of, time_literal
from castmart.functions.text import is_non_empty
from castmart.runtime import aggregate_value
from castmart.sources.feeds import PULL_INTERVAL

WEEK = timedelta(days=7)


def snapshot_date() -> Column:
    """Return the calendar date of a fact row."""
    return date_of("snapshot_timestamp").alias("snapshot_date")


def hours_watched(viewers: Column) -> Column:
    """Convert summed viewer counts to hours watched, treating each count as one pull interval."""
    return viewers * (PULL_INTERVAL / HOUR)


def filter_categorized(fact: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to fact rows with a non-empty `game_id` and no nulls in `required_cols`."""
    categorized = fact.filter(is_non_empty("game_id"))
    return (
        categorized.dropna(subset=list(required_cols)) if required_cols else categorized
    )


def last_week_start(fact: DataFrame) -> Column:
    """Return the start of the seven calendar days ending on the latest snapshot date, as a timestamp literal."""
    latest_timestamp = aggregate_value(fact, F.max("snapshot_timestamp"))
    return time_literal(
        latest_timestamp
        and datetime.combine(latest_timestamp.date(), time()) - timedelta(days=6)
    )
