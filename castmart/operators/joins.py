"""Many-to-one joins that enrich a large table from a dimension, aggregate or history table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castmart.functions.clock import date_of
from castmart.functions.numbers import sum_or_zero
from castmart.operators.ordered import can_use_plain_window, with_preceding_maxima
from castmart.runtime import aggregate_value, materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
_NUM_SALT_BUCKETS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def as_lookup(
    dimension: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a dimension and add a join hint based on its measured size.

    Spark can't estimate the size of rows parsed from JSON. A small dimension is broadcast to avoid shuffling
    the large side. A larger one uses a sort-merge join, where adaptive query execution splits skewed keys.
    """
    dimension = materialize(dimension)
    row_text = F.concat_ws(
        "", *(F.col(column).cast("string") for column in dimension.columns)
    )
    size_bytes = aggregate_value(
        dimension,
        sum_or_zero(
            F.octet_length(row_text) + _BYTES_PER_FIELD * len(dimension.columns)
        ),
    )
    return (
        F.broadcast(dimension) if size_bytes <= limit_bytes else dimension.hint("merge")
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key`, keeping a later join on that key eligible for skew join optimization.

    Spark splits a skewed key only when the join shuffles both sides. A plain aggregate would already be
    partitioned by the join key, so this also groups by the key's hash to force the shuffle.
    """
    return df.groupBy(key, F.hash(key).alias("_hash")).agg(*aggregates).drop("_hash")


def with_group_summary(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Add `least_member` (the minimum `member_col` in each row's group) and `members` (the group's row count).

    A window, or a join on the group key alone, would send a large group through one task. Groups are
    instead salted by member, so a task only combines one partial aggregate per salt. `df` is read twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(member_col), F.lit(_NUM_SALT_BUCKETS))
    )
    group_window = Window.partitionBy(group_col)
    summaries = salted.groupBy(group_col, "_salt").agg(
        F.min(F.min(member_col)).over(group_window).alias("least_member"),
        F.sum(F.count("*")).over(group_window).alias("members"),
    )
    return salted.join(summaries, [group_col, "_salt"]).drop("_salt")


def join_as_of(
    events: DataFrame, history: DataFrame, key: str, event_time: str, history_time: str
) -> DataFrame:
    """Left join each event to the latest history row for its key at or before the event time.

    `history` must have at most one row per key and time. Null keys or times never match. Both sides are
    unioned into one timeline per key, and history rows are forward-filled. If a key has too many rows for a
    plain window, matches are computed per distinct timestamp in daily blocks and joined back to the events.
    """
    history_struct = F.struct(
        history_time,
        *(column for column in history.columns if column not in (key, history_time)),
    )
    history_entries = (
        history.select(key, history_time, history_struct)
        .toDF(key, event_time, "_entry")
        .dropna()
    )
    timeline = materialize(
        events.unionByName(history_entries, allowMissingColumns=True)
    )
    is_event = F.col("_entry").isNull()
    if can_use_plain_window(timeline, [key]):
        fill_window = (
            Window.partitionBy(key)
            .orderBy(event_time, is_event)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        matched = timeline.withColumn(
            "_match", F.last("_entry", ignorenulls=True).over(fill_window)
        )
    else:
        timestamps = (
            timeline.dropna(subset=[key, event_time])
            .groupBy(key, event_time)
            .agg(F.max("_entry").alias("own"))
        )
        matches = with_preceding_maxima(
            timestamps, [key], date_of(event_time), event_time, earlier="own"
        ).select(key, event_time, F.coalesce("own", "earlier").alias("_match"))
        matched = timeline.join(matches, [key, event_time], "left")
    return matched.filter(is_event).select(*events.columns, "_match.*")
