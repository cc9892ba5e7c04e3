"""Streaming sessionization of each streamer's on-air time. Expects fact rows in snapshot order."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.clock import floor_time
from castmart.operators.ordered import can_use_plain_window
from castmart.runtime import run_concurrently, materialize
from castmart.sources.dataset import read_fact
from castmart.sources.warehouse import BatchId, Partitioning, TableSpec, Warehouse
from castmart.streaming.runner import Job, replay

# Long enough that one missing snapshot does not split a session.
SESSION_GAP = timedelta(minutes=40)

SESSIONS = TableSpec(
    "streamer_sessions",
    """user_id string, session_start timestamp_ntz, session_end timestamp_ntz, snapshot_count bigint,
        broadcasts bigint, peak_viewers bigint, is_open boolean""",
    Partitioning("is_open", "boolean", "is_open"),
)
# One state row per broadcast, so distinct broadcasts can be counted without collecting a set per streamer.
OPEN_SESSION_PIECES = TableSpec(
    "open_session_pieces",
    """user_id string, stream_id string, session_start timestamp_ntz, session_end timestamp_ntz,
        snapshot_count bigint, peak_viewers bigint""",
)


def track_sessions(fact: DataFrame, warehouse: Warehouse, batch: BatchId) -> None:
    """Merge a micro-batch into the session state, append closed sessions and overwrite open ones.

    The state table is committed last, so a retried batch starts from the same state.
    """
    sessions_table = warehouse.table(SESSIONS)
    state_table = warehouse.table(OPEN_SESSION_PIECES)
    new_intervals = fact.dropna(subset="user_id").select(
        "user_id",
        "stream_id",
        F.col("snapshot_timestamp").alias("session_start"),
        F.col("snapshot_timestamp").alias("session_end"),
        F.lit(1).alias("snapshot_count"),
        F.col("viewer_count").alias("peak_viewers"),
    )
    intervals = materialize(
        sessionize(new_intervals.unionByName(state_table.read()), SESSION_GAP)
    )
    max_event_time = intervals.agg(F.max("session_end")).scalar()
    intervals = intervals.withColumn(
        "is_open", F.col("session_end") + F.lit(SESSION_GAP) >= max_event_time
    )
    sessions = intervals.groupBy(
        "user_id", "session_start", "session_end", "is_open"
    ).agg(*_session_aggregates(), F.count("stream_id").alias("broadcasts"))
    staged_sessions, staged_state = run_concurrently(
        warehouse.spark,
        partial(sessions_table.write, sessions),
        partial(state_table.write, intervals.filter("is_open")),
    )
    sessions_table.publish(staged_sessions, sessions_table.parts(["true"]), batch)
    state_table.publish(staged_state, state_table.parts(), batch)


def sessionize(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each streamer's intervals that are at most `gap` apart into one row per session and broadcast.

    Intervals ending in the same time bucket of width `gap` always share a session. If a streamer has too
    many intervals for one task, the window therefore sorts only one pre-aggregated row per streamer and bucket.
    """
    intervals = intervals.withColumnsRenamed(
        {"session_start": "first", "session_end": "last"}
    )
    if can_use_plain_window(intervals, ["user_id"]):
        sessionized = _with_session_bounds(intervals, gap)
    else:
        bucket_keys = ["user_id", "slot"]
        intervals = intervals.withColumn("slot", floor_time(F.col("last"), gap))
        buckets = intervals.groupBy(*bucket_keys).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        sessionized = intervals.join(
            _with_session_bounds(buckets, gap).hint("merge"), bucket_keys
        )
    return sessionized.groupBy(
        "user_id", "stream_id", "session_start", "session_end"
    ).agg(*_session_aggregates())


def _with_session_bounds(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add the start and end of the session containing each [`first`, `last`] interval."""
    user_window = Window.partitionBy("user_id").orderBy("last", "first")
    is_same_session = F.col("first") <= F.lag("last").over(user_window) + F.lit(gap)
    return (
        intervals.withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("first"))
        )
        .withColumn("session_start", F.max("opening").over(user_window))
        .withColumn(
            "session_end",
            F.max("last").over(Window.partitionBy("user_id", "session_start")),
        )
    )


def _session_aggregates() -> list[Column]:
    return [
        F.sum("snapshot_count").alias("snapshot_count"),
        F.max("peak_viewers").alias("peak_viewers"),
    ]


SESSIONS_JOB = Job("sessions", "fact_history", track_sessions)


def streaming_streamer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return all sessions, including those still open."""
    warehouse = Warehouse.scratch(spark)
    fact = read_fact(spark, data_dir).select(
        "user_id", "stream_id", "snapshot_timestamp", "viewer_count"
    )
    replay(SESSIONS_JOB, fact, "snapshot_timestamp", warehouse)
    return warehouse.read(SESSIONS).drop("is_open")
