"""Alerts for streamers who break their own viewer record, from an ordered stream of complete snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import date_of, epoch_micros
from castmart.operators.ordered import with_preceding_maxima
from castmart.sources.dataset import read_fact
from castmart.sources.warehouse import (
    BatchId,
    Partitioning,
    TableSpec,
    Warehouse,
    DedupRule,
)
from castmart.streaming.runner import Job, replay

# History of all viewer records. A streamer's first record is not an alert and goes in a separate partition.
AUDIENCE_RECORDS = TableSpec(
    "audience_records",
    """user_id string, snapshot_timestamp timestamp_ntz, viewers bigint, previous_record bigint,
        previous_record_at timestamp_ntz""",
    Partitioning("is_alert", "boolean", "previous_record is not null"),
)
# Job state: each streamer's current viewer record.
STANDING_RECORDS = TableSpec(
    "standing_records",
    "user_id string, snapshot_timestamp timestamp_ntz, viewers bigint",
    winner=DedupRule("user_id", "viewers desc"),
)
_BATCHES_PER_COMPACTION = 16


def raise_record_alerts(fact: DataFrame, warehouse: Warehouse, batch: BatchId) -> None:
    """Append the batch's new viewer records, each with the previous record, and save each streamer's latest as state.

    State is committed last, so a retried batch starts from the same state.
    """
    history_table = warehouse.table(AUDIENCE_RECORDS)
    state_table = warehouse.table(STANDING_RECORDS)
    batch_users = fact.select("user_id").distinct()
    new_parts = history_table.write(
        find_new_records(
            fact, state_table.read().join(batch_users, "user_id", "left_semi")
        )
    )
    history_table.publish(new_parts, batch=batch)
    max_exprs = (F.max(name).alias(name) for name in ("snapshot_timestamp", "viewers"))
    state_table.append(
        history_table.read_parts(new_parts).groupBy("user_id").agg(*max_exprs), batch
    )
    if len(state_table.parts()) > _BATCHES_PER_COMPACTION:
        state_table.compact()


def find_new_records(fact: DataFrame, current_records: DataFrame) -> DataFrame:
    """Find snapshots whose viewer count exceeds both the streamer's earlier snapshots and their single stored record."""
    timestamp_col = "snapshot_timestamp"
    # The maximum of this struct is the highest viewer count, with ties broken by earliest timestamp.
    rank_key = F.struct(
        "viewers",
        (-epoch_micros(F.col(timestamp_col))).alias("earliness"),
        timestamp_col,
    )
    is_record = F.col("best").isNull() | (F.col("viewers") > F.col("best.viewers"))
    snapshots = (
        fact.dropna(subset=["user_id", timestamp_col, "viewer_count"])
        .groupBy("user_id", timestamp_col)
        .agg(F.max("viewer_count").alias("viewers"))
    )
    state_df = current_records.select("user_id", rank_key.alias("standing"))
    return (
        with_preceding_maxima(
            snapshots, ["user_id"], date_of(timestamp_col), timestamp_col, best=rank_key
        )
        .filter(is_record)
        .join(state_df, "user_id", "left")
        .withColumn("best", F.greatest("best", "standing"))
        .filter(is_record)
        .select(
            *snapshots.columns,
            F.col("best.viewers").alias("previous_record"),
            F.col(f"best.{timestamp_col}").alias("previous_record_at"),
        )
    )


RECORD_ALERTS_JOB = Job("record-alerts", "fact_history", raise_record_alerts)


def streaming_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return all alerts raised."""
    warehouse = Warehouse.scratch(spark)
    fact = read_fact(spark, data_dir).select(
        "user_id", "snapshot_timestamp", "viewer_count"
    )
    replay(RECORD_ALERTS_JOB, fact, "snapshot_timestamp", warehouse)
    return warehouse.read(AUDIENCE_RECORDS).filter("is_alert").drop("is_alert")
