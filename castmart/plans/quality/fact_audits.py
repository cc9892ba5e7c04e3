"""Fact table audits: referential integrity, reconciliation with raw loads and daily column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import time_literal
from castmart.functions.numbers import sum_or_zero
from castmart.operators.joins import union_all
from castmart.plans.measures import snapshot_date
from castmart.plans.star.staging import SNAPSHOT_KEY, stage_streams
from castmart.runtime import aggregate_value
from castmart.sources.dataset import read_fact, read_raw
from castmart.sources.feeds import Field, flatten

TEXT_COLUMNS = ("stream_id", "user_id", "game_id", "stream_title", "language")


def find_orphan_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Find foreign key values missing from `dimension`, with the rows and viewers that reports drop as a result."""
    # Avoid an anti join: Spark would push it below the aggregation and shuffle all rows of a hot key to one task.
    known_keys = dimension.select(key, F.lit(True).alias("is_known")).distinct()
    return (
        fact.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.count("*").alias("fact_rows"),
            sum_or_zero("viewer_count").alias("total_viewers"),
            F.min("snapshot_timestamp").alias("first_seen"),
            F.max("snapshot_timestamp").alias("last_seen"),
        )
        .join(known_keys, key, "left")
        .filter(F.col("is_known").isNull())
        .drop("is_known")
        .withColumnRenamed(key, "key_value")
        .select(F.lit(key).alias("key_column"), "*")
    )


def reconcile(raw_streams: DataFrame, fact: DataFrame) -> DataFrame:
    """Count matching, differing, raw-only and fact-only rows per snapshot.

    The fact table retains much more history than the raw table. Those older rows are counted without a join.
    """
    compare_columns = ["user_id", "game_id", "viewer_count"]

    def select_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        return df.dropna(subset=SNAPSHOT_KEY).select(
            *SNAPSHOT_KEY, F.struct(*compare_columns).alias(alias)
        )

    staged, stored = F.col("staged"), F.col("stored")
    first_loaded_at = time_literal(aggregate_value(raw_streams, F.min("loaded_at")))
    predates_raw = first_loaded_at.isNull() | (
        F.col("snapshot_timestamp") < first_loaded_at
    )
    return (
        select_for_comparison(stage_streams(raw_streams, compare_columns), "staged")
        .join(
            select_for_comparison(fact.filter(~predates_raw), "stored"),
            SNAPSHOT_KEY,
            "full",
        )
        .unionByName(
            select_for_comparison(fact.filter(predates_raw), "stored"),
            allowMissingColumns=True,
        )
        .groupBy("snapshot_timestamp")
        .agg(
            F.count_if(staged == stored).alias("equal_rows"),
            F.count_if(staged != stored).alias("differing_rows"),
            F.count_if(stored.isNull()).alias("only_raw"),
            F.count_if(staged.isNull()).alias("only_fact"),
            (
                sum_or_zero("staged.viewer_count") - sum_or_zero("stored.viewer_count")
            ).alias("viewer_difference"),
        )
    )


def profile_text_columns(
    fact: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Compute null, empty and distinct counts, top value frequency and maximum length per day and column."""
    value, row_count = F.col("value"), F.col("count")
    return (
        fact.select(snapshot_date(), *columns)
        .unpivot("snapshot_date", list(columns), "column_name", "value")
        .groupBy("snapshot_date", "column_name", "value")
        .count()
        .groupBy("snapshot_date", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_count"),
            sum_or_zero(F.when(value == "", row_count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias(
                "top_value_rows"
            ),
            F.max(F.char_length(value)).alias("max_length"),
        )
    )


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user and game ids in the fact table that never appear in the corresponding raw feed."""
    fact = read_fact(spark, data_dir)
    return union_all(
        find_orphan_keys(
            fact, flatten(read_raw(spark, data_dir, feed), {key: Field("id")}), key
        )
        for key, feed in (("user_id", "users"), ("game_id", "games"))
    )


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored fact table with the raw loads for each snapshot."""
    return reconcile(read_raw(spark, data_dir, "streams"), read_fact(spark, data_dir))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table's text columns by day to detect drift in the source data."""
    return profile_text_columns(read_fact(spark, data_dir))
