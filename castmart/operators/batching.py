"""Split rows into numbered batches by count or by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmart.functions.clock import time_literal
from castmart.operators.ordered import with_preceding_sums
from castmart.runtime import aggregate_value

_NUM_HASH_BUCKETS = 4096


def with_batch_numbers(
    df: DataFrame, group_column: str, key_column: str, batch_size: int
) -> DataFrame:
    """Add a zero-based `batch_no` within each group, with `batch_size` distinct keys in every batch but the last.

    Keys are numbered in hash order, so a group spreads over thousands of tasks and batches are
    deterministic across reruns and task retries.
    """
    bucket = F.pmod(F.xxhash64(key_column), F.lit(_NUM_HASH_BUCKETS))
    numbered = with_preceding_sums(
        df, [group_column], bucket, key_column, keys_before=F.lit(1)
    )
    return numbered.select(
        *df.columns, F.expr(f"keys_before div {batch_size}").alias("batch_no")
    )


def time_quantile_bucket(df: DataFrame, time_column: str, num_buckets: int) -> Column:
    """Return a zero-based bucket index that splits `time_column` into consecutive ranges with similar row counts.

    Equal timestamps share a bucket, and nulls go to the last one.
    """
    quantiles = [index / num_buckets for index in range(1, num_buckets)]
    boundaries = (
        aggregate_value(df, F.percentile_approx(time_column, quantiles, 100))
        if quantiles
        else None
    )
    past_boundary_flags = [
        F.coalesce(F.col(time_column) > time_literal(boundary), F.lit(True)).cast("int")
        for boundary in boundaries or []
    ]
    return sum(past_boundary_flags, F.lit(0))
