"""Exact order statistics for groups of any size.

Spark's `percentile` collects a group's distinct values in one task's memory. These operators keep them
distributed as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmart.functions.numbers import log_bucket
from castmart.operators.ordered import with_preceding_sums
from castmart.runtime import materialize


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with the counts that determine its rank.

    `copies` is the number of rows with that value, `below` the number with a smaller value, and
    `observations` the group's total number of non-null values.
    """
    counts = materialize(
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("copies").alias("observations"))
    return with_preceding_sums(
        counts, keys, log_bucket(F.col(value_col)), value_col, below="copies"
    ).join(group_sizes, list(keys))


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate over `rank_distinct_values` output that selects the value at 1-based ascending `rank`."""
    return F.min(F.when(F.col("below") + F.col("copies") >= rank, F.col(value_col)))


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate over `rank_distinct_values` output that computes the nearest-rank percentile."""
    return value_at_rank(value_col, F.expr(f"(observations * {percent} + 99) div 100"))
