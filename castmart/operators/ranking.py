"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based rank in `place`. Null keys are grouped like any other value.

    Spark applies the limit in each task before the shuffle, so even a very large group shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order`."""
    return top_n_per_group(rows, keys, order, 1).drop("place")


def top_n_overall(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows overall, with a 1-based rank in `place`."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )
