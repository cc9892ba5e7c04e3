"""Column expressions for counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def log_bucket(value: Column) -> Column:
    """Return a bucket index that is monotonically non-decreasing in `value`.

    Buckets are logarithmic, so fewer than 6,000 cover the full 64-bit range.
    """
    return (F.signum(value) * F.floor(F.log1p(F.abs(value.cast("double"))) * 64)).cast(
        "int"
    )
