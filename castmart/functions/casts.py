"""Casts from raw feed strings to their declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_or_null(text: Column, data_type: str) -> Column:
    """Cast a string to `data_type`, or return null. Timestamps keep their wall-clock time and drop the offset."""
    if data_type == "timestamp_ntz":
        # Spark's default cast would parse a bare number as a year.
        return F.when(text.substr(5, 1) == "-", text.try_cast(data_type))
    if data_type == "boolean":
        # Spark's default cast would also accept single letters and digits.
        return F.when(
            text.isin("true", "True", "TRUE", "false", "False", "FALSE"),
            text.try_cast(data_type),
        )
    return text.try_cast(data_type)


def cast_or_fail(text: Column, data_type: str, field_name: str) -> Column:
    """Cast like `cast_or_null`, but fail the job if a non-null value cannot be cast."""
    value = cast_or_null(text, data_type)
    message = F.concat(
        F.lit(f"field {field_name} is no {data_type}: "), text.cast("string")
    )
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(
        value
    )
