"""Helpers for Spark higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding re-evaluation per reference and per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
