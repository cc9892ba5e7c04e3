"""Data quality tests for unique keys and non-null columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmart.functions.json_text import to_json_object
from castmart.functions.numbers import sum_or_zero


@dataclass(frozen=True)
class DataTests:
    """Data quality tests for a single model.

    A single-column key is tested as `unique`, which ignores nulls. A composite key is tested as
    `unique_combination`, which treats null as a value. Each `required` column is tested as `not_null`.
    """

    key: Sequence[str]
    required: Sequence[str]

    def outcomes(self, df: DataFrame) -> DataFrame:
        """Return one row per test, computed in a single pass: test_name, column_name, failures, passed, row_count."""
        key_counts = df.groupBy(*self.key).agg(
            F.count("*").alias("copies"),
            *(
                F.count_if(F.col(column).isNull()).alias(f"null_{column}")
                for column in self.required
            ),
        )
        results = F.array(
            _build_test_result(
                *self._uniqueness_label(),
                F.count_if(self._is_repeated()).alias("failures"),
            ),
            *(
                _build_test_result(
                    "not_null", column, sum_or_zero(f"null_{column}").alias("failures")
                )
                for column in self.required
            ),
        )
        return (
            key_counts.agg(
                results.alias("results"), sum_or_zero("copies").alias("row_count")
            )
            .select(F.inline("results"), "row_count")
            .withColumn("passed", F.col("failures") == 0)
        )

    def failures(self, df: DataFrame) -> DataFrame:
        """Return one row per failure counted by `outcomes`: test_name, column_name, culprit.

        `culprit` is JSON holding the full row for `not_null`, or the duplicate key and its row count otherwise.
        """
        null_failures = df.filter(has_any_null(self.required)).select(
            F.lit("not_null").alias("test_name"),
            F.explode(null_column_names(self.required)).alias("column_name"),
            to_json_object(df.columns).alias("culprit"),
        )
        duplicate_failures = (
            df.groupBy(*self.key)
            .agg(F.count("*").alias("copies"))
            .filter(self._is_repeated())
            .select(
                *map(F.lit, self._uniqueness_label()),
                to_json_object([*self.key, "copies"]),
            )
        )
        return null_failures.union(duplicate_failures)

    def _uniqueness_label(self) -> tuple[str, str]:
        return "unique" if len(self.key) == 1 else "unique_combination", ",".join(
            self.key
        )

    def _is_repeated(self) -> Column:
        is_duplicate = F.col("copies") > 1
        return (
            is_duplicate & F.col(self.key[0]).isNotNull()
            if len(self.key) == 1
            else is_duplicate
        )


def has_any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of `columns` is null."""
    return reduce(or_, map(F.isnull, columns))


def null_column_names(columns: Sequence[str]) -> Column:
    """Return an array with the names of the `columns` that are null in each row."""
    return F.array_compact(
        F.array(*(F.when(F.col(column).isNull(), column) for column in columns))
    )


def _build_test_result(
    test_name: str, column_name: str, failure_count: Column
) -> Column:
    return F.struct(
        F.lit(test_name).alias("test_name"),
        F.lit(column_name).alias("column_name"),
        failure_count,
    )
