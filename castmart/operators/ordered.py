"""Order-dependent work on groups that may be too large for one task.

A plain window sends a whole group through one task. These operators cut each group into consecutive
blocks, do the work inside each block, and connect the blocks through one or two rows from each. Where
that would mean a second sort of a large table, they count the groups first and use a plain window if
all are small. Keys and order columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from castmart.functions.clock import date_of
from castmart.runtime import aggregate_value, materialize

# A broadcast reaches this many snapshots after more than half a year on air.
WINDOW_ROWS = 20_000


def can_use_plain_window(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Count the groups, and tell whether each is small enough for a plain window."""
    return (
        aggregate_value(rows.groupBy(*keys).count(), F.max("count")) or 0
    ) <= WINDOW_ROWS


def with_previous_rows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's preceding row in time, null for its first.

    A greater `depth` also adds the rows before that, as `previous_2`, `previous_3` and so on. `rows` is
    read more than once.
    """
    names = ["previous", *(f"previous_{steps}" for steps in range(2, depth + 1))]

    def lags(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(F.struct(*columns), steps).over(window)
            for steps, name in enumerate(names, 1)
        }

    in_group = Window.partitionBy(*keys).orderBy(time)
    in_day = Window.partitionBy(*keys, "_day").orderBy(time)
    if keys and can_use_plain_window(rows, keys):
        return rows.withColumns(lags(in_group))
    marked = rows.withColumn("_day", date_of(time)).withColumns(
        {
            **lags(in_day),
            "_starts_day": F.lag(time, depth).over(in_day).isNull(),
            "_ends_day": F.lead(time, depth).over(in_day).isNull(),
        }
    )
    across_midnight = (
        marked.filter("_starts_day or _ends_day")
        .withColumns(lags(in_group))
        .filter("_starts_day")
    )
    return (
        marked.filter("not _starts_day")
        .unionByName(across_midnight)
        .select(*rows.columns, *names)
    )


def with_preceding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Column | str,
    **amounts: Column | str,
) -> DataFrame:
    """Add, under each given name, the sum of that amount over the key's earlier rows; 0 for the first.

    Rows are ordered by `block`, then by `order`.
    """

    def add(blocks: Column, inside: Column) -> Column:
        return F.coalesce(blocks, F.lit(0)) + F.coalesce(inside, F.lit(0))

    return _with_preceding_aggregate(rows, keys, block, order, amounts, F.sum, add)


def with_preceding_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Column | str,
    **values: Column | str,
) -> DataFrame:
    """Like `with_sums_before`, with the greatest earlier value; null for the first row."""
    return _with_preceding_aggregate(
        rows, keys, block, order, values, F.max, F.greatest
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    **amounts: Column | str,
) -> DataFrame:
    """One row per maximal run of a key's consecutive rows that agree in `columns`; null equals null.

    A run has its keys and columns, `run_no` from 1, `first_seen`, `last_seen`, `next_run_at` (null for
    the key's last run) and the sum of each named amount. `rows` is read twice.
    """
    if can_use_plain_window(rows, keys):
        return _collapse_runs_in_partition(rows, keys, time, columns, amounts)
    daily_runs = _collapse_runs_in_partition(
        rows.withColumn("_day", date_of(time)), [*keys, "_day"], time, columns, amounts
    )
    return _merge_runs_across_days(materialize(daily_runs), keys, columns, amounts)


def _collapse_runs_in_partition(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    amounts: Mapping[str, Column | str],
) -> DataFrame:
    state = F.struct(*columns)
    in_order = Window.partitionBy(*keys).orderBy(time)
    return (
        rows.withColumns(
            {
                "_changed": F.lag(state).over(in_order) != state,
                "_next": F.lead(time).over(in_order),
            }
        )
        .withColumn(
            "run_no",
            F.count_if("_changed").over(_cumulative_frame(in_order)).cast("int") + 1,
        )
        .groupBy(*keys, "run_no", *columns)
        .agg(
            F.min(time).alias("first_seen"),
            F.max(time).alias("last_seen"),
            F.max_by("_next", time).alias("next_run_at"),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
    )


def _merge_runs_across_days(
    runs: DataFrame, keys: Sequence[str], columns: Sequence[str], amounts: Iterable[str]
) -> DataFrame:
    """Number the runs of single days through, and merge those that go on past midnight."""
    state = F.struct(*columns)
    by_day = Window.partitionBy(*keys).orderBy("_day")
    days = (
        runs.groupBy(*keys, "_day")
        .agg(
            F.min_by(state, "run_no").alias("opening"),
            F.max_by(state, "run_no").alias("closing"),
            F.max("run_no").alias("runs"),
            F.min("first_seen").alias("start"),
        )
        .withColumn(
            "continued",
            F.lag("closing").over(by_day).eqNullSafe(F.col("opening")).cast("int"),
        )
        .select(
            *keys,
            "_day",
            (
                F.expr("sum(runs - continued)").over(_cumulative_frame(by_day))
                - F.col("runs")
            ).alias("_runs_before"),
            F.lead("start").over(by_day).alias("_next_day"),
        )
    )
    return (
        runs.join(days, [*keys, "_day"])
        .groupBy(
            *keys,
            (F.col("_runs_before") + F.col("run_no")).cast("int").alias("run_no"),
            *columns,
        )
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max_by(F.coalesce("next_run_at", "_next_day"), "_day").alias(
                "next_run_at"
            ),
            *(F.sum(name).alias(name) for name in amounts),
        )
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Column | str,
    values: Mapping[str, Column | str],
    fold: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*keys, "_block"]
    # The join would add this filter to one side only, and the two sides could then not share a shuffle.
    blocked = rows.withColumn("_block", block).filter(F.col("_block").isNotNull())
    earlier_blocks = _preceding_frame(Window.partitionBy(*keys).orderBy("_block"))
    carried = (
        blocked.groupBy(*block_keys)
        .agg(*(fold(value).alias(name) for name, value in values.items()))
        .select(
            *block_keys,
            *(fold(name).over(earlier_blocks).alias(f"_{name}") for name in values),
        )
    )
    earlier_rows = _preceding_frame(Window.partitionBy(*block_keys).orderBy(order))
    return blocked.join(carried, block_keys).select(
        *rows.columns,
        *(
            combine(F.col(f"_{name}"), fold(value).over(earlier_rows)).alias(name)
            for name, value in values.items()
        ),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
