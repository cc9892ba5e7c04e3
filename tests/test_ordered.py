"""Operators that split large groups must match a plain Python reference computed over each full group."""

from collections import Counter
from itertools import groupby
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from castmart.functions.clock import date_of
from castmart.operators.batching import time_quantile_bucket, with_batch_numbers
from castmart.operators.joins import join_as_of, with_group_summary
from castmart.operators.ordered import (
    WINDOW_ROWS,
    collapse_runs,
    can_use_plain_window,
    with_previous_rows,
    with_preceding_sums,
)
from castmart.operators.quantiles import exact_percentile, rank_distinct_values
from tests.builders import DAY, at, frame
from tests.support import assert_rows

SERIES_SCHEMA = "key string, time timestamp_ntz, state string, amount bigint"


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple]]:
    """Return time-ordered rows per key, covering dense data, single-row days and a constant state."""
    rng = Random(3)
    sizes = {"dense": 200, "sparse": 9, "steady": 20, "": 1}
    states = ["a", "a", "b", None]
    return {
        key: [
            (
                key,
                at(minute),
                None if key == "steady" else rng.choice(states),
                rng.randint(-5, 9),
            )
            for minute in sorted(rng.sample(range(0, 9 * DAY, 30), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    return frame(
        spark,
        SERIES_SCHEMA,
        [row for group in series.values() for row in reversed(group)],
    )


def test_plain_window_is_allowed_up_to_group_size_limit(spark):
    hot_key_df = spark.range(WINDOW_ROWS + 1).withColumn("key", F.lit("hot"))
    assert not can_use_plain_window(hot_key_df, ["key"])
    assert can_use_plain_window(hot_key_df.filter("id > 0"), ["key"])
    assert can_use_plain_window(hot_key_df.filter("id < 0"), ["key"])


def test_previous_rows_are_found_across_days(rows, series, any_group_size):
    expected = [
        (
            key,
            row[1],
            *(
                group[index - offset][1] if index >= offset else None
                for offset in (1, 2, 3)
            ),
        )
        for key, group in series.items()
        for index, row in enumerate(group)
    ]
    lagged_df = with_previous_rows(rows, ["key"], "time", ["time"], depth=3)
    assert_rows(
        lagged_df, "key time previous.time previous_2.time previous_3.time", expected
    )


def test_collapsed_runs_span_day_boundaries(rows, series, any_group_size):
    expected = []
    for key, group in series.items():
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        for run_no, run in enumerate(runs, 1):
            next_run_at = runs[run_no][0][1] if run_no < len(runs) else None
            expected.append(
                (
                    key,
                    run_no,
                    run[0][2],
                    run[0][1],
                    run[-1][1],
                    next_run_at,
                    sum(row[3] for row in run),
                )
            )
    runs = collapse_runs(rows, ["key"], "time", ["state"], total="amount")
    assert_rows(
        runs, "key run_no state first_seen last_seen next_run_at total", expected
    )


def test_preceding_sums_accumulate_across_blocks(rows, series):
    expected = [
        (key, row[1], sum(prior_row[3] for prior_row in group[:index]))
        for key, group in series.items()
        for index, row in enumerate(group)
    ]
    assert_rows(
        with_preceding_sums(rows, ["key"], date_of("time"), "time", before="amount"),
        "key time before",
        expected,
    )


def test_as_of_join_takes_all_values_from_latest_matching_row(
    spark, series, any_group_size
):
    rng = Random(4)
    times = [
        None,
        at(-1),
        *(row[1] for row in series["sparse"]),
        *(at(minute) for minute in range(0, 10 * DAY, 700)),
    ]
    events = [
        (event_id, rng.choice([*series, "unknown", None]), rng.choice(times))
        for event_id in range(300)
    ]
    unmatched_rows = [(None, at(0), "no key", 0), ("dense", None, "no time", 0)]
    history = [row for group in series.values() for row in group] + unmatched_rows
    expected = []
    for event_id, key, event_time in events:
        candidates = [
            row[1:3]
            for row in series.get(key, [])
            if event_time and row[1] <= event_time
        ]
        expected.append((event_id, *(candidates[-1] if candidates else (None, None))))
    events_df = frame(spark, "number int, key string, seen timestamp_ntz", events)
    joined_df = join_as_of(
        events_df, frame(spark, SERIES_SCHEMA, history), "key", "seen", "time"
    )
    assert_rows(joined_df, "number time state", expected)


def test_group_summaries_cover_all_salts(rows, series):
    expected = [
        (key, row[1], group[0][1], len(group))
        for key, group in series.items()
        for row in group
    ]
    assert_rows(
        with_group_summary(rows, "key", "time"),
        "key time least_member members",
        expected,
    )


def test_percentiles_are_exact(spark):
    rng = Random(5)
    groups = {
        "tail": [int(rng.paretovariate(0.4)) - 3 for _ in range(1001)],
        "ties": [7] * 100,
        "one": [2**62],
    }
    rows_with_nulls = [(key, value) for key in groups for value in [*groups[key], None]]
    values_df = frame(spark, "key string, value bigint", rows_with_nulls)
    percents = (1, 50, 90, 100)
    columns = [
        exact_percentile("value", percent).alias(f"p{percent}") for percent in percents
    ]
    expected = [
        (
            key,
            *(
                sorted(group)[ceil(len(group) * percent / 100) - 1]
                for percent in percents
            ),
        )
        for key, group in groups.items()
    ]
    assert_rows(
        rank_distinct_values(values_df, ["key"], "value").groupBy("key").agg(*columns),
        "*",
        expected,
    )


def test_batches_are_filled_and_independent_of_partitioning(spark):
    ids_df = spark.range(450).select(
        F.when(F.col("id") < 250, "a").otherwise("b").alias("feed"), "id"
    )
    first, second = (
        sorted(with_batch_numbers(ids_df.repartition(n), "feed", "id", 100).collect())
        for n in (1, 7)
    )
    batch_sizes = Counter((row.feed, row.batch_no) for row in first)
    assert batch_sizes == {
        ("a", 0): 100,
        ("a", 1): 100,
        ("a", 2): 50,
        ("b", 0): 100,
        ("b", 1): 100,
    }
    assert first == second


def test_time_buckets_are_contiguous_with_nulls_last(spark):
    times_df = frame(
        spark,
        "time timestamp_ntz",
        [(at(minute // 4),) for minute in range(120)] + [(None,)],
    )
    bucket_by_time = dict(
        times_df.select("time", time_quantile_bucket(times_df, "time", 3)).collect()
    )
    assert bucket_by_time.pop(None) == 2
    buckets = [bucket_by_time[time] for time in sorted(bucket_by_time)]
    assert (
        buckets == sorted(buckets)
        and min(Counter(buckets)[bucket] for bucket in range(3)) >= 8
    )
