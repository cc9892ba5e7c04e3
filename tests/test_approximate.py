"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from castmart.plans.reports.approximate import (
    DAILY_REACH,
    approx_popular_games,
    approx_viewer_percentiles,
    approx_weekly_reach,
    estimate_reach_between,
    store_daily_reach,
)
from tests.support import assert_same_rows, duckdb_rows


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(
    approx_rows: list, exact_rows: list, n_exact_columns: int
) -> None:
    """Assert that leading columns match and other errors are within max(15%, 5), with 95% within max(5%, 2)."""
    assert_same_rows(
        (row[:n_exact_columns] for row in approx_rows),
        (row[:n_exact_columns] for row in exact_rows),
    )
    for column in range(n_exact_columns, len(exact_rows[0])):
        pairs = [
            (left[column], right[column])
            for left, right in zip(sorted(approx_rows), sorted(exact_rows))
        ]
        assert all(
            abs(approx - exact) <= max(0.15 * exact, 5) and (approx > 0) == (exact > 0)
            for approx, exact in pairs
        )
        assert sum(
            abs(approx - exact) <= max(0.05 * exact, 2) for approx, exact in pairs
        ) >= 0.95 * len(pairs)


def test_distinct_streams_and_streamers_per_game(spark, data_dir):
    query = """SELECT game_id, count(*), avg(viewer_count), count(DISTINCT stream_id), count(DISTINCT user_id)
               FROM fact_history WHERE game_id <> '' GROUP BY game_id"""
    assert_close_counts(
        approx_popular_games(spark, data_dir).collect(),
        duckdb_rows(query, data_dir)[1],
        3,
    )


def test_daily_and_weekly_reach(spark, data_dir):
    query = """WITH seen AS (SELECT DISTINCT game_id, snapshot_timestamp::DATE AS seen_on, user_id
                             FROM fact_history WHERE game_id <> '' AND user_id IS NOT NULL)
               SELECT game_id, ends_on, count(DISTINCT seen_on), count(*) FILTER (seen_on = ends_on),
                      count(DISTINCT user_id)
               FROM (SELECT DISTINCT game_id, seen_on AS ends_on FROM seen) JOIN seen USING (game_id)
               WHERE seen_on BETWEEN ends_on - 6 AND ends_on GROUP BY game_id, ends_on"""
    assert_close_counts(
        approx_weekly_reach(spark, data_dir).collect(),
        duckdb_rows(query, data_dir)[1],
        3,
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """SELECT snapshot_timestamp::DATE, coalesce(lower(nullif(language, '')), 'unknown'), list(viewer_count)
                FROM fact_history WHERE viewer_count IS NOT NULL GROUP BY 1, 2"""
    groups = {
        (day, language): sorted(values)
        for day, language, values in duckdb_rows(query, data_dir)[1]
    }
    for day, language, n_observations, *estimates in approx_viewer_percentiles(
        spark, data_dir
    ).collect():
        values = groups.pop((day, language))
        assert (
            n_observations == len(values)
            and estimates == sorted(estimates)
            and set(estimates) <= set(values)
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(values, estimate) <= (quantile + 0.005) * n_observations + 1
            )
            assert (
                bisect_right(values, estimate)
                >= (quantile - 0.005) * n_observations - 1
            )
    assert not groups


def test_sketches_have_bounded_size_and_merge_across_dates(spark, warehouse):
    for day in (1, 2, 3, 2):
        streamers = spark.range(day * 50_000, day * 50_000 + 100_000).selectExpr(
            "'g' as game_id",
            "string(id) as user_id",
            f"timestamp_ntz '2025-03-0{day}' as snapshot_timestamp",
        )
        store_daily_reach(streamers, warehouse)
    sketches = warehouse.read(DAILY_REACH)
    assert [len(row.streamers) < 9000 for row in sketches.collect()] == [True] * 3
    reach = estimate_reach_between(sketches, date(2025, 3, 2), date(2025, 3, 3)).first()
    assert reach.approx_streamers == pytest.approx(150_000, rel=0.05)
