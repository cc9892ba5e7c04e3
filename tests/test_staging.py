"""Tests for staging deduplication precedence and the data quality checks on staged output."""

import json

import pytest

from castmart.operators.checks import DataTests
from castmart.plans.quality.data_tests import data_test_failures, data_test_suite
from castmart.plans.star.staging import (
    stage_games,
    stage_streams,
    stage_streams_by_pull,
    stage_users,
    stg_games,
)
from tests.builders import at, frame, raw_frame, raw_row, stream
from tests.support import assert_rows


def test_snapshot_deduplication_keeps_last_element_of_max_file_path(spark):
    raw_df = raw_frame(
        spark,
        raw_row(
            "streams",
            15,
            stream(1, title="first"),
            stream("1", title="last", viewer_count=None),
            None,
            {},
        ),
        raw_row(
            "streams",
            15,
            None,
            None,
            None,
            None,
            stream("1", title="earlier pull"),
            pulled=0,
        ),
        raw_row("streams", 30, stream("1", title="next load")),
    )
    expected = [
        ("1", at(15), "last", None),
        (None, at(15), None, None),
        ("1", at(30), "next load", 1),
    ]
    assert_rows(
        stage_streams(raw_df),
        "stream_id snapshot_timestamp stream_title viewer_count",
        expected,
    )


def test_staging_by_pull_keeps_late_files_separate_and_deduplicates_reloads(spark):
    loads = [(15, 0), (15, 15), (30, 15)]
    raw_df = raw_frame(
        spark,
        *(
            raw_row("streams", loaded, stream("1"), pulled=pulled)
            for loaded, pulled in loads
        )
    )
    assert_rows(
        stage_streams_by_pull(raw_df),
        "extracted_at loaded_at",
        [(at(0), at(15)), (at(15), at(30))],
    )


def test_user_deduplication_keeps_entire_latest_row_and_treats_null_load_time_as_latest(
    spark,
):
    raw_df = raw_frame(
        spark,
        raw_row("users", 0, {"id": "a", "login": "old", "description": "old"}),
        raw_row(
            "users", 15, {"id": "a", "login": "new"}, {"id": "b", "login": "dated"}
        ),
        raw_row("users", None, {"id": "b", "login": "undated"}),
    )
    assert_rows(
        stage_users(raw_df),
        "user_id user_login description",
        [("a", "new", None), ("b", "undated", None)],
    )


def test_box_art_url_size_placeholders_are_replaced(spark):
    raw_df = raw_frame(
        spark,
        raw_row(
            "games", 0, {"id": 1, "box_art_url": "{width}x{height}/{width}"}, {"id": 2}
        ),
    )
    assert_rows(
        stage_games(raw_df), "game_id box_art_url", [("1", "288x384/288"), ("2", None)]
    )


def test_strict_staging_raises_on_invalid_cast_but_allows_null(spark):
    null_df, invalid_df = (
        raw_frame(spark, raw_row("streams", 0, stream("1", viewer_count=v)))
        for v in (None, "n/a")
    )
    assert_rows(stage_streams(null_df, strict=True), "viewer_count", [(None,)])
    assert_rows(stage_streams(invalid_df), "viewer_count", [(None,)])
    with pytest.raises(Exception, match="viewer_count is no bigint: n/a"):
        stage_streams(invalid_df, strict=True).collect()


def test_staging_model_is_registered_as_view(spark, awkward_data):
    staged_df = stg_games(spark, awkward_data)
    assert_rows(spark.table("stg_games"), "*", staged_df.collect())


@pytest.mark.parametrize(
    ("key", "test_name", "repeated"),
    [(["a"], "unique", ["x"]), (["a", "b"], "unique_combination", ["x", None])],
)
def test_duplicate_nulls_violate_uniqueness_only_for_composite_keys(
    spark, key, test_name, repeated
):
    df = frame(spark, "a string, b int", [("x", 1)] * 3 + [(None, 1)] * 2 + [("", 1)])
    data_tests = DataTests(key, required=["a", "b"])
    uniqueness_result = (test_name, ",".join(key), len(repeated), False)
    expected = [
        uniqueness_result,
        ("not_null", "a", 2, False),
        ("not_null", "b", 0, True),
    ]
    assert_rows(
        data_tests.outcomes(df), "test_name column_name failures passed", expected
    )
    duplicates = [
        json.loads(row.culprit)
        for row in data_tests.failures(df).collect()
        if row.test_name == test_name
    ]
    assert {duplicate["a"] for duplicate in duplicates} == set(repeated)


def test_failure_details_match_failure_counts(spark, awkward_data):
    key_columns = ["model", "test_name", "column_name"]
    failure_counts = (
        data_test_suite(spark, awkward_data)
        .filter("not passed")
        .select(*key_columns, "failures")
        .collect()
    )
    assert failure_counts
    for failures_df in (
        spark.table("data_test_failures"),
        data_test_failures(spark, awkward_data),
    ):
        assert_rows(failures_df.groupBy(key_columns).count(), "*", failure_counts)
