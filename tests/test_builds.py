"""Tests for the three star schema builds: quality-gated, quarantined and end-to-end refresh from the API."""

from pathlib import Path

import pytest

from castmart.plans.ingest.extraction import Endpoints
from castmart.plans.ingest.loading import LOAD_LOG
from castmart.plans.monitoring.loads import daily_lag
from castmart.plans.star.gated_build import MODELS, TEST_RESULTS, build_gated
from castmart.plans.star.models import (
    DATA_TESTS,
    DIM_GAMES,
    DIM_STREAMERS,
    FACT,
    TABLE_BY_FEED,
)
from castmart.plans.star.quarantine import quarantine_spec
from castmart.plans.star.quarantined_build import (
    reconcile_record_counts,
    build_with_quarantine,
)
from castmart.plans.star.refresh import refresh
from castmart.sources.dataset import read_raw_feeds
from tests.builders import (
    at,
    frame,
    page,
    path,
    raw_frame,
    raw_row,
    snapshot_key,
    stream,
    user,
)
from tests.support import assert_matches_sql, assert_rows


def single_load_frames(spark, minutes, streams, users, games) -> dict:
    records_by_feed = {"streams": streams, "users": users, "games": games}
    return {
        feed: raw_frame(spark, raw_row(feed, minutes, *records_by_feed[feed]))
        for feed in records_by_feed
    }


def make_endpoints(spark, *pages) -> Endpoints:
    return Endpoints(
        frame(spark, "stream_pages", pages),
        frame(spark, "user_directory", [user("u1", "Ann")]),
        frame(spark, "game_catalog", [("g1", "Chess", None)]),
    )


def test_failed_data_test_skips_only_downstream_table(spark, warehouse):
    runs = build_gated(
        single_load_frames(spark, 0, [stream("a")], [{"id": "u"}], [{"id": "g"}]),
        warehouse,
    )
    assert [run[:3] for run in runs] == [(model, "passed", 1) for model in MODELS]
    assert warehouse.read(TEST_RESULTS).filter("passed").count() == 14

    runs = build_gated(
        single_load_frames(spark, 15, [stream("b")], [{"id": "v"}, {}], [{"id": "h"}]),
        warehouse,
    )
    blocked_runs = [("stg_users", "failed", 2), ("dim_streamers", "skipped", None)]
    assert [run[:3] for run in runs if run.status != "passed"] == blocked_runs
    assert_rows(warehouse.read(DIM_STREAMERS), "user_id", "u")
    assert_rows(warehouse.read(DIM_GAMES), "game_id", "h")
    assert_rows(warehouse.read(FACT), "stream_id", "ab")
    assert_rows(
        warehouse.read(TEST_RESULTS).filter("not passed"),
        "model failures",
        [("stg_users", 1)],
    )


def test_builds_only_selected_model_and_its_staging_view(spark, warehouse):
    raw_feeds = single_load_frames(
        spark, 0, [stream("a")], [{"id": "u"}], [{"id": "g"}]
    )
    assert [run.model for run in build_gated(raw_feeds, warehouse, ["dim_games"])] == [
        "stg_games",
        "dim_games",
    ]
    assert [table.spec.name for table in warehouse.tables()] == [
        TEST_RESULTS.name,
        "dim_games",
    ]
    with pytest.raises(ValueError, match="dim_game"):
        build_gated(raw_feeds, warehouse, ["dim_game"])


def test_gated_build_is_idempotent_on_retry(spark, warehouse, stopped_at):
    raw_feeds = single_load_frames(
        spark, 0, [stream("a")], [{"id": "u"}], [{"id": "g"}]
    )
    with stopped_at(DIM_GAMES.name):
        build_gated(raw_feeds, warehouse)
    assert [run[1:3] for run in build_gated(raw_feeds, warehouse)] == [
        ("passed", 1)
    ] * 6


def test_quarantined_build_passes_data_tests_after_retry(
    spark, awkward_data, warehouse, stopped_at
):
    raw_feeds = read_raw_feeds(spark, awkward_data)
    with stopped_at(DIM_GAMES.name):
        build_with_quarantine(raw_feeds, warehouse)
    assert warehouse.find(DIM_GAMES.name) is None
    build_with_quarantine(raw_feeds, warehouse)
    assert_matches_sql(
        reconcile_record_counts(raw_feeds, warehouse),
        "warehouse_build_quarantined",
        awkward_data,
    )
    for feed, spec in TABLE_BY_FEED.items():
        data_tests = DATA_TESTS.get(spec.name) or DATA_TESTS[f"stg_{feed}"]
        assert data_tests.failures(warehouse.read(spec)).collect() == []
        assert all(
            row.failed_tests for row in warehouse.read(quarantine_spec(spec)).collect()
        )


@pytest.mark.parametrize("table", ["raw_streams", FACT.name, "merged_files"])
def test_interrupted_refresh_recovers_on_retry(
    spark, warehouse, landing, stopped_at, table
):
    pages = page(0, 0, stream("a", viewer_count=2), stream("b", user_id=None)), page(
        15, 0, stream("a", viewer_count=4)
    )
    with stopped_at(table):
        refresh(make_endpoints(spark, *pages), landing, warehouse)
    assert refresh(make_endpoints(spark, *pages), landing, warehouse).collect() == [
        ("Chess", 1, 1, 3.0)
    ]
    assert_rows(
        warehouse.read(FACT),
        "stream_id snapshot_timestamp",
        [("a", at(0)), ("a", at(15))],
    )
    assert_rows(
        warehouse.read(DIM_STREAMERS),
        "display_name source_loaded_at",
        [("Ann", at(15))],
    )
    assert_rows(
        warehouse.read(quarantine_spec(FACT)), "failed_tests", [(["not_null:user_id"],)]
    )


def test_late_arriving_pulls_produce_same_facts_as_on_time_pulls(
    spark, warehouse, landing
):
    refresh(
        make_endpoints(
            spark, page(15, 0, *map(stream, "abc")), page(30, 0, stream("a"))
        ),
        landing,
        warehouse,
    )
    conflicting_pages = [
        page(15, 0, stream("a", viewer_count=7), stream("b", viewer_count=None)),
        page(30, 0, stream("a", viewer_count=None)),
    ]
    late_pages = [
        page(0, 0, stream("a")),
        *(("c1-b", *page_row[1:]) for page_row in conflicting_pages),
    ]
    refresh(make_endpoints(spark, *late_pages), landing, warehouse)
    expected = [("a", at(0), 1), ("a", at(15), 7), ("c", at(15), 1)]
    assert_rows(
        warehouse.read(FACT), "stream_id snapshot_timestamp viewer_count", expected
    )


def test_incremental_refresh_lands_only_new_pulls_and_logs_actual_lag(
    spark, warehouse, landing, tmp_path
):
    pages = [page(minutes, 0, stream("a")) for minutes in (0, 15, 30)]
    refresh(make_endpoints(spark, pages[0]), landing, warehouse)
    refresh(make_endpoints(spark, pages[0], pages[2]), landing, warehouse)
    warehouse.table(LOAD_LOG).compact()
    existing_parts = warehouse.table(FACT).parts()
    second_landing = tmp_path / "second landing"
    refresh(make_endpoints(spark, *pages), str(second_landing), warehouse)
    assert set(second_landing.rglob("*.json")) == {
        Path(second_landing, path(feed, 15)) for feed in TABLE_BY_FEED
    }
    assert set(existing_parts) < set(warehouse.table(FACT).parts())
    assert_rows(warehouse.read(FACT), "snapshot_timestamp", zip(map(at, (0, 15, 30))))
    assert_rows(daily_lag(warehouse.read(LOAD_LOG)), "files late_files", [(3, 3)] * 3)


def test_loads_within_one_millisecond_get_unique_surrogate_keys(spark, warehouse):
    raw_feeds = single_load_frames(spark, 0, [], [], [])
    microsecond = 1 / 60e6
    loads = [
        raw_row("streams", step * microsecond, stream("a"), stream(f"only {step}"))
        for step in (0, 10, 20)
    ]
    build_with_quarantine(raw_feeds | {"streams": raw_frame(spark, *loads)}, warehouse)
    keys = {
        (row.stream_id, row.snapshot_timestamp): row.stream_snapshot_id
        for row in warehouse.read(FACT).collect()
    }
    assert len(set(keys.values())) == 6
    assert keys["a", at(20 * microsecond)] == snapshot_key("a", 0)
    assert keys["only 0", at(0)] == snapshot_key("only 0", 0)
