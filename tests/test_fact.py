"""Tests for the four fact load modes: inserted rows, unchanged rows and idempotency."""

from pathlib import Path

import pytest

from castmart.plans.star.fact import (
    adopt_fact,
    backfill,
    catch_up,
    create_fact,
    merge_newest_snapshot,
)
from castmart.plans.star.models import FACT
from castmart.plans.star.quarantine import quarantine_spec
from tests.builders import (
    DAY,
    at,
    fact_row,
    frame,
    raw_frame,
    raw_row,
    snapshot_key,
    stream,
)
from tests.support import assert_rows

STORED_FACT_ROWS = [fact_row("a", -DAY), fact_row("a", 0), fact_row("only stored", 0)]


@pytest.fixture
def raw(spark):
    return raw_frame(
        spark,
        raw_row("streams", 0, stream("a", viewer_count=9), stream("hole")),
        raw_row(
            "streams",
            15,
            stream("b", game_id=""),
            stream("incomplete", user_id=None, viewer_count="n/a"),
        ),
        raw_row("streams", 30, stream("c")),
        raw_row("streams", None, stream("undated")),
    )


@pytest.fixture
def stored(spark, warehouse):
    adopt_fact(frame(spark, "fact_history", STORED_FACT_ROWS), warehouse)
    return warehouse


def read_newly_built_rows(warehouse):
    return warehouse.read(FACT).filter(
        "built_at > snapshot_timestamp + interval 1 minute"
    )


def test_full_refresh_keeps_only_latest_snapshot(raw, stored):
    create_fact(raw, stored)
    assert_rows(
        stored.read(FACT),
        "stream_snapshot_id snapshot_timestamp",
        [(snapshot_key("c", 30), at(30))],
    )


@pytest.mark.parametrize("empty_load", [45, 3 * DAY])
def test_empty_loads_do_not_count_as_snapshots(spark, raw, warehouse, empty_load):
    merge_newest_snapshot(
        raw.union(raw_frame(spark, raw_row("streams", empty_load))), warehouse
    )
    assert_rows(warehouse.read(FACT), "stream_id", "c")


def test_load_with_one_non_empty_file_counts_as_snapshot(spark, raw, warehouse):
    empty_files = [raw_row("streams", 45, collector=f"idle{i}") for i in range(20)]
    create_fact(
        raw.union(raw_frame(spark, *empty_files, raw_row("streams", 45, stream("d")))),
        warehouse,
    )
    assert_rows(warehouse.read(FACT), "stream_id", "d")


def test_incremental_load_appends_latest_snapshot_once(raw, stored):
    parts_before = stored.table(FACT).parts()
    merge_newest_snapshot(raw, stored)
    parts_after = stored.table(FACT).parts()
    merge_newest_snapshot(raw, stored)
    assert (
        set(parts_before) < set(parts_after)
        and stored.table(FACT).parts() == parts_after
    )
    assert_rows(read_newly_built_rows(stored), "stream_id", "c")


def test_later_load_in_same_millisecond_overwrites_existing_row(spark, stored):
    merge_newest_snapshot(
        raw_frame(spark, raw_row("streams", 1e-6, stream("a", viewer_count=5))), stored
    )
    expected = [(snapshot_key("a", -DAY), 1), (snapshot_key("a", 0), 5)]
    assert_rows(
        stored.read(FACT).filter("stream_id = 'a'"),
        "stream_snapshot_id viewer_count",
        expected,
    )


@pytest.mark.parametrize("table", [FACT.name, quarantine_spec(FACT).name])
def test_interrupted_catch_up_recovers_without_data_loss_or_duplicates(
    raw, stored, stopped_at, table
):
    with stopped_at(table):
        catch_up(raw, stored)
    assert stored.read(FACT).count() == len(STORED_FACT_ROWS)
    assert_rows(catch_up(raw, stored), "stream_id", "bc")
    assert catch_up(raw, stored).collect() == []
    assert_rows(read_newly_built_rows(stored), "stream_id", "bc")
    failed_tests = ["not_null:viewer_count", "not_null:user_id"]
    assert_rows(
        stored.read(quarantine_spec(FACT)),
        "list_position failed_tests",
        [(1, failed_tests)],
    )


def test_backfill_upserts_rows_and_is_idempotent(raw, stored):
    def build_expected_rows(new_row_action: str) -> list[tuple]:
        new_rows = [("hole", 1), ("b", 1), ("incomplete", None), ("c", 1)]
        existing_rows = [
            ("a", 1, "title", "kept"),
            ("only stored", 1, "title", "kept"),
            ("a", 9, None, "updated"),
        ]
        return existing_rows + [(*row, None, new_row_action) for row in new_rows]

    for action in ("inserted", "updated"):
        assert_rows(
            backfill(raw, stored),
            "stream_id viewer_count stream_title merge_action",
            build_expected_rows(action),
        )
    assert read_newly_built_rows(stored).count() == 5


def test_backfill_joins_only_partitions_with_matching_keys(spark, stored, monkeypatch):
    raw_df = raw_frame(
        spark, *(raw_row("streams", day * DAY, stream("a")) for day in range(3))
    )
    joined_partitions = set()
    original_join = type(raw_df).join

    def spy_on_join(left, right, on, how):
        if on == ["stream_snapshot_id"]:
            joined_partitions.update(
                Path(file).parent.name
                for df in (left, right)
                for file in df.inputFiles()
            )
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(raw_df), "join", spy_on_join)
    assert_rows(
        backfill(raw_df, stored),
        "merge_action",
        zip(["kept", "kept", "updated", "inserted", "inserted"]),
    )
    assert joined_partitions == {"snapshot_date=2025-03-09"}


def test_backfill_handles_misdated_duplicate_and_null_keys(spark, warehouse):
    misdated = (*fact_row("a", DAY)[:-2], at(-DAY), at(0))
    null_key = (None, *fact_row("keyless", 0)[1:])
    null_timestamp = (*fact_row("b", 2 * DAY)[:-2], None, at(0))
    adopt_fact(
        frame(
            spark,
            "fact_history",
            [misdated, null_timestamp, null_key, *[fact_row("c", 0)] * 2],
        ),
        warehouse,
    )
    loads = [
        raw_row("streams", day * DAY, stream(stream_id), stream(None))
        for day, stream_id in enumerate("cabd")
    ]
    expected = [
        *((stream_id, "updated") for stream_id in "abcc"),
        ("d", "inserted"),
        ("keyless", "kept"),
    ]
    assert_rows(
        backfill(raw_frame(spark, *loads * 2), warehouse),
        "stream_id merge_action",
        expected,
    )
    assert_rows(backfill(raw_frame(spark), warehouse), "merge_action", [("kept",)] * 5)
