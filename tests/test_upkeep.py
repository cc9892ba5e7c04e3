"""Tests for star schema recovery, change feed, validation and erasure jobs, including restarts. Data is synthetic."""

import json
from pathlib import Path

import pytest

from castmart.cli import main
from castmart.plans.ingest.loading import LOAD_LOG, RAW_TABLES, read_raw_tables
from castmart.plans.monitoring.load_audit import audit_load_history
from castmart.plans.star import erasure, fact_feed
from castmart.plans.star.erasure import (
    erase_closed_accounts,
    erasure_log_spec,
    unchecked_rows_spec,
)
from castmart.plans.star.fact import adopt_fact, backfill
from castmart.plans.star.fact_feed import (
    load_in_three_commits,
    publish_changes,
    read_changes,
)
from castmart.plans.star.inferred_members import COMPLETE_DIMENSIONS, complete_dimension
from castmart.plans.star.models import DIM_STREAMERS, FACT
from castmart.plans.star.refresh import recover
from castmart.plans.star.strict_build import REFUSED_LOADS
from castmart.sources import feeds
from castmart.sources.folders import Folder
from castmart.sources.landing import list_files
from tests.builders import (
    DAY,
    at,
    fact_frame,
    fact_row,
    frame,
    path,
    raw_frame,
    raw_row,
    stream,
    user,
    write_dataset,
)
from tests.support import assert_rows


def test_recover_loads_out_of_order_backlog_and_records_load_history(
    spark, warehouse, landing, stopped_at
):
    def write_landing_file(feed: str, pull_minute: int, *records: dict) -> None:
        file = Path(landing, path(feed, pull_minute))
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps(records) if records else "")

    write_landing_file("streams", 30, stream("a"))
    write_landing_file("users", 30, {"id": "u1", "display_name": "newer"})
    with stopped_at(FACT.name):
        recover(landing, warehouse)
    recover(landing, warehouse)
    write_landing_file("streams", 0, stream("a"))
    write_landing_file("streams", 15)
    write_landing_file("users", 0, {"id": "u1", "display_name": "older"})
    assert (
        main(["recover", "--landing", landing, "--warehouse", warehouse.root], spark)
        == 0
    )
    assert_rows(warehouse.read(FACT), "snapshot_timestamp", [(at(0),), (at(30),)])
    assert_rows(warehouse.read(DIM_STREAMERS), "display_name", [("newer",)])
    audit_df = audit_load_history(
        list_files(spark, landing), warehouse.read(LOAD_LOG), read_raw_tables(warehouse)
    )
    assert_rows(audit_df, "verdict", zip(["failed", *["loaded"] * 4]))


def test_change_feed_is_exactly_once_across_failure_replay_and_compaction(
    spark, warehouse, monkeypatch
):
    history_df = fact_frame(
        spark,
        fact_row("a", 0, 5),
        fact_row("b", 0, title=None, language=None, started=None),
    )
    loads = raw_row("streams", 0, stream("a"), stream("b")), raw_row(
        "streams", 15, stream("a"), {"id": "c"}
    )
    original_rename = Folder.rename

    def fail_rename_on_second_commit(folder: Folder, source: str, target: str) -> None:
        if target.endswith("0000000002"):
            raise RuntimeError("stopped by the test")
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Folder, "rename", fail_rename_on_second_commit)
        load_in_three_commits(history_df, raw_frame(spark, *loads), warehouse)
    for _ in range(2):
        load_in_three_commits(history_df, raw_frame(spark, *loads), warehouse)
    warehouse.table(FACT).compact()
    publish_changes(warehouse)
    inserts = [
        (1, "insert", "a", 5),
        (1, "insert", "b", 1),
        (2, "insert", "a", 1),
        (3, "insert", "c", None),
    ]
    expected = [*inserts, (3, "before", "a", 5), (3, "after", "a", 1)]
    assert_rows(
        read_changes(warehouse),
        "commit_no change_type stream_id viewer_count",
        expected,
    )


def test_replay_rewrites_only_changed_partitions(spark, warehouse):
    history_df = fact_frame(spark, fact_row("a", -DAY), fact_row("a", 0, 5))
    raw_df = raw_frame(
        spark, raw_row("streams", 0, stream("a")), raw_row("streams", DAY, stream("a"))
    )
    for _ in range(2):
        load_in_three_commits(history_df, raw_df, warehouse)
    catch_up_parts, replay_parts, rerun_parts = (
        set(warehouse.table(FACT).parts_at(version)) for version in (2, 3, 4)
    )
    assert {part.partition for part in catch_up_parts ^ replay_parts} == {"2025-03-09"}
    assert rerun_parts == replay_parts
    expected = [
        (1, "insert", 1),
        (1, "insert", 5),
        (2, "insert", 1),
        (3, "before", 5),
        (3, "after", 1),
    ]
    assert_rows(read_changes(warehouse), "commit_no change_type viewer_count", expected)


def test_change_feed_tracks_key_moved_between_partitions(spark, warehouse):
    misdated = (*fact_row("a", 0)[:-2], at(-DAY), at(0))
    load_in_three_commits(
        fact_frame(spark, misdated),
        raw_frame(spark, raw_row("streams", 0, {"id": "a"})),
        warehouse,
    )
    expected = [(1, "insert", at(-DAY)), (3, "before", at(-DAY)), (3, "after", at(0))]
    assert_rows(
        read_changes(warehouse), "commit_no change_type snapshot_timestamp", expected
    )
    assert_rows(warehouse.read(FACT), "snapshot_timestamp", [(at(0),)])


def test_change_feed_looks_up_fact_keys_once_and_skips_self_comparison(
    spark, warehouse, searches, monkeypatch
):
    compared_ids = []
    original_changed_rows = fact_feed.changed_rows

    def spy_changed_rows(table, df, **kwargs):
        compared_ids.extend(row.stream_id for row in df.collect())
        return original_changed_rows(table, df, **kwargs)

    monkeypatch.setattr(fact_feed, "changed_rows", spy_changed_rows)
    raw_df = raw_frame(
        spark,
        raw_row("streams", 0, stream("stale")),
        raw_row("streams", DAY, stream("new")),
    )
    load_in_three_commits(
        fact_frame(spark, fact_row("old", -DAY), fact_row("stale", 0)),
        raw_df,
        warehouse,
    )
    assert searches == [set(warehouse.table(FACT).parts_at(1))]
    assert compared_ids == ["stale"]


def test_replay_finds_row_moved_to_another_part_by_catch_up(spark, warehouse):
    misdated = (*fact_row("a", DAY, 7)[:-2], at(0), at(0))
    raw_df = raw_frame(
        spark, raw_row("streams", 0, stream("b")), raw_row("streams", DAY, stream("a"))
    )
    load_in_three_commits(
        fact_frame(spark, misdated, fact_row("b", 0, 5), fact_row("c", 0, 3)),
        raw_df,
        warehouse,
    )
    expected = [
        (2, "before", "a", 7),
        (2, "after", "a", 1),
        (3, "before", "b", 5),
        (3, "after", "b", 1),
    ]
    later_changes_df = read_changes(warehouse).filter("commit_no > 1")
    assert_rows(
        later_changes_df, "commit_no change_type stream_id viewer_count", expected
    )
    assert_rows(
        warehouse.read(FACT), "stream_id viewer_count", [("a", 1), ("b", 1), ("c", 3)]
    )


def test_change_feed_handles_duplicates_null_keys_and_incomplete_rows(spark, warehouse):
    history_df = fact_frame(
        spark, *[fact_row("a", 0, 5)] * 2, (None, *fact_row("keyless", 0)[1:])
    )
    loads = [
        raw_row("streams", 0, stream("a")),
        raw_row("streams", 15, stream("b", game_id=None), stream(None)),
    ]
    load_in_three_commits(
        history_df,
        raw_frame(spark, *loads * 2, raw_row("streams", None, stream("c"))),
        warehouse,
    )
    initial_inserts = [(1, "insert", "a"), (1, "insert", "a"), (1, "insert", "keyless")]
    expected = [
        *initial_inserts,
        (3, "before", "a"),
        (3, "after", "a"),
        (3, "insert", "b"),
    ]
    assert_rows(read_changes(warehouse), "commit_no change_type stream_id", expected)


def test_cast_failure_rejects_entire_load_until_fixed(spark, warehouse, tmp_path):
    def run_admit(viewer_count: str) -> int:
        candidate_load = raw_row(
            "streams", 15, stream("b"), stream("c", viewer_count=viewer_count)
        )
        raw_path = write_dataset(
            tmp_path, raw_streams=[raw_row("streams", 0, stream("a")), candidate_load]
        )
        return main(["admit", "--raw", raw_path, "--warehouse", warehouse.root], spark)

    assert run_admit("n/a") == 1
    assert_rows(warehouse.read(FACT), "stream_id", "a")
    assert warehouse.read(REFUSED_LOADS).first().failed_casts == [
        (1, "viewer_count", "n/a")
    ]
    assert run_admit("7") == 0
    assert_rows(warehouse.read(FACT), "stream_id", "abc")


def test_erasure_preserves_other_records_verbatim_and_resumes_after_failure(
    spark, warehouse, stopped_at
):
    truncated = '[{"id": 9'
    retained = '{"id": "u1",\n "x": [0.12345678901234567890123, "\\u00e9"]}'
    cases = {
        f' [ {{"id": 9}}, {retained} , null,"9" ]': f'[{retained},null,"9"]',
        '[{"id": "9"}]': "[]",
        truncated: truncated,
    }
    users_spec = RAW_TABLES["users"]
    warehouse.table(users_spec).append(
        raw_frame(spark, *((f"file {len(text)}", text, None) for text in cases))
    )
    adopt_fact(
        fact_frame(
            spark,
            *(fact_row(f"{user_id}", 0, user=user_id) for user_id in ("u1", "9", None)),
        ),
        warehouse,
    )
    user_directory_df = frame(spark, "user_directory", [user("u1")])
    with stopped_at(users_spec.name):
        erase_closed_accounts(user_directory_df, warehouse)
    erase_closed_accounts(user_directory_df, warehouse)
    assert_rows(warehouse.read(users_spec), "raw_json", zip(cases.values()))
    assert_rows(
        warehouse.read(erasure_log_spec(users_spec)),
        "erased_records erased_accounts changed_rows",
        [(2, 1, 2)],
    )
    assert_rows(
        warehouse.read(unchecked_rows_spec(users_spec)), "file_path", [("file 9",)]
    )
    for spec in (FACT, DIM_STREAMERS):
        assert_rows(warehouse.read(spec), "user_id", [("u1",), (None,)])
    assert_rows(
        erase_closed_accounts(user_directory_df, warehouse),
        "erased_records",
        [(0,), (0,)],
    )


def test_erasure_parses_raw_table_once_and_reparses_only_to_verify_changes(
    spark, warehouse, monkeypatch
):
    parse_calls, parse = [], feeds.read_objects
    monkeypatch.setattr(
        feeds,
        "read_objects",
        lambda text, fields: parse_calls.append([*fields]) or parse(text, fields),
    )
    streams_row = raw_row("streams", 0, stream("a"), stream("b", user_id="gone"))
    warehouse.table(RAW_TABLES["streams"]).append(raw_frame(spark, streams_row))
    warehouse.table(RAW_TABLES["users"]).append(
        raw_frame(spark, raw_row("users", 0, {"id": "u1"}))
    )
    erase_closed_accounts(frame(spark, "user_directory", [user("u1")]), warehouse)
    assert (parse_calls.count(["user_id"]), parse_calls.count(["id"])) == (2, 1)


def test_erasure_looks_up_keys_only_in_multipart_partitions_with_closed_accounts(
    spark, warehouse, searches
):
    closed_account_rows = [fact_row("a", minutes, user="gone") for minutes in (0, DAY)]
    adopt_fact(
        fact_frame(
            spark, *closed_account_rows, fact_row("b", 0), fact_row("c", 2 * DAY)
        ),
        warehouse,
    )
    backfill(
        raw_frame(
            spark, *(raw_row("streams", day * DAY, stream("d")) for day in (1, 2))
        ),
        warehouse,
    )
    fact_before = warehouse.table(FACT)
    searches.clear()
    erase_closed_accounts(frame(spark, "user_directory", [user("u1")]), warehouse)
    assert searches == [set(fact_before.parts(["2025-03-10"]))]
    assert set(fact_before.parts()) - set(warehouse.table(FACT).parts()) == set(
        fact_before.parts_at(1)[:2]
    )
    assert_rows(warehouse.read(FACT), "stream_id", "bcdd")


def test_erasure_counts_duplicate_null_empty_and_malformed_rows(spark, warehouse):
    mixed_row = raw_row(
        "streams",
        0,
        stream("a"),
        stream("b", user_id=9),
        None,
        stream("c", user_id=None),
    )
    undated_row = raw_row(
        "streams",
        None,
        stream("d", user_id="gone"),
        stream("e", user_id="gone"),
        stream("f"),
    )
    # Synthetic null, empty and malformed JSON payloads.
    edge_cases = [
        (f"file {text}", text, at(DAY))
        for text in (None, "", "[]", "null", "{}", '[{"user_id": 9', "[null]")
    ]
    warehouse.table(RAW_TABLES["streams"]).append(
        raw_frame(spark, mixed_row, mixed_row, undated_row, *edge_cases)
    )
    adopt_fact(
        fact_frame(
            spark,
            *(fact_row("a", 0, user=user_id) for user_id in ("u1", "9", "9", None)),
        ),
        warehouse,
    )
    report_df = erase_closed_accounts(
        frame(spark, "user_directory", [user("u1"), user("u1"), user(None)]), warehouse
    )
    expected = [
        (FACT.name, at(0).date(), 2, 2, 1, 2, 0),
        ("raw_streams", at(0).date(), 2, 6, 1, 2, 0),
        ("raw_streams", at(DAY).date(), 0, 1, 0, 0, 4),
        ("raw_streams", None, 2, 1, 1, 1, 0),
    ]
    assert_rows(report_df, "*", expected)


def test_erasure_fails_if_closed_account_records_remain(spark, warehouse, monkeypatch):
    loads = [
        raw_row("streams", minutes, stream("a", user_id="gone")) for minutes in (0, DAY)
    ]
    warehouse.table(RAW_TABLES["streams"]).append(raw_frame(spark, *loads))
    for incomplete_part_selector in (
        lambda table, *_: [],
        lambda table, *_: table.parts()[:1],
    ):
        monkeypatch.setattr(erasure, "_parts_to_rewrite", incomplete_part_selector)
        with pytest.raises(RuntimeError, match="raw_streams still holds"):
            erase_closed_accounts(
                frame(spark, "user_directory", [user("u1")]), warehouse
            )


def test_late_arriving_lookup_replaces_inferred_member(spark, warehouse):
    streams_df = raw_frame(spark, raw_row("streams", 0, stream("a", game_name="chess")))
    fact_df = fact_frame(spark, fact_row("a", 0), fact_row("b", 0, game="g2"))
    for games, member in (
        ([], ("chess", "stream")),
        ([{"id": "g1", "name": "Chess"}], ("Chess", "lookup")),
    ):
        raw_tables = {
            "streams": streams_df,
            "games": raw_frame(spark, raw_row("games", 15, *games)),
        }
        complete_dimension("games", raw_tables, fact_df, warehouse)
        assert_rows(
            warehouse.read(COMPLETE_DIMENSIONS["games"]),
            "game_name origin",
            [member, (None, "unknown")],
        )
