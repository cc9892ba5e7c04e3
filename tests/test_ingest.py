"""Tests for ingestion from API pages to landing files to raw tables, including reruns and failures at each step."""

import json
from math import ceil
from pathlib import Path

import pytest

from castmart.plans.ingest.extraction import (
    Endpoints,
    extract_and_land,
    compute_feed_totals,
    lookup_key_batches,
)
from castmart.plans.ingest.loading import (
    LOAD_LOG,
    REJECTED_FILES,
    adopt_load_log,
    ingest,
    load_landing_folder,
    read_raw_tables,
    refresh_raw_tables,
)
from castmart.plans.ingest.paging import PagingLimits, assemble_pulls
from castmart.sources.feeds import FEEDS, union_feeds
from castmart.sources.landing import list_files, with_content, write_files
from castmart.sqlfiles import read_sql
from tests.builders import at, frame, page, path, stream, user, write_dataset
from tests.support import assert_rows, duckdb_rows

ELEMENTS = [
    stream("b", user_id=7, extra={"a": [1.5]}),
    None,
    stream("a", game_id=""),
    stream("b", title='é "😀"\n'),
]


@pytest.fixture
def endpoints(spark) -> Endpoints:
    pages = [
        page(0, 1, *ELEMENTS[2:]),
        page(0, 0, *ELEMENTS[:2], cursor="next"),
        page(15, 0, stream("refused"), status=500),
        page(30, 0),
        page(45, 0, stream("c", user_id="closed", game_id=None)),
    ]
    return Endpoints(
        frame(spark, "stream_pages", pages * 2),
        frame(
            spark, "user_directory", [user("u1", "Ann"), user("7"), user("unmentioned")]
        ),
        frame(spark, "game_catalog", [("g1", "Chess", "{width}"), ("", "None", None)]),
    )


def write_landing_file(landing_dir: str, file_path: str, content: bytes) -> None:
    file = Path(landing_dir, file_path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)


def landed(landing_dir: str) -> dict[str, list]:
    return {
        str(file.relative_to(landing_dir)): json.loads(file.read_bytes())
        for file in Path(landing_dir).rglob("*.json")
    }


def test_pagination_ends_on_first_stop_condition_without_truncating_pages(spark):
    pages = [
        *(page(0, page_number, 1, 2, 3, cursor="next") for page_number in range(3)),
        *(page(15, page_number, 1, cursor="next") for page_number in range(4)),
        page(30, 0, *range(9), cursor=""),
        page(30, 1, status=500),
        *(page(45, page_number, 1, cursor="next") for page_number in (0, 2)),
        page(60, 0, 1, status=None),
    ]
    pulls_df = assemble_pulls(
        frame(spark, "stream_pages", pages), PagingLimits(max_pages=3, max_records=5)
    )
    outcomes = (
        pulls_df.orderBy("pulled_at")
        .select("outcome", "pages_read", "records")
        .collect()
    )
    assert outcomes == [
        ("row_cap", 2, 6),
        ("page_cap", 3, 3),
        ("no_cursor", 1, 9),
        ("failed", 1, 1),
        ("failed", 0, 0),
    ]


def test_successful_pulls_write_one_file_per_feed_and_overwrite_on_rerun(
    endpoints, landing
):
    write_landing_file(landing, path("games", 0), b'["from an earlier run"]')
    files_df = extract_and_land(endpoints, landing)
    payloads = landed(landing)
    assert payloads.keys() == {
        path(feed, pulled_at) for feed in FEEDS for pulled_at in (0, 45)
    }
    assert payloads[path("streams", 0)] == ELEMENTS
    assert payloads[path("games", 0)] == [
        {"id": "g1", "name": "Chess", "box_art_url": "{width}"}
    ]
    fields = [
        "id",
        "login",
        "display_name",
        "type",
        "description",
        "profile_image_url",
        "created_at",
    ]
    assert payloads[path("users", 0)] == [
        dict(zip(fields, row)) for row in (user("7"), user("u1", "Ann"))
    ]
    assert payloads[path("users", 45)] == payloads[path("games", 45)] == []
    assert_rows(
        compute_feed_totals(files_df),
        "*",
        [("streams", 2, 5), ("users", 2, 2), ("games", 2, 1)],
    )


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
def test_each_lookup_id_is_batched_once_and_only_last_batch_is_partial(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    _, id_pairs = duckdb_rows(
        f"SELECT user_id, nullif(game_id, '') FROM ({read_sql('stream_elements')})",
        data_dir,
    )
    lookups = lookup_key_batches(spark, data_dir).collect()
    for feed, referenced_ids in zip(("users", "games"), zip(*id_pairs)):
        ids, rows = sorted(set(referenced_ids) - {None}), [
            row for row in lookups if row.feed == feed
        ]
        assert sorted(row.lookup_id for row in rows) == ids
        assert sorted(row.batch_no for row in rows) == [
            i // 100 for i in range(len(ids))
        ]
        assert {row.feed_batches for row in rows} == {ceil(len(ids) / 100)}


def test_arbitrary_file_paths_stay_inside_landing_folder_and_round_trip(spark, landing):
    files = [
        ("../out.json", "1"),
        ("/a//b", "2"),
        ("a/_hidden", ""),
        ("a/b/c/d/%41 [é]*.gz", "😀"),
    ]
    write_files(frame(spark, "file_path string, content string", files), landing)
    assert list(Path(landing).parent.iterdir()) == [Path(landing)]
    assert_rows(
        with_content(list_files(spark, landing), landing), "file_path content", files
    )


def test_invalid_files_are_rejected_until_fixed(warehouse, landing):
    # The invalid payloads are intentional.
    for name, content in {
        "good": b"[1,\n2]",
        "cut": b"[1,",
        "empty": b"",
        "binary": b'["\xff"]',
    }.items():
        write_landing_file(landing, f"c1/streams/{name}", content)
    write_landing_file(landing, "c1/Streams/elsewhere", b"[]")
    rejected = [
        (f"c1/streams/{name}", "rejected", None) for name in ("empty", "binary", "cut")
    ]
    first_run_df = load_landing_folder(landing, warehouse)
    assert_rows(
        first_run_df,
        "file_path status record_count",
        [*rejected, ("c1/streams/good", "loaded", 2)],
    )

    write_landing_file(landing, "c1/streams/cut", b"[1]")
    write_landing_file(landing, "c1/streams/good", b'["written again"]')
    second_run_df = load_landing_folder(landing, warehouse)
    changed = [("c1/streams/cut", "loaded", 1), ("c1/streams/good", "skipped", None)]
    assert_rows(second_run_df, "file_path status record_count", rejected[:2] + changed)
    assert_rows(
        read_raw_tables(warehouse)["streams"], "raw_json", [("[1,\n2]",), ("[1]",)]
    )
    reasons = ["file is empty", "file is not UTF-8 text", "file is not valid JSON"]
    assert_rows(warehouse.read(REJECTED_FILES), "error_text", zip(reasons))
    attempts = [
        ("loaded", 6),
        ("loaded", 3),
        ("failed", 3),
        ("failed", 0),
        ("failed", 5),
    ]
    assert_rows(
        warehouse.read(LOAD_LOG).dropDuplicates(["load_id"]),
        "status file_bytes",
        attempts,
    )


def test_imported_load_log_skips_loaded_files_and_retries_failed_files(
    spark, warehouse, landing
):
    log_rows = []
    for load_id, status in enumerate(["loaded", "failed"]):
        write_landing_file(landing, f"games/{status}", b"null")
        log_rows.append(
            (load_id, f"games/{status}", "games", at(0), status, None, None)
        )
    adopt_load_log(frame(spark, "load_log", log_rows), warehouse)
    result_df = load_landing_folder(landing, warehouse)
    assert_rows(
        result_df,
        "file_path status",
        [("games/loaded", "skipped"), ("games/failed", "loaded")],
    )


def test_missing_landing_folder_loads_nothing(warehouse, landing):
    assert load_landing_folder(landing, warehouse).collect() == []


def test_nothing_is_loaded_if_landing_write_fails(endpoints, warehouse, landing):
    write_landing_file(landing, "c1/users", b"a file where the folder should be")
    with pytest.raises(Exception, match="c1/users"):
        ingest(endpoints, landing, warehouse)
    assert warehouse.tables() == []


@pytest.mark.parametrize(
    "table", ["pending_load", "raw_users", "rejected_files", "load_log"]
)
def test_rerun_after_interruption_loads_each_file_exactly_once(
    endpoints, warehouse, landing, stopped_at, table
):
    write_landing_file(landing, "c1/games/empty", b"")
    with stopped_at(table):
        ingest(endpoints, landing, warehouse)
    ingest(endpoints, landing, warehouse)
    log_rows = (
        warehouse.read(LOAD_LOG)
        .filter("status = 'loaded'")
        .select("file_path", "feed", "loaded_at")
        .collect()
    )
    assert sorted(attempt.file_path for attempt in log_rows) == sorted(landed(landing))
    assert_rows(
        union_feeds(read_raw_tables(warehouse)), "file_path feed loaded_at", log_rows
    )
    assert warehouse.read(REJECTED_FILES).count() == 1


def test_path_can_be_both_file_and_directory_prefix(spark, tmp_path):
    paths = [
        "c/streams",
        "c/streams/a.json",
        "c/streams/a.json/games/b",
        "c/streams/users",
        "c/streams/users/d",
    ]
    uploads = [
        (file_path, at(0), json.dumps([0] * record_count))
        for record_count, file_path in enumerate(paths)
    ]
    result_df = refresh_raw_tables(spark, write_dataset(tmp_path, landed_files=uploads))
    assert_rows(result_df, "record_count file_path", list(enumerate(paths))[1:])
