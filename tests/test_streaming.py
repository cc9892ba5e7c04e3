"""Streaming jobs must match the reference results regardless of batch boundaries, batch order or restarts."""

import json
import os
from datetime import timezone
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from castmart.plans.ingest.loading import (
    LOAD_LOG,
    REJECTED_FILES,
    load_landing_folder,
    read_raw_tables,
)
from castmart.plans.star.history import GAME_HISTORY
from castmart.plans.star.models import DIM_GAMES, DIM_STREAMERS, FACT
from castmart.plans.star.quarantine import quarantine_spec
from castmart.sources.dataset import read_table_stream
from castmart.sources.feeds import union_feeds
from castmart.sources.landing import read_file_stream
from castmart.sqlfiles import read_sql
from castmart.streaming.alerts import (
    AUDIENCE_RECORDS,
    RECORD_ALERTS_JOB,
    STANDING_RECORDS,
)
from castmart.streaming.hourly_metrics import HOURLY_GAME_METRICS, HOURLY_METRICS_JOB
from castmart.streaming.landing import (
    LOAD_BY_PULL_JOB,
    LOAD_JOB,
    PULL_STATUS,
    PULL_STATUS_JOB,
    start_landing_job,
)
from castmart.streaming.language_audience import (
    HOURLY_LANGUAGE_AUDIENCE,
    LANGUAGE_AUDIENCE_JOB,
)
from castmart.streaming.runner import Job, start_job
from castmart.streaming.sessions import (
    OPEN_SESSION_PIECES,
    SESSION_GAP,
    SESSIONS,
    SESSIONS_JOB,
)
from castmart.streaming.star import FACT_JOB, GAMES_JOB, STREAMERS_JOB
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    DAY,
    arrow_table,
    at,
    fact_row,
    path,
    raw_frame,
    raw_row,
    stream,
)
from tests.support import assert_matches_sql, assert_rows, duckdb_rows


def make_micro_batches(table: str) -> list[list]:
    """Split edge-case rows into batches: fact rows by time with mid-session boundaries, others in random order."""
    rows = generate_edge_case_tables(seed=1)[table]
    if table == "fact_history":
        boundaries = [at(minutes) for minutes in (-9 * DAY, 20, 50, DAY, 99 * DAY)]
        return [
            [row for row in rows if start <= row[8] < end]
            for start, end in pairwise(boundaries)
        ]
    Random(0).shuffle(rows)
    return [rows[0::3], rows[1::3], rows[2::3] + rows[0::3]]


@pytest.fixture
def run_with_stop(spark, warehouse, stopped_at, tmp_path):
    """Return a micro-batch runner that fails the second batch just before writing to `stop_before`, then restarts."""

    def run(job: Job, stop_before: str, batches: list[list] | None = None) -> None:
        source_dir = tmp_path / "watched"
        source_dir.mkdir()
        stream_df = read_table_stream(spark, str(source_dir), job.follows)
        for batch_id, rows in enumerate(batches or make_micro_batches(job.follows)):
            pq.write_table(
                arrow_table(job.follows, rows), source_dir / f"{batch_id}.parquet"
            )
            if batch_id == 1:
                with stopped_at(stop_before):
                    start_job(job, stream_df, warehouse).awaitTermination()
            start_job(job, stream_df, warehouse).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "stop_before", "table", "query"),
    [
        (
            HOURLY_METRICS_JOB,
            HOURLY_GAME_METRICS,
            HOURLY_GAME_METRICS,
            "streaming_hourly_game_metrics",
        ),
        (PULL_STATUS_JOB, PULL_STATUS, PULL_STATUS, "streaming_pull_completeness"),
        (
            LANGUAGE_AUDIENCE_JOB,
            HOURLY_LANGUAGE_AUDIENCE,
            HOURLY_LANGUAGE_AUDIENCE,
            "streaming_language_audience",
        ),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_restarted_job_matches_reference_sql(
    run_with_stop, warehouse, awkward_data, job, stop_before, table, query
):
    run_with_stop(job, stop_before.name)
    assert_matches_sql(warehouse.read(table), query, awkward_data)


@pytest.mark.parametrize(
    ("job", "table", "query", "elements", "is_unfit"),
    [
        (
            FACT_JOB,
            FACT,
            "streaming_fact_merge",
            "stream_elements",
            "stream_id IS NULL OR snapshot_timestamp IS NULL",
        ),
        (
            STREAMERS_JOB,
            DIM_STREAMERS,
            "streaming_dim_streamers",
            "user_elements",
            "user_id IS NULL",
        ),
    ],
    ids=["fact", "streamers"],
)
def test_deduplicates_across_batches(
    run_with_stop, warehouse, awkward_data, job, table, query, elements, is_unfit
):
    run_with_stop(job, stop_before=quarantine_spec(table).name)
    assert_matches_sql(warehouse.read(table), query, awkward_data)
    quarantine_sql = f"SELECT file_path, list_position FROM (SELECT DISTINCT * FROM ({read_sql(elements)})) WHERE {is_unfit}"
    assert_rows(
        warehouse.read(quarantine_spec(table)),
        "file_path list_position",
        duckdb_rows(quarantine_sql, awkward_data)[1],
    )


def test_games_job_updates_dimension_and_scd2_history(
    run_with_stop, warehouse, awkward_data
):
    run_with_stop(GAMES_JOB, GAME_HISTORY.name)
    assert_matches_sql(
        warehouse.read(GAME_HISTORY), "game_history_scd2_merge", awkward_data
    )
    _, games = duckdb_rows(read_sql("dim_games"), awkward_data)
    games_with_id = [game for game in games if game[0] is not None]
    assert_rows(
        warehouse.read(DIM_GAMES), "game_id game_name box_art_url", games_with_id
    )


def test_open_sessions_survive_restart(
    run_with_stop, warehouse, awkward_data, any_group_size
):
    run_with_stop(SESSIONS_JOB, OPEN_SESSION_PIECES.name)
    assert_matches_sql(
        warehouse.read(SESSIONS), "streaming_streamer_sessions", awkward_data
    )
    open_session_ends = [
        row.session_end for row in warehouse.read(OPEN_SESSION_PIECES).collect()
    ]
    assert max(open_session_ends) - min(open_session_ends) <= SESSION_GAP


@pytest.mark.parametrize("stop_before", [AUDIENCE_RECORDS.name, STANDING_RECORDS.name])
def test_audience_records_survive_restart_and_alert_exactly_once(
    run_with_stop, warehouse, awkward_data, stop_before
):
    run_with_stop(RECORD_ALERTS_JOB, stop_before)
    assert_matches_sql(
        warehouse.read(AUDIENCE_RECORDS).filter("is_alert"),
        "streaming_record_alerts",
        awkward_data,
    )


@pytest.mark.parametrize("stop_before", ["raw_games", "load_log"])
def test_each_path_is_loaded_once_across_restart(
    run_with_stop, warehouse, awkward_data, stop_before
):
    uploads = sorted(
        generate_edge_case_tables(seed=1)["landed_files"], key=lambda upload: upload[1]
    )
    run_with_stop(LOAD_JOB, stop_before, [uploads[:20], uploads[20:90], uploads[90:]])
    log_df = warehouse.read(LOAD_LOG)
    assert_matches_sql(
        log_df.replace("failed", "rejected", "status"),
        "auto_ingest_files",
        awkward_data,
    )
    for status, df in (
        ("loaded", union_feeds(read_raw_tables(warehouse))),
        ("failed", warehouse.read(REJECTED_FILES)),
    ):
        attempts = (
            log_df.filter(log_df.status == status)
            .select("file_path", "feed", "loaded_at")
            .collect()
        )
        assert_rows(df, "file_path feed loaded_at", attempts)


def test_streaming_and_batch_ingestion_can_alternate_without_duplicates(
    spark, warehouse, landing
):
    def upload(pulled: int) -> None:
        file = Path(landing, path("streams", pulled, "c 1"))
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps([stream("a")], indent=1))
        os.utime(file, (0, at(pulled + 1).replace(tzinfo=timezone.utc).timestamp()))

    upload(150)
    start_job(LOAD_JOB, read_file_stream(spark, landing), warehouse).awaitTermination()
    upload(165)
    load_landing_folder(landing, warehouse)
    upload(-30 * DAY)
    streaming_query = start_job(
        LOAD_JOB, read_file_stream(spark, landing), warehouse, every="1 second"
    )
    streaming_query.processAllAvailable()
    streaming_query.stop()
    expected = [
        (path("streams", pulled, "c 1"), at(pulled + 1), 1)
        for pulled in (150, 165, -30 * DAY)
    ]
    assert_rows(warehouse.read(LOAD_LOG), "file_path landed_at record_count", expected)
    assert read_raw_tables(warehouse)["streams"].count() == 3


def test_landing_job_processes_empty_and_hidden_files_once(warehouse, landing):
    uploads = {
        path("streams", 15): "[1]",
        "c1/streams/_x.json": "[1, 2]",
        "c1/streams/empty.json": "",
    }
    for file_path, content in uploads.items():
        Path(landing, file_path).parent.mkdir(parents=True, exist_ok=True)
        Path(landing, file_path).write_text(content)
        start_landing_job(LOAD_BY_PULL_JOB, landing, warehouse).awaitTermination()
    expected = zip(uploads, ["loaded", "loaded", "failed"], [1, 2, None])
    assert_rows(warehouse.read(LOAD_LOG), "file_path status record_count", expected)
    assert_rows(
        read_raw_tables(warehouse)["streams"].filter("raw_json = '[1]'"),
        "loaded_at",
        [(at(15),)],
    )


def test_row_arriving_three_days_late_is_counted_once_across_restart(
    run_with_stop, warehouse
):
    batches = [
        [fact_row("a", 0, 8), fact_row("a", 3 * DAY, 4)],
        [fact_row("b", 15, 12)],
    ]
    run_with_stop(LANGUAGE_AUDIENCE_JOB, HOURLY_LANGUAGE_AUDIENCE.name, batches)
    hourly_df = warehouse.read(HOURLY_LANGUAGE_AUDIENCE)
    assert_rows(
        hourly_df,
        "hour_start snapshot_count hours_watched",
        [(at(0), 2, 5.0), (at(3 * DAY), 1, 1.0)],
    )


def test_small_batch_does_not_rewrite_existing_dimension_files(spark, warehouse):
    def upsert_profiles(minutes: int, name: str, *user_ids: str) -> list:
        profiles = ({"id": user_id, "display_name": name} for user_id in user_ids)
        STREAMERS_JOB.step(
            raw_frame(spark, raw_row("users", minutes, *profiles)), warehouse, None
        )
        return warehouse.table(DIM_STREAMERS).parts()

    base_parts = upsert_profiles(15, "first", *"abc")
    _ = upsert_profiles(30, "newer", "a")
    parts = upsert_profiles(0, "older", "b")
    dimension = warehouse.find(DIM_STREAMERS.name)
    expected = [("a", "newer"), ("b", "first"), ("c", "first")]
    assert (
        set(base_parts) < set(parts)
        and dimension.read_parts(set(parts) - set(base_parts)).count() == 2
    )
    assert_rows(dimension.read(), "user_id display_name", expected)
    dimension.compact()
    assert_rows(
        dimension.read_parts(dimension.parts()), "user_id display_name", expected
    )
