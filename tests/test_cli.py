"""Tests for the CLI commands, run in sequence as a scheduler would run them."""

import pyarrow.parquet as pq
import pytest

from castmart.cli import main
from castmart.plans.star.models import DIM_GAMES, DIM_STREAMERS, FACT
from tests.builders import at, page, raw_row, stream, user, write_dataset
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def source(tmp_path) -> str:
    return write_dataset(
        tmp_path,
        stream_pages=[
            page(0, 0, stream("a", viewer_count=3)),
            page(15, 0, stream("b", viewer_count=5)),
        ],
        user_directory=[user("u1", "Ann")],
        game_catalog=[("g1", "Chess", None)],
    )


@pytest.fixture
def run(spark, warehouse):
    """Return a function that runs a CLI command against the test warehouse and returns its exit code."""
    return lambda *args: main([*args, "--warehouse", warehouse.root], spark)


def test_commands_run_end_to_end_from_extract_to_report(
    spark, run, source, landing, warehouse, tmp_path, capsys
):
    assert main(["extract", "--source", source, "--landing", landing], spark) == 0
    assert run("load", "--landing", landing, "--stamp", "load") == 0
    assert run("build") == 0
    assert run("mart", "game_snapshot_metrics", "streamer_history_scd2") == 0
    query = "select game_name || total_viewers from game_snapshot_metrics join stg_games using (game_id)"
    assert run("sql", query) == 0
    assert "Chess8" in capsys.readouterr().out
    output_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "query",
                "top_streamers",
                "--source",
                warehouse.root,
                "--output",
                output_dir,
            ],
            spark,
        )
        == 0
    )
    assert pq.read_table(output_dir)["total_viewers"].to_pylist() == [8]


def test_streaming_jobs_consume_ingested_raw_data(run, source, landing, warehouse):
    assert run("ingest", "--source", source, "--landing", landing) == 0
    assert (
        run("stream", "streamers", "--watch", f"{warehouse.root}/raw_users/data") == 0
    )
    assert (
        run("stream", "pull-status", "--watch", landing, "--files-per-batch", "4") == 0
    )
    assert warehouse.find("pull_status").version() == 2
    assert_rows(warehouse.read(DIM_STREAMERS), "display_name", [("Ann",)])
    assert_rows(warehouse.find("pull_status").read(), "status", [("late",)] * 2)


def test_refresh_prints_report_and_compact_lists_obsolete_paths(
    run, source, landing, warehouse, capsys
):
    assert run("refresh", "--source", source, "--landing", landing) == 0
    assert "Chess" in capsys.readouterr().out
    assert run("refresh", "--source", source, "--landing", landing, "--no-report") == 0
    assert capsys.readouterr().out == "" and warehouse.table(FACT).version() == 1
    assert run("fact", "create") == 0
    assert run("compact") == 0
    assert f"{warehouse.root}/{FACT.name}/data/" in capsys.readouterr().out
    assert_rows(warehouse.read(FACT), "stream_id", "b")


def test_invalid_data_fails_gated_build_but_not_rebuild(run, awkward_data, warehouse):
    assert run("build", "--raw", awkward_data, "--select", "dim_games") == 1
    assert warehouse.find(DIM_GAMES.name) is None
    assert run("rebuild", "--raw", awkward_data) == 0
    assert warehouse.read(DIM_GAMES).filter("game_id is null").isEmpty()
    assert run("mart", "dim_games", "--source", awkward_data) == 0
    assert_matches_sql(warehouse.read(DIM_GAMES), "dim_games", awkward_data)


def test_catch_up_loads_backlog_as_separate_snapshots(run, source, landing, warehouse):
    assert run("ingest", "--source", source, "--landing", landing) == 0
    assert run("fact", "catch-up") == 0
    assert_rows(
        warehouse.read(FACT),
        "stream_id snapshot_timestamp",
        [("a", at(0)), ("b", at(15))],
    )


def test_strict_build_fails_on_invalid_cast(run, warehouse, tmp_path):
    raw_dir = write_dataset(
        tmp_path, raw_streams=[raw_row("streams", 0, stream("a", is_mature="n/a"))]
    )
    with pytest.raises(Exception, match="is_mature"):
        run("build", "--raw", raw_dir, "--select", FACT.name, "--strict")
    assert warehouse.find(FACT.name) is None


def test_streaming_jobs_process_fact_rows_exactly_once_across_rewrites(
    run, warehouse, tmp_path
):
    loads = [
        raw_row("streams", 15 * step, stream("a", viewer_count=4 + 4 * step))
        for step in range(3)
    ]
    for n_loads in (1, 2):
        assert (
            run(
                "fact",
                "catch-up",
                "--raw",
                write_dataset(tmp_path, raw_streams=loads[:n_loads]),
            )
            == 0
        )
    for command in (
        ["compact"],
        ["fact", "backfill", "--raw", write_dataset(tmp_path, raw_streams=loads)],
        None,
    ):
        assert not any(
            run("stream", job)
            for job in ("language-audience", "sessions", "record-alerts")
        )
        assert not command or run(*command) == 0
    assert_rows(
        warehouse.find("hourly_language_audience").read(),
        "snapshot_count hours_watched",
        [(3, 6.0)],
    )
    assert_rows(
        warehouse.find("streamer_sessions").read(),
        "snapshot_count peak_viewers",
        [(3, 12)],
    )
    assert_rows(
        warehouse.find("audience_records").read(),
        "previous_record viewers",
        [(None, 4), (4, 8), (8, 12)],
    )
    with pytest.raises(SystemExit, match="more than once"):
        run("stream", "sessions", "--watch", f"{warehouse.root}/{FACT.name}/data")
