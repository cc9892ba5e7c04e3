"""Tests that incrementally maintained marts match a full rebuild."""

from pyspark.sql import functions as F

from castmart.functions.clock import utc_now
from castmart.plans.star.aggregates import (
    STREAMER_DAILY_METRICS,
    refresh_streamer_daily_metrics,
)
from castmart.plans.star.enrichment import STAR_WIDE, star_wide_export
from castmart.plans.star.history import GAME_HISTORY, GAME_SIGHTINGS, merge_game_history
from castmart.sources.dataset import read_raw
from tests.builders import DAY, at, fact_row, frame, raw_frame, raw_row, stream
from tests.support import assert_matches_sql, assert_rows


def test_late_arriving_file_splits_scd2_version_and_correction_merges_it(
    spark, warehouse
):
    def merge_and_get_versions(*records: tuple[int, int, str]):
        rows = [
            raw_row("games", loaded, {"id": 1, "name": name}, pulled=pulled)
            for pulled, loaded, name in records
        ]
        merge_game_history(raw_frame(spark, *rows), warehouse)
        versions_df = warehouse.read(GAME_HISTORY).orderBy("valid_from")
        return versions_df.select("game_name", "valid_from", "valid_to").collect()

    single_version = [("Chess", at(0), None)]
    split_versions = [
        ("Chess", at(0), at(DAY)),
        ("Go", at(DAY), at(2 * DAY)),
        ("Chess", at(2 * DAY), None),
    ]
    assert (
        merge_and_get_versions((0, 0, "Chess"), (2 * DAY, 2 * DAY, "Chess"))
        == single_version
    )
    assert merge_and_get_versions((DAY, 3 * DAY, "Go")) == split_versions
    assert merge_and_get_versions((DAY, 4 * DAY, "Chess")) == single_version
    assert merge_and_get_versions((DAY, 3 * DAY, "Go")) == single_version
    assert warehouse.read(GAME_SIGHTINGS).count() == 3


def test_game_history_is_independent_of_batch_order(
    spark, awkward_data, warehouse, any_group_size
):
    raw_df = read_raw(spark, awkward_data, "games")
    for batch_id in (2, 0, 1, 0):
        merge_game_history(
            raw_df.filter(
                F.pmod(F.xxhash64("file_path", "loaded_at"), F.lit(3)) == batch_id
            ),
            warehouse,
        )
    assert_matches_sql(
        warehouse.read(GAME_HISTORY), "game_history_scd2_merge", awkward_data
    )


def test_daily_metrics_do_not_double_count_or_rewrite_old_partitions(spark, warehouse):
    stored_rows = [fact_row("a", -DAY, 1), fact_row("a", 0, 2)]
    raw_df = raw_frame(
        spark,
        *(
            raw_row("streams", minute, stream("a", viewer_count=4), stream("b"))
            for minute in (0, 15)
        )
    )
    caught_up_rows = [*stored_rows, fact_row("a", 15, 4), fact_row("b", 15, 1)]
    refresh_streamer_daily_metrics(
        frame(spark, "fact_history", stored_rows), raw_df.limit(0), warehouse
    )
    first_day_parts = warehouse.table(STREAMER_DAILY_METRICS).parts(["2025-03-08"])
    for fact_rows in (stored_rows, stored_rows, caught_up_rows):
        refresh_streamer_daily_metrics(
            frame(spark, "fact_history", fact_rows), raw_df, warehouse
        )
        metrics_table = warehouse.table(STREAMER_DAILY_METRICS)
        assert_rows(
            metrics_table.read(),
            "snapshot_count broadcasts total_viewers",
            [(1, 1, 1), (3, 2, 7)],
        )
        assert metrics_table.parts(["2025-03-08"]) == first_day_parts


def test_daily_metrics_include_catch_up_and_backfill_rows(spark, warehouse):
    stored_df = frame(spark, "fact_history", [fact_row("a", DAY)])
    late_df = frame(
        spark, "fact_history", [fact_row("b", day * DAY) for day in range(3)]
    )
    for fact_df in (
        stored_df,
        stored_df.union(late_df.withColumn("built_at", utc_now())),
    ):
        refresh_streamer_daily_metrics(fact_df, raw_frame(spark), warehouse)
    assert_rows(
        warehouse.read(STREAMER_DAILY_METRICS), "broadcasts", [(1,), (2,), (1,)]
    )


def test_export_overwrites_previous_run_and_is_partitioned_by_date(
    spark, awkward_data, warehouse
):
    for _ in range(2):
        star_wide_export(spark, awkward_data, warehouse)
    export_table = warehouse.table(STAR_WIDE)
    assert_matches_sql(export_table.read(), "star_wide_export", awkward_data)
    (file,) = export_table.read(["2025-03-09"]).inputFiles()
    assert "/snapshot_date=2025-03-09/" in file
