"""Boundary-value tests for reports and monitors, using inputs small enough to verify by hand."""

from datetime import date
from math import log

from castmart.plans.monitoring.loads import daily_lag, measure_freshness
from castmart.plans.monitoring.schedule import find_pull_gaps, find_skipped_snapshots
from castmart.plans.monitoring.volume import detect_volume_anomalies
from castmart.plans.quality.dimension_audits import find_outdated_records
from castmart.plans.quality.raw_audits import (
    check_lookup_coverage,
    find_unreadable_files,
    profile_payload_fields,
)
from castmart.plans.reports.audience import measure_turnover
from castmart.plans.reports.broadcasts import (
    estimate_missed_readings,
    find_viewer_spikes,
)
from castmart.plans.reports.content import find_distinctive_terms, measure_tags_daily
from castmart.plans.reports.games import compare_last_two_weeks, measure_concentration
from castmart.plans.reports.star_reports import rank_streamers_by_viewers
from castmart.plans.reports.streamers import count_active_streamers, rank_all_streamers
from castmart.plans.star.aggregates import build_cube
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
)
from tests.support import assert_rows


def test_ranking_sums_by_display_name_and_excludes_unmatched_users_and_null_viewers(
    spark,
):
    viewers = {"a": 2, "b": 3, "nameless": 5, "unknown": 99, "unmeasured": None}
    names = [("a", "Ann"), ("b", "Ann"), ("nameless", None), ("unmeasured", "Bo")]
    fact_df = fact_frame(
        spark, *(fact_row(user, 0, count, user) for user, count in viewers.items())
    )
    ranking_df = rank_streamers_by_viewers(
        fact_df, frame(spark, "user_id string, display_name string", names)
    )
    assert ranking_df.collect() == [(1, "Ann", 5, 2), (2, None, 5, 1)]


def test_tied_streamers_have_same_rank_and_cumulative_share(spark):
    fact_df = fact_frame(
        spark,
        *(fact_row(user, 0, count, user) for user, count in zip("abcd", [6, 2, 2, 0])),
    )
    expected = [("a", 1, 0.6), ("b", 2, 1.0), ("c", 2, 1.0), ("d", 4, 1.0)]
    assert_rows(
        rank_all_streamers(fact_df), "user_id overall_rank cumulative_share", expected
    )
    assert_rows(
        measure_concentration(fact_df),
        "streamers gini",
        [(4, (4 + 4 + 6 + 0 + 2 + 2) / (4 * 10))],
    )


def test_spike_baseline_covers_exactly_the_previous_hour_across_midnight(spark):
    history = [(-61, 9000), (-60, 40), (-15, 60)]
    series = {
        "just enough": [*history, (0, 150)],
        "one short": [*history, (0, 149)],
        "too young": [(-15, 1), (0, 900)],
    }
    fact_df = fact_frame(
        spark,
        *(
            fact_row(name, *reading)
            for name, readings in series.items()
            for reading in readings
        ),
    )
    assert_rows(
        find_viewer_spikes(fact_df),
        "stream_id baseline_rows baseline_viewers",
        [("just enough", 2, 50.0)],
    )


def test_turnover_counts_missed_snapshot_as_exit_and_reentry(spark, any_group_size):
    readings = [
        ("a", -15, 5),
        ("b", -15, 7),
        ("a", 0, 6),
        ("a", 45, None),
        ("b", 45, 9),
    ]
    turnover_df = measure_turnover(
        fact_frame(spark, *(fact_row(*reading) for reading in readings))
    )
    assert_rows(
        turnover_df,
        "*",
        [(at(0), at(-15), 0, 1, 1, 0, 7, 1), (at(45), at(0), 1, 0, 1, 9, 0, -6)],
    )


def test_streamer_counts_as_returning_only_after_seven_inactive_days(spark):
    activity = [("regular", 1), ("regular", 8), ("returner", 0), ("returner", 8)]
    counts_df = count_active_streamers(
        fact_frame(
            spark, *(fact_row(user, day * DAY, user=user) for user, day in activity)
        )
    )
    assert sorted(counts_df.collect())[7:] == [
        (date(2025, 3, 16), 0, 1, 0, 0),
        (date(2025, 3, 17), 2, 2, 0, 1),
    ]


def test_missed_readings_are_interpolated_and_jitter_is_ignored(spark):
    fact_df = fact_frame(
        spark,
        *(
            fact_row("a", *reading)
            for reading in [(0, 7), (22, 10), (37, None), (66, 40)]
        ),
    )
    assert_rows(estimate_missed_readings(fact_df), "*", [("a", 1, 2, 2, (20 + 30) / 4)])


def test_stopped_collector_is_reported_as_stale_without_a_gap(spark):
    pulls = {"fresh": [0, 60], "behind": [30], "stale": [0, 15], "never_loaded": [75]}
    files = [
        (path("streams", pulled, collector), collector)
        for collector in pulls
        for pulled in pulls[collector]
    ]
    gaps_df = find_pull_gaps(
        raw_frame(spark, *((file, "[]", None) for file, _ in files))
    )
    assert gaps_df.collect() == [("fresh", at(15), at(60), 3)]
    attempts = [
        (
            index,
            file,
            "streams",
            at(80),
            "failed" if collector == "never_loaded" else "loaded",
            2,
            None,
        )
        for index, (file, collector) in enumerate(files)
    ]
    freshness_df = measure_freshness(frame(spark, "load_log", attempts), now=at(90))
    assert_rows(freshness_df, "collector status", zip(pulls, pulls))


def test_build_uses_only_latest_load_at_or_before_build_time(spark):
    raw_df = raw_frame(
        spark,
        *(raw_row("streams", loaded, stream("a")) for loaded in (1, 15, 16)),
        raw_row("streams", 17),
    )
    assert_rows(
        find_skipped_snapshots(raw_df),
        "build_at is_skipped",
        [(at(15), True), (at(15), False), (at(30), False)],
    )


def test_volume_anomalies_use_time_of_day_baseline(spark):
    sizes = {0: [100, 49, 100, 151, 150], 15: [2, 2, 1, 6, 2]}
    slots = [
        (day * DAY + minute, size)
        for minute in sizes
        for day, size in enumerate(sizes[minute])
    ]
    fact_df = fact_frame(
        spark,
        *(fact_row(f"s{index}", time) for time, size in slots for index in range(size)),
    )
    classified_df = detect_volume_anomalies(fact_df)
    assert classified_df.filter("verdict = 'missing'").count() == 4 * 94
    anomalies_df = classified_df.filter("verdict not in ('missing', 'normal')")
    assert_rows(
        anomalies_df,
        "slot usual_rows verdict",
        [(at(DAY), 100.0, "thin"), (at(3 * DAY), 100.0, "swollen")],
    )


def test_malformed_file_is_marked_recovered_after_valid_reload(spark):
    # The invalid payloads are intentional.
    loads = [
        ("cut", "[1,", at(0)),
        ("cut", "[1]", at(15)),
        ("object", "{}", at(0)),
        ("fine", "\n[]", at(0)),
    ]
    unreadable_df = find_unreadable_files({"games": raw_frame(spark, *loads)})
    expected = [("cut", "invalid_json", True), ("object", "not_an_array", False)]
    assert_rows(unreadable_df, "file_path problem is_recovered", expected)


def test_record_is_outdated_if_changed_or_deleted(spark):
    staged_rows = [
        (key, "old", None, at(0)) for key in ("same", "renamed", "closed", None)
    ]
    current_rows = [
        ("same", "old", None),
        ("renamed", "new", ""),
        ("unseen", "new", None),
    ]
    schema = "id string, name string, link string"
    dimension_df = frame(spark, f"{schema}, loaded_at timestamp_ntz", staged_rows)
    outdated_df = find_outdated_records(
        dimension_df, frame(spark, schema, current_rows), "id"
    )
    expected = [("renamed", "changed", "name,link"), ("closed", "gone", None)]
    assert_rows(outdated_df, "record_id problem changed_columns", expected)


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_streams(spark):
    rows = (
        fact_row("a", 0, 2, game="g1"),
        fact_row("a", 15, None, game=None),
        fact_row("b", 0, 5, "u2", "g1"),
    )
    cube_df = build_cube(fact_frame(spark, *rows))
    expected = [(5, "g1", 2, 7, 2), (5, None, 1, 0, 1), (7, None, 3, 7, 2)]
    columns = "rollup_level game_id snapshot_count total_viewers unique_streams"
    assert_rows(cube_df.filter("rollup_level in (5, 7)"), columns, expected)
    assert cube_df.count() == 4 * 2 + 4


def test_trends_compare_whole_calendar_weeks(spark):
    readings = [
        (-1, 99, "u2", "old"),
        (0, 8, "u1", "old"),
        (7 * DAY, 4, "u1", "old"),
        (13 * DAY, 8, "u2", "old"),
    ]
    fact_df = fact_frame(
        spark,
        *(
            fact_row("a", *reading)
            for reading in [*readings, (8 * DAY, 2, "u1", "new")]
        ),
    )
    assert_rows(
        compare_last_two_weeks(fact_df),
        "*",
        [("old", 3.0, 2.0, 0.5, 2, 1), ("new", 0.5, 0.0, None, 1, 1)],
    )


def test_title_term_counts_once_per_stream_and_scores_zero_if_in_every_game(spark):
    titles = [
        ("a", 0, "g1", "Blitz, blitz LIVE"),
        ("a", 15, "g1", "blitz"),
        ("b", 0, "g1", "BLITZ!"),
    ]
    titles += [("c", 0, "g2", "live")]
    fact_df = fact_frame(
        spark,
        *(
            fact_row(name, time, game=game, title=title)
            for name, time, game, title in titles
        ),
    )
    expected = [
        ("g1", 1, "blitz", 2, 2 * log(2)),
        ("g1", 2, "live", 1, 0.0),
        ("g2", 1, "live", 1, 0.0),
    ]
    assert_rows(find_distinctive_terms(fact_df), "*", expected)


def test_stream_counts_fully_toward_each_distinct_tag(spark):
    tagged_streams = {
        "a": (["x", "y", "x", "", 7], 5),
        "b": (["x"], 2),
        "c": ("x", 9),
        "d": ([], None),
    }
    elements = (
        stream(name, tags=tags, viewer_count=count)
        for name, (tags, count) in tagged_streams.items()
    )
    audience_df = measure_tags_daily(raw_frame(spark, raw_row("streams", 0, *elements)))
    assert_rows(
        audience_df,
        "tag unique_streams total_viewers",
        [("x", 2, 7), ("y", 1, 5), (None, 2, 9)],
    )


def test_schema_drift_counts_field_once_per_object_using_last_value(spark):
    loads = [
        ("a", '[{"id": null, "id": "1", "new": [1]}, {}]', at(0)),
        ("b", '[{"id": 2}, "{}", {"id": "true"}]', at(15)),
    ]
    expected = [
        ("id", "string", 2, 0.5, at(0)),
        ("id", "number", 1, 0.25, at(15)),
        ("new", "array", 1, 0.25, at(0)),
    ]
    drift_df = profile_payload_fields({"games": raw_frame(spark, *loads)})
    assert_rows(
        drift_df, "field_name json_type records share first_loaded_at", expected
    )


def test_lookup_coverage_counts_only_lookups_from_same_pull(spark):
    streams = stream("a", user_id=7), stream("b", game_id="")
    raw_tables = {
        "streams": raw_frame(
            spark, raw_row("streams", 0, *streams), raw_row("streams", 15)
        ),
        "users": raw_frame(
            spark,
            raw_row("users", 30, {"id": "7"}, pulled=0),
            raw_row("users", 15, {"id": "u1"}),
        ),
        "games": raw_frame(spark, raw_row("games", 0, {"id": "g1"}, collector="c2")),
    }
    assert_rows(
        check_lookup_coverage(raw_tables),
        "*",
        [("c1", at(0), 2, 1, 1, 1), ("c1", at(15), 0, 0, 0, 0)],
    )


def test_lag_uses_first_successful_load_and_is_late_over_15_minutes(spark):
    attempts = [
        (0, 1, "failed"),
        (0, 15, "loaded"),
        (0, 90, "loaded"),
        (15, 31, "loaded"),
        (30, 31, "failed"),
    ]
    rows = [
        (0, path("games", pulled), "games", at(attempted), status, 2, None)
        for pulled, attempted, status in attempts
    ]
    assert_rows(
        daily_lag(frame(spark, "load_log", rows)),
        "*",
        [("games", date(2025, 3, 9), 3, 1, 1, 930.0, 960.0)],
    )
