"""Tests for column expressions, covering edge cases where they differ from Spark built-ins."""

from datetime import datetime, timedelta, timezone
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from castmart.functions.casts import cast_or_null
from castmart.functions.clock import (
    ceil_time,
    floor_time,
    millisecond_text,
    seconds_between,
    to_utc_ntz,
    utc_now,
)
from castmart.functions.json_text import is_json, json_type, read_objects, strings_in
from castmart.functions.landing_paths import (
    parse_collector,
    parse_feed,
    get_parent_folder,
    build_landing_path,
    pull_time,
)
from castmart.functions.numbers import log_bucket
from castmart.functions.text import (
    distinct_terms,
    render_template,
    language_label,
    surrogate_key,
)
from tests.builders import at, frame

QUARTER_HOUR = timedelta(minutes=15)
# This local time doesn't exist in the session time zone because it falls in the DST gap.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 40, 5)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = frame(spark, f"value {data_type}", [(value,) for value in cases])
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases

    return assert_cases


def test_floor_and_ceil_time_ignore_session_time_zone(check):
    check(
        lambda ts: floor_time(ts, QUARTER_HOUR),
        {DST_GAP_TIMESTAMP: at(150), at(-0.01): at(-15)},
        "timestamp_ntz",
    )
    check(
        lambda ts: ceil_time(ts, QUARTER_HOUR),
        {at(150): at(150), at(150.001): at(165), None: None},
        "timestamp_ntz",
    )


def test_seconds_between_ignores_dst_transition(spark):
    df = frame(spark, "start timestamp_ntz, end timestamp_ntz", [(at(0), at(24 * 60))])
    assert df.select(seconds_between(F.col("start"), F.col("end"))).first()[0] == 86400


def test_millisecond_text_always_has_three_fractional_digits(check):
    cases = {
        DST_GAP_TIMESTAMP: "2025-03-09 02:40:05.000",
        DST_GAP_TIMESTAMP.replace(microsecond=100_000): "2025-03-09 02:40:05.100",
        DST_GAP_TIMESTAMP.replace(microsecond=999_999): "2025-03-09 02:40:05.999",
    }
    check(millisecond_text, cases, "timestamp_ntz")


def test_utc_timestamps_ignore_session_time_zone(spark):
    now, epoch = (
        spark.range(1)
        .select(utc_now(), to_utc_ntz(F.timestamp_seconds(F.lit(0))))
        .first()
    )
    assert abs(now - datetime.now(timezone.utc).replace(tzinfo=None)) < timedelta(
        minutes=5
    )
    assert epoch == datetime(1970, 1, 1)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "bigint",
            {
                "12": 12,
                "-3": -3,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "n/a": None,
                "": None,
            },
        ),
        ("boolean", {"true": True, "false": False, "n": None, "1": None, "": None}),
        (
            "timestamp_ntz",
            {
                "2025-03-09T02:40:05+09:00": DST_GAP_TIMESTAMP,
                "2025": None,
                "now": None,
                "": None,
            },
        ),
    ],
)
def test_cast_or_null_casts_only_valid_strings(check, kind, cases):
    check(lambda text: cast_or_null(text, kind), cases)


def test_is_json_requires_single_complete_value(check):
    # The malformed inputs are synthetic.
    invalid = [
        None,
        "",
        " ",
        "[1",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1][2]",
        "{'a': 1}",
        "NaN",
        "[01]",
        '"a\nb"',
        "<p>",
    ]
    valid = ["[]", "null", "7", '"text"', '{"a": [1]}', ' [\n {"a": 1}\n]\n']
    check(is_json, dict.fromkeys(invalid, False) | dict.fromkeys(valid, True))


def test_read_objects_preserves_positions_in_mixed_type_arrays(check):
    cases = {
        '[{"id": 7}, null, {"ID": "x"}, {"id": "\\u00e9"}]': ["7", None, None, "é"],
        '[5, {"id": "a"}, "text", [], {"id": 12345678901234567890}]': [
            None,
            "a",
            None,
            None,
            "12345678901234567890",
        ],
        "[]": [],
        '{"id": "a"}': None,
        '[{"id": "a"}] and more': None,
    }
    check(lambda text: read_objects(text, {"id": "string"})["id"], cases)


def test_json_types_are_not_coerced(check):
    cases = {
        '"1"': "string",
        "1": "number",
        "1e3": "number",
        "true": "boolean",
        "[]": "array",
        "null": "null",
    }
    check(
        lambda text: json_type(F.parse_json(text)),
        cases | {"{}": "object", "0.5": "number"},
    )
    check(
        lambda text: strings_in(F.parse_json(text)),
        {'["a", 1, null, ["b"], ""]': ["a", ""], '"a"': None},
    )


def test_pull_time_requires_valid_timestamp_suffix(check):
    bad_timestamps = [
        "x_20250230_000000.json",
        "x_20250309_240000.json",
        "x_20250309_000060.json",
    ]
    bad_suffixes = [
        "x_20250309_000000.json\n",
        "x_20250309_000000.json.gz",
        "20250309_000000.json",
        "",
    ]
    check(
        pull_time,
        {"a/b_20250309_024005.json": DST_GAP_TIMESTAMP}
        | dict.fromkeys(bad_timestamps + bad_suffixes),
    )


def test_landing_paths_round_trip(spark):
    pull = ("c 1", "users", DST_GAP_TIMESTAMP)
    pulls_df = frame(
        spark, "collector string, feed string, pulled_at timestamp_ntz", [pull]
    )
    path = build_landing_path(*map(F.col, pulls_df.columns))
    parsed_df = pulls_df.select(
        path,
        get_parent_folder(path),
        parse_collector(path),
        parse_feed(path),
        pull_time(path),
    )
    assert parsed_df.first() == ("c 1/users/users_20250309_024005.json", "users", *pull)


def test_surrogate_key_treats_null_as_empty_string(check):
    cases = {"a": md5(b"ax").hexdigest(), None: md5(b"x").hexdigest()}
    check(lambda text: surrogate_key(text, F.lit("x")), cases)


def test_render_template_substitutes_values_literally(check):
    check(
        lambda text: render_template(text, {"w": "$1"}),
        {"{w}/{w}/{W}/w": "$1/$1/{W}/w", "": "", None: None},
    )


def test_terms_and_languages_are_lowercased_but_not_normalized(check):
    check(
        distinct_terms,
        {
            "Run, RUN_24/7 😀ラン": ["run", "24", "7", "ラン"],
            "É É": ["é", "é"],
            " ": [],
        },
    )
    check(language_label, {"EN": "en", "en ": "en ", "": "unknown", None: "unknown"})


def test_log_bucket_is_monotonic(spark):
    values = [-(2**63), -1000, -1, 0, 1, 2, 1000, 1001, 2**53, 2**53 + 1, 2**63 - 1]
    bucketed_df = frame(spark, "value bigint", zip(values)).select(
        "value", log_bucket(F.col("value"))
    )
    buckets = [bucket for _, bucket in sorted(bucketed_df.collect())]
    assert buckets == sorted(buckets) and buckets[-1] - buckets[0] < 6000
