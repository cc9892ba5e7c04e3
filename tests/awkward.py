"""A small random dataset of edge cases: ties, duplicates, nulls, boundary timestamps and malformed files.

All data is synthetic, and the corrupted text is intentional.
"""

from __future__ import annotations

import json
from random import Random

from tests.builders import DAY, at, fact_row, path

FEEDS = ("streams", "users", "games")
USERS = ["1", "2", "3", "10", "11", "u", "U", "u ", "é", "😀", "￮", ""]
GAMES = ["1", "2", "10", "20", "21", "22", "23", "24", "g", "G", "g ", "😀", "￮", ""]
DISPLAY_NAMES = ["Ann", "ann", "Bo", "BÖ", "bö", "Cy", 'q"\\', "", None]
TITLES = [
    "Speed RUN",
    "speed-run 24/7",
    "café ЯЗЫК",
    "ラン 😀 run",
    "",
    " \t ",
    "x " * 3000 + "end",
    None,
]
ABSENT = object()
MALFORMED_FILES = [
    None,
    "",
    " ",
    "[]",
    "null",
    "7",
    '"[]"',
    '{"id": "1"}',
    '[{"id": "1"}',
    '[{"id": "1"}] x',
    "[1],[2]",
]
MALFORMED_FILES += ['[{"id": "1"}]]', "[{'id': '1'}]", "<html></html>"]
ONE_MICROSECOND = 1 / 60_000_000


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    uploads = _random_uploads(rng)
    return {
        "fact_history": _random_fact_rows(rng),
        **{f"raw_{feed}": _random_raw_rows(rng, feed) for feed in FEEDS},
        "landed_files": uploads,
        "load_log": _random_load_log(rng, sorted({upload[0] for upload in uploads})),
        "stream_pages": _random_pages(rng),
        "user_directory": [
            (user, *rng.choices(DISPLAY_NAMES, k=5), "2020-01-02T03:04:05Z")
            for user in USERS[1:]
        ],
        "game_catalog": [
            (game, rng.choice(DISPLAY_NAMES), "{width}x{height}") for game in GAMES[1:]
        ],
    }


def _random_element(rng: Random, feed: str) -> object:
    times = [
        "2025-03-09T02:30:00Z",
        "2025-03-08T23:59:59.25+09:00",
        "2025-03-01T00:00:00-03:30",
        "unknown",
        "",
        None,
    ]
    field_choices = {
        "streams": {
            "id": ["1", 1, "2", "3", "4", "s", "S", "", None, ABSENT],
            "user_id": [*USERS, 1, 10, None, ABSENT],
            "game_id": [*GAMES[:5], "", 2, None, ABSENT],
            "viewer_count": [0, 5, 5, 7, "12", -3, 2**40, "n/a", "", None, ABSENT],
            "title": [*TITLES[:5], 42, None],
            "started_at": times,
            "language": ["en", "EN", "", ABSENT],
            "is_mature": [True, False, "true", "false", "unrated", "", None],
            "tags": [
                ["a"],
                ["a", "A", "a"],
                ["", None],
                ["b", 5, ["c"]],
                [],
                "a",
                {"a": 1},
                None,
                ABSENT,
            ],
            "ID": ["other", 1.5, ABSENT, ABSENT],
        },
        "users": {
            "id": [*USERS[:-3], 1, 10, None, ABSENT],
            "login": [*DISPLAY_NAMES[:2], None, *[ABSENT] * 60],
            "display_name": [*DISPLAY_NAMES[2:], *[None] * 60],
            "description": ["a\nb", *[ABSENT] * 5],
            "created_at": times,
        },
        "games": {
            "id": [*GAMES[1:8], 2, None],
            "name": ["Chess", "Chess", "Chess", "chess", "Chess ", None],
            "box_art_url": [*["{width}x{height}/{width}"] * 6, "{WIDTH}", None],
        },
    }[feed]
    if rng.random() < 0.06:
        return rng.choice([None, 5, "text", '{"id": "1"}', [], [{"id": "1"}], {}])
    fields = {name: rng.choice(values) for name, values in field_choices.items()}
    return {name: value for name, value in fields.items() if value is not ABSENT}


def _random_file_content(rng: Random, feed: str) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(MALFORMED_FILES)
    elements = [_random_element(rng, feed) for _ in range(rng.randint(1, 9))]
    return json.dumps(
        elements, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_path(rng: Random, feed: str) -> str:
    standard_path = path(
        feed,
        rng.choice([-15, 0, 1, 15, 120, 150, DAY + 45]),
        rng.choice(["c1", "c1-b", "c 2"]),
    )
    edge_case_paths = [
        standard_path.replace(".json", "_copy.json"),
        standard_path.replace(f"/{feed}/", f"/{feed.upper()}/"),
        f"deep/{standard_path}",
        f"c1/{feed}/other_20250309_000000.json",
        f"c1/{feed}/{feed}_20250230_000000.json",
        f"c1/{feed}/{feed}_20250309_250000.json",
        f"c1/{feed}/_hidden",
        f"../{feed}/%41 [x].gz",
        f"{feed}/.json",
        f"{feed}.json",
    ]
    return rng.choice(edge_case_paths) if rng.random() < 0.2 else standard_path


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_raw_rows(rng: Random, feed: str) -> list:
    offsets = [
        None,
        0,
        150.002,
        22 * DAY,
        22 * DAY + 14,
        22 * DAY + 15,
        22 * DAY + 15.001,
        23 * DAY,
        24 * DAY + 0.5,
    ]
    loads = {
        (_random_path(rng, feed), at(rng.choice(offsets))): _random_file_content(
            rng, feed
        )
        for _ in range(60)
    }
    loads[path(feed, 0), at(30 * DAY)] = "[]"
    return _with_duplicates(
        rng,
        [
            (file_path, text, loaded_at)
            for (file_path, loaded_at), text in loads.items()
        ],
    )


def _random_uploads(rng: Random) -> list:
    offsets = [0, 14, 15, 15 + ONE_MICROSECOND, 30, 165, 2 * DAY]
    uploads = {
        (_random_path(rng, feed), at(rng.choice(offsets))): _random_file_content(
            rng, feed
        )
        for feed in FEEDS * 45
    }
    return _with_duplicates(
        rng, [(*upload, content) for upload, content in uploads.items()]
    )


def _random_load_log(rng: Random, paths: list[str]) -> list:
    offsets = [-20, 0.5, 15, 15.0001, 150 - ONE_MICROSECOND, 150, 170.25, DAY + 150]
    return [
        (
            load_id,
            rng.choice(paths[::2]),
            rng.choice([*FEEDS, "Streams"]),
            at(rng.choice(offsets)),
            rng.choice(["loaded", "loaded", "failed", "LOADED"]),
            rng.choice([None, 0, 70]),
            rng.choice([None, "error " * 500]),
        )
        for load_id in range(120)
    ]


def _random_pages(rng: Random) -> list:
    def build_response_body(page_size: int, force_valid: bool) -> str | None:
        data = [_random_element(rng, "streams") for _ in range(page_size)]
        valid = {"data": data, "pagination": {"cursor": "next"}}
        last_pages = [
            {"data": data},
            *(
                {"data": data, "pagination": value}
                for value in ({}, None, 5, {"cursor": ""})
            ),
        ]
        malformed = [
            {**valid, "data": None},
            {**valid, "data": {"id": "1"}},
            {"pagination": valid["pagination"]},
            {},
        ]
        bodies = [
            json.dumps(envelope) for envelope in [valid] * 10 + last_pages + malformed
        ]
        return (
            bodies[0]
            if force_valid
            else rng.choice(
                [*bodies, None, "null", "[]", bodies[0][:-1], bodies[0] + "}"]
            )
        )

    rows = []
    for collector in ("c1", "c1-b", ".."):
        for pull in range(14):
            page_size = {0: 2, 1: 250, 2: 334}.get(pull, rng.randint(0, 4))
            for page_number in range(-1, 12):
                if pull < 3 or rng.random() < 0.93:
                    status = (
                        200 if pull < 3 else rng.choice([*[200] * 20, 399, 400, None])
                    )
                    rows.append(
                        (
                            collector,
                            at(15 * pull),
                            page_number,
                            status,
                            build_response_body(page_size, pull < 3),
                        )
                    )
    return _with_duplicates(rng, [*rows, ("late", at(0), 10, 200, "{}")])


def _random_fact_rows(rng: Random) -> list:
    offsets = [
        0,
        15,
        30,
        40,
        60,
        60 + ONE_MICROSECOND * 1000,
        100,
        150,
        190.001,
        DAY - 45,
        DAY - 30,
        DAY - 0.001,
    ]
    snapshots = [
        day * DAY + offset
        for day in (-2, -1, 0, 1, 7, 9, 15, 16, 21)
        for offset in offsets
    ] + [22 * DAY]
    rows_by_key = {}
    for stream_id in ["1", "2", "3", "s", "S", "", None, *(f"b{i}" for i in range(40))]:
        start = rng.randrange(len(snapshots))
        stream_snapshots = (
            snapshots
            if stream_id in ("1", "2")
            else snapshots[start : start + rng.randint(1, 16)]
        )
        user, game = rng.choice(USERS), rng.choice(GAMES)
        for minutes in stream_snapshots:
            game = rng.choice(GAMES) if rng.random() < 0.15 else game
            row = fact_row(
                stream_id,
                minutes,
                viewers=(
                    rng.choice([0, 0, 10, 50, 50, 150, 450, -5, None])
                    if stream_id != "S"
                    else 0
                ),
                user=rng.choice([*[user] * 12, None]),
                game=rng.choice([*[game] * 12, None]),
                title=rng.choice(TITLES),
                language=rng.choice(["en", "EN", "en ", "unknown", "", None]),
                started=rng.choice(
                    [stream_snapshots[0], stream_snapshots[0] - 15, minutes + 1, None]
                ),
            )
            if rng.random() < 0.9:
                rows_by_key[row[0]] = row
    return list(rows_by_key.values())
