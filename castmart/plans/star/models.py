"""Star schema table definitions and the data tests for all six models.

In addition to its model columns, each table stores lineage columns (`file_path`, `list_position` and the
load time), so later merges can resolve conflicts between existing and incoming rows.
"""

from __future__ import annotations

from castmart.operators.checks import DataTests
from castmart.sources.dataset import SCHEMAS
from castmart.sources.warehouse import Partitioning, TableSpec, DedupRule

_LINEAGE_SCHEMA = "file_path string, list_position int"

BY_SNAPSHOT_DATE = Partitioning.by_day("snapshot_date", "snapshot_timestamp")

FACT = TableSpec(
    "fact_stream_snapshots",
    f"{SCHEMAS['fact_history']}, {_LINEAGE_SCHEMA}",
    BY_SNAPSHOT_DATE,
)
FACT_COLUMNS = [
    "stream_snapshot_id",
    "stream_id",
    "user_id",
    "game_id",
    "viewer_count",
    "stream_title",
    "language",
    "started_at_timestamp",
    "snapshot_timestamp",
]

_LATEST_RECORD_ORDER = (
    "source_loaded_at desc nulls first, file_path desc, list_position desc, loaded_at"
)

# In a dimension, `loaded_at` is the build time and `source_loaded_at` is the load time of the raw file.
DIM_STREAMERS = TableSpec(
    "dim_streamers",
    f"""user_id string, user_login string, display_name string, description string, profile_image_url string,
        created_at timestamp_ntz, loaded_at timestamp_ntz, source_loaded_at timestamp_ntz, {_LINEAGE_SCHEMA}""",
    winner=DedupRule("user_id", _LATEST_RECORD_ORDER),
)
STREAMER_COLUMNS = [
    "user_id",
    "user_login",
    "display_name",
    "description",
    "profile_image_url",
    "created_at",
]

DIM_GAMES = TableSpec(
    "dim_games",
    f"""game_id string, game_name string, box_art_url string,
        loaded_at timestamp_ntz, source_loaded_at timestamp_ntz, {_LINEAGE_SCHEMA}""",
    winner=DedupRule("game_id", _LATEST_RECORD_ORDER),
)
GAME_COLUMNS = ["game_id", "game_name", "box_art_url"]

TABLE_BY_FEED = {"streams": FACT, "users": DIM_STREAMERS, "games": DIM_GAMES}

DATA_TESTS = {
    "stg_streams": DataTests(
        key=["stream_id", "snapshot_timestamp"],
        required=["stream_id", "viewer_count", "user_id", "game_id"],
    ),
    "stg_users": DataTests(key=["user_id"], required=["user_id"]),
    "stg_games": DataTests(key=["game_id"], required=["game_id"]),
    FACT.name: DataTests(
        key=["stream_snapshot_id"],
        required=["stream_snapshot_id", "viewer_count", "user_id", "game_id"],
    ),
}
