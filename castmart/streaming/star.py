"""Streaming jobs that update the star schema from raw loads, which may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.operators.merge import upsert
from castmart.operators.ranking import keep_first
from castmart.plans.star.dimensions import merge_into_dimension
from castmart.plans.star.fact import PAYLOAD_COLUMNS, fact_rows
from castmart.plans.star.fact_feed import publish_changes_if_enabled
from castmart.plans.star.history import merge_game_history
from castmart.plans.star.models import (
    DIM_GAMES,
    DIM_STREAMERS,
    FACT,
    FACT_COLUMNS,
    STREAMER_COLUMNS,
)
from castmart.plans.star.quarantine import set_aside
from castmart.plans.star.staging import SNAPSHOT_KEY, game_elements, stream_elements
from castmart.runtime import run_concurrently, materialize
from castmart.sources.dataset import read_table
from castmart.sources.feeds import (
    USER_FIELDS,
    flatten,
    last_listed_first,
    most_recent_first,
    select_fields,
)
from castmart.sources.warehouse import BatchId, TableSpec, Warehouse
from castmart.streaming.runner import Job, replay


def merge_stream_loads(raw: DataFrame, warehouse: Warehouse, batch: BatchId) -> None:
    """Upsert raw stream loads into the fact table, quarantining elements without an id or load time.

    Conflicts with existing rows are resolved by the same ordering used to deduplicate within a batch.
    """
    elements = materialize(stream_elements(raw, PAYLOAD_COLUMNS))
    deduplicate = partial(
        keep_first, keys=SNAPSHOT_KEY, order=[*last_listed_first(), F.asc("built_at")]
    )
    updates = deduplicate(fact_rows(elements.dropna(subset=SNAPSHOT_KEY)))
    run_concurrently(
        raw.sparkSession,
        partial(
            set_aside, elements, SNAPSHOT_KEY, "snapshot_timestamp", warehouse, FACT
        ),
        partial(
            upsert,
            warehouse.table(FACT),
            updates,
            SNAPSHOT_KEY,
            resolve=deduplicate,
            batch=batch,
        ),
    )
    publish_changes_if_enabled(warehouse)


def merge_user_loads(raw: DataFrame, warehouse: Warehouse, batch: BatchId) -> None:
    """Upsert raw user loads into the streamer dimension, quarantining elements without an id."""
    _merge_elements(
        flatten(raw, select_fields(USER_FIELDS, *STREAMER_COLUMNS)),
        "user_id",
        DIM_STREAMERS,
        warehouse,
        batch,
    )


def merge_game_loads(raw: DataFrame, warehouse: Warehouse, batch: BatchId) -> None:
    """Upsert raw game loads into the game dimension and its history, quarantining elements without an id."""
    run_concurrently(
        raw.sparkSession,
        partial(
            _merge_elements, game_elements(raw), "game_id", DIM_GAMES, warehouse, batch
        ),
        partial(merge_game_history, raw, warehouse),
    )


def _merge_elements(
    elements: DataFrame,
    key: str,
    dimension: TableSpec,
    warehouse: Warehouse,
    batch: BatchId,
) -> None:
    elements = materialize(elements)
    latest_records = keep_first(elements.dropna(subset=key), [key], most_recent_first())
    run_concurrently(
        elements.sparkSession,
        partial(set_aside, elements, [key], "loaded_at", warehouse, dimension),
        partial(
            merge_into_dimension, latest_records, warehouse.table(dimension), batch
        ),
    )


FACT_JOB = Job("fact", "raw_streams", merge_stream_loads)
STREAMERS_JOB = Job("streamers", "raw_users", merge_user_loads)
GAMES_JOB = Job("games", "raw_games", merge_game_loads)


def streaming_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw stream loads into an empty fact table and return it."""
    warehouse = Warehouse.scratch(spark)
    replay(FACT_JOB, read_table(spark, data_dir, "raw_streams"), "loaded_at", warehouse)
    return warehouse.read(FACT).select(*FACT_COLUMNS)


def streaming_dim_streamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw user loads into an empty streamer dimension and return it."""
    warehouse = Warehouse.scratch(spark)
    replay(
        STREAMERS_JOB, read_table(spark, data_dir, "raw_users"), "loaded_at", warehouse
    )
    return warehouse.read(DIM_STREAMERS).select(*STREAMER_COLUMNS, "source_loaded_at")
