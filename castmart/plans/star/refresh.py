"""End-to-end pipeline as a single job: extract, land, load, merge into the star schema, and report.

Files are timestamped with their pull time, so repeated or late loads produce the same snapshot.
The steps run sequentially and each is idempotent, so restarting at any point produces the same tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import MICROSECOND
from castmart.functions.landing_paths import parse_collector, parse_feed, pull_time
from castmart.operators.checks import has_any_null
from castmart.operators.joins import as_lookup
from castmart.operators.merge import upsert
from castmart.operators.ranking import keep_first
from castmart.plans.ingest.extraction import Endpoints
from castmart.plans.ingest.loading import (
    LOAD_LOG,
    land_new_pulls,
    load_listed_files,
    raw_load_time,
    read_raw_tables,
    restore_landing_area,
)
from castmart.plans.reports.star_reports import rank_games_by_streams
from castmart.plans.star.dimensions import merge_into_dimension
from castmart.plans.star.fact import (
    MERGE_KEY,
    PAYLOAD_COLUMNS,
    fact_rows,
    filter_loads_after,
)
from castmart.plans.star.models import (
    DATA_TESTS,
    DIM_GAMES,
    DIM_STREAMERS,
    FACT,
    FACT_COLUMNS,
    TABLE_BY_FEED,
)
from castmart.plans.star.quarantine import set_aside
from castmart.plans.star.staging import SNAPSHOT_KEY, STAGING_MODELS, stream_elements
from castmart.runtime import (
    aggregate_value,
    run_concurrently,
    materialize,
    scratch_folder,
)
from castmart.sources.dataset import BY_LOAD_DATE
from castmart.sources.feeds import last_listed_first
from castmart.sources.landing import list_files
from castmart.sources.warehouse import BatchId, TableSpec, Warehouse

MERGED_FILES = TableSpec(
    "merged_files", "file_path string, loaded_at timestamp_ntz", BY_LOAD_DATE
)


def refresh(endpoints: Endpoints, landing_dir: str, warehouse: Warehouse) -> DataFrame:
    """Run the pipeline and return the game report for fact rows that match both a streamer and a game.

    Only new pulls are landed and loaded, without listing the directory. Files loaded by other jobs are also merged.
    """
    load_listed_files(
        land_new_pulls(endpoints, landing_dir, warehouse),
        landing_dir,
        warehouse,
        by_pull=True,
    )
    merge_new_loads(warehouse, precedence=parse_collector(F.col("file_path")))
    return rank_games_by_streams(
        warehouse.read(FACT), warehouse.read(DIM_GAMES), warehouse.read(DIM_STREAMERS)
    )


def recover(landing_dir: str, warehouse: Warehouse) -> None:
    """Load the backlog of pull files in a landing directory into the star schema, one snapshot per pull."""
    path = F.col("file_path")
    pull_files = list_files(warehouse.spark, landing_dir).filter(
        (parse_feed(path) != "") & pull_time(path).isNotNull()
    )
    load_listed_files(pull_files, landing_dir, warehouse, by_pull=True)
    merge_new_loads(warehouse, precedence=path)


def merge_new_loads(warehouse: Warehouse, precedence: Column) -> None:
    """Merge all loaded but unmerged files into the star schema, quarantining rows with missing required values.

    New files are detected from new load log entries rather than a high-water mark, so late pulls aren't missed.
    Any snapshot with a new file is restaged in full, and no data before the earliest such snapshot is read.
    If two files in a snapshot contain the same stream, the row with the higher `precedence` is kept.
    """
    merged_files = warehouse.table(MERGED_FILES)
    log = warehouse.table(LOAD_LOG)
    batch_id = BatchId("merger", log.version())
    new_entries = log.read_parts(
        set(log.parts()).difference(
            log.parts_at(merged_files.last_batch(batch_id.writer))
        )
    )
    loaded_df = new_entries.filter(F.col("status") == "loaded").select(
        "file_path", raw_load_time().alias("loaded_at")
    )
    # Exclude files that were already merged, since log compaction makes old entries look new.
    new_files = materialize(
        loaded_df.join(merged_files.read_around(loaded_df), "file_path", "left_anti")
    )
    min_loaded_at, load_times = run_concurrently(
        warehouse.spark,
        partial(aggregate_value, new_files, F.min("loaded_at")),
        partial(as_lookup, new_files.select("loaded_at").distinct()),
    )
    if min_loaded_at is None:
        return
    raw = {
        feed: filter_loads_after(df, min_loaded_at - MICROSECOND).join(
            load_times, "loaded_at", "left_semi"
        )
        for feed, df in read_raw_tables(warehouse).items()
    }
    run_concurrently(
        warehouse.spark,
        partial(_merge_snapshots, raw["streams"], precedence, warehouse),
        *(
            partial(_merge_dimension, feed, raw[feed], warehouse)
            for feed in ("users", "games")
        ),
    )
    merged_files.append(new_files, batch_id)


def _merge_snapshots(raw: DataFrame, precedence: Column, warehouse: Warehouse) -> None:
    streams_df = stream_elements(
        raw.withColumn("precedence", precedence), PAYLOAD_COLUMNS
    )
    staged_df = keep_first(
        streams_df, SNAPSHOT_KEY, [F.desc("precedence"), *last_listed_first()]
    )
    staged_df = materialize(staged_df.drop("precedence"))
    required_cols = DATA_TESTS["stg_streams"].required
    fact_df = fact_rows(staged_df)
    # An invalid row from a late-arriving file can supersede an existing row, which is then deleted without replacement.
    invalid_df = fact_df.filter(has_any_null(required_cols))
    run_concurrently(
        warehouse.spark,
        partial(
            set_aside, staged_df, required_cols, "snapshot_timestamp", warehouse, FACT
        ),
        partial(
            upsert,
            warehouse.table(FACT),
            fact_df.dropna(subset=required_cols),
            MERGE_KEY,
            withdrawn=invalid_df,
        ),
    )


def _merge_dimension(feed: str, raw: DataFrame, warehouse: Warehouse) -> None:
    staged_df = materialize(STAGING_MODELS[feed](raw))
    spec = TABLE_BY_FEED[feed]
    tests = DATA_TESTS[f"stg_{feed}"]
    run_concurrently(
        warehouse.spark,
        partial(set_aside, staged_df, tests.required, "loaded_at", warehouse, spec),
        partial(
            merge_into_dimension,
            staged_df.dropna(subset=tests.required),
            warehouse.table(spec),
        ),
    )


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the recorded API pages in a new warehouse, and return the game report."""
    return refresh(
        Endpoints.read(spark, data_dir),
        scratch_folder(spark, "landing"),
        Warehouse.scratch(spark),
    )


def backlog_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing area backlog into a new star schema, and return its fact table."""
    landing_dir, warehouse = restore_landing_area(spark, data_dir)
    recover(landing_dir, warehouse)
    return warehouse.read(FACT).select(*FACT_COLUMNS)
