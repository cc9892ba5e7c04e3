"""Loads landed files into the append-only raw tables exactly once.

A load writes to five tables: three raw tables, the rejected files and the load log. The whole batch is first staged
in `pending_load` and then appended to each table under its batch ID. The next load resumes an interrupted one from
the staged data, so no file is lost or duplicated and the load time is consistent across all five tables.

A raw row's `loaded_at` identifies its snapshot. It defaults to the load time, which merges backlogged pulls into one
snapshot. With `by_pull`, the timestamp in the file name is used instead. The log always records the actual load time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import utc_now
from castmart.functions.json_text import is_json
from castmart.functions.landing_paths import (
    parse_collector,
    parse_feed,
    get_parent_folder,
    pull_time,
)
from castmart.operators.ranking import keep_first
from castmart.plans.ingest.extraction import Endpoints, extract_and_land
from castmart.plans.ingest.paging import PULL_KEYS
from castmart.runtime import run_concurrently, materialize, scratch_folder
from castmart.sources.dataset import BY_LOAD_DATE, RAW_SCHEMA, SCHEMAS, read_table
from castmart.sources.feeds import FEEDS, Field, union_feeds, flatten
from castmart.sources.landing import (
    escape_folder_collisions,
    list_files,
    with_content,
    write_files,
)
from castmart.sources.warehouse import BatchId, Partitioning, TableSpec, Warehouse

RAW_TABLES = {
    feed: TableSpec(f"raw_{feed}", RAW_SCHEMA, BY_LOAD_DATE) for feed in FEEDS
}
# Partitioned by the pull date in the path, so all load attempts for a file are in the same partition.
LOAD_LOG = TableSpec(
    "load_log",
    f"""{SCHEMAS["load_log"]}, landed_at timestamp_ntz, extracted_at timestamp_ntz, record_count bigint,
        checksum bigint, raw_loaded_at timestamp_ntz""",
    Partitioning.by_day("pull_date", "extracted_at"),
)
REJECTED_FILES = TableSpec(
    "rejected_files",
    "file_path string, feed string, loaded_at timestamp_ntz, error_text string, content string",
    BY_LOAD_DATE,
)
# Partitioned by destination table, so committing a load reads each file's content only once.
PENDING_LOAD = TableSpec(
    "pending_load",
    f"{LOAD_LOG.schema}, content string",
    Partitioning(
        "destination",
        "string",
        "if(status = 'loaded', 'raw_' || feed, 'rejected_files')",
    ),
)


def select_feed_files(files: DataFrame) -> DataFrame:
    """Filter to files directly under a feed folder, adding `feed` and the pull time `extracted_at`."""
    path = F.col("file_path")
    return files.withColumns(
        {"feed": get_parent_folder(path), "extracted_at": pull_time(path)}
    ).filter(F.col("feed").isin(*FEEDS))


def load_files(
    files: DataFrame, warehouse: Warehouse, by_pull: bool = False
) -> DataFrame:
    """Validate feed files, append the valid ones to their raw tables, and return the load attempts.

    Call `finish_pending_load` before using the load log to select `files`.
    """
    pending = warehouse.table(PENDING_LOAD)
    pending.replace(_build_load_attempts(files, by_pull))
    finish_pending_load(warehouse)
    return pending.read()


def finish_pending_load(warehouse: Warehouse) -> None:
    """Idempotently append the staged batch to its destinations. The log is committed last to mark it complete."""
    pending = warehouse.table(PENDING_LOAD)
    load_log = warehouse.table(LOAD_LOG)
    batch = BatchId("loader", pending.version())
    if not pending.parts() or load_log.has_taken(batch):
        return

    def append_batch(spec: TableSpec) -> None:
        raw_columns = (
            {}
            if spec is REJECTED_FILES
            else {"raw_json": F.col("content"), "loaded_at": raw_load_time()}
        )
        warehouse.table(spec).append(
            pending.read([spec.name]).withColumns(raw_columns), batch
        )

    destinations = [
        spec
        for spec in (*RAW_TABLES.values(), REJECTED_FILES)
        if spec.name in pending.partitions()
    ]
    log_parts, *_ = run_concurrently(
        warehouse.spark,
        partial(load_log.write, pending.read()),
        *(partial(append_batch, spec) for spec in destinations),
    )
    load_log.publish(log_parts, batch=batch)


def raw_load_time() -> Column:
    """Return the `loaded_at` of the raw row that corresponds to a logged attempt."""
    return F.coalesce("raw_loaded_at", "loaded_at")


def load_landing_folder(
    landing_dir: str, warehouse: Warehouse, by_pull: bool = False
) -> DataFrame:
    """Incrementally load the files under `landing_dir` and return the status of every feed file."""
    return load_listed_files(
        list_files(warehouse.spark, landing_dir), landing_dir, warehouse, by_pull
    )


def load_listed_files(
    files: DataFrame, landing_dir: str, warehouse: Warehouse, by_pull: bool = False
) -> DataFrame:
    """Incrementally load the listed files and return the status of every feed file among them.

    The status is `loaded`, `rejected` or `skipped`; already loaded files are skipped without being read. A rejected
    file is reread when its timestamp or size changes, and counts as a new attempt only if its content has changed.
    """
    finish_pending_load(warehouse)
    was_loaded = F.col("status") == "loaded"
    upload_metadata = F.struct("landed_at", "file_bytes")
    feed_files = materialize(select_feed_files(files))
    load_history = (
        warehouse.table(LOAD_LOG)
        .read_around(feed_files)
        .groupBy("file_path")
        .agg(
            F.bool_or(was_loaded).alias("is_done"),
            F.max(upload_metadata).alias("tried_upload"),
            F.max_by("checksum", "landed_at").alias("tried_checksum"),
        )
    )
    file_states = materialize(feed_files.join(load_history, "file_path", "left"))
    candidates = file_states.filter("is_done is not true").filter(
        ~upload_metadata.eqNullSafe(F.col("tried_upload"))
    )
    changed = with_content(candidates, landing_dir).filter(
        ~_content_checksum().eqNullSafe(F.col("tried_checksum"))
    )
    loaded = load_files(changed, warehouse, by_pull).filter(was_loaded)
    return file_states.join(
        loaded.select("file_path", "status", "record_count"), "file_path", "left"
    ).select(
        "file_path",
        "feed",
        F.when(F.col("is_done"), "skipped")
        .otherwise(F.coalesce("status", F.lit("rejected")))
        .alias("status"),
        "file_bytes",
        "record_count",
    )


def ingest(
    endpoints: Endpoints, landing_dir: str, warehouse: Warehouse, by_pull: bool = False
) -> DataFrame:
    """Run the scheduled ingestion: land new pulls and, on success, load the landing folder."""
    land_new_pulls(endpoints, landing_dir, warehouse)
    return load_landing_folder(landing_dir, warehouse, by_pull)


def land_new_pulls(
    endpoints: Endpoints, landing_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Land the pulls not yet logged as fully loaded and list their files. Fully loaded pulls are not parsed."""
    finish_pending_load(warehouse)
    pages = endpoints.stream_pages
    load_log = warehouse.table(LOAD_LOG)
    path = F.col("file_path")
    if load_log.parts():
        loaded_pulls = (
            load_log.read_around(pages.withColumnRenamed("pulled_at", "extracted_at"))
            .filter((F.col("status") == "loaded") & (parse_feed(path) == F.col("feed")))
            .groupBy(
                parse_collector(path).alias("collector"),
                F.col("extracted_at").alias("pulled_at"),
            )
            .agg(F.count_distinct("feed").alias("feeds"))
            .filter(F.col("feeds") == len(FEEDS))
        )
        pages = pages.join(loaded_pulls, PULL_KEYS, "left_anti")
    landed = extract_and_land(endpoints._replace(stream_pages=pages), landing_dir)
    return landed.select(
        "file_path",
        utc_now().alias("landed_at"),
        F.lit(None).cast("bigint").alias("file_bytes"),
    )


def adopt_load_log(attempts: DataFrame, warehouse: Warehouse) -> None:
    """Import a previous loader's log so that the files it loaded are not reloaded."""
    null_columns = dict.fromkeys(
        ["landed_at", "record_count", "checksum", "raw_loaded_at"], F.lit(None)
    )
    log_entries = attempts.withColumns(
        {**null_columns, "extracted_at": pull_time(F.col("file_path"))}
    )
    warehouse.table(LOAD_LOG).append(log_entries, BatchId("adopted", 1))


def read_raw_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the three raw tables, keyed by feed, including `load_date` for partition pruning in incremental jobs."""
    return {feed: warehouse.read(spec) for feed, spec in RAW_TABLES.items()}


def count_raw_records(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct file count and latest pull time per feed and record ID."""
    return (
        flatten(
            union_feeds(raw_tables).withColumn(
                "pulled_at", pull_time(F.col("file_path"))
            ),
            {"record_id": Field("id")},
        )
        .groupBy("feed", "record_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("file_path").alias("files"),
            F.max("pulled_at").alias("last_pulled_at"),
        )
    )


def _content_checksum() -> Column:
    return F.xxhash64("content")


def _build_load_attempts(files: DataFrame, by_pull: bool) -> DataFrame:
    content = F.col("content")
    error = (
        F.when(content.isNull() | (content == ""), "file is empty")
        .when(~F.is_valid_utf8(content), "file is not UTF-8 text")
        .when(~is_json(content), "file is not valid JSON")
    )
    is_valid = F.col("error_text").isNull()
    return files.withColumns(
        {"error_text": error, "loaded_at": utc_now(), "checksum": _content_checksum()}
    ).withColumns(
        {
            "load_id": F.xxhash64("file_path", "landed_at", "loaded_at", "checksum"),
            "raw_loaded_at": (
                F.coalesce("extracted_at", "landed_at")
                if by_pull
                else F.col("loaded_at")
            ),
            "status": F.when(is_valid, "loaded").otherwise("failed"),
            "file_bytes": F.coalesce(F.octet_length(content), F.lit(0)),
            "record_count": F.when(
                is_valid, F.coalesce(F.json_array_length(content), F.lit(0))
            ),
        }
    )


def restore_landing_area(spark: SparkSession, data_dir: str) -> tuple[str, Warehouse]:
    """Restore a dataset's latest uploads to a scratch landing folder and its load log to a scratch warehouse."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = scratch_folder(spark, "landing")
    uploads = select_feed_files(read_table(spark, data_dir, "landed_files")).select(
        "file_path", "landed_at", "content"
    )
    latest_uploads = escape_folder_collisions(
        keep_first(uploads, ["file_path"], [F.desc("landed_at")]), uploads
    )
    run_concurrently(
        spark,
        partial(write_files, latest_uploads, landing_dir),
        partial(adopt_load_log, read_table(spark, data_dir, "load_log"), warehouse),
    )
    return landing_dir, warehouse


def refresh_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files from the landing area and report each file as loaded, rejected or skipped."""
    return load_landing_folder(*restore_landing_area(spark, data_dir))


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, land and load all pulls, then summarize the records in the raw tables."""
    warehouse = Warehouse.scratch(spark)
    ingest(Endpoints.read(spark, data_dir), scratch_folder(spark, "landing"), warehouse)
    return count_raw_records(read_raw_tables(warehouse))
