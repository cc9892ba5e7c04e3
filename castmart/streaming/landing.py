"""Streaming jobs that process uploads to the landing area (`file_path`, `landed_at`, `content`)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castmart.functions.landing_paths import parse_collector, parse_feed
from castmart.operators.merge import upsert
from castmart.operators.ranking import keep_first
from castmart.plans.ingest.loading import (
    LOAD_LOG,
    select_feed_files,
    finish_pending_load,
    load_files,
)
from castmart.plans.ingest.paging import PULL_KEYS
from castmart.plans.star.staging import with_pull_time
from castmart.runtime import materialize
from castmart.sources.dataset import read_table
from castmart.sources.feeds import FEEDS, PULL_INTERVAL
from castmart.sources.landing import (
    list_empty_or_hidden_files,
    read_file_stream,
    with_content,
)
from castmart.sources.warehouse import BatchId, Partitioning, TableSpec, Warehouse
from castmart.streaming.runner import Job, replay, start_job

PULL_STATUS = TableSpec(
    "pull_status",
    """collector string, pulled_at timestamp_ntz, streams_landed_at timestamp_ntz, users_landed_at timestamp_ntz,
        games_landed_at timestamp_ntz, status string""",
    Partitioning.by_day("pull_date", "pulled_at"),
)
_LANDING_TIME_COLUMNS = {feed: f"{feed}_landed_at" for feed in FEEDS}


def start_landing_job(
    job: Job,
    landing_dir: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming job on the files arriving under `landing_dir`.

    Spark's file source skips empty and hidden files, so the folder is scanned for them at startup and on
    every batch. These jobs are idempotent, so reprocessing an upload is safe.
    """

    def read_skipped_files() -> DataFrame:
        files = select_feed_files(
            list_empty_or_hidden_files(warehouse.spark, landing_dir)
        ).select("file_path", "landed_at")
        return materialize(with_content(files, landing_dir))

    def process_batch(
        uploads: DataFrame, target: Warehouse, batch: BatchId | None
    ) -> None:
        job.step(uploads.unionByName(read_skipped_files()), target, batch)

    if not (skipped_files := read_skipped_files()).isEmpty():
        job.step(skipped_files, warehouse, None)
    return start_job(
        job._replace(step=process_batch),
        read_file_stream(warehouse.spark, landing_dir, files_per_batch),
        warehouse,
        trigger_interval,
    )


def load_arrivals(
    uploads: DataFrame,
    warehouse: Warehouse,
    batch: BatchId | None,
    by_pull: bool = False,
) -> None:
    """Load the earliest upload of each path not yet in the load log, ignoring later uploads.

    Deduplication uses the load log rather than the batch number, so this job can alternate with on-demand loads.
    """
    finish_pending_load(warehouse)
    files = select_feed_files(uploads)
    new_files = files.join(
        warehouse.table(LOAD_LOG).read_around(files), "file_path", "left_anti"
    )
    load_files(keep_first(new_files, ["file_path"], ["landed_at"]), warehouse, by_pull)


def match_pull_files(
    uploads: DataFrame, warehouse: Warehouse, batch: BatchId | None
) -> None:
    """Upsert the earliest landing time of each of a pull's three files, along with the resulting pull status."""
    path = F.col("file_path")
    files = (
        with_pull_time(uploads)
        .withColumn("feed", parse_feed(path))
        .filter(F.col("feed").isin(*FEEDS))
    )
    landings = files.select(
        parse_collector(path).alias("collector"),
        "pulled_at",
        *(
            F.when(F.col("feed") == feed, F.col("landed_at")).alias(name)
            for feed, name in _LANDING_TIME_COLUMNS.items()
        ),
    )
    upsert(
        warehouse.table(PULL_STATUS),
        _compute_pull_status(landings),
        PULL_KEYS,
        resolve=_compute_pull_status,
        batch=batch,
    )


def _compute_pull_status(landings: DataFrame) -> DataFrame:
    landing_times = F.array(*_LANDING_TIME_COLUMNS.values())
    status = (
        F.when(F.exists(landing_times, F.isnull), "incomplete")
        .when(
            F.array_max(landing_times) > F.col("pulled_at") + F.lit(PULL_INTERVAL),
            "late",
        )
        .otherwise("on_time")
    )
    earliest_df = landings.groupBy(*PULL_KEYS).agg(
        *(F.min(name).alias(name) for name in _LANDING_TIME_COLUMNS.values())
    )
    return earliest_df.withColumn("status", status)


LOAD_JOB = Job("load", "landed_files", load_arrivals)
LOAD_BY_PULL_JOB = Job(
    "load-by-pull", "landed_files", partial(load_arrivals, by_pull=True)
)
PULL_STATUS_JOB = Job("pull-status", "landed_files", match_pull_files)


def auto_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads into empty raw tables and return each path's status: loaded or rejected."""
    warehouse = Warehouse.scratch(spark)
    replay(
        LOAD_JOB, read_table(spark, data_dir, "landed_files"), "landed_at", warehouse
    )
    status = F.when(F.col("status") == "loaded", "loaded").otherwise("rejected")
    return warehouse.read(LOAD_LOG).select(
        "file_path",
        "feed",
        "landed_at",
        "extracted_at",
        status.alias("status"),
        "record_count",
    )


def streaming_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploads as a stream and return each pull's status: on time, late or incomplete."""
    warehouse = Warehouse.scratch(spark)
    replay(
        PULL_STATUS_JOB,
        read_table(spark, data_dir, "landed_files").drop("content"),
        "landed_at",
        warehouse,
    )
    return warehouse.read(PULL_STATUS).drop("pull_date")
