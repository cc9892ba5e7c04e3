"""Extract each pull into three landing files: its streams, and the users and games they reference."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.json_text import to_json_object, to_json_array
from castmart.functions.landing_paths import build_landing_path
from castmart.operators.batching import with_batch_numbers
from castmart.operators.joins import union_all
from castmart.plans.ingest.paging import (
    DEFAULT_LIMITS,
    PULL_KEYS,
    PagingLimits,
    assemble_pulls,
)
from castmart.runtime import materialize, scratch_folder
from castmart.sources.dataset import read_raw, read_table
from castmart.sources.feeds import STREAM_FIELDS, flatten, select_fields
from castmart.sources.landing import write_files

log = logging.getLogger(__name__)

# Maximum number of ids that the users and games endpoints accept per request.
IDS_PER_REQUEST = 100

# Maps user directory and game catalog columns to their feed field names, where they differ.
_FEED_FIELD_NAMES = {
    "user_id": "id",
    "user_type": "type",
    "game_id": "id",
    "game_name": "name",
}


class Endpoints(NamedTuple):
    """Responses from the platform's three API endpoints, as DataFrames."""

    stream_pages: DataFrame
    user_directory: DataFrame
    game_catalog: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Endpoints:
        """Read the recorded API responses from a dataset directory."""
        return cls(*(read_table(spark, data_dir, name) for name in cls._fields))


def extract_files(
    endpoints: Endpoints, limits: PagingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per landing file, with its JSON array in `content`. Failed and empty pulls are skipped."""
    pulls = materialize(
        assemble_pulls(endpoints.stream_pages, limits)
        .filter((F.col("outcome") != "failed") & (F.col("records") > 0))
        .select(
            *PULL_KEYS,
            F.col("records").alias("record_count"),
            "content",
            "user_ids",
            "game_ids",
        )
    )
    files_by_feed = {
        "streams": pulls,
        "users": _lookup_directory_records(
            pulls, F.col("user_ids"), endpoints.user_directory, "user_id"
        ),
        "games": _lookup_directory_records(
            pulls, F.array_remove("game_ids", ""), endpoints.game_catalog, "game_id"
        ),
    }
    path = build_landing_path(F.col("collector"), F.col("feed"), F.col("pulled_at"))
    return union_all(
        df.select(*PULL_KEYS, F.lit(feed).alias("feed"), "record_count", "content")
        for feed, df in files_by_feed.items()
    ).select(*PULL_KEYS, "feed", path.alias("file_path"), "record_count", "content")


def extract_and_land(
    endpoints: Endpoints, landing_dir: str, limits: PagingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Write each pull's files under `landing_dir` and return one row per file. A rerun overwrites them."""
    landed_files = write_files(extract_files(endpoints, limits), landing_dir)
    for total in compute_feed_totals(landed_files).collect():
        log.info("landed %d %s in %d files", total.records, total.feed, total.files)
    return landed_files


def compute_feed_totals(files: DataFrame) -> DataFrame:
    """Count the files and records per feed."""
    return files.groupBy("feed").agg(
        F.count("*").alias("files"), F.sum("record_count").alias("records")
    )


def batch_lookups(
    raw_streams: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Assign the distinct user and game ids referenced by streams to request batches of up to `batch_size` ids."""
    referenced_ids = flatten(
        raw_streams, select_fields(STREAM_FIELDS, "user_id", "game_id")
    ).select(
        F.col("user_id").alias("users"), F.nullif("game_id", F.lit("")).alias("games")
    )
    lookup_ids = materialize(
        referenced_ids.unpivot([], ["users", "games"], "feed", "lookup_id")
        .dropna()
        .distinct()
    )
    batch_counts = lookup_ids.groupBy("feed").agg(
        F.expr(f"(count(*) + {batch_size - 1}) div {batch_size}").alias("feed_batches")
    )
    # Safe to broadcast: one row per feed, so at most two rows.
    return with_batch_numbers(lookup_ids, "feed", "lookup_id", batch_size).join(
        F.broadcast(batch_counts), "feed"
    )


def _lookup_directory_records(
    pulls: DataFrame, ids: Column, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Build a JSON array per pull from the `lookup_df` rows matching `ids`. The paging limits bound its size."""
    fields = [
        F.col(column).alias(_FEED_FIELD_NAMES.get(column, column))
        for column in lookup_df.columns
    ]
    return (
        pulls.select(*PULL_KEYS, F.explode_outer(ids).alias(join_key))
        .join(
            lookup_df.select(join_key, to_json_object(fields).alias("record")),
            join_key,
            "left",
        )
        .groupBy(*PULL_KEYS)
        .agg(
            F.count("record").alias("record_count"),
            to_json_array(F.sort_array(F.collect_list("record"))).alias("content"),
        )
    )


def extract_and_land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land three JSON files per pull, skipping failed and empty pulls, and return the files with their record counts."""
    return extract_and_land(
        Endpoints.read(spark, data_dir), scratch_folder(spark, "landing")
    )


def extraction_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records an extraction would land per feed, without writing them."""
    return compute_feed_totals(extract_files(Endpoints.read(spark, data_dir)))


def lookup_key_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user and game ids in the raw streams, batched into lookup requests of up to 100 ids."""
    return batch_lookups(read_raw(spark, data_dir, "streams"))
