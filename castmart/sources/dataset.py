"""Input table schemas and readers.

A dataset directory stores each table as `NAME.parquet`. A warehouse can also be used as a dataset, so
reports and audits can run against the tables built by the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from castmart.sources.feeds import FEEDS
from castmart.sources.folders import file_stream_reader, escape_glob_path
from castmart.sources.warehouse import Partitioning, Warehouse

RAW_SCHEMA = "file_path string, raw_json string, loaded_at timestamp_ntz"
BY_LOAD_DATE = Partitioning.by_day("load_date", "loaded_at")

SCHEMAS = {
    "stream_pages": "collector string, pulled_at timestamp_ntz, page_no int, http_status int, body string",
    "user_directory": """user_id string, login string, display_name string, user_type string,
        description string, profile_image_url string, created_at string""",
    "game_catalog": "game_id string, game_name string, box_art_url string",
    "landed_files": "file_path string, landed_at timestamp_ntz, content string",
    "load_log": """load_id bigint, file_path string, feed string, loaded_at timestamp_ntz, status string,
        file_bytes bigint, error_text string""",
    "raw_streams": RAW_SCHEMA,
    "raw_users": RAW_SCHEMA,
    "raw_games": RAW_SCHEMA,
    "fact_history": """stream_snapshot_id string, stream_id string, user_id string, game_id string,
        viewer_count bigint, stream_title string, language string, started_at_timestamp timestamp_ntz,
        snapshot_timestamp timestamp_ntz, built_at timestamp_ntz""",
}

_WAREHOUSE_TABLE_NAMES = {"fact_history": "fact_stream_snapshots"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a warehouse or dataset directory."""
    if warehouse_table := Warehouse(spark, data_dir).find(
        _WAREHOUSE_TABLE_NAMES.get(name, name)
    ):
        return warehouse_table.read().select(*StructType.fromDDL(SCHEMAS[name]).names)
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(f"{data_dir}/{name}.parquet")
    )


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, which has one row per stream and snapshot."""
    return read_table(spark, data_dir, "fact_history")


def read_raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's raw table for parsing.

    JSON compresses so well that Spark's size-based splits underestimate the parsing cost. The data is
    repartitioned if the scan would leave most cores idle; large scans are not shuffled.
    """
    df = read_table(spark, data_dir, f"raw_{feed}")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three raw tables, keyed by feed name."""
    return {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving at any depth under `folder`, using the schema of table `name`."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(escape_glob_path(folder))
    )
