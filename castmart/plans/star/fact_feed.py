"""Append-only change data feed of the fact table for downstream jobs.

Consumers can't read the fact table's directories directly, because those also contain rewritten and unpublished rows.
Each published table version is one commit, whose changes are the diff between the parts it added and removed. Changes
are written to a temporary directory and renamed to `fact_feed/commits/NUMBER`, so each commit appears atomically and
exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.clock import time_literal
from castmart.operators.merge import changed_rows, match_writes, upsert
from castmart.plans.star.fact import (
    MERGE_KEY,
    adopt_fact,
    high_water_mark,
    build_backfill_rows,
)
from castmart.plans.star.models import DATA_TESTS, FACT, FACT_COLUMNS
from castmart.runtime import staged
from castmart.sources.dataset import read_fact, read_raw
from castmart.sources.folders import Folder, file_stream_reader, escape_glob_path
from castmart.sources.warehouse import Part, Table, Warehouse

_SCHEMA = f"commit_no int, change_type string, {FACT.schema}"
_COLUMNS = ["commit_no", "change_type", *FACT_COLUMNS]


def publish_changes(warehouse: Warehouse) -> None:
    """Publish commits missing from the change feed. A new feed starts with all current fact rows as inserts."""
    fact = warehouse.table(FACT)
    feed_dir = _folder(warehouse)
    versions_desc = range(fact.version(), -1, -1) if feed_dir.exists("commits") else ()
    start = next(
        (v for v in versions_desc if feed_dir.exists(_commit_folder_name(v))),
        fact.version(),
    )
    for version in range(start, fact.version() + 1):
        if not feed_dir.exists(_commit_folder_name(version)):
            previous = set(fact.parts_at(version - 1) if version > start else ())
            current = set(fact.parts_at(version))
            changes = _compute_changes(fact, current - previous, previous - current)
            tmp_dir = f"drafts/{uuid.uuid4().hex}"
            changes = changes.withColumn("commit_no", F.lit(version)).select(*_COLUMNS)
            # Use zstd: hex keys make up most of the feed's size, and Snappy can't compress them.
            changes.write.parquet(f"{feed_dir.path}/{tmp_dir}", compression="zstd")
            feed_dir.rename(tmp_dir, _commit_folder_name(version))


def publish_changes_if_enabled(warehouse: Warehouse) -> None:
    """Publish pending fact table changes if this warehouse has a change feed."""
    if _folder(warehouse).exists("commits"):
        publish_changes(warehouse)


def read_changes(warehouse: Warehouse) -> DataFrame:
    """Read the full change feed.

    An insert appears as an `insert` row, an update as a `before` and `after` pair, and a delete as `before` only.
    """
    reader = warehouse.spark.read.schema(_SCHEMA).option("recursiveFileLookup", "true")
    return reader.parquet(_commits_path(warehouse)).select(*_COLUMNS)


def read_insert_stream(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each fact row once, with its values at insert time. Initializes the change feed if needed."""
    publish_changes(warehouse)
    changes = (
        file_stream_reader(warehouse.spark, files_per_batch)
        .schema(_SCHEMA)
        .parquet(_commits_path(warehouse))
    )
    return changes.filter("change_type = 'insert'").select(*FACT_COLUMNS)


def load_in_three_commits(
    history: DataFrame, raw: DataFrame, warehouse: Warehouse
) -> None:
    """Import an existing fact table, add valid rows from newer loads, then backfill from all loads.

    Changes are published after each step. A restart resumes from the last completed commit, or reruns the final
    step, which is idempotent.
    """
    backfill_df = staged(build_backfill_rows(raw), "replayed")
    start_version = warehouse.table(FACT).version()
    if start_version == 0:
        adopt_fact(history, warehouse)
    publish_changes(warehouse)
    fact = warehouse.table(FACT)
    is_newer = F.coalesce(
        F.col("snapshot_timestamp") > time_literal(high_water_mark(fact)), F.lit(True)
    )
    is_valid = F.expr(
        " and ".join(f"{name} is not null" for name in DATA_TESTS[FACT.name].required)
    )
    writes = []
    if start_version < 2:
        writes.append(
            fact.write(backfill_df.filter(is_newer & is_valid), from_files=True)
        )
        # Exclude the second commit's rows from the backfill, since they would be unchanged.
        backfill_df = backfill_df.filter(~(is_newer & is_valid))
    writes.append(fact.write(changed_rows(fact, backfill_df, ignoring=["built_at"])))
    for pending_write in match_writes(fact, writes, MERGE_KEY):
        upsert(fact, pending_write, MERGE_KEY, search_all_partitions=True)
        publish_changes(warehouse)


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of a new fact table after its initial import, incremental load and backfill."""
    warehouse = Warehouse.scratch(spark)
    load_in_three_commits(
        read_fact(spark, data_dir), read_raw(spark, data_dir, "streams"), warehouse
    )
    return read_changes(warehouse)


def _compute_changes(
    fact: Table, added_parts: Collection[Part], removed_parts: Collection[Part]
) -> DataFrame:
    new_df, old_df = (
        fact.read_parts(parts).select(*FACT_COLUMNS)
        for parts in (added_parts, removed_parts)
    )
    if not removed_parts:
        return new_df.withColumn("change_type", F.lit("insert"))
    has_preimage = F.min("net").over(Window.partitionBy(*MERGE_KEY)) < 0
    return (
        new_df.withColumn("net", F.lit(1))
        .union(old_df.withColumn("net", F.lit(-1)))
        .groupBy(*FACT_COLUMNS)
        .agg(F.sum("net").alias("net"))
        .filter("net <> 0")
        .withColumn(
            "change_type",
            F.when(F.col("net") < 0, "before")
            .when(has_preimage, "after")
            .otherwise("insert"),
        )
    )


def _folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/fact_feed")


def _commit_folder_name(version: int) -> str:
    return f"commits/{version:010}"


def _commits_path(warehouse: Warehouse) -> str:
    return escape_glob_path(f"{_folder(warehouse).path}/commits")
