"""The snapshot fact table, with one row per stream and snapshot, and its four load strategies."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.clock import millisecond_text, time_literal, utc_now
from castmart.functions.text import surrogate_key
from castmart.operators.merge import match_writes, upsert
from castmart.operators.ranking import keep_first
from castmart.plans.star.models import DATA_TESTS, FACT, FACT_COLUMNS
from castmart.plans.star.quarantine import set_aside
from castmart.plans.star.staging import SNAPSHOT_KEY, stage_streams, stream_elements
from castmart.runtime import aggregate_value, run_concurrently, materialize
from castmart.sources.dataset import BY_LOAD_DATE, read_fact, read_raw
from castmart.sources.feeds import last_listed_first
from castmart.sources.warehouse import Table, Warehouse

MERGE_KEY = ["stream_snapshot_id"]
PAYLOAD_COLUMNS = [
    "user_id",
    "game_id",
    "viewer_count",
    "stream_title",
    "language",
    "started_at_timestamp",
]


def fact_rows(staged: DataFrame) -> DataFrame:
    """Add the surrogate key and current build time to staged streams."""
    key = surrogate_key(
        F.col("stream_id"), millisecond_text(F.col("snapshot_timestamp"))
    )
    return staged.withColumns({"stream_snapshot_id": key, "built_at": utc_now()})


def with_unique_keys(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Resolve surrogate key collisions between rows of one stream that `raw` loaded in the same millisecond.

    The latest row keeps the standard millisecond-precision key, and the others are keyed by their full timestamp.
    """
    load_times = raw.select("loaded_at").distinct()
    if (
        load_times.groupBy(millisecond_text(F.col("loaded_at")))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return rows
    (key,), ts = MERGE_KEY, F.col("snapshot_timestamp")
    full_ts = F.concat(
        millisecond_text(ts), F.rpad(F.substring(ts.cast("string"), 24, 3), 3, "0")
    )
    is_latest = ts == F.max(ts).over(Window.partitionBy(key))
    return rows.withColumn(
        key,
        F.when(is_latest, F.col(key)).otherwise(
            surrogate_key(F.col("stream_id"), full_ts)
        ),
    )


def adopt_fact(history: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the warehouse's fact table with a copy of one built elsewhere."""
    fact = warehouse.table(FACT)
    rows = history.withColumns({"file_path": F.lit(None), "list_position": F.lit(None)})
    fact.publish(fact.write(rows, from_files=True), fact.parts())


def high_water_mark(fact: Table) -> datetime | None:
    """Return the latest snapshot timestamp, reading only the last partition, or None if the table is empty."""
    return aggregate_value(
        fact.read(fact.partitions()[-1:]), F.max("snapshot_timestamp")
    )


def filter_loads_after(raw: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the raw rows loaded strictly after `watermark`; if it is None, return all rows with a load time.

    If the table is partitioned by load date, earlier partitions are pruned.
    """
    if watermark is None:
        return raw.filter(F.col("loaded_at").isNotNull())
    if BY_LOAD_DATE.column in raw.columns:
        raw = raw.filter(
            F.col(BY_LOAD_DATE.column) >= time_literal(watermark).cast("date")
        )
    return raw.filter(F.col("loaded_at") > time_literal(watermark))


def stage_latest_snapshot(raw: DataFrame) -> DataFrame:
    """Stage the streams from the latest non-empty load.

    This is nearly always the last load, which takes only one element to confirm. Earlier loads are scanned
    only if it is empty.
    """
    loaded_at = F.col("loaded_at")
    latest_ts = aggregate_value(raw, F.max(loaded_at))
    last_loaded_at = time_literal(latest_ts)
    if stream_elements(raw.filter(loaded_at == last_loaded_at), []).isEmpty():
        for lookback_filter in (
            loaded_at >= last_loaded_at - F.lit(timedelta(days=1)),
            loaded_at.isNotNull(),
        ):
            latest_ts = aggregate_value(
                stream_elements(raw.filter(lookback_filter), []),
                F.max("snapshot_timestamp"),
            )
            if latest_ts is not None:
                break
    return stage_streams(
        raw.filter(loaded_at == time_literal(latest_ts)), PAYLOAD_COLUMNS
    )


def create_fact(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the fact table with only the latest snapshot, for an initial load or full refresh."""
    warehouse.table(FACT).replace(fact_rows(stage_latest_snapshot(raw)))


def merge_newest_snapshot(raw: DataFrame, warehouse: Warehouse) -> None:
    """Run the regular incremental load: upsert the latest snapshot if it is above the high-water mark.

    Intermediate snapshots that arrived between runs are skipped permanently; use `catch_up` to include them.
    """
    fact = warehouse.table(FACT)
    upsert(
        fact,
        fact_rows(
            stage_latest_snapshot(filter_loads_after(raw, high_water_mark(fact)))
        ),
        MERGE_KEY,
    )


def catch_up(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append every snapshot above the high-water mark, and return the added rows as stored.

    Incomplete rows are quarantined before the valid rows are published, because publishing advances the mark.
    """
    fact = warehouse.table(FACT)
    staged = materialize(
        stage_streams(filter_loads_after(raw, high_water_mark(fact)), PAYLOAD_COLUMNS)
    )
    required_columns = DATA_TESTS["stg_streams"].required
    added, _ = run_concurrently(
        warehouse.spark,
        partial(fact.write, fact_rows(staged.dropna(subset=required_columns))),
        partial(
            set_aside, staged, required_columns, "snapshot_timestamp", warehouse, FACT
        ),
    )
    fact.publish(added)
    return fact.read_parts(added)


def build_backfill_rows(raw: DataFrame) -> DataFrame:
    """Build fact rows from all loads, including incomplete rows, deduplicated by merge key."""
    rows = fact_rows(stream_elements(raw, PAYLOAD_COLUMNS).dropna(subset=SNAPSHOT_KEY))
    return keep_first(
        rows, MERGE_KEY, [F.desc("snapshot_timestamp"), *last_listed_first()]
    )


def backfill(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert all given loads, regardless of age, to correct stale rows and insert missing ones.

    Returns the resulting fact table, with a `merge_action` of `updated`, `inserted` or `kept` on each row.
    """
    fact = warehouse.table(FACT)
    (pending,) = match_writes(fact, [fact.write(build_backfill_rows(raw))], MERGE_KEY)
    added, retired = upsert(fact, pending, MERGE_KEY, search_all_partitions=True)
    old_keys = fact.read_parts(retired).select(
        *MERGE_KEY, F.lit("updated").alias("merge_action")
    )
    merged = (
        fact.read_parts(pending.overlapping)
        .join(old_keys, MERGE_KEY, "left")
        .fillna("inserted", "merge_action")
    )
    inserted = fact.read_parts(set(added).difference(pending.overlapping)).withColumn(
        "merge_action", F.lit("inserted")
    )
    unchanged = fact.read_parts(set(fact.parts()).difference(added)).withColumn(
        "merge_action", F.lit("kept")
    )
    return unchanged.unionByName(inserted).unionByName(merged)


def _warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    adopt_fact(read_fact(spark, data_dir), warehouse)
    return warehouse


def fact_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table from the latest staged snapshot, and return it."""
    warehouse = Warehouse.scratch(spark)
    create_fact(read_raw(spark, data_dir, "streams"), warehouse)
    return warehouse.read(FACT).select(*FACT_COLUMNS)


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest staged snapshot into a copy of the fact table, and return the whole table."""
    warehouse = _warehouse_with_history(spark, data_dir)
    merge_newest_snapshot(read_raw(spark, data_dir, "streams"), warehouse)
    return warehouse.read(FACT).select(*FACT_COLUMNS)


def fact_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all newer snapshots to a copy of the fact table, and return the added rows."""
    warehouse = _warehouse_with_history(spark, data_dir)
    return catch_up(read_raw(spark, data_dir, "streams"), warehouse).select(
        *FACT_COLUMNS
    )


def fact_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw loads into a copy of the fact table, and return it with each row's `merge_action`."""
    warehouse = _warehouse_with_history(spark, data_dir)
    return backfill(read_raw(spark, data_dir, "streams"), warehouse).select(
        *FACT_COLUMNS, "merge_action"
    )
