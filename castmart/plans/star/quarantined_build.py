"""Full rebuild that quarantines invalid rows instead of failing, with record count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import date_of
from castmart.operators.joins import union_all
from castmart.plans.star.dimensions import to_dimension_rows
from castmart.plans.star.fact import PAYLOAD_COLUMNS, fact_rows, with_unique_keys
from castmart.plans.star.models import DATA_TESTS, FACT, TABLE_BY_FEED
from castmart.plans.star.quarantine import build_quarantine_rows, quarantine_spec
from castmart.plans.star.staging import STAGING_MODELS, stage_streams
from castmart.runtime import run_concurrently, materialize
from castmart.sources.dataset import read_raw_feeds
from castmart.sources.feeds import Field, flatten
from castmart.sources.warehouse import TableSpec, Warehouse


def build_with_quarantine(raw: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Rebuild the fact table, both dimensions and their quarantine tables from all raw loads."""
    run_concurrently(
        warehouse.spark,
        partial(_rebuild_fact, raw["streams"], warehouse),
        *(
            partial(_rebuild_dimension, feed, raw[feed], warehouse)
            for feed in ("users", "games")
        ),
    )


def reconcile_record_counts(
    raw: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Count the raw, superseded, quarantined and written records per table and load date.

    The quarantined and written counts come from the stored tables, so they reflect what readers will see.
    """
    tagged_dfs = []
    for feed, spec in TABLE_BY_FEED.items():
        sources = {
            "records": (flatten(raw[feed], {"id": Field("id")}), "loaded_at"),
            "quarantined": (warehouse.read(quarantine_spec(spec)), "loaded_at"),
            "written": (
                warehouse.read(spec),
                "snapshot_timestamp" if spec is FACT else "source_loaded_at",
            ),
        }
        tagged_dfs += [
            df.select(
                F.lit(spec.name).alias("target"),
                date_of(time_col).alias("load_date"),
                F.lit(tag).alias("place"),
            )
            for tag, (df, time_col) in sources.items()
        ]
    return (
        union_all(tagged_dfs)
        .groupBy("target", "load_date")
        .agg(
            *(
                F.count_if(F.col("place") == tag).alias(tag)
                for tag in ("records", "quarantined", "written")
            )
        )
        .withColumn(
            "superseded", F.col("records") - F.col("quarantined") - F.col("written")
        )
        .select(
            "target", "load_date", "records", "superseded", "quarantined", "written"
        )
    )


def _rebuild_fact(raw: DataFrame, warehouse: Warehouse) -> None:
    staged_df = materialize(stage_streams(raw, PAYLOAD_COLUMNS))
    required_cols = [*DATA_TESTS["stg_streams"].required, "snapshot_timestamp"]
    quarantine_df = build_quarantine_rows(
        staged_df, required_cols, "snapshot_timestamp"
    )
    valid_df = with_unique_keys(fact_rows(staged_df.dropna(subset=required_cols)), raw)
    _replace_with_quarantine(FACT, valid_df, quarantine_df, warehouse)


def _rebuild_dimension(feed: str, raw: DataFrame, warehouse: Warehouse) -> None:
    staged_df = materialize(STAGING_MODELS[feed](raw))
    spec = TABLE_BY_FEED[feed]
    required_cols = DATA_TESTS[f"stg_{feed}"].required
    quarantine_df = build_quarantine_rows(staged_df, required_cols, "loaded_at")
    _replace_with_quarantine(
        spec,
        to_dimension_rows(staged_df.dropna(subset=required_cols)),
        quarantine_df,
        warehouse,
    )


def _replace_with_quarantine(
    spec: TableSpec, df: DataFrame, quarantine_df: DataFrame, warehouse: Warehouse
) -> None:
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table(spec).replace, df),
        partial(warehouse.table(quarantine_spec(spec)).replace, quarantine_df),
    )


def warehouse_build_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from all loads, quarantine invalid rows, and return the reconciled record counts."""
    raw = read_raw_feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_with_quarantine(raw, warehouse)
    return reconcile_record_counts(raw, warehouse)
