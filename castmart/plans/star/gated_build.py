"""Transform job gated by data tests: a model is built only if its upstream model passed its tests.

Each feed has an independent pipeline from a staging view to one table, so the three run concurrently and a
failure in one doesn't affect the others.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from castmart.functions.clock import utc_now
from castmart.plans.star.dimensions import to_dimension_rows
from castmart.plans.star.fact import merge_newest_snapshot
from castmart.plans.star.models import DATA_TESTS, FACT, TABLE_BY_FEED
from castmart.plans.star.staging import STAGING_MODELS, register_view
from castmart.runtime import run_concurrently
from castmart.sources.dataset import read_raw_feeds
from castmart.sources.feeds import FIELDS_BY_FEED, flatten
from castmart.sources.warehouse import Partitioning, Table, TableSpec, Warehouse

MODELS = [
    name for feed, spec in TABLE_BY_FEED.items() for name in (f"stg_{feed}", spec.name)
]

TEST_RESULTS = TableSpec(
    "data_test_results",
    "model string, test_name string, column_name string, failures bigint, passed boolean, tested_at timestamp_ntz",
    Partitioning.by_day("test_date", "tested_at"),
)


class ModelRun(NamedTuple):
    """Result of one model build: its status (`passed`, `failed` or `skipped`), row count and test outcomes."""

    model: str
    status: str
    row_count: int | None = None
    outcomes: Collection[Row] = ()


def build_gated(
    raw: Mapping[str, DataFrame],
    warehouse: Warehouse,
    models: Collection[str] = MODELS,
    strict: bool = False,
) -> list[ModelRun]:
    """Build the selected models and their upstream staging views from the raw tables, keyed by feed.

    Dimensions are fully rebuilt; the fact table is created or has the latest snapshot merged in. A skipped
    model's table is left unchanged. Every test outcome is appended to `data_test_results`.
    If `strict`, a failed cast raises before that feed's table is modified.
    """
    if not models or not set(models) <= set(MODELS):
        raise ValueError(f"models must be some of {MODELS}, not {list(models)}")
    feed_builds = [
        partial(_build_chain, feed, raw[feed], warehouse, spec.name in models, strict)
        for feed, spec in TABLE_BY_FEED.items()
        if f"stg_{feed}" in models or spec.name in models
    ]
    runs = [
        run
        for feed_runs in run_concurrently(warehouse.spark, *feed_builds)
        for run in feed_runs
    ]
    outcomes = [
        {"model": run.model, **outcome.asDict()}
        for run in runs
        for outcome in run.outcomes
    ]
    outcomes_df = warehouse.spark.createDataFrame(pa.Table.from_pylist(outcomes))
    warehouse.table(TEST_RESULTS).append(outcomes_df.withColumn("tested_at", utc_now()))
    return runs


def _build_chain(
    feed: str, raw: DataFrame, warehouse: Warehouse, with_table: bool, strict: bool
) -> list[ModelRun]:
    raw.createOrReplaceTempView(f"raw_{feed}")
    view_name = f"stg_{feed}"
    staging_model = STAGING_MODELS[feed]
    spec = TABLE_BY_FEED[feed]
    staged_df = staging_model(raw)
    register_view(staged_df, view_name)
    if strict:
        flatten(raw, FIELDS_BY_FEED[feed], strict=True).write.format("noop").mode(
            "append"
        ).save()
    if with_table and spec is not FACT:
        return _build_dimension(staged_df, view_name, warehouse.table(spec))
    staging_run = _test_model(
        view_name, staging_model(raw, DATA_TESTS[view_name].required)
    )
    if not with_table:
        return [staging_run]
    if staging_run.status != "passed":
        return [staging_run, ModelRun(spec.name, "skipped")]
    merge_newest_snapshot(raw, warehouse)
    return [staging_run, _test_model(spec.name, warehouse.read(spec))]


def _build_dimension(
    staged_df: DataFrame, view_name: str, dimension: Table
) -> list[ModelRun]:
    """Build a dimension using write-audit-publish, so the raw history is parsed only once."""
    written_parts = dimension.write(to_dimension_rows(staged_df))
    staging_run = _test_model(view_name, dimension.read_parts(written_parts))
    if staging_run.status != "passed":
        return [staging_run, ModelRun(dimension.spec.name, "skipped")]
    dimension.publish(written_parts, dimension.parts())
    return [staging_run, ModelRun(dimension.spec.name, "passed", staging_run.row_count)]


def _test_model(model: str, df: DataFrame) -> ModelRun:
    outcomes = DATA_TESTS[model].outcomes(df).collect()
    status = "passed" if all(outcome.passed for outcome in outcomes) else "failed"
    return ModelRun(model, status, outcomes[0].row_count, outcomes)


def warehouse_build_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, gated by data tests, and report each model as passed, failed or skipped."""
    runs = build_gated(read_raw_feeds(spark, data_dir), Warehouse.scratch(spark))
    schema = pa.schema(
        {"model": pa.string(), "status": pa.string(), "row_count": pa.int64()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([run._asdict() for run in runs], schema)
    )
