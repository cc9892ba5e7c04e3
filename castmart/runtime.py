"""Runtime utilities for multi-step jobs: shared scratch space, checkpointing and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from castmart.sources.folders import escape_glob_path

# Rows with long arrays expand significantly when read, and by default Parquet writes at least 100 rows per page.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="castmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as Parquet, which suits large results because reads benefit from column pruning.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs disk for one step at a time.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, prefix)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session already configures it explicitly."""
    if was_unset := spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def aggregate_value(rows: DataFrame, aggregate: Column) -> Any:
    """Compute a single aggregate over all rows and return its value."""
    return rows.agg(aggregate).collect()[0][0]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish, then return their results or raise."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
