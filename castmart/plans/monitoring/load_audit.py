"""Reconciles every file across the landing area, the load log and the raw tables to find discrepancies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.operators.joins import union_all
from castmart.plans.ingest.loading import select_feed_files, raw_load_time
from castmart.sources.dataset import read_table
from castmart.sources.feeds import FEEDS, union_feeds

_AUDIT_STATUS_SQL = """case
    when raw_rows > logged_loads then 'unlogged'
    when raw_rows < logged_loads then 'lost'
    when times_differ then 'mistimed'
    when raw_rows > 1 then 'reloaded'
    when last_upload > last_load then 'overwritten'
    when raw_rows = 1 then 'loaded'
    when failed_attempts > 0 then 'failed'
    else 'waiting'
end as verdict"""


def audit_load_history(
    uploads: DataFrame, load_log: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the counts from each source and an audit status per feed and path. File content is not read."""
    logged_time = (
        raw_load_time() if "raw_loaded_at" in load_log.columns else F.col("loaded_at")
    )
    outcome = F.expr("if(status = 'loaded', 'logged', 'failed')")
    events = [
        select_feed_files(uploads).select(
            "feed", "file_path", "landed_at", F.lit("uploaded"), F.lit(None)
        ),
        load_log.select("feed", "file_path", logged_time, outcome, "loaded_at"),
        union_feeds(raw_tables).select(
            "feed", "file_path", "loaded_at", F.lit("stored"), F.lit(None)
        ),
    ]
    event_by_metric = {
        "logged_loads": "logged",
        "failed_attempts": "failed",
        "raw_rows": "stored",
    }
    return (
        union_all(
            df.toDF("feed", "file_path", "time", "event", "tried_at") for df in events
        )
        .groupBy("feed", "file_path", "time")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("uploaded", *event_by_metric.values())
            ),
            F.expr("max(if(event = 'logged', tried_at, null)) as last_load"),
        )
        .groupBy("feed", "file_path")
        .agg(
            F.expr("count_if(uploaded > 0) as uploads"),
            *(F.sum(event).alias(name) for name, event in event_by_metric.items()),
            F.expr("bool_or((logged > 0) <> (stored > 0)) as times_differ"),
            F.expr("max(if(uploaded > 0, time, null)) as last_upload"),
            F.max("last_load").alias("last_load"),
        )
        .selectExpr("feed", "file_path", "uploads", *event_by_metric, _AUDIT_STATUS_SQL)
    )


def load_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every file as loaded, waiting or failed, or with the type of discrepancy in its load history."""
    raw_tables = {feed: read_table(spark, data_dir, f"raw_{feed}") for feed in FEEDS}
    return audit_load_history(
        read_table(spark, data_dir, "landed_files"),
        read_table(spark, data_dir, "load_log"),
        raw_tables,
    )
