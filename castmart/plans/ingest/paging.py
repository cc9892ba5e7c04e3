"""Replays pagination over the recorded pages of the streams endpoint to assemble each pull."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.json_text import concat_json_arrays, parse_json_or_null
from castmart.functions.numbers import sum_or_zero
from castmart.sources.dataset import read_table

PULL_KEYS = ["collector", "pulled_at"]
PAGE_ENVELOPE_SCHEMA = """struct<
    data: array<struct<id: string, user_id: string, game_id: string>>, pagination: struct<cursor: string>
>"""


@dataclass(frozen=True)
class PagingLimits:
    """A pull stops after `max_pages` pages, or after the page that brings it to `max_records`."""

    max_pages: int = 10
    max_records: int = 1000


DEFAULT_LIMITS = PagingLimits()


def assemble_pulls(
    pages: DataFrame, limits: PagingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate pages into one row per pull with its `outcome`, `pages_read` and combined records.

    Pages are read in order from 0 and never truncated. The outcome is the reason pagination ended: `no_cursor`,
    `row_cap`, `page_cap`, or `failed` if a required page was missing, had an HTTP error or was not a JSON object.
    `content` is the JSON array of all `records` in order; `stream_ids`, `user_ids` and `game_ids` are
    their distinct IDs, with numeric IDs as strings.
    """

    def when_read(value: Column) -> Column:
        return F.when(F.col("is_read"), value)

    def distinct_ids(field: str) -> Column:
        return F.array_compact(
            F.array_distinct(
                F.flatten(F.collect_list(when_read(F.col(f"envelope.data.{field}"))))
            )
        )

    record_count = F.array_size("envelope.data")
    page_text = F.when(
        record_count > 0,
        F.struct("page_no", F.get_json_object("body", "$.data").alias("text")),
    )
    return (
        _follow_pagination(_deduplicate_pages(pages, limits.max_pages), limits)
        .groupBy(*PULL_KEYS)
        .agg(
            F.coalesce(F.max(when_read(F.col("stop"))), F.lit("failed")).alias(
                "outcome"
            ),
            F.count_if("is_read").cast("int").alias("pages_read"),
            sum_or_zero(when_read(record_count)).alias("records"),
            concat_json_arrays(
                F.sort_array(F.collect_list(when_read(page_text)))["text"]
            ).alias("content"),
            distinct_ids("id").alias("stream_ids"),
            distinct_ids("user_id").alias("user_ids"),
            distinct_ids("game_id").alias("game_ids"),
        )
    )


def _follow_pagination(pages: DataFrame, limits: PagingLimits) -> DataFrame:
    """Add each page's parsed `envelope`, its `stop` reason if any, and whether pagination reads it (`is_read`)."""
    running_window = (
        Window.partitionBy(*PULL_KEYS)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    stop_reason = (
        F.when(F.coalesce("envelope.pagination.cursor", F.lit("")) == "", "no_cursor")
        .when(
            F.sum(F.array_size("envelope.data")).over(running_window)
            >= limits.max_records,
            "row_cap",
        )
        .when(F.col("page_no") == limits.max_pages - 1, "page_cap")
    )
    is_valid = (F.col("http_status") < 400) & F.col("envelope").isNotNull()
    is_contiguous = F.count_if(is_valid).over(running_window) == F.col("page_no") + 1
    return (
        pages.withColumn(
            "envelope", parse_json_or_null(F.col("body"), PAGE_ENVELOPE_SCHEMA)
        )
        .withColumn("stop", stop_reason)
        .withColumn(
            "is_read", is_contiguous & (F.count("stop").over(preceding_window) == 0)
        )
    )


def _deduplicate_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Return each pull's distinct pages within the page limit; a pull with none keeps one row of nulls.

    Partial aggregation drops duplicates before the shuffle, so a pull sends at most `max_pages` pages to its
    task. Downstream steps reuse this partitioning.
    """
    page = F.when(
        F.col("page_no").between(0, max_pages - 1),
        F.struct("page_no", "http_status", "body"),
    )
    return (
        pages.groupBy(*PULL_KEYS)
        .agg(F.collect_set(page).alias("pages"))
        .select(*PULL_KEYS, F.inline_outer("pages"))
    )


def pull_paging_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's pagination outcome and counts, to identify failed pulls and truncated snapshots."""
    return assemble_pulls(read_table(spark, data_dir, "stream_pages")).select(
        *PULL_KEYS,
        "outcome",
        "pages_read",
        "records",
        F.size("stream_ids").cast("bigint").alias("distinct_streams"),
    )
