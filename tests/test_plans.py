"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from castmart.catalog import named_queries
from castmart.operators import ordered
from castmart.operators.joins import as_lookup, aggregate_for_skew_join
from castmart.plans.ingest.loading import RAW_TABLES, read_raw_tables
from castmart.plans.star.fact import (
    adopt_fact,
    filter_loads_after,
    stage_latest_snapshot,
)
from castmart.plans.star.models import FACT
from castmart.sources.dataset import read_fact, read_raw
from tests.builders import DAY, at, fact_frame, fact_row, raw_frame, raw_row, stream
from tests.support import get_physical_plan

QUERIES = named_queries()


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names bottom-up, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["stg_streams", "stg_users", "stg_games"])
def test_staging_parses_once_and_deduplicates_before_single_shuffle(
    spark, sample_data, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_data))
    payload_parses = re.findall(
        r"from_json\(StructField\(frame,MapType\(StringType,ArrayType\((\w+)", plan
    )
    # The second parse is only a fallback for payloads that the first cannot parse.
    assert (
        payload_parses == ["ArrayType", "StringType"]
        and plan.count("hashpartitioning(") == 1
    )
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning(")


def test_latest_snapshot_filter_is_pushed_down(spark, sample_data):
    plan = get_physical_plan(
        stage_latest_snapshot(read_raw(spark, sample_data, "streams"))
    )
    assert re.search(r"PushedFilters: .*EqualTo\(loaded_at", plan)


def test_incremental_run_prunes_raw_partitions_before_watermark(spark, warehouse):
    loads = [raw_row("streams", day * DAY, stream("a")) for day in range(3)]
    warehouse.table(RAW_TABLES["streams"]).append(raw_frame(spark, *loads))
    plan = get_physical_plan(
        stage_latest_snapshot(
            filter_loads_after(read_raw_tables(warehouse)["streams"], at(DAY))
        )
    )
    assert re.search(r"PartitionFilters: .*load_date#\d+ >= 2025-03-10", plan)


def test_pagination_query_shuffles_once(spark, sample_data):
    assert (
        get_plan_operators(
            get_physical_plan(QUERIES["pull_paging_outcomes"](spark, sample_data))
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_streamers", "user_id:string,viewer_count:bigint"),
        ("popular_games", "stream_id:string,game_id:string,viewer_count:bigint"),
        ("pull_gaps", "file_path:string"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_data, name, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        QUERIES[name](spark, sample_data)
    )


@pytest.mark.parametrize(
    "name", ["copy_history_last_day", "load_usage_last_day", "trending_games"]
)
def test_recent_period_reports_push_down_time_filter(spark, sample_data, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual",
        get_physical_plan(QUERIES[name](spark, sample_data)),
    )


@pytest.mark.parametrize(
    "name", ["top_streamers", "popular_games", "orphan_fact_keys", "daily_top_games"]
)
def test_fact_table_is_aggregated_before_shuffle_or_join(spark, sample_data, name):
    after_scans = get_physical_plan(QUERIES[name](spark, sample_data)).split(
        "fact_history.parquet"
    )[1:]
    first_ops = {
        next(
            op for op in get_plan_operators(fragment) if op not in ("Filter", "Project")
        )
        for fragment in after_scans
    }
    assert first_ops == {"HashAggregate"}


@pytest.mark.parametrize(
    "name",
    ["game_segments", "game_switch_flows", "viewer_spikes", "broadcast_gap_estimates"],
)
def test_stream_timeline_queries_scan_and_sort_once_after_at_most_one_count(
    spark, sample_data, monkeypatch, name
):
    eager_dfs = []
    original_aggregate = ordered.aggregate_value
    monkeypatch.setattr(
        ordered,
        "aggregate_value",
        lambda df, expr: eager_dfs.append(df) or original_aggregate(df, expr),
    )
    operators = get_plan_operators(get_physical_plan(QUERIES[name](spark, sample_data)))
    assert operators.count("Scan") == operators.count("Sort") == 1
    eager_operators = [
        op for df in eager_dfs for op in get_plan_operators(get_physical_plan(df))
    ]
    assert eager_operators.count("Scan") <= 1 and "Sort" not in eager_operators


@pytest.mark.parametrize(
    ("limit_bytes", "join"),
    [(1_000_000, "BroadcastHashJoin"), (100_000, "SortMergeJoin")],
)
def test_dimension_is_broadcast_only_within_size_limit(spark, limit_bytes, join):
    dimension_df = spark.range(200).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert join in get_physical_plan(
        spark.range(10**9).join(as_lookup(dimension_df, limit_bytes), "id")
    )


def test_snapshot_date_filter_prunes_partitions(spark, awkward_data, warehouse):
    adopt_fact(read_fact(spark, awkward_data), warehouse)
    single_day_df = warehouse.read(FACT).filter("snapshot_date = '2025-03-09'")
    assert re.search(
        r"PartitionFilters: .*snapshot_date#\d+ = 2025-03-09",
        get_physical_plan(single_day_df),
    )


@pytest.mark.parametrize(("days", "shuffles"), [(3, 0), (40, 1)])
def test_adopt_fact_shuffles_only_when_tasks_span_many_dates(
    spark, warehouse, monkeypatch, days, shuffles
):
    history_df = fact_frame(
        spark, *(fact_row("a", day * DAY) for day in range(days))
    ).coalesce(1)
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_write(writer, path),
    )
    adopt_fact(history_df, warehouse)
    assert [get_plan_operators(plan).count("Exchange") for plan in plans] == [shuffles]
    assert (
        warehouse.read(FACT).count() == len(warehouse.table(FACT).partitions()) == days
    )


def test_existing_key_lookup_shuffles_hashes_instead_of_keys(
    spark, warehouse, monkeypatch
):
    adopt_fact(fact_frame(spark, fact_row("a", 0), fact_row("a", DAY)), warehouse)
    fact_table = warehouse.table(FACT)
    keys_df = fact_frame(spark, fact_row("a", DAY)).select("stream_snapshot_id")
    plans = []
    original_collect = type(keys_df).collect
    monkeypatch.setattr(
        type(keys_df),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    assert fact_table.parts_holding(
        keys_df.hint("merge"), fact_table.parts()
    ) == fact_table.parts(["2025-03-10"])
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert shuffle_inputs and not any(
        "stream_snapshot_id" in columns for columns in shuffle_inputs
    )


def test_join_to_aggregate_shuffles_both_sides_to_allow_skew_splitting(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    joined_df = df.join(
        aggregate_for_skew_join(df, "key", F.max("id")).hint("merge"), "key"
    )
    assert (
        len(
            re.findall(
                r"hashpartitioning\(key#\d+L, \d+\)", get_physical_plan(joined_df)
            )
        )
        == 2
    )
