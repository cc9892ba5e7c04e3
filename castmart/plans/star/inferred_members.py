"""Dimensions with inferred members for streamers and games missing from the lookups, so joins drop no fact rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.text import is_non_empty
from castmart.operators.joins import union_all
from castmart.operators.ranking import keep_first
from castmart.plans.star.dimensions import to_dimension_rows
from castmart.plans.star.models import TABLE_BY_FEED
from castmart.plans.star.staging import STAGING_MODELS
from castmart.runtime import run_concurrently, materialize
from castmart.sources.dataset import read_fact, read_raw_feeds
from castmart.sources.feeds import Field, flatten, most_recent_first
from castmart.sources.warehouse import TableSpec, Warehouse


class _MemberSpec(NamedTuple):
    """A dimension's key and name columns, and a mapping from its columns to fallback fields in the streams feed."""

    key: str
    name: str
    in_streams: dict[str, str]


_MEMBER_SPECS = {
    "users": _MemberSpec(
        "user_id",
        "display_name",
        {"display_name": "user_name", "user_login": "user_login"},
    ),
    "games": _MemberSpec("game_id", "game_name", {"game_name": "game_name"}),
}
COMPLETE_DIMENSIONS = {
    feed: TableSpec(
        f"complete_{TABLE_BY_FEED[feed].name}",
        f"{TABLE_BY_FEED[feed].schema}, origin string",
    )
    for feed in _MEMBER_SPECS
}


def complete_dimension(
    feed: str, raw: Mapping[str, DataFrame], fact: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild one dimension to cover all IDs in use, and return its members with their fact row counts.

    A member's `origin` is, in order of precedence, its latest `lookup`, the latest `stream` that provides its name,
    or `unknown`. The table is published only if every foreign key in the fact table matches exactly one of its rows.
    """
    key, name_col, fallback_fields = _MEMBER_SPECS[feed]
    fact_counts = materialize(
        fact.dropna(subset=key).groupBy(key).agg(F.count("*").alias("fact_rows"))
    )
    inferred = flatten(
        raw["streams"],
        {col: Field(field) for col, field in {key: key, **fallback_fields}.items()},
    )
    inferred = inferred.withColumns(
        {
            name_col: F.nullif(name_col, F.lit("")),
            "origin": F.when(is_non_empty(name_col), "stream"),
        }
    )
    candidates = (
        STAGING_MODELS[feed](raw[feed])
        .withColumn("origin", F.lit("lookup"))
        .unionByName(inferred, allowMissingColumns=True)
        .unionByName(fact_counts.select(key), allowMissingColumns=True)
        .dropna(subset=key)
    )
    deduplicated = keep_first(
        candidates, [key], [F.asc_nulls_last("origin"), *most_recent_first()]
    )
    dimension = warehouse.table(COMPLETE_DIMENSIONS[feed])
    written_parts = dimension.write(
        to_dimension_rows(deduplicated.fillna("unknown", "origin"))
    )
    match_counts = fact_counts.join(
        dimension.read_parts(written_parts).groupBy(key).count(), key, "left"
    )
    if not match_counts.filter("count is distinct from 1").isEmpty():
        raise RuntimeError(
            f"a {key} of the fact doesn't match exactly one row of {dimension.spec.name}"
        )
    dimension.publish(written_parts, dimension.parts())
    members = dimension.read().join(fact_counts, key, "left")
    return members.select(
        F.lit(TABLE_BY_FEED[feed].name).alias("dimension"),
        F.col(key).alias("member_id"),
        F.col(name_col).alias("member_name"),
        "origin",
        F.zeroifnull("fact_rows").alias("fact_rows"),
    )


def inferred_dimension_members(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Return every streamer and game in use with its fact row count. Names come from lookups, or else streams."""
    inputs = (
        read_raw_feeds(spark, data_dir),
        read_fact(spark, data_dir),
        target or Warehouse.scratch(spark),
    )
    return union_all(
        run_concurrently(
            spark,
            *(partial(complete_dimension, feed, *inputs) for feed in _MEMBER_SPECS),
        )
    )
