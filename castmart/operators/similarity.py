"""Exact nearest-neighbour search over items, based on the overlap of their member sets.

Candidate pairs are generated per member, so only items that share a member are compared and an item may
have any number of members. The cost is quadratic in a member's degree (its number of items), so for high-degree
members `_compute_high_degree_overlaps` prunes pairs that can't be among the nearest and counts the rest exactly.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmart.operators.ranking import top_n_per_group
from castmart.runtime import materialize

HIGH_DEGREE_THRESHOLD = 64


def find_nearest_items(
    memberships: DataFrame,
    k: int,
    by: Literal["jaccard", "shared"] = "jaccard",
    degree_threshold: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return each item's `k` nearest neighbours as `item`, `place`, `other`, `shared`, `jaccard` and `item_size`.

    `memberships` must contain distinct (`item`, `member`) rows and is read several times. Neighbours are ordered
    by the `by` metric, then by Jaccard index, then by id. `degree_threshold` affects only performance.
    """
    item_sizes = memberships.groupBy("item").agg(F.count("*").alias("item_size"))
    high_degree_members = (
        memberships.groupBy("member").count().filter(F.col("count") > degree_threshold)
    )
    if high_degree_members.isEmpty():
        overlaps = _compute_low_degree_overlaps(memberships)
    else:
        low_degree_overlaps = materialize(
            _compute_low_degree_overlaps(
                memberships.join(high_degree_members, "member", "left_anti")
            )
        )
        high_degree_memberships = materialize(
            memberships.join(high_degree_members, "member", "left_semi")
        )
        overlaps = (
            low_degree_overlaps.unionByName(
                _compute_high_degree_overlaps(
                    high_degree_memberships, low_degree_overlaps, item_sizes, k
                )
            )
            .groupBy("item", "other")
            .agg(F.sum("shared").alias("shared"))
        )
    scored = (
        overlaps.join(item_sizes, "item")
        .join(item_sizes.toDF("other", "other_size"), "other")
        .withColumn("jaccard", F.expr("shared / (item_size + other_size - shared)"))
    )
    nearest = top_n_per_group(
        scored, ["item"], [F.desc(by), F.desc("jaccard"), F.asc("other")], k
    )
    return nearest.select("item", "place", "other", "shared", "jaccard", "item_size")


def _compute_low_degree_overlaps(memberships: DataFrame) -> DataFrame:
    """Count the shared low-degree members per item pair, expanding each distinct item set only once."""
    return (
        memberships.groupBy("member")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .groupBy("items")
        .count()
        .select("count", "items", F.explode("items").alias("item"))
        .select(
            "count",
            "item",
            F.explode(F.array_remove("items", F.col("item"))).alias("other"),
        )
        .groupBy("item", "other")
        .agg(F.sum("count").alias("shared"))
    )


def _compute_high_degree_overlaps(
    memberships: DataFrame,
    low_degree_overlaps: DataFrame,
    item_sizes: DataFrame,
    k: int,
) -> DataFrame:
    """Return one row per candidate pair and shared high-degree member.

    Items with the same high-degree members form an equivalence class, in which smaller items rank
    higher. Unless a pair also shares a low-degree member, only the `k` + 1 smallest items of each
    class can be nearest neighbours (one of them may be the item itself).
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in (1, 2))
    )
    item_fingerprints = (
        memberships.groupBy("item")
        .agg(fingerprint.alias("fingerprint"))
        .join(item_sizes, "item")
    )
    representatives = top_n_per_group(
        item_fingerprints, ["fingerprint"], ["item_size", "item"], k + 1
    )
    representatives = materialize(representatives.select(F.col("item").alias("other")))
    other_memberships = memberships.withColumnRenamed("item", "other")
    representative_pairs = memberships.join(
        other_memberships.join(representatives, "other", "left_semi"), "member"
    ).filter("item <> other")
    remaining_pairs = (
        low_degree_overlaps.join(representatives, "other", "left_anti")
        .join(memberships, "item")
        .join(other_memberships, ["other", "member"], "left_semi")
    )
    output_columns = ["item", "other", F.lit(1).alias("shared")]
    return representative_pairs.select(*output_columns).unionByName(
        remaining_pairs.select(*output_columns)
    )
