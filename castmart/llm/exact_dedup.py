"""Exact deduplication: group by a 128-bit content hash, then compare the full text within each group.

Only hashes are shuffled to find candidate groups, and text is shuffled for comparison only for groups with multiple
rows. Both steps use map-side aggregation, so each task emits a text once regardless of how many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.llm.frames import (
    can_broadcast,
    has_duplicates,
    hash_128,
    with_join_hint,
    pack_columns,
    unique_column_name,
    text_or_empty,
)
from castmart.llm.tables import read_texts
from castmart.operators.ranking import keep_first
from castmart.runtime import staged

# Matches any whitespace sequence except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_GROUP_ROW_BYTES = 96


def single_spaced(text: Column) -> Column:
    """Collapse each sequence of ASCII whitespace in `text` to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = single_spaced,
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Group rows by normalized text and add `keep_id` (the minimum id), `group_size` and a `kept` flag.

    Different texts never share a group, even if `content_hash` collides. Null and empty texts form one group.
    Null ids count toward the size, but `keep_id` is null only if every id in the group is. Rows with the same id and
    text as a kept row are the same document, so all are flagged `kept`; `drop_exact_duplicates` retains only one.
    """
    content = normalize(text_or_empty(text_column))
    normalized_docs = docs.select(
        F.col(id_column).alias("id"), content.alias("content")
    )
    duplicate_groups = _find_duplicate_groups(
        normalized_docs.withColumn("hash", content_hash(F.col("content")))
    )
    hash_column = unique_column_name(docs, "hash")
    group_column = unique_column_name(docs, "class")
    group = F.col(group_column)
    join_condition = F.col(hash_column) == group["hash"]
    if duplicate_groups.filter(F.col("content").isNotNull()).isEmpty():
        lookup = with_join_hint(
            duplicate_groups.select(
                F.struct("hash", "keep_id", "size").alias(group_column)
            ),
            _GROUP_ROW_BYTES,
        )
    else:
        lookup = duplicate_groups.select(F.struct("*").alias(group_column)).hint(
            "merge"
        )
        join_condition &= group["content"].isNull() | (group["content"] == content)
    keep_id = F.when(group.isNull(), F.col(id_column)).otherwise(group["keep_id"])
    group_size = F.coalesce(group["size"], F.lit(1))
    return (
        docs.withColumn(hash_column, content_hash(content))
        .join(lookup, join_condition, "left")
        .withColumns(
            {
                "keep_id": keep_id,
                "group_size": group_size,
                "kept": keep_id.eqNullSafe(F.col(id_column)),
            }
        )
        .drop(hash_column, group_column)
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate by normalized text, keeping the row with the minimum id and leaving its columns unchanged."""
    deduplicated = mark_exact_duplicates(
        pack_columns(docs), f"row.{id_column}", f"row.{text_column}"
    ).filter("kept")
    if has_duplicates(docs, id_column):
        deduplicated = keep_first(
            deduplicated,
            ["keep_id", single_spaced(text_or_empty(f"row.{text_column}"))],
            [F.to_json("row")],
        )
    return deduplicated.select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and the SHA-256 digest of its whitespace-normalized text."""
    return mark_exact_duplicates(read_texts(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(single_spaced(text_or_empty("text")), 256).alias("text_sha256"),
    )


def _find_duplicate_groups(hashed_docs: DataFrame) -> DataFrame:
    """Return `hash`, `keep_id` and `size` per text with a duplicated hash. `content` is set only on hash collisions."""

    def aggregate_by_content(df: DataFrame) -> DataFrame:
        return df.groupBy("hash", "content").agg(
            F.min("id").alias("keep_id"), F.count("*").alias("size")
        )

    duplicate_hashes = staged(
        hashed_docs.groupBy("hash").count().filter("count > 1").select("hash"),
        "shared-hashes",
    )
    if can_broadcast(duplicate_hashes, _GROUP_ROW_BYTES):
        groups = aggregate_by_content(
            hashed_docs.join(F.broadcast(duplicate_hashes), "hash")
        )
    else:
        # The join shuffles anyway, so aggregate duplicates first to avoid skewed join keys.
        groups = aggregate_by_content(hashed_docs).join(
            duplicate_hashes.hint("merge"), "hash"
        )
    has_collision = F.count("*").over(Window.partitionBy("hash")) > 1
    return staged(
        groups.withColumn("content", F.when(has_collision, F.col("content"))),
        "copy-classes",
    )
