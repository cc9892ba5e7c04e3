"""Exact Jaccard similarity self-join on word shingles, using a distributed count-vector R-tree.

Identical shingle sets are deduplicated before comparison. Each candidate set (`shingle_sets`) is mapped to a point
(`count_tree`) in a page of the tree (`set_pages`). Its *probes* act as a prefix filter: they are enough of its rarest
shingles to guarantee an overlap with any matching set, so only pages that share a probe need to be compared.

Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text with fewer
than `width` words is a single shingle; a null or empty text has no shingles and no links. The `percent` threshold is
inclusive. Duplicate rows are linked like any other matching texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.llm.count_tree import count_vector
from castmart.llm.frames import (
    map_elements,
    has_duplicates,
    hash_128,
    with_join_hint,
    pack_columns,
    text_or_empty,
)
from castmart.llm.set_pages import (
    MEMBER_COLUMNS,
    Tile,
    find_candidate_page_pairs,
    join_pages,
    pack_pages,
    page_fill_fraction,
)
from castmart.llm.shingle_sets import (
    find_candidate_sets,
    min_required_overlap,
    profile_rows,
)
from castmart.llm.tables import read_texts
from castmart.operators.components import label_connected_components
from castmart.operators.joins import aggregate_for_skew_join
from castmart.operators.ranking import keep_first
from castmart.runtime import staged


class SimilarityConfig(NamedTuple):
    """Two texts are linked if their sets of `width`-word shingles have a Jaccard similarity of `percent` or more."""

    width: int = 5
    percent: int = 80


class SimilarSets(NamedTuple):
    """Result of the similarity self-join.

    `members` has each row's `id`, `n_shingles`, `set_no` and `n_links` (the number of other rows it is linked to).
    `links` has one row of `set_no`, `other_set_no` and `jaccard` per linked pair of distinct sets.
    """

    members: DataFrame
    links: DataFrame


def find_similar_sets(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarSets:
    """Return all links between distinct sets and each set's rows. A group of n near-duplicates can have n^2 links."""
    profiles, points = _build_index(docs, similarity, id_column, text_column)
    pages = pack_pages(points)
    join_args = pages, find_candidate_page_pairs(pages), similarity.percent
    members = profiles.select(
        "id", F.col("size").alias("n_shingles"), F.xxhash64("set_key").alias("set_no")
    )
    partial_counts = join_pages(
        *join_args, _count_links, "set_no bigint, n bigint"
    ).union(members.filter("n_shingles > 0").select("set_no", F.lit(1)))
    link_counts = aggregate_for_skew_join(
        partial_counts, "set_no", (F.sum("n") - 1).alias("n_links")
    )
    return SimilarSets(
        members.join(link_counts, "set_no", "left").fillna(0, "n_links"),
        join_pages(
            *join_args,
            _extract_pairs,
            "set_no bigint, other_set_no bigint, jaccard double",
        ),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `id`, `text_key`, `n_shingles` and `component_id` (the minimum id in its connected component).

    `component_id` is null only if every id in the component is null. Comparisons within an already connected
    component are skipped, so the cost for a group of near-duplicates is linear in its size rather than quadratic.
    """
    profiles, points = _build_index(docs, similarity, id_column, text_column)
    labels = _find_components(points, similarity.percent).join(
        points.select("set_no", "set_key"), "set_no"
    )
    sets = (
        profiles.filter("size > 0")
        .groupBy("set_key")
        .agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    )
    sets = staged(
        sets.join(labels, "set_key", "left").filter("copies > 1 or label is not null"),
        "linked-sets",
    )
    linked = sets.dropna(subset="label")
    min_ids = linked.drop("least").join(
        aggregate_for_skew_join(linked, "label", F.min("least").alias("least")), "label"
    )
    min_ids = min_ids.unionByName(sets.filter("label is null")).select(
        "set_key", "least"
    )
    return profiles.join(min_ids, "set_key", "left").selectExpr(
        "id", "text_key", "size as n_shingles", "coalesce(least, id) as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per connected component, the one with the minimum id, with its columns unchanged."""
    clusters = cluster_near_duplicates(docs, similarity, id_column, text_column)
    duplicates = (
        clusters.filter("id is distinct from component_id")
        .select("id", "text_key")
        .distinct()
    )
    text_key = hash_128(text_or_empty(f"row.{text_column}"))
    is_duplicate = F.col(f"row.{id_column}").eqNullSafe(F.col("id")) & (
        text_key == F.col("text_key")
    )
    deduplicated = pack_columns(docs).join(
        with_join_hint(staged(duplicates, "near-copies"), row_bytes=96),
        is_duplicate,
        "left_anti",
    )
    if has_duplicates(docs, id_column):
        deduplicated = keep_first(
            deduplicated, [F.col(f"row.{id_column}"), text_key], [F.to_json("row")]
        )
    return deduplicated.select("row.*")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.85."""
    clusters = cluster_near_duplicates(
        read_texts(spark, data_dir), SimilarityConfig(width=4, percent=85)
    )
    return clusters.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles of all rows, and the candidate sets prepared for packing into pages."""
    if similarity.width < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "the width must be positive, and the percentage between 1 and 100"
        )
    profiles = profile_rows(docs, id_column, text_column, *similarity)
    candidate_sets = find_candidate_sets(docs, text_column, profiles, *similarity)
    point = map_elements(
        F.col("shared"),
        "array<bigint>",
        lambda shingles: count_vector(np.array(shingles)),
    )
    points = staged(candidate_sets.withColumn("point", point), "set-points")
    n_probes = (
        F.size("shared") - min_required_overlap(F.col("size"), similarity.percent) + 1
    )
    # Near-duplicates usually share the minimum hash of their rarer shingles.
    anchor = F.expr("array_min(slice(shared, 1, 1 + size(shared) div 4))")
    packing_columns = {
        "anchor": anchor,
        "fill": page_fill_fraction(),
        "connected": F.lit(False),
    }
    return profiles, points.withColumns(
        {"probes": F.slice("shared", 1, n_probes.cast("int")), **packing_columns}
    )


def _find_components(points: DataFrame, percent: int) -> DataFrame:
    """Return `set_no` and the connected component `label` for each set with at least one link.

    The first pass compares each page only with the fullest page for each of its probes. This fully resolves probes
    that span two pages and connects most of any large cluster. The second pass compares the sets of the remaining
    probes across components.
    """

    def compute_forest_edges(pages: DataFrame, page_pairs: DataFrame) -> DataFrame:
        return staged(
            join_pages(
                pages,
                page_pairs,
                percent,
                _build_spanning_forest,
                "set_no bigint, root bigint",
            ),
            "links",
        )

    pages = pack_pages(points)
    probes = pages.select(F.explode("probes").alias("probe"), "fill", "page")
    probe_stats = aggregate_for_skew_join(
        probes,
        "probe",
        F.max(F.struct("fill", "page")).alias("fullest"),
        F.count("*").alias("pages"),
    )
    probe_stats = staged(probe_stats.filter("pages > 1"), "spread-probes")
    page_pairs = probes.join(probe_stats, "probe").selectExpr(
        "fullest.page as page", "page as visitor"
    )
    labels = label_connected_components(
        compute_forest_edges(pages, page_pairs.filter("page <> visitor").distinct())
    ).toDF("set_no", "label")
    unresolved_sets = _find_unresolved_sets(
        points, labels, probe_stats.filter("pages > 2")
    )
    if unresolved_sets is None:
        return labels
    pages = pack_pages(unresolved_sets)
    return label_connected_components(
        labels.union(compute_forest_edges(pages, find_candidate_page_pairs(pages)))
    ).toDF("set_no", "label")


def _find_unresolved_sets(
    points: DataFrame, labels: DataFrame, frequent_probes: DataFrame
) -> DataFrame | None:
    """Return the sets that share a frequent probe with another component, with new anchors, or None if there are none.

    A component that fills at least one page is anchored on its label, to keep its sets colocated. Every other set is
    anchored on whichever of those probes spans the most pages.
    """
    set_probes = staged(
        points.join(labels, "set_no", "left")
        .select(
            "set_no",
            F.coalesce("label", "set_no").alias("label"),
            "fill",
            F.explode("probes").alias("probe"),
        )
        .join(frequent_probes.select("probe", "pages"), "probe"),
        "probe-holders",
    )
    cross_component_probes = aggregate_for_skew_join(
        set_probes, "probe", F.expr("min(label) <> max(label) as divided")
    ).filter("divided")
    unresolved_sets = staged(
        set_probes.join(cross_component_probes, "probe")
        .groupBy("set_no", "label", "fill")
        .agg(
            F.collect_list("probe").alias("probes"),
            F.max(F.struct("pages", "probe"))["probe"].alias("widest"),
        ),
        "undecided-sets",
    )
    if unresolved_sets.isEmpty():
        return None
    return (
        unresolved_sets.join(
            aggregate_for_skew_join(
                unresolved_sets, "label", F.expr("sum(fill) >= 1 as connected")
            ),
            "label",
        )
        .withColumn("anchor", F.expr("if(connected, label, widest)"))
        .join(points.select(*MEMBER_COLUMNS), "set_no")
    )


def _extract_pairs(tile: Tile) -> list[np.ndarray]:
    endpoints = tile.set_no[tile.left], tile.set_no[tile.right]
    return [np.minimum(*endpoints), np.maximum(*endpoints), tile.jaccard]


def _count_links(tile: Tile) -> list[np.ndarray]:
    """Return each linked set and the number of rows it is linked to within this tile."""
    counts = np.bincount(
        np.append(tile.left, tile.right), tile.copies[np.append(tile.right, tile.left)]
    )
    return [tile.set_no[np.flatnonzero(counts)], counts[counts > 0].astype(np.int64)]


def _build_spanning_forest(tile: Tile) -> list[np.ndarray]:
    """Return one edge from each linked set to the root of its connected component within this tile."""
    src = np.append(tile.left, tile.right)
    dst = np.append(tile.right, tile.left)
    roots = np.arange(len(tile.set_no))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    linked = np.unique(src)
    return [tile.set_no[linked], tile.set_no[roots[linked]]]
