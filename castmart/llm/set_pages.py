"""Pages of a distributed count-vector R-tree, and the similarity join between them.

A page holds a bounded number of similar sets and their bounding box. Each page is a row, so bounding boxes are
compared in a join. For each remaining page pair, one task queries the first page's tree with the second page's
points and verifies the set pairs that are not pruned by the overlap bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castmart.llm.count_tree import NUM_TOKEN_GROUPS, CountTree, is_similar
from castmart.llm.frames import with_join_hint
from castmart.runtime import staged

MEMBER_COLUMNS = ["set_no", "copies", "size", "point", "shared"]
PAGE_SHINGLES = 1 << 18
# Minimum page capacity charged per set, which also caps the number of sets in a page.
_SET_OVERHEAD_BYTES = 512


class Tile(NamedTuple):
    """The sets of one or two pages and their verified links; `left` and `right` index `set_no` and `copies`."""

    set_no: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def page_fill_fraction() -> Column:
    """Return the fraction of a page's capacity that a set uses."""
    return F.greatest(F.size("shared"), F.lit(_SET_OVERHEAD_BYTES)) / PAGE_SHINGLES


def pack_pages(sets: DataFrame) -> DataFrame:
    """Group sets by `anchor` and split each group into as many pages as its total `fill` requires.

    Each page has its `members`, their `probes`, its `fill` and its bounding box. If an anchor's sets are known to be
    `connected`, its pages share one `family`; otherwise each page is its own family.
    """

    def elementwise_max(corner: Column, point: Column) -> Column:
        return F.zip_with(
            corner, point, lambda max_count, count: F.greatest(max_count, count)
        )

    oversized_anchors = (
        sets.groupBy("anchor")
        .agg(F.ceil(F.sum("fill")).alias("pages"))
        .filter("pages > 1")
    )
    pages = (
        sets.join(
            with_join_hint(staged(oversized_anchors, "crowded-anchors"), row_bytes=40),
            "anchor",
            "left",
        )
        .groupBy(
            "anchor",
            "connected",
            F.xxhash64("anchor", "connected", F.pmod("set_no", "pages")).alias("page"),
        )
        .agg(
            F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("members"),
            F.array_distinct(F.flatten(F.collect_list("probes"))).alias("probes"),
            F.sum("fill").alias("fill"),
            F.min("size").alias("least_size"),
        )
        .withColumn("family", F.expr("if(connected, anchor, page)"))
        .withColumn(
            "corner",
            F.aggregate(
                "members.point",
                F.expr(f"array_repeat(0L, {NUM_TOKEN_GROUPS})"),
                elementwise_max,
            ),
        )
    )
    return staged(pages, "set-pages")


def find_candidate_page_pairs(pages: DataFrame) -> DataFrame:
    """Return (`page`, `visitor`) pairs from different families that share a probe; `visitor` has the lower fill."""
    probes = pages.select(F.explode("probes").alias("probe"), "family").distinct()
    page_sort_keys = pages.select("family", F.struct("fill", "page").alias("one"))
    return (
        probes.join(probes.toDF("probe", "other_family"), "probe")
        .filter("family < other_family")
        .select("family", "other_family")
        .distinct()
        .join(page_sort_keys, "family")
        .join(page_sort_keys.toDF("other_family", "other"), "other_family")
        .selectExpr(
            "greatest(one, other).page as page", "least(one, other).page as visitor"
        )
    )


def join_pages(
    pages: DataFrame,
    meetings: DataFrame,
    percent: int,
    report: Callable[[Tile], list[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Find similar sets across the page pairs in `meetings`, and within each page that is not already connected.

    `report` converts each tile that has links into output columns matching `schema`.
    """
    column_names = StructType.fromDDL(schema).names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = (
                _find_links(members.values, query_sets.values, percent)
                for members, query_sets in zip(*batch.columns)
            )
            output_batches = [
                pa.record_batch(report(tile), column_names)
                for tile in tiles
                if len(tile.left)
            ]
            if output_batches:
                yield from pa.Table.from_batches(
                    output_batches
                ).combine_chunks().to_batches()

    query_pages = pages.select("page", "corner", "least_size", "members").toDF(
        "visitor", "reach", "its_size", "visitors"
    )
    max_overlap = F.expr(
        "aggregate(zip_with(corner, reach, (a, b) -> least(a, b)), 0L, (total, n) -> total + n)"
    )
    cross_page = (
        meetings.join(pages.select("page", "corner", "least_size"), "page")
        .join(query_pages, "visitor")
        .filter(
            is_similar(max_overlap, F.col("least_size"), F.col("its_size"), percent)
        )
        .join(pages.select("page", "members").hint("merge"), "page")
        .select("members", "visitors")
    )
    within_page = pages.filter("not connected and size(members) > 1").select("members")
    return cross_page.unionByName(within_page, allowMissingColumns=True).mapInArrow(
        process_batches, schema
    )


def _find_links(
    members: pa.StructArray, query_sets: pa.StructArray | None, percent: int
) -> Tile:
    """Find similar pairs between `query_sets` and `members`, or within `members` if `query_sets` is None."""
    sets = members if query_sets is None else pa.concat_arrays([members, query_sets])
    set_no, copies, sizes = (
        sets.field(name).to_numpy() for name in ("set_no", "copies", "size")
    )
    points = sets.field("point").flatten().to_numpy().reshape(-1, NUM_TOKEN_GROUPS)
    tree = CountTree(points[: len(members)], sizes[: len(members)])
    query_start = 0 if query_sets is None else len(members)
    left, right = np.hstack(
        [
            np.empty((2, 0), int),
            *tree.candidates(points[query_start:], sizes[query_start:], percent),
        ]
    )
    left, right = np.compress(
        left + query_start > right, (left + query_start, right), axis=1
    )
    overlaps = _compute_overlaps(sets.field("shared"), left, right)
    is_match = is_similar(overlaps, sizes[left], sizes[right], percent)
    return Tile(
        set_no,
        copies,
        left[is_match],
        right[is_match],
        (overlaps / (sizes[left] + sizes[right] - overlaps))[is_match],
    )


def _compute_overlaps(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets, using one bitmask per set."""
    set_indices = np.union1d(left, right)
    sets, masks = sets.take(set_indices), {}
    unique_keys, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    for index, bits in zip(
        set_indices.tolist(), np.split(codes, sets.offsets.to_numpy()[1:-1])
    ):
        mask = np.zeros(len(unique_keys), bool)
        mask[bits] = True
        masks[index] = int.from_bytes(np.packbits(mask).tobytes(), "big")
    return np.array(
        [
            (masks[a] & masks[b]).bit_count()
            for a, b in zip(left.tolist(), right.tolist())
        ],
        np.int64,
    )
