"""R-tree over count vectors for finding candidate sets that may meet a Jaccard similarity threshold.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search using Tree Structure Indexes" (2017).
A set's tokens are hashed into groups, and the per-group counts form a point. The overlap of two sets is bounded by the
sum of their points' element-wise minima. A bounding box's upper corner gives this bound for all the points inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NUM_TOKEN_GROUPS = 64
LEAF_SIZE = 16
FANOUT = 4

Pairs = tuple[np.ndarray, np.ndarray]


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count the hashed tokens in each token group."""
    return np.bincount(tokens % NUM_TOKEN_GROUPS, minlength=NUM_TOKEN_GROUPS)


def is_similar(overlap, size, other_size, threshold_percent: int):
    """Check whether Jaccard similarity is at least `threshold_percent`. Accepts scalars, arrays or columns."""
    return (
        overlap * (100 + threshold_percent) >= (size + other_size) * threshold_percent
    )


class CountTree:
    """Node of a bulk-loaded R-tree over count vectors (`points`) and their set `sizes`.

    A size may exceed the sum of its count vector if the set's remaining tokens are known to be unique to it.
    """

    def __init__(
        self, points: np.ndarray, sizes: np.ndarray, indices: np.ndarray | None = None
    ) -> None:
        self.points, self.sizes = points, sizes
        self.numbers = np.arange(len(points)) if indices is None else indices
        self.corner = points.max(axis=0)
        self.least_size = sizes.min()
        self.children = []
        if len(points) > LEAF_SIZE:
            split_axis_order = np.argsort(points[:, np.ptp(points, axis=0).argmax()])
            splits = np.array_split(split_axis_order, FANOUT)
            self.children = [
                CountTree(points[split], sizes[split], self.numbers[split])
                for split in splits
            ]

    def candidates(
        self, points: np.ndarray, sizes: np.ndarray, threshold_percent: int
    ) -> Iterator[Pairs]:
        """Yield (query indices, tree indices) arrays for the pairs not pruned by the overlap upper bound."""
        max_overlap = np.minimum(points, self.corner).sum(axis=1)
        (active_idx,) = np.nonzero(
            is_similar(
                max_overlap,
                sizes,
                np.maximum(max_overlap, self.least_size),
                threshold_percent,
            )
        )
        if not len(active_idx):
            return
        points, sizes = points[active_idx], sizes[active_idx]
        for child in self.children:
            yield from (
                (active_idx[query_idx], match_idx)
                for query_idx, match_idx in child.candidates(
                    points, sizes, threshold_percent
                )
            )
        if not self.children:
            pair_bounds = np.minimum(points[:, None], self.points).sum(axis=2)
            query_idx, match_idx = np.nonzero(
                is_similar(pair_bounds, sizes[:, None], self.sizes, threshold_percent)
            )
            yield active_idx[query_idx], self.numbers[match_idx]
