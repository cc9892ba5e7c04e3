"""A log-frequency Bloom filter, based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

A count c is quantized to level 1 + floor(log2 c), and its key is inserted once for each level up to that one. A lookup
probes successive levels until the first miss, so it never underestimates, and overestimates by d levels with
probability about 0.01^d. Keys are hash-partitioned into segments, each sized and built by its own task.

A filter that is too large to broadcast is queried by shard, a contiguous range of segments. Each block of keys sends
one packed request to each shard and receives one byte per distinct key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmart.llm.frames import limit_arrow_batch_size, iter_slices
from castmart.llm.words import combine_hashes
from castmart.runtime import aggregate_value, staged

BROADCAST_BYTES = 192 << 20
KEYS_PER_SEGMENT = 1_000_000
SEGMENTS_PER_SHARD = 16
BITS_PER_ENTRY = 12
# All bits of an entry are in the same 64-bit word, so a probe needs only one memory access.
_NUM_HASHES = 5
_KEYS_PER_BATCH = 1_500_000
_SEGMENT_SCHEMA = "segment bigint, n_words bigint, words binary, exact array<struct<key: bigint, uses: bigint>>"

Lookup = Callable[[np.ndarray], np.ndarray]


class LogFrequencyFilter(NamedTuple):
    """A materialized filter with one row (`segment`, `n_words`, `words`) per non-empty segment."""

    segments: DataFrame
    n_segments: int

    def exact_counts(self) -> DataFrame:
        """Return `key` and `uses` for the keys selected for exact counting."""
        return self.segments.select(F.inline("exact"))

    def broadcast(self, limit_bytes: int = BROADCAST_BYTES) -> Broadcast | None:
        """Broadcast the filter arrays used by `probe_levels`, or return None if they exceed `limit_bytes`."""
        n_words = aggregate_value(self.segments, F.sum("n_words")) or 0
        if 8 * (n_words + 2 * self.n_segments) > limit_bytes:
            return None
        segment_rows = self.segments.select("segment", "words").toLocalIterator()
        return self.segments.sparkSession.sparkContext.broadcast(
            _concat_segments(segment_rows, self.n_segments)
        )

    def map_blocks(
        self,
        blocks_df: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        map_func: Callable[[pa.Array, Lookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `map_func` to each block without broadcasting the filter.

        `blocks_df` is a staged table with a unique `block` ID and an `items` array, for which `extract_keys` must
        return at least one key. `map_func` receives the items and a function that looks up the levels of those keys.
        Keys are deduplicated per block before the shuffle, so hot keys do not cause skew.
        """
        shard_layout = self.n_segments, SEGMENTS_PER_SHARD

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, items in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                shards, keys = _group_keys_by_shard(
                    extract_keys(items.values), *shard_layout
                )
                columns = [
                    pa.repeat(block_id, len(shards)),
                    shards,
                    [shard_keys.tobytes() for shard_keys in keys],
                ]
                yield pa.record_batch(columns, ["block", "shard", "content"])

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            items = block["items"][0].values
            requested_keys = pd.Index(
                np.concatenate(
                    _group_keys_by_shard(extract_keys(items), *shard_layout)[1]
                )
            )
            levels = np.frombuffer(
                b"".join(responses.sort_by("shard")["levels"].to_pylist()), np.int8
            )
            return map_func(
                items, lambda keys: levels[requested_keys.get_indexer(keys)]
            )

        blocks_df = blocks_df.select("block", "items")
        responses_df = staged(
            self._answer(
                blocks_df.mapInArrow(
                    build_requests, "block bigint, shard int, content binary"
                )
            ),
            "levels",
        )
        return (
            blocks_df.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the packed `levels` for each request. Each task loads one shard and streams its requests."""
        n_segments = self.n_segments
        segments_per_shard = SEGMENTS_PER_SHARD

        def probe_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segment_rows, shard = [], None
            for batch in batches:
                n_segment_rows = batch["block"].null_count
                segment_rows += zip(
                    *(
                        batch[name][:n_segment_rows].to_pylist()
                        for name in ("segment", "content")
                    )
                )
                if not len(request_batch := batch[n_segment_rows:]):
                    continue
                shard = shard or _concat_segments(segment_rows, segments_per_shard)
                segment_rows = []
                payloads = request_batch["content"].to_pylist()
                keys = np.frombuffer(b"".join(payloads), np.int64)
                levels = probe_levels(
                    keys, *shard, segments=keys % n_segments % segments_per_shard
                )
                levels_by_request = np.split(
                    levels,
                    np.cumsum([len(payload) // keys.itemsize for payload in payloads])[
                        :-1
                    ],
                )
                yield request_batch.select(["block", "shard"]).append_column(
                    "levels", pa.array(map(np.ndarray.tobytes, levels_by_request))
                )

        segments = self.segments.selectExpr(
            f"int(segment div {segments_per_shard}) as shard",
            f"segment % {segments_per_shard} as segment",
            "words as content",
        )
        # Segment rows have a null `block`, so they sort before the requests.
        return (
            requests_df.unionByName(segments, allowMissingColumns=True)
            .repartitionById(math.ceil(n_segments / segments_per_shard), "shard")
            .sortWithinPartitions("block")
            .mapInArrow(probe_shard, "block bigint, shard int, levels binary")
        )


def build_filter(
    df: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    n_keys: int,
    is_exact: Callable[[np.ndarray], np.ndarray] | None = None,
) -> LogFrequencyFilter:
    """Build a filter of about `n_keys` keys by applying `extract_keys` to slices of the only column of `df`.

    Tasks pre-aggregate key counts and shuffle them as arrays, so hot keys do not cause skew. Exact counts
    for the keys selected by `is_exact` are stored alongside the filter.
    """
    limit_arrow_batch_size()
    n_segments = 1 + n_keys // KEYS_PER_SEGMENT

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for batch in batches:
            for chunk in iter_slices(batch.column(0)):
                key_buffer.append(extract_keys(chunk))
                if sum(map(len, key_buffer)) >= _KEYS_PER_BATCH:
                    yield _count_keys_by_segment(np.concatenate(key_buffer), n_segments)
                    key_buffer = []
        if key_buffer:
            yield _count_keys_by_segment(np.concatenate(key_buffer), n_segments)

    def build_segment(partial_counts: pa.Table) -> pa.Table:
        flattened = pa.table(
            {
                name: partial_counts[name].combine_chunks().flatten()
                for name in ("keys", "counts")
            }
        )
        totals = flattened.group_by("keys", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        keys = totals["keys"].to_numpy()
        counts = totals["counts_sum"].to_numpy()
        words = _build_segment_words(keys, counts)
        exact_selector = is_exact(keys) if is_exact else slice(0)
        exact_counts = pa.StructArray.from_arrays(
            [keys[exact_selector], counts[exact_selector]], ["key", "uses"]
        )
        row = {
            "segment": partial_counts["segment"][:1],
            "n_words": [len(words)],
            "words": [words.tobytes()],
        }
        return pa.table(
            row
            | {"exact": pa.ListArray.from_arrays([0, len(exact_counts)], exact_counts)}
        )

    counts_by_segment = df.mapInArrow(
        compute_partial_counts, "segment bigint, keys array<bigint>, counts array<int>"
    ).groupBy("segment")
    return LogFrequencyFilter(
        staged(
            counts_by_segment.applyInArrow(build_segment, _SEGMENT_SCHEMA),
            "bloom-filter",
        ),
        n_segments,
    )


def probe_levels(
    keys: np.ndarray,
    words: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    highest: int = 63,
    segments: np.ndarray | None = None,
) -> np.ndarray:
    """Return the level of each key, capped at `highest`, or 0 if the key is not found.

    If `words` holds only part of the filter, `segments` gives each key's index into `offsets` and `sizes`.
    """
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    segments = keys % len(offsets) if segments is None else segments
    for level in range(1, highest + 1):
        word_indices, bitmasks = _get_bit_positions(keys, level, sizes[segments])
        hits = np.flatnonzero(
            words[offsets[segments] + word_indices] & bitmasks == bitmasks
        )
        if not len(hits):
            break
        keys = keys[hits]
        segments = segments[hits]
        active_indices = active_indices[hits]
        levels[active_indices] = level
    return levels


def make_level_lookup(broadcast_filter: Broadcast) -> Lookup:
    """Return a function that looks up key levels in a broadcast filter, probing each distinct key once."""

    def lookup_levels(keys: np.ndarray) -> np.ndarray:
        inverse_indices, unique_keys = pd.factorize(keys)
        return probe_levels(unique_keys, *broadcast_filter.value)[inverse_indices]

    return lookup_levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's count range."""
    return np.where(levels > 0, 0.75 * np.exp2(levels, dtype=float) - 0.5, 0.0)


def _get_bit_positions(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its segment and its bitmask at the given level."""
    hashes = combine_hashes(keys, level).view(np.uint64)
    bitmasks = np.zeros_like(hashes)
    for hash_index in range(_NUM_HASHES):
        bitmasks |= np.uint64(1) << (
            hashes >> np.uint64(6 * hash_index) & np.uint64(63)
        )
    return (hashes >> np.uint64(32)).view(np.int64) * n_words >> 32, bitmasks


def _concat_segments(
    segments: Iterable[tuple[int, bytes]], n_segments: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the segments into one word array and return it with each segment's offset and size."""
    # Word 0 is an all-zero placeholder for empty segments.
    words = bytearray(8)
    offsets = np.zeros(n_segments, np.int64)
    sizes = np.ones(n_segments, np.int64)
    for segment_id, segment_bytes in segments:
        offsets[segment_id], sizes[segment_id] = (
            len(words) // 8,
            len(segment_bytes) // 8,
        )
        words += segment_bytes
    return np.frombuffer(words, np.uint64), offsets, sizes


def _group_keys_by_shard(
    keys: np.ndarray, n_segments: int, segments_per_shard: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted IDs of the shards that the keys map to, and the distinct keys for each shard."""
    keys = pd.unique(keys)
    shards = (keys % n_segments // segments_per_shard).astype(
        np.min_scalar_type(n_segments)
    )
    sort_indices = np.argsort(shards, kind="stable")
    unique_shards, starts = np.unique(shards[sort_indices], return_index=True)
    return unique_shards.astype(np.int32), np.split(keys[sort_indices], starts[1:])


def _count_keys_by_segment(keys: np.ndarray, n_segments: int) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    segments = (keys % n_segments).astype(np.min_scalar_type(n_segments))
    sort_indices = np.argsort(segments, kind="stable")
    unique_segments, starts = np.unique(segments[sort_indices], return_index=True)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[sort_indices])
        for values in (keys, counts.astype(np.int32))
    )
    return pa.record_batch(
        [unique_segments.astype(np.int64), *list_arrays], ["segment", "keys", "counts"]
    )


def _build_segment_words(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one segment's bit array, as 64-bit words, from its keys and counts."""
    _, levels = np.frexp(counts)
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, levels.max() + 1):
        np.bitwise_or.at(
            words, *_get_bit_positions(keys[levels >= level], level, len(words))
        )
    return words
