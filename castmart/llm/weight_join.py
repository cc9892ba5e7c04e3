"""Sum word or n-gram weights per text with a skew-aware join against a weight table.

Word frequencies follow Zipf's law, so a plain shuffle join would be heavily skewed. Hot keys, which exceed a fixed share
of all occurrences and are therefore limited in number, are broadcast and summed map-side. Cold keys are shuffle-joined.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmart.llm.bloom import build_filter, probe_levels
from castmart.llm.frames import (
    SliceFunction,
    map_slices,
    release_memory,
    unique_column_name,
    utf8,
    text_or_empty,
)
from castmart.runtime import aggregate_value, staged

# Each hot key takes 16 bytes. In practice, far fewer keys reach the frequency threshold.
MAX_HOT_KEYS = 1 << 22


def text_key(text_column: str) -> Column:
    """Return the 64-bit hash used as the join key between texts and their results."""
    return F.xxhash64(text_or_empty(text_column))


def join_text_results(
    docs: DataFrame, text_column: str, results: DataFrame
) -> DataFrame:
    """Left-join `results`, which must have one row per `text_key`, to `docs` on the text hash."""
    join_key = unique_column_name(docs, "key")
    result_columns = results.drop("text_key").columns
    keyed_docs = docs.withColumn(join_key, text_key(text_column)).drop(*result_columns)
    return keyed_docs.join(
        results.withColumnRenamed("text_key", join_key), join_key, "left"
    ).drop(join_key)


def sum_weights(
    docs: DataFrame,
    text_column: str,
    extract_keys: Callable[[bytes], tuple[int, np.ndarray]],
    weights: DataFrame,
    screen: bool = False,
) -> DataFrame:
    """Return `text_key`, `n_tokens`, `n_matched` and the total `weight` for each distinct text.

    `extract_keys` must return a text's token count and at least one key. `weights` has one row per `key`, with its
    `weight` and its training frequency `uses`. If most keys are expected to have no weight, set `screen` to drop them
    before the shuffle with a Bloom filter. This does not affect the result.
    """
    is_hot = F.col("uses") > max(
        1, (aggregate_value(weights, F.sum("uses")) or 0) // MAX_HOT_KEYS
    )
    hot_table = weights.where(is_hot).select("key", "weight").toArrow()
    hot_table = docs.sparkSession.sparkContext.broadcast(
        (hot_table["key"].to_numpy(), np.append(hot_table["weight"].to_numpy(), 0.0))
    )
    cold_weights = weights.where(~is_hot).select("key", "weight")
    bloom_filter = _build_bloom_prefilter(cold_weights) if screen else None
    release_memory()

    def make_slice_function() -> SliceFunction:
        hot_keys = pd.Index(hot_table.value[0])
        hot_weights = hot_table.value[1]

        def split_keys(texts: pa.Array) -> list[tuple]:
            n_tokens, keys = zip(*map(extract_keys, texts.to_pylist()))
            offsets = np.cumsum([0, *map(len, keys[:-1])])
            keys = np.concatenate(keys)
            hot_indices = hot_keys.get_indexer(keys)
            hot_sums = np.add.reduceat(
                hot_indices >= 0, offsets, dtype=np.int64
            ), np.add.reduceat(hot_weights[hot_indices], offsets)
            cold_positions = np.flatnonzero(hot_indices < 0)
            if bloom_filter:
                cold_positions = cold_positions[
                    probe_levels(keys[cold_positions], *bloom_filter.value, highest=1)
                    > 0
                ]
            return list(
                zip(
                    zip(n_tokens, *hot_sums),
                    np.split(
                        keys[cold_positions],
                        np.searchsorted(cold_positions, offsets[1:]),
                    ),
                )
            )

        return split_keys

    schema = "hot struct<n_tokens: bigint, n_matched: bigint, weight: double>, cold_keys array<bigint>"
    # Attach each text's hot-key sums to its first cold key or, if it has none, to a placeholder key that matches nothing.
    lookups = (
        docs.select(
            text_key(text_column).alias("text_key"),
            map_slices(utf8(text_column), schema, make_slice_function).alias("keys"),
        )
        .select("text_key", "keys.hot", F.posexplode_outer("keys.cold_keys"))
        .selectExpr(
            "text_key",
            "if(pos > 0, null, hot) as hot",
            "coalesce(col, text_key) as key",
        )
    )
    sums = (
        lookups.join(cold_weights.hint("merge"), "key", "left")
        .groupBy("text_key")
        .agg(
            F.max("hot.n_tokens").alias("n_tokens"),
            F.expr("max(hot.n_matched) + count(weight) div count(hot)").alias(
                "n_matched"
            ),
            F.expr("max(hot.weight) + coalesce(sum(weight), 0) / count(hot)").alias(
                "weight"
            ),
        )
    )
    return staged(sums, "weight-sums")


def _build_bloom_prefilter(weights: DataFrame) -> Broadcast | None:
    keys = weights.select(F.array("key"))
    return build_filter(
        keys, lambda batch: batch.flatten().to_numpy(), weights.count()
    ).broadcast()
