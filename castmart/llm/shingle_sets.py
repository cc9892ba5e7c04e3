"""Word shingle sets, and lossless filters that prune sets which cannot have a near-duplicate.

A match must contain at least `percent` percent of a set's shingles; the remainder is the set's slack. Most texts have
no near-duplicate, so a prefix filter selects the few candidates, and only those sets are shuffled in full.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmart.llm.frames import (
    map_elements,
    hash_128,
    join_one_row_per_key,
    utf8,
    text_or_empty,
)
from castmart.llm.words import hash_ngrams, split_words, hash_words
from castmart.operators.joins import aggregate_for_skew_join
from castmart.runtime import staged


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's `width`-word shingles; a shorter text with words is one shingle."""
    word_hashes = hash_words(split_words(text))
    keys = np.sort(hash_ngrams(word_hashes, min(width, len(word_hashes)))[-1])
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def min_required_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of shingles that a set of this size must share with a match."""
    return F.call_function("div", size * percent + 99, F.lit(100))


def profile_rows(
    docs: DataFrame, id_column: str, text_column: str, width: int, percent: int
) -> DataFrame:
    """Return each row's `id`, its `text_key` and `set_key` hashes, and the `size` and `head` of its shingle set.

    `head` is the prefix used for filtering: the set's smallest `2 * slack + 1` keys.
    """

    def profile_text(text: bytes) -> tuple[bytes, int, np.ndarray]:
        keys = hash_shingles(text, width)
        slack = len(keys) * (100 - percent) // 100
        return xxhash.xxh3_128_digest(keys.tobytes()), len(keys), keys[: 2 * slack + 1]

    profiles = map_elements(
        utf8(text_column),
        "set_key binary, size bigint, head array<bigint>",
        profile_text,
    )
    profiled = docs.select(
        F.col(id_column), hash_128(text_or_empty(text_column)), profiles
    ).toDF("id", "text_key", "profile")
    return staged(profiled.select("id", "text_key", "profile.*"), "set-profiles")


def find_candidate_sets(
    docs: DataFrame, text_column: str, profiles: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return `set_no`, `set_key`, `copies`, `size` and `shared` for each distinct set that may have a match.

    `shared` lists the shingles that also occur in another candidate, rarest first. The rest cannot affect any overlap.
    """
    texts = docs.select(
        hash_128(text_or_empty(text_column)).alias("text_key"),
        utf8(text_column).alias("text"),
    )
    texts = join_one_row_per_key(
        texts, _apply_prefix_filter(profiles, percent), "text_key", row_bytes=112
    )
    keys = map_elements(
        F.col("text"), "array<bigint>", lambda text: hash_shingles(text, width)
    )
    sets = staged(
        texts.withColumns({"set_no": F.xxhash64("set_key"), "keys": keys}).drop("text"),
        "shingle-sets",
    )
    shingles = sets.select("set_no", F.explode("keys").alias("key"))
    frequencies = aggregate_for_skew_join(
        shingles, "key", F.count("*").alias("count")
    ).filter("count > 1")
    return (
        shingles.join(frequencies.hint("merge"), "key")
        .groupBy("set_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "key")))["key"].alias(
                "shared"
            )
        )
        .join(sets.select("set_no", "set_key", "copies", "size"), "set_no")
        .filter(F.size("shared") >= min_required_overlap(F.col("size"), percent))
    )


def _apply_prefix_filter(profiles: DataFrame, percent: int) -> DataFrame:
    """Return `set_key`, `size`, `copies` and one `text_key` for sets with enough prefix shingles in other prefixes.

    A match is missing at most `slack` of a set's shingles, so more than `slack` prefix shingles are in the
    intersection, and they are its smallest keys. The same holds for the match, so both prefixes contain the shorter
    of these two lists.
    """
    prefix_keys = profiles.select(
        F.xxhash64("set_key").alias("set_no"), F.explode("head").alias("key")
    )
    unshared_counts = (
        prefix_keys.groupBy("key")
        .agg(F.min("set_no").alias("set_no"), F.max("set_no").alias("last"))
        .filter("set_no = last")
        .groupBy("set_no")
        .agg(F.count("*").alias("unshared"))
    )
    sets = (
        profiles.filter("size > 0")
        .groupBy(F.xxhash64("set_key").alias("set_no"), "set_key", "size")
        .agg(F.count("*").alias("copies"), F.min("text_key").alias("text_key"))
    )
    size = F.col("size")
    min_match_size = min_required_overlap(F.col("size"), percent)
    prefix_length = F.least(size, 2 * (size - min_match_size) + 1)
    min_shared = F.least(
        min_match_size,
        min_match_size - min_required_overlap(min_match_size, percent) + 1,
    )
    candidates = sets.join(unshared_counts, "set_no", "left").filter(
        prefix_length - F.coalesce("unshared", F.lit(0)) >= min_shared
    )
    return staged(candidates.drop("set_no", "unshared"), "hopeful-sets")
