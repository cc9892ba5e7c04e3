"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained and applied with joins.

The model is a single table of additive weights. A token's log probability is the unknown-word log probability, plus the
backoff weight of each of its histories seen in training, plus the gain of each of its n-grams seen in training. A
text's log probability is therefore a sum over a join, and n-grams missing from the model need no lookup.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmart.llm.frames import map_elements, utf8
from castmart.llm.weight_join import sum_weights
from castmart.llm.words import TEXT_END, TEXT_START, hash_ngrams, hash_words
from castmart.operators.joins import aggregate_for_skew_join, union_all
from castmart.runtime import staged

ORDER = 3
# The unigram backoff mass is spread over this many words, so the unknown-word penalty is comparable across models.
ASSUMED_VOCABULARY_SIZE = 10_000_000
# Discounts for n-grams with counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


class KneserNeyModel(NamedTuple):
    """Each n-gram's `key`, log10 `weight` and `uses`, and the log10 probability of an unknown word with no history."""

    weights: DataFrame
    unknown: float
    order: int


def train(
    texts: DataFrame, text_column: str = "text", order: int = ORDER
) -> KneserNeyModel:
    """Train the model on all rows. Empty input gives a uniform distribution over words."""
    ngrams = staged(_compute_adjusted_counts(texts, text_column, order), "gram-counts")
    count_rows = ngrams.filter("seen <= 4").groupBy("n", "seen").count().collect()
    counts_of_counts = Counter(
        {(n, count): frequency for n, count, frequency in count_rows}
    )
    discounts = [
        estimate_discounts([counts_of_counts[n, count] for count in (1, 2, 3, 4)])
        for n in range(1, order + 1)
    ]
    ngrams = ngrams.withColumn(
        "discount",
        F.lit(discounts)[F.col("n") - 1][F.least("seen", F.lit(3)).cast("int") - 1],
    )
    histories = aggregate_for_skew_join(
        ngrams,
        "history",
        F.sum("seen").alias("total"),
        (F.sum("discount") / F.sum("seen")).alias("backoff"),
        F.sum("uses").alias("history_uses"),
        F.min("key").alias("first_key"),
    )
    terms = ngrams.join(histories, "history").withColumn(
        "own", F.expr("(seen - discount) / total")
    )
    # Keep each history on only one of its n-grams, so its backoff weight is counted once.
    terms = terms.withColumn(
        "history", F.expr("if(key = first_key and n > 1, history, null)")
    )
    terms = staged(
        terms.select(
            "n", "key", "suffix", "own", "backoff", "uses", "history", "history_uses"
        ),
        "terms",
    )

    weight_dfs = [
        terms.dropna(subset="history").select(
            "history", F.log10("backoff"), "history_uses"
        )
    ]
    order_terms = terms.filter("n = 1").withColumn(
        "lower", F.lit(1 / ASSUMED_VOCABULARY_SIZE)
    )
    unigram_backoff = order_terms.select("backoff").first() or [1.0]
    for n in range(1, order + 1):
        weight_dfs.append(
            order_terms.selectExpr("key", "log10(1 + own / (backoff * lower))", "uses")
        )
        lower_order_probs = order_terms.selectExpr(
            "key as suffix", "own + backoff * lower as lower"
        )
        order_terms = terms.filter(F.col("n") == n + 1).join(
            lower_order_probs, "suffix"
        )
    by_key = union_all(df.toDF("key", "weight", "uses") for df in weight_dfs).groupBy(
        "key"
    )
    weights = by_key.agg(F.sum("weight").alias("weight"), F.max("uses").alias("uses"))
    return KneserNeyModel(
        staged(weights, "gram-weights"),
        math.log10(unigram_backoff[0] / ASSUMED_VOCABULARY_SIZE),
        order,
    )


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, text_column: str = "text"
) -> DataFrame:
    """Return `text_key`, `n_words` and `perplexity` per distinct text. The end marker is scored as an extra token."""
    order = model.order

    def extract_keys(text: bytes) -> tuple[int, np.ndarray]:
        tokens = hash_tokens(text, order)
        # Skip n-grams made up only of start markers, except for the histories of the first word.
        ngrams = [
            keys[max(order - 1 - n, 0) :]
            for n, keys in enumerate(hash_ngrams(tokens, order), 1)
        ]
        return len(tokens) - order + 1, np.concatenate(ngrams)

    return sum_weights(
        docs, text_column, extract_keys, model.weights, screen=True
    ).select(
        "text_key",
        (F.col("n_tokens") - 1).alias("n_words"),
        F.pow(10.0, -model.unknown - F.col("weight") / F.col("n_tokens")).alias(
            "perplexity"
        ),
    )


def hash_tokens(text: bytes, order: int) -> np.ndarray:
    """Hash the start markers, the unnormalized words and the end marker.

    N-gram models give repetitive text a high probability, so each consecutive repeat of a word gets a distinct hash.
    """
    keys = hash_words([*[TEXT_START] * (order - 1), *text.split(), TEXT_END])
    positions = np.arange(1, len(keys))
    keys[1:] += positions - np.maximum.accumulate(
        np.where(keys[1:] == keys[:-1], 0, positions)
    )
    return keys


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the three discounts for one order from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = [
        count
        - (count + 1) * scale * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _compute_adjusted_counts(
    texts: DataFrame, text_column: str, order: int
) -> DataFrame:
    """Return each n-gram's `n`, `key`, `history`, `suffix`, raw count (`uses`) and adjusted count (`seen`).

    The adjusted count is the raw count for the highest order, and the continuation count (the number of distinct
    preceding words) for lower orders.
    """
    key_columns = [
        *(f"key{n}" for n in range(1, order + 1)),
        *(f"history{n}" for n in range(2, order + 1)),
    ]

    def extract_aligned_keys(text: bytes) -> tuple[np.ndarray, ...]:
        ngrams = hash_ngrams(hash_tokens(text, order), order)
        return tuple(
            keys[-len(ngrams[-1]) :]
            for keys in (*ngrams, *(keys[:-1] for keys in ngrams[:-1]))
        )

    schema = ", ".join(f"{name} array<bigint>" for name in key_columns)
    key_arrays = texts.select(
        map_elements(utf8(text_column), schema, extract_aligned_keys).alias("endings")
    ).select("endings.*")
    raw_counts = (
        key_arrays.select(F.inline(F.arrays_zip(*key_columns)))
        .groupBy(key_columns)
        .agg(F.count("*").alias("uses"))
    )
    order_counts = raw_counts.withColumn("seen", F.col("uses"))
    count_dfs = []
    for n in range(order, 0, -1):
        history, suffix = (f"history{n}", f"key{n - 1}") if n > 1 else ("0L", "0L")
        columns = (
            f"{n} as n",
            f"key{n} as key",
            f"{history} as history",
            f"{suffix} as suffix",
        )
        count_dfs.append(order_counts.selectExpr(*columns, "seen", "uses"))
        key_columns = [
            name for name in key_columns if name not in (f"key{n}", f"history{n}")
        ]
        order_counts = order_counts.groupBy(key_columns).agg(
            F.count("*").alias("seen"), F.sum("uses").alias("uses")
        )
    return union_all(count_dfs)
