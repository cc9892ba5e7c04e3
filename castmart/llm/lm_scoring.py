"""Score texts with an n-gram model of the corpus whose counts are stored in a log-frequency Bloom filter.

The filter takes about two bytes per distinct n-gram and is broadcast, so scoring needs no shuffle. If it exceeds the
broadcast limit, the distinct n-grams of each block of texts are looked up in the filter's shards instead, giving the
same scores. An exact unigram model provides a baseline. A text's tokens are its lowercased words plus an end token, so
a null or empty text has one token.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.llm.bloom import (
    BROADCAST_BYTES,
    LogFrequencyFilter,
    Lookup,
    build_filter,
    estimate_counts,
    make_level_lookup,
)
from castmart.llm.frames import pack_into_blocks, map_slices, utf8
from castmart.llm.tables import read_texts
from castmart.llm.weight_join import sum_weights, text_key, join_text_results
from castmart.llm.words import (
    TEXT_END,
    TEXT_START,
    hash_ngrams,
    split_words,
    hash_words,
)
from castmart.runtime import aggregate_value, staged

ORDER = 2
PSEUDOCOUNT = 0.1
HELD_OUT_FOLDS = 10

# Only used to choose the number of filter segments.
_BYTES_PER_TOKEN = 6
# Set on all keys except those of single tokens, which are counted exactly.
_SIGN_BIT = np.iinfo(np.int64).min


class SmoothingConfig(NamedTuple):
    """A history's interpolation weight approaches `trust`, and reaches half of that at a count of `evidence`."""

    trust: float = 0.5
    evidence: float = 100.0


class LanguageModel(NamedTuple):
    """Output of `train`: exact unigram counts, total and distinct token counts, and the filter of n-gram counts."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    grams: LogFrequencyFilter
    order: int

    @property
    def smoothed_total(self) -> float:
        """Total unigram count after adding `PSEUDOCOUNT` for each known token and one unknown token."""
        return self.n_tokens + PSEUDOCOUNT * (self.n_distinct + 1)


def train(
    docs: DataFrame, text_column: str = "text", order: int = ORDER
) -> LanguageModel:
    """Count all n-grams up to `order` in all rows, including duplicate rows. Empty input gives an empty model."""
    texts = docs.select(utf8(text_column).alias("text"))
    extract_keys = partial(_hash_batch_ngrams, order=order)
    n_bytes = (
        aggregate_value(texts, F.sum(F.octet_length("text") + _BYTES_PER_TOKEN)) or 0
    )
    ngram_filter = build_filter(
        texts,
        extract_keys,
        order * n_bytes // _BYTES_PER_TOKEN,
        is_exact=lambda keys: keys >= 0,
    )
    n_tokens, n_distinct = (
        ngram_filter.exact_counts()
        .selectExpr("coalesce(sum(uses), 0)", "count(*)")
        .first()
    )
    return LanguageModel(
        ngram_filter.exact_counts(), n_tokens, n_distinct, ngram_filter, order
    )


def with_scores(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    smoothing: SmoothingConfig = SmoothingConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each text's `n_tokens`, `n_known` (its number of in-vocabulary tokens) and two log10 probabilities.

    `score` uses the filter, interpolating each order with the next lower one; `base_score` uses exact unigram counts.
    """
    unigram_weights = model.vocabulary.withColumn(
        "weight", F.log10(1 + F.col("uses") / PSEUDOCOUNT)
    )
    baseline = sum_weights(docs, text_column, _hash_tokens, unigram_weights).select(
        "text_key",
        "n_tokens",
        F.col("n_matched").alias("n_known"),
        (
            F.col("weight")
            + F.col("n_tokens") * math.log10(PSEUDOCOUNT / model.smoothed_total)
        ).alias("base_score"),
    )
    score_texts = partial(
        _score_texts, order=model.order, total=model.smoothed_total, smoothing=smoothing
    )
    if broadcast_filter := model.grams.broadcast(broadcast_bytes):
        scores = map_slices(
            utf8(text_column),
            "double",
            lambda: partial(score_texts, levels_of=make_level_lookup(broadcast_filter)),
        )
        return join_text_results(
            docs.withColumn("score", scores), text_column, baseline
        )
    scores = _score_by_shard(docs, text_column, model, score_texts)
    return join_text_results(
        docs, text_column, staged(baseline.join(scores, "text_key"), "scores")
    )


def log10_probability(
    levels: np.ndarray, order: int, smoothed_total: float, smoothing: SmoothingConfig
) -> float:
    """Score one text from the filter levels of its n-grams, ordered as in `_hash_text_ngrams`."""
    n_unigrams = (len(levels) + order * (order - 1) // 2) // order
    lower_levels = levels[:n_unigrams]
    remaining = levels[n_unigrams:]
    n_tokens = n_unigrams - max(order - 1, 1)
    probs = (estimate_counts(lower_levels[-n_tokens:]) + PSEUDOCOUNT) / smoothed_total
    for _ in range(1, order):
        # An n-gram cannot be more frequent than its prefix or suffix; this cap corrects most of the filter's errors.
        ngram_levels = np.minimum(
            remaining[: len(lower_levels) - 1],
            np.minimum(lower_levels[:-1], lower_levels[1:]),
        )
        history_counts = estimate_counts(lower_levels[:-1][-n_tokens:])
        ngram_counts = estimate_counts(ngram_levels[-n_tokens:])
        probs += (
            smoothing.trust
            * (ngram_counts - history_counts * probs)
            / (history_counts + smoothing.evidence)
        )
        lower_levels = ngram_levels
        remaining = remaining[len(ngram_levels) :]
    return float(np.log10(probs).sum())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models trained on 90% of the corpus, flagging the other 10% as held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS
    docs = read_texts(spark, data_dir).withColumn(
        "held_out", F.coalesce(fold == 0, F.lit(True))
    )
    model = train(docs.filter("not held_out"))
    return with_scores(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _hash_tokens(text: bytes) -> tuple[int, np.ndarray]:
    keys = hash_words([*split_words(text), TEXT_END]) & ~_SIGN_BIT
    return len(keys), keys


def _hash_text_ngrams(text: bytes, order: int) -> np.ndarray:
    """Hash a text's unigrams, then its bigrams and so on, padding with distinct start markers for a full history."""
    start_markers = [TEXT_START * (i + 1) for i in range(max(order - 1, 1))]
    token_hashes = hash_words([*start_markers, *split_words(text), TEXT_END])
    keys = np.concatenate(hash_ngrams(token_hashes, order)) | _SIGN_BIT
    keys[len(start_markers) : len(token_hashes)] &= ~_SIGN_BIT
    return keys


def _hash_batch_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    return np.concatenate(
        [_hash_text_ngrams(text, order) for text in texts.to_pylist()]
    )


def _score_texts(
    texts: pa.Array,
    levels_of: Lookup,
    order: int,
    total: float,
    smoothing: SmoothingConfig,
) -> list[float]:
    ngrams = [_hash_text_ngrams(text, order) for text in texts.to_pylist()]
    levels = np.split(
        levels_of(np.concatenate(ngrams)),
        np.cumsum([len(keys) for keys in ngrams[:-1]], dtype=int),
    )
    return [
        log10_probability(text_levels, order, total, smoothing)
        for text_levels in levels
    ]


def _score_by_shard(
    docs: DataFrame,
    text_column: str,
    model: LanguageModel,
    score_texts: Callable[[pa.Array, Lookup], list[float]],
) -> DataFrame:
    """Return `text_key` and `score` for each distinct text, using sharded filter lookups."""
    order = model.order

    def extract_keys(block: pa.StructArray) -> np.ndarray:
        return _hash_batch_ngrams(block.field("text"), order)

    def score_block(block: pa.StructArray, levels_of: Lookup) -> pa.Table:
        return pa.table(
            {
                "text_key": block.field("text_key"),
                "score": score_texts(block.field("text"), levels_of),
            }
        )

    blocks = pack_into_blocks(
        docs.select(text_key(text_column), utf8(text_column)).toDF("text_key", "text"),
        "text",
    )
    return model.grams.map_blocks(
        blocks, extract_keys, score_block, "text_key bigint, score double"
    ).dropDuplicates(["text_key"])
