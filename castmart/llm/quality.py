"""Perplexity-based quality filtering with a language model trained on trusted text.

Trusted texts are split into training and held-out halves by hash, so duplicates land in the same half. A Kneser-Ney
model is trained on a size-limited sample of the training half. Per-language thresholds are calibrated on the entire
held-out half, since perplexities on the training data are much lower and not representative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.llm import kneser_ney
from castmart.llm.frames import (
    with_join_hint,
    pack_columns,
    unique_column_name,
    text_or_empty,
)
from castmart.llm.tables import read_table
from castmart.llm.weight_join import text_key, join_text_results
from castmart.runtime import aggregate_value, staged

TRAINING_BYTES = 8_000_000
QUANTILE = 0.99
THRESHOLD_MARGIN = 3.0
# Languages with fewer held-out texts use the global threshold as a lower bound.
MIN_CALIBRATION_TEXTS = 100

# Minimum size charged to the training budget per text, which also caps the number of texts.
_MIN_TEXT_BYTES = 100
_BUCKETS_PER_DECADE = 1000


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    training_bytes: int = TRAINING_BYTES,
    quantile: float = QUANTILE,
    margin: float = THRESHOLD_MARGIN,
) -> DataFrame:
    """Add `n_words`, `perplexity`, the per-language threshold `max_perplexity` and a `keep` flag.

    `trusted_ids` is a single column of known-good row ids; at most `training_bytes` of their text is used for training.
    The threshold is inclusive and equals `margin` times the `quantile` of the held-out perplexities. Texts are
    deduplicated for both training and calibration. Texts with no words are always rejected, and null is treated as
    its own language. If there are no held-out texts, no threshold applies and every text with words is kept.
    """
    language_hash = F.xxhash64(language_column)
    metadata = docs.select(
        F.col(id_column),
        language_hash,
        text_key(text_column),
        F.octet_length(text_or_empty(text_column)),
    )
    trusted = metadata.toDF("id", "language", "text_key", "bytes").join(
        trusted_ids.toDF("id"), "id", "left_semi"
    )
    trusted = staged(trusted.drop("id").distinct(), "trusted-texts")
    is_held_out = F.col("text_key") % 2 != 0

    model = kneser_ney.train(
        _sample_training_texts(
            docs, text_column, trusted.filter(~is_held_out), training_bytes
        )
    )
    scores = kneser_ney.compute_perplexities(docs, model, text_column)
    held_out = trusted.filter(is_held_out).join(
        scores.filter("n_words > 0"), "text_key"
    )
    language_quantiles, global_quantile = _compute_perplexity_quantiles(
        held_out, quantile
    )

    join_key = unique_column_name(docs, "language")
    quantile_column = unique_column_name(docs, "quantile")
    threshold = margin * F.coalesce(
        quantile_column, F.lit(global_quantile).cast("double")
    )
    keep = (F.col("n_words") > 0) & (
        threshold.isNull() | (F.col("perplexity") <= threshold)
    )
    return (
        join_text_results(
            docs.withColumn(join_key, language_hash),
            text_column,
            with_join_hint(scores, row_bytes=48),
        )
        .join(
            with_join_hint(language_quantiles, row_bytes=40).toDF(
                join_key, quantile_column
            ),
            join_key,
            "left",
        )
        .withColumns({"max_perplexity": threshold, "keep": keep})
        .drop(join_key, quantile_column)
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the documents that pass `classify_quality`, with their columns unchanged."""
    classified = classify_quality(
        pack_columns(docs), trusted_ids, "row.doc_id", "row.text", "row.lang"
    )
    return classified.filter("keep").select("row.*")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled high quality and not labelled toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 and toxic is distinct from 1")
        .select("doc_id")
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, using a model trained on the trusted documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return classify_quality(docs, read_trusted_ids(spark, data_dir)).drop("text")


def _sample_training_texts(
    docs: DataFrame, text_column: str, candidates: DataFrame, training_bytes: int
) -> DataFrame:
    """Sample distinct candidate texts in hash order, up to a total of `training_bytes`."""
    cumulative_bytes = F.sum(F.greatest("bytes", F.lit(_MIN_TEXT_BYTES))).over(
        Window.orderBy("text_key")
    )
    sample = (
        candidates.filter(F.col("bytes").between(1, training_bytes))
        .select("text_key", "bytes")
        .distinct()
        .orderBy("text_key")
        .limit(training_bytes // _MIN_TEXT_BYTES)
        .withColumn("filled", cumulative_bytes)
        .filter(F.col("filled") <= training_bytes)
    )
    texts = docs.select(
        text_key(text_column).alias("text_key"),
        text_or_empty(text_column).alias("text"),
    )
    return staged(
        texts.join(F.broadcast(sample), "text_key", "left_semi").distinct(),
        "training-texts",
    )


def _compute_perplexity_quantiles(
    held_out: DataFrame, quantile: float
) -> tuple[DataFrame, float | None]:
    """Compute the per-language and global perplexity quantiles.

    Perplexities are rounded up to log-scale buckets about 0.25% wide, so the aggregation buffer holds at most a few
    thousand values.
    """
    bucket = F.ceil(_BUCKETS_PER_DECADE * F.log10("perplexity"))
    value = F.pow(10.0, F.percentile(bucket, quantile) / _BUCKETS_PER_DECADE)
    global_quantile = aggregate_value(held_out, value)
    by_language = held_out.groupBy("language").agg(
        F.greatest(value, F.when(F.count("*") < MIN_CALIBRATION_TEXTS, global_quantile))
    )
    return (
        staged(by_language.toDF("language", "value"), "perplexity-limits"),
        global_quantile,
    )
