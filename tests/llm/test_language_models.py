"""Tests for the Kneser-Ney and Bloom filter models against reference formulas, and the classifier on held-out labels."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from castmart.llm import bloom, frames, kneser_ney, lm_scoring
from castmart.llm.quality import classify_quality, drop_low_quality, read_trusted_ids
from castmart.llm.tables import read_table
from castmart.llm.weight_join import join_text_results
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    docs_frame,
    tokenize_lowercase,
    random_text,
    sample_rows,
    with_colliding_columns,
    with_edge_case_rows,
    write_texts,
)
from tests.support import assert_rows, assert_same_rows


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    words = [*["<s>"] * (order - 1), *(text or "").encode().split(), "</s>"]
    tokens = [token for _, run in groupby(words) for token in enumerate(run)]
    return list(zip(*(tokens[shift:] for shift in range(order))))


def reference_kneser_ney(texts: list[str], order: int):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    counts_by_context = defaultdict(list)
    discounts_by_order = {}
    for n, ngram_counts in counts.items():
        counts_of_counts = Counter(ngram_counts.values())
        discounts_by_order[n] = [
            0,
            *kneser_ney.estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            ),
        ]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / kneser_ney.ASSUMED_VOCABULARY_SIZE
        successor_counts = counts_by_context[ngram[:-1]]
        ngram_count = counts[len(ngram)][ngram]
        discounts = discounts_by_order[len(ngram)]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + sum(discounts[min(count, 3)] for count in successor_counts)
            * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


@pytest.mark.parametrize("order", [2, 3])
def test_perplexity_matches_reference_kneser_ney(spark, order):
    rng = Random(order)
    training_texts = [
        *(random_text(rng, rng.randint(1, 150)) for _ in range(200)),
        "",
        "kaka kaka kaka",
    ]
    texts = [
        *training_texts[:9],
        training_texts[0],
        *(random_text(rng, 80) for _ in range(20)),
        "kaka " * 2000,
        *EDGE_CASE_TEXTS,
    ]
    probability = reference_kneser_ney(training_texts, order)
    docs = docs_frame(spark, enumerate(texts))
    model = kneser_ney.train(docs_frame(spark, enumerate(training_texts)), order=order)
    scored = sorted(
        join_text_results(
            docs, "text", kneser_ney.compute_perplexities(docs, model)
        ).collect()
    )
    expected = [
        10
        ** -np.mean(
            [math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)]
        )
        for text in texts
    ]
    assert [row.perplexity for row in scored] == pytest.approx(expected, rel=1e-9)


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts([60, 20, 10, 5]) == pytest.approx(
        [0.6, 1.1, 1.8]
    )
    assert (
        kneser_ney.estimate_discounts([60, 0, 0, 0])
        == kneser_ney.estimate_discounts([60, 1, 50, 5])
        == [0.5, 1.0, 1.5]
    )


def test_classifier_is_accurate_on_held_out_documents(spark, sample_data):
    trusted_ids = read_trusted_ids(spark, sample_data).filter("doc_id % 3 != 0")
    predictions = classify_quality(
        read_table(spark, sample_data, "documents"), trusted_ids
    )
    held_out = predictions.join(trusted_ids, "doc_id", "left_anti").join(
        read_table(spark, sample_data, "labels"), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.2


def test_quality_threshold_is_per_language(spark):
    rng = Random(1)
    rows = [(n, random_text(rng, 60), None) for n in range(300)]
    rows += [(n, f"ja nein {n % 7} " * n, "de") for n in range(300, 600)]
    typical_text = random_text(rng, 60)
    rows += [
        (-1, typical_text, None),
        (-1, typical_text, None),
        (-2, typical_text, "de"),
    ]
    rows += [(None, typical_text, "fr"), (-3, "?? !!", "fr")]
    docs = with_colliding_columns(
        frame(
            spark, "doc_id bigint, text string, lang string", [*rows, (-4, None, None)]
        ),
        "keep",
    )
    predictions = classify_quality(docs, spark.range(600), training_bytes=200_000)
    expected = [
        (-1, True),
        (-1, True),
        (-2, False),
        (None, True),
        (-3, False),
        (-4, False),
    ]
    assert_rows(
        predictions.filter("doc_id is null or doc_id < 0"), "doc_id keep", expected
    )
    assert_colliding_columns_preserved(predictions)


def test_keeps_all_non_blank_texts_without_trusted_documents(spark):
    docs = docs_frame(spark, [(1, "?? !!"), (2, " "), (3, None)]).withColumns(
        {"lang": F.lit("en"), "keep": F.lit(0)}
    )
    assert_rows(drop_low_quality(docs, spark.range(0)), "*", [(1, "?? !!", "en", 0)])


def test_unigram_baseline_is_exact_and_bloom_model_outperforms_it(
    spark, sample_data, tmp_path
):
    rows = with_edge_case_rows(
        [*sample_rows(sample_data), (-1, random_text(Random(1), 300_000))]
    )
    tokenized_docs = [[*tokenize_lowercase(text), " end"] for _, text in rows]
    held_out = [
        doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    n_train = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            row[0],
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            n_train,
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for row, is_held_out, tokens in zip(rows, held_out, tokenized_docs)
    ]
    scored = lm_scoring.language_model_scores(
        spark, write_texts(tmp_path, rows)
    ).collect()
    assert_same_rows([row[:-1] for row in scored], expected)
    assert all(row.score < 0 for row in scored)
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_bloom_scores_approximate_exact_scores_and_match_across_broadcast_and_join(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "KEYS_PER_SEGMENT", 5000)
    rng = Random(2)
    training_texts = [random_text(rng, 100) for _ in range(200)]
    texts = [
        training_texts[0],
        training_texts[0],
        *(random_text(rng, 200) for _ in range(5)),
        *EDGE_CASE_TEXTS,
    ]
    model = lm_scoring.train(docs_frame(spark, enumerate(training_texts)), order=3)
    docs = with_colliding_columns(docs_frame(spark, enumerate(texts)), "score")
    broadcast_df, joined_df = (
        lm_scoring.with_scores(docs, model, broadcast_bytes=limit)
        for limit in (10**9, 0)
    )
    scores = sorted(broadcast_df.select("doc_id", "score").collect())
    assert_rows(joined_df, "doc_id score", scores)
    assert_colliding_columns_preserved(joined_df)

    def extract_trigrams(text: str | None) -> list[tuple]:
        words = [" 1", " 2", *tokenize_lowercase(text), " end"]
        return list(zip(words, words[1:], words[2:]))

    counts = Counter(
        trigram[start:]
        for text in training_texts
        for trigram in extract_trigrams(text)
        for start in range(3)
    )
    counts.update({(" 1", " 2"): len(training_texts), (" 2",): len(training_texts)})
    for text, (_, score) in zip(texts[:7], scores):
        exact_score = 0.0
        for trigram in extract_trigrams(text):
            probability = (counts[trigram[2:]] + 0.1) / model.smoothed_total
            for ngram in (trigram[1:], trigram):
                weight = 0.5 * counts[ngram[:-1]] / (counts[ngram[:-1]] + 100)
                probability = (
                    weight * counts[ngram] / max(counts[ngram[:-1]], 1)
                    + (1 - weight) * probability
                )
            exact_score += math.log10(probability)
        assert score == pytest.approx(exact_score, rel=0.02)


@pytest.mark.parametrize(
    ("n_training", "block_bytes"), [(0, 1), (1, 1), (300, 1), (300, frames.BLOCK_BYTES)]
)
def test_sharded_scores_match_broadcast_scores(
    spark, monkeypatch, n_training, block_bytes
):
    monkeypatch.setattr(bloom, "KEYS_PER_SEGMENT", 5000)
    monkeypatch.setattr(bloom, "SEGMENTS_PER_SHARD", 3)
    monkeypatch.setattr(frames, "BLOCK_BYTES", block_bytes)
    rng = Random(3)
    # Training on only the first text leaves most segments, and some entire shards, empty.
    texts = [
        "kaka " * 40_000,
        *(random_text(rng, 100) for _ in range(400)),
        random_text(rng, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    model = lm_scoring.train(docs_frame(spark, enumerate(texts[:n_training])))
    docs = docs_frame(spark, enumerate([*texts, *[texts[1]] * 3000])).repartition(3)
    expected = lm_scoring.with_scores(docs, model).select("doc_id", "score").collect()
    assert_rows(
        lm_scoring.with_scores(docs, model, broadcast_bytes=0), "doc_id score", expected
    )


def test_sharded_scoring_handles_empty_input(spark):
    model = lm_scoring.train(docs_frame(spark, [(1, "a b")]))
    assert lm_scoring.with_scores(
        docs_frame(spark, []), model, broadcast_bytes=0
    ).isEmpty()


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    repeated_keys = spark.range(1, 20_001).select(
        F.expr("array_repeat(id, cast(1 + 4000 div id as int))")
    )
    bloom_filter = bloom.build_filter(
        repeated_keys,
        lambda keys: keys.flatten().to_numpy(),
        3 * bloom.KEYS_PER_SEGMENT,
    )
    keys = np.arange(1, 40_001)
    true_levels = np.where(keys <= 20_000, 1 + np.floor(np.log2(1 + 4000 // keys)), 0)
    errors = bloom.probe_levels(keys, *bloom_filter.broadcast().value) - true_levels
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert bloom_filter.broadcast(limit_bytes=1000) is None
