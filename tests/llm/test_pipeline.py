"""Tests for the corpus pipeline with synthetic cases for each stage, and for every query on empty tables."""

from functools import partial
from random import Random

from tokenizers import Tokenizer

import corpus_pipeline
from castmart.llm import (
    bpe,
    chat_formatting,
    decontamination,
    exact_dedup,
    jaccard_join,
    lm_scoring,
    pii,
    quality,
    secret_scans,
    token_counts,
)
from castmart.llm.tables import read_table, get_tokenizer_path
from castmart.runtime import run_concurrently, staged
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    with_colliding_columns,
    write_texts,
)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = Random(1)
    clean_rows = [
        *enumerate(random_text(rng, 200) for _ in range(60)),
        (None, random_text(rng, 99)),
    ]
    question = random_text(rng, 30)
    removed_by_stage = {
        "quality_classifier": [
            (100, None),
            (101, ""),
            (102, "BUY!! NOW!! " * 30),
            (103, "kaka " * 90),
        ],
        "exact_dedup": [clean_rows[1], (104, clean_rows[2][1].replace(" ", "\n"))],
        "ngram_jaccard_join": [(105, apply_random_edits(rng, clean_rows[3][1], 2))],
        "benchmark_decontamination": [(106, f"{random_text(rng, 100)} {question}")],
    }
    rows = [
        *clean_rows,
        (99, random_text(rng, 200_000)),
        *sum(removed_by_stage.values(), []),
    ]
    labels = [
        *((doc_id, 1, None) for doc_id in range(50)),
        (0, 1, 0),
        (None, None, None),
        (102, 0, 0),
    ]
    data_dir = write_texts(
        tmp_path, rows, labels=labels, benchmark=[(1, question), (None, None)]
    )
    docs = with_colliding_columns(
        read_table(spark, data_dir, "documents"),
        "keep",
        "kept",
        "component_id",
        "contaminated",
    )
    columns = docs.columns
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = staged(stage(spark, docs, data_dir), name)
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert docs.columns == columns
        assert sorted(
            map(tuple, docs.select("doc_id", "text").collect()), key=repr
        ) == sorted(rows, key=repr)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(bpe.VOCABULARY_FILE))
    encoded = tokenize(spark, docs, data_dir).collect()
    assert {row.doc_id: row.token_ids for row in encoded} == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in rows
    }
    assert all(row.is_lossless for row in encoded)


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    queries = [
        corpus_pipeline.run,
        bpe.bpe_round_trip,
        chat_formatting.chat_perspectives,
        decontamination.benchmark_contamination,
        exact_dedup.exact_copies,
        jaccard_join.jaccard_components,
        lm_scoring.language_model_scores,
        pii.personal_data,
        quality.perplexity_quality,
        secret_scans.secret_findings,
        token_counts.token_counts,
    ]
    data_dir = write_texts(tmp_path, [])
    results = run_concurrently(
        spark, *(partial(query, spark, data_dir) for query in queries)
    )
    assert not any(result.collect() for result in results)
