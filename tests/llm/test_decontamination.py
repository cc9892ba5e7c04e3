"""Test benchmark decontamination against a brute-force n-gram search."""

from collections import defaultdict
from random import Random

from castmart.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.builders import frame
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    docs_frame,
    tokenize_lowercase,
    random_text,
    sample_rows,
    sha256,
    with_colliding_columns,
    with_edge_case_rows,
    write_texts,
)
from tests.support import assert_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def search(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize_lowercase(text, WORD_PATTERN)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_lowercase(text, WORD_PATTERN)
        hits = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    hits.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                len(item_ids),
                digest,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def test_hits_match_brute_force_search(spark, sample_data, tmp_path):
    items = sample_rows(sample_data, "benchmark", "item_id text")
    items += [
        (100, "Qq, É!"),
        (99, "qq É"),
        (99, "qq É"),
        (7, None),
        (8, "?!"),
        (None, "zz"),
        (101, "w " * 14),
    ]
    edge_cases = [
        "QQ_É",
        "qq é",
        "xqq É",
        "zz" + " v" * 19,
        "zz" + " v" * 20,
        "w " * 50_000,
        items[0][1].upper(),
    ]
    rows = [*with_edge_case_rows(sample_rows(sample_data)), *enumerate(edge_cases, -9)]
    result = benchmark_contamination(
        spark, write_texts(tmp_path, rows, benchmark=items)
    )
    assert_rows(
        result,
        "doc_id n_words n_hit n_items items_sha256 contaminated",
        search(rows, items),
    )


def test_hit_spans_locate_questions_and_answers_in_original_text(spark):
    text = "😀… Says: WHAT  is,\nthe café? No. Forty-two!"
    items = frame(
        spark,
        "name string, question string, answer string",
        [("q1", "what is the café", "forty two")],
    )
    docs = with_colliding_columns(docs_frame(spark, [(1, text)]), "n_hit")
    result = find_contamination(docs, items, "text", "name", ["question", "answer"])
    assert [text[start:end] for start, end in result.first().hit_spans] == [
        "WHAT  is,\nthe café",
        "Forty-two",
    ]
    assert_rows(result, "item_ids n_hit", [(["q1"], 6)])
    assert_colliding_columns_preserved(result)


def test_splitting_benchmark_across_automatons_preserves_hits(spark):
    rng = Random(1)
    items = [(item_id, random_text(rng, 20)) for item_id in range(3)]
    rows = list(
        enumerate(
            [
                f"{items[0][1]} gap {items[2][1]}",
                items[1][1][10:],
                random_text(rng, 50),
                None,
            ]
        )
    )
    result = find_contamination(
        docs_frame(spark, rows),
        docs_frame(spark, items),
        "text",
        "doc_id",
        automaton_bytes=700,
    )
    assert_rows(
        result, "doc_id n_words n_hit", [row[:3] for row in search(rows, items)]
    )


def test_empty_benchmark_drops_no_rows(spark):
    docs = with_colliding_columns(
        docs_frame(spark, [(1, "a"), (2, None)]), "contaminated"
    )
    result = drop_contaminated(docs, frame(spark, "item_id bigint, text string", []))
    assert sorted(result.collect()) == sorted(docs.collect())
