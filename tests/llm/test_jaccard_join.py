"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from castmart.llm import jaccard_join, set_pages
from castmart.llm.count_tree import CountTree, count_vector
from castmart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    find_similar_sets,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    docs_frame,
    apply_random_edits,
    tokenize_lowercase,
    random_text,
    sample_rows,
    with_colliding_columns,
    with_edge_case_rows,
    write_texts,
)
from tests.support import assert_rows


def shingle_set(text: str | None, width: int) -> frozenset:
    words = tokenize_lowercase(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], percent: int
) -> list[tuple[int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def reference_clusters(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = [shingle_set(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in brute_force_similar_pairs(sets, percent):
        degrees[a], degrees[b], merged = (
            degrees[a] + 1,
            degrees[b] + 1,
            components[a] | components[b],
        )
        for index in merged:
            components[index] = merged
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip([doc_id for doc_id, _ in rows], map(len, sets), component_ids, degrees)
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate edit chains of varying similarity, a large cluster, prefixes of one text and texts sharing a passage."""
    rng, texts = Random(seed), []
    for length in [*range(3, 40, 2), 100, 300, 3000]:
        texts.append(random_text(rng, length + 8))
        for _ in range(4):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randint(1, 1 + length // 40))
            )
    base_text = random_text(rng, 90)
    passage = random_text(rng, 60)
    numbered_words = [f"w{n}" for n in range(45)]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(150)]
    texts += [f"{random_text(rng, rng.randint(0, 12))} {passage}" for _ in range(40)]
    texts += [" ".join(numbered_words[:length]) for length in range(1, 45)] + [
        base_text.upper(),
        "a b c d " * 9,
        "b c d a " * 2,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def small_pages(monkeypatch):
    monkeypatch.setattr(set_pages, "PAGE_SHINGLES", 10_000)


def test_components_match_brute_force(spark, sample_data, tmp_path, small_pages):
    rows = with_edge_case_rows(
        [
            *generate_near_duplicates(1),
            *((doc_id + 1000, text) for doc_id, text in sample_rows(sample_data)),
        ]
    )
    assert_rows(
        jaccard_components(spark, write_texts(tmp_path, rows)),
        "*",
        [row[:3] for row in reference_clusters(rows, 4, 85)],
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 30), (5, 80)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, small_pages, width, percent):
    rows = generate_near_duplicates(width)
    sets = [shingle_set(text, width) for _, text in rows]
    members, links = find_similar_sets(
        docs_frame(spark, rows), SimilarityConfig(width, percent)
    )
    set_no_by_id = {row.id: row.set_no for row in members.collect()}
    expected = {
        (
            *sorted((set_no_by_id[a], set_no_by_id[b])),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in brute_force_similar_pairs(sets, percent)
        if sets[a] != sets[b]
    }
    assert_rows(links, "*", expected)
    assert_rows(
        members,
        "id n_links",
        [row[::3] for row in reference_clusters(rows, width, percent)],
    )


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = Random(3)
    page_pair_counts = []
    join_pages = set_pages.join_pages
    monkeypatch.setattr(set_pages, "PAGE_SHINGLES", 20 * 512)
    monkeypatch.setattr(
        jaccard_join,
        "join_pages",
        lambda *args: page_pair_counts.append(args[1].count()) or join_pages(*args),
    )
    original = random_text(rng, 150)
    docs = docs_frame(
        spark, enumerate(apply_random_edits(rng, original, 2) for _ in range(6000))
    )
    assert drop_near_duplicates(docs, SimilarityConfig(4, 80)).count() == 1
    assert sum(page_pair_counts) < 20 * (6000 / 20)


def test_deduplication_keeps_one_unmodified_row_per_component(spark, small_pages):
    rows = with_edge_case_rows(generate_near_duplicates(2))
    deduplicated = drop_near_duplicates(
        with_colliding_columns(docs_frame(spark, rows), "component_id")
    )
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(
            rows, reference_clusters(rows, 5, 80)
        )
        if doc_id == component_id
    }
    assert_rows(deduplicated, "doc_id text", expected)
    assert_colliding_columns_preserved(deduplicated)


def test_count_tree_candidates_match_overlap_upper_bound():
    rng = np.random.default_rng(1)
    sets = [rng.integers(-(2**62), 2**62, size) for size in rng.integers(20, 200, 300)]
    vectors = np.array(
        [count_vector(tokens) for tokens in sets + [tokens[2:] for tokens in sets[:50]]]
    )
    sizes = vectors.sum(axis=1)
    bounds = np.minimum(vectors[:, None], vectors).sum(axis=2)
    candidates = np.hstack(
        list(CountTree(vectors, sizes).candidates(vectors, sizes, 85))
    )
    assert (
        sorted(candidates.T.tolist())
        == np.argwhere(100 * bounds >= 85 * (sizes[:, None] + sizes - bounds)).tolist()
    )
    assert candidates.shape[1] == len(vectors) + 2 * 50
