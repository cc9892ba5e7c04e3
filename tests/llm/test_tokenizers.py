"""Tests for BPE and token counts against the `tokenizers` library, on sample texts and random edge-case strings."""

from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from castmart.llm import bpe, token_counts, words
from castmart.llm.tables import get_tokenizer_path
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    docs_frame,
    random_text,
    sample_rows,
    sha256,
    with_colliding_columns,
    with_edge_case_rows,
    write_texts,
)
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"aab E1'.<|>- \n\t\x1c\x85   İßΣﬁ中😀՘\U00011de0̸̣́̈́क़Å",
    *[
        "'s",
        "'re",
        "'ll",
        "the",
        "  ",
        "\r\n",
        "각",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
    ],
]


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = Random(max_fragments)
    alphabets = (rng.sample(TEXT_FRAGMENTS, rng.randint(1, 12)) for _ in range(count))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_fragments)))
        for alphabet in alphabets
    ]


@pytest.fixture(scope="module")
def rows(sample_data) -> list[tuple]:
    long_texts = [
        random_text(Random(0), 60_000),
        "ab" * 50_000,
        " " * 70_000 + "x",
        "中文,1" * 20_000,
    ]
    return [
        *with_edge_case_rows(sample_rows(sample_data)[:200]),
        *enumerate([*generate_edge_case_texts(3000, 60), *long_texts]),
    ]


def test_bpe_round_trip_matches_reference_tokenizer(spark, rows, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(bpe.VOCABULARY_FILE))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert tokenizer.decode(ids, skip_special_tokens=False) == (text or "")
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        )
    assert_rows(bpe.bpe_round_trip(spark, write_texts(tmp_path, rows)), "*", expected)


def test_special_tokens_can_be_disabled_and_decode_handles_invalid_ids(spark):
    path = get_tokenizer_path(bpe.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = with_colliding_columns(
        docs_frame(spark, [(1, "a<|endoftext|>")]), "token_ids"
    )
    encoded = bpe.encode(docs, path, special_tokens=False)
    assert encoded.first().token_ids == tokenizer.encode("a<|endoftext|>").ids
    assert_colliding_columns_preserved(encoded)
    partial_emoji_ids = tokenizer.encode("😀").ids[:1]
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, 50256, 10**6],), (partial_emoji_ids,)],
        "token_ids array<int>",
    )
    assert [
        row.decoded for row in bpe.decode(ids_df, path, special_tokens=False).collect()
    ] == ["", "", "a", "�"]
    with pytest.raises(ValueError, match="no plain byte-level"):
        bpe.encode(encoded, get_tokenizer_path(token_counts.VOCABULARY_FILE))


def test_scan_and_heap_merges_match_on_tied_ranks():
    rng = Random(1)
    ranks = {(0, 0): 0, (2, 1): 1, (0, 1): 2, (2, 2): 3, (1, 2): 4}
    merged_ids = [2, 3, 4, 5, 6]
    assert bpe.merge_by_scan([0, 0, 0, 1], ranks, merged_ids) == [2, 4]
    for _ in range(500):
        word = rng.choices([0, 0, 1], k=rng.randint(0, 20))
        assert bpe.merge_by_heap(word, ranks, merged_ids) == bpe.merge_by_scan(
            word[:], ranks, merged_ids
        )


def test_token_counts_match_reference_tokenizer(spark, rows, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(token_counts.VOCABULARY_FILE))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 2048)
        for (doc_id, text), n in zip(rows, counts)
    ]
    counts_df = token_counts.token_counts(spark, write_texts(tmp_path, rows))
    assert_rows(counts_df, "doc_id n_bytes n_tokens over_limit", expected)


@pytest.mark.parametrize("file", [token_counts.VOCABULARY_FILE, bpe.VOCABULARY_FILE])
@pytest.mark.parametrize(("chunk", "overlap"), [(7, 1), (60, 45), (150, 40)])
def test_chunked_token_count_matches_full_text_count(file, chunk, overlap):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
    counter = token_counts.TokenCounter(
        Path(get_tokenizer_path(file)).read_text(encoding="utf-8"), chunk, overlap
    )
    total_splices = total_expansions = 0
    for text in generate_edge_case_texts(1500, 400):
        n_tokens, n_chunks, n_expansions = counter.count(text)
        assert n_tokens == len(tokenizer.encode(text, add_special_tokens=False)), repr(
            text
        )
        total_splices = total_splices + n_chunks - 1
        total_expansions = total_expansions + n_expansions
    assert total_splices > 1000 and total_expansions > 100


def test_count_tokens_preserves_other_columns(spark):
    docs = with_colliding_columns(docs_frame(spark, [(1, "two words")]), "N_TOKENS")
    counts_df = token_counts.count_tokens(
        docs, get_tokenizer_path(token_counts.VOCABULARY_FILE)
    )
    assert_rows(counts_df, "n_tokens n_chunks", [(2, 1)])
    assert_colliding_columns_preserved(counts_df)


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(words, "CACHED_WORDS", 3)
    cache = words.WordCache(len)
    assert [cache["a" * size] for size in (*range(10), 1000)] == [*range(10), 1000]
    assert len(cache) <= 3 and "a" * 1000 not in cache
