"""Byte-level BPE encoding and decoding using the vocabulary from a `tokenizers` JSON file.

Text is pre-tokenized into words, and each word's bytes are merged in rank order. Short words store their tokens and
adjacent-pair ranks in two flat arrays: scan for the lowest rank, merge that pair, and update the two neighbouring
ranks. This is quadratic in word length, so the rare long word uses a heap instead, with identical results.
No shuffle is needed. The vocabulary is broadcast, as its size is bounded by the tokenizer file.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from array import array
from collections.abc import Callable
from functools import cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from castmart.llm.frames import (
    SliceFunction,
    to_slice_function,
    map_slices,
    text_or_empty,
    with_struct_fields,
)
from castmart.llm.tables import read_texts, get_tokenizer_path
from castmart.llm.words import WordCache

VOCABULARY_FILE = "byte_bpe_50k.json"
SHORT_WORD_BYTES = 128

# Pre-tokenization regex for byte-level tokenizers, with placeholders for letters (L), numbers (N) and whitespace (S).
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_SURROGATES = range(0xD800, 0xE000)
_NO_MERGE = sys.maxsize

MergeRanks = dict[tuple[int, int], int]


def encode(
    docs: DataFrame,
    vocabulary_path: str,
    text_column: str = "text",
    special_tokens: bool = True,
) -> DataFrame:
    """Tokenize each document and add `token_ids`. Null or empty text yields an empty array.

    Special token strings are encoded as special tokens, or as ordinary text if `special_tokens` is False.
    """
    encoder_factory = _make_encoder_factory(
        docs.sparkSession, _read_vocabulary(vocabulary_path), special_tokens
    )
    return docs.withColumn(
        "token_ids",
        map_slices(
            F.make_valid_utf8(text_or_empty(text_column)), "array<int>", encoder_factory
        ),
    )


def decode(
    df: DataFrame,
    vocabulary_path: str,
    ids_column: str = "token_ids",
    special_tokens: bool = True,
) -> DataFrame:
    """Decode each row's token ids into `decoded`, omitting special tokens if `special_tokens` is False.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_batch = _make_decoder(
        df.sparkSession, _read_vocabulary(vocabulary_path), special_tokens
    )
    return df.withColumn(
        "decoded", map_slices(F.col(ids_column), "string", lambda: decode_batch)
    )


def encode_and_decode(
    docs: DataFrame, vocabulary_path: str, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single UDF, using one Python worker per task instead of two."""
    config = _read_vocabulary(vocabulary_path)
    encoder_factory = _make_encoder_factory(docs.sparkSession, config)
    decode_batch = _make_decoder(docs.sparkSession, config)

    def round_trip(encode_batch: SliceFunction, texts: pa.Array) -> pa.StructArray:
        ids = pa.array(encode_batch(texts), pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(
            [ids, decode_batch(ids)], ["token_ids", "decoded"]
        )

    text = F.make_valid_utf8(text_or_empty(text_column))
    result_schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        docs,
        map_slices(text, result_schema, lambda: partial(round_trip, encoder_factory())),
    )


def merge_by_scan(
    parts: list[int], ranks: MergeRanks, merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to `parts` in place, lowest rank first, breaking ties by leftmost position."""
    pair_ranks = [ranks.get(pair, _NO_MERGE) for pair in pairwise(parts)]
    while pair_ranks and (rank := min(pair_ranks)) != _NO_MERGE:
        index = pair_ranks.index(rank)
        parts[index] = merged_id = merged_ids[rank]
        del parts[index + 1], pair_ranks[index]
        if index > 0:
            pair_ranks[index - 1] = ranks.get((parts[index - 1], merged_id), _NO_MERGE)
        if index < len(pair_ranks):
            pair_ranks[index] = ranks.get((merged_id, parts[index + 1]), _NO_MERGE)
    return parts


def merge_by_heap(
    parts: list[int], ranks: MergeRanks, merged_ids: list[int]
) -> list[int]:
    """Compute the `merge_by_scan` result in O(n log n) with a heap and linked list, skipping stale heap entries."""
    nodes = [None, *parts, None]
    prev_index = list(range(-1, len(nodes)))
    next_index = list(range(1, len(nodes) + 1))
    heap = sorted(
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(nodes))
        if pair in ranks
    )
    while heap:
        rank, index = heapq.heappop(heap)
        right = next_index[index]
        if ranks.get((nodes[index], nodes[right])) != rank:
            continue
        nodes[index], nodes[right] = merged_ids[rank], None
        next_index[index], prev_index[next_index[right]] = next_index[right], index
        for left in (prev_index[index], index):
            if (pair := (nodes[left], nodes[next_index[left]])) in ranks:
                heapq.heappush(heap, (ranks[pair], left))
    return [token_id for token_id in nodes if token_id is not None]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_texts(spark, data_dir), get_tokenizer_path(VOCABULARY_FILE)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _make_encoder_factory(
    spark: SparkSession, config: dict, special_tokens: bool = True
) -> Callable[[], SliceFunction]:
    vocab = config["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    lookup_tables = spark.sparkContext.broadcast(
        (
            [vocab[char] for char in _bytes_to_unicode()],
            {
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            [vocab[left + right] for left, right in merges],
        )
    )
    added_tokens = {
        token["content"]: token["id"]
        for token in config["added_tokens"]
        if special_tokens or not token["special"]
    }
    added_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    # BMP-only (16-bit) character classes compile to bitmaps and are several times faster than full Unicode classes.
    bmp_pattern = _compile_word_pattern(0xFFFF)
    unicode_pattern = _compile_word_pattern(sys.maxunicode)

    def make_encoder() -> SliceFunction:
        byte_ids, ranks, merged_ids = lookup_tables.value

        def encode_word(word: str) -> bytes:
            parts = [byte_ids[byte] for byte in word.encode()]
            merge = merge_by_scan if len(parts) <= SHORT_WORD_BYTES else merge_by_heap
            return array("i", merge(parts, ranks, merged_ids)).tobytes()

        word_cache = WordCache(encode_word)

        def encode_text(text: str) -> np.ndarray:
            word_pattern = (
                unicode_pattern if _NON_BMP_PATTERN.search(text) else bmp_pattern
            )
            encoded = []
            for segment in added_token_pattern.split(text):
                if segment in added_tokens:
                    encoded.append(array("i", [added_tokens[segment]]).tobytes())
                else:
                    encoded.extend(
                        map(word_cache.__getitem__, word_pattern.findall(segment))
                    )
            return np.frombuffer(b"".join(encoded), np.int32)

        return to_slice_function(encode_text)

    return make_encoder


def _make_decoder(
    spark: SparkSession, config: dict, special_tokens: bool = True
) -> SliceFunction:
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    added_tokens = {
        token["id"]: (
            token["content"].encode() if special_tokens or not token["special"] else b""
        )
        for token in config["added_tokens"]
    }
    base_tokens = {
        i: bytes(map(char_to_byte.get, token))
        for token, i in config["model"]["vocab"].items()
        if i not in added_tokens
    }
    id_to_bytes = base_tokens | added_tokens
    unknown_id = max(id_to_bytes) + 1
    token_bytes = spark.sparkContext.broadcast(
        pa.array([id_to_bytes.get(i, b"") for i in range(unknown_id + 1)])
    )

    def decode_batch(sequences: pa.ListArray) -> list[str]:
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.value.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.append(
            0, np.cumsum(sequences.value_lengths().fill_null(0))
        ).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    return decode_batch


def _read_vocabulary(path: str) -> dict:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    return config


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != 32
            else chr(next(fallback_code_points))
        )
        for byte in range(256)
    ]


@cache
def _compile_word_pattern(last_code_point: int) -> re.Pattern:
    """Compile the word regex with explicit ranges from `tokenizers`, whose Unicode version may differ from Python's."""

    def expand_class(unicode_class: str) -> str:
        matcher = pre_tokenizers.Split(
            Regex(f"{unicode_class}+"), "removed", invert=True
        )
        starts = (
            start
            for start in range(0, last_code_point, len(_SURROGATES))
            if start not in _SURROGATES
        )
        blocks = (
            "".join(map(chr, range(start, start + len(_SURROGATES))))
            for start in starts
        )
        matches = chain.from_iterable(map(matcher.pre_tokenize_str, blocks))
        return "".join(
            f"\\U{ord(match[0]):08x}-\\U{ord(match[-1]):08x}" for match, _ in matches
        )

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format_map(
            {
                name: expand_class(unicode_class)
                for name, unicode_class in _CHAR_CLASSES.items()
            }
        )
    )
