"""Exact token counts for texts of any length, using a tokenizer loaded from a `tokenizers` JSON file.

Tokenization takes on the order of a hundred bytes of memory per character, so long texts are encoded in overlapping
chunks. Tokens near a chunk boundary may be wrong, so chunks are spliced where both provably align with the full-text
tokenization. If the overlap has no such point, it is doubled. Counting is map-only and needs no shuffle.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_left
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from castmart.llm.frames import (
    to_slice_function,
    map_slices,
    text_or_empty,
    with_struct_fields,
)
from castmart.llm.tables import read_texts, get_tokenizer_path
from castmart.llm.words import WordCache

VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# Maximum lookahead of the pre-tokenizer regex, needed for contractions such as 're.
_LOOKAHEAD_CHARS = 4
# The pre-tokenizer used by tokenizers that drop whitespace, and the normalizers that never act across a space.
_SPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


class _Chunk(NamedTuple):
    """The encoding of `text[start:end]`."""

    start: int
    end: int
    tokens: Encoding

    def word_starts(self, low: int, high: int) -> dict[int, int]:
        """Map each word start in the full-text offset range [low, high) to its token index in this chunk."""
        tokens = self.tokens

        def get_offset(index: int) -> int:
            return self.start + tokens.token_to_chars(index)[0]

        start_index, end_index = (
            bisect_left(range(len(tokens)), bound, key=get_offset)
            for bound in (low, high)
        )
        return {
            get_offset(index): index
            for index in reversed(range(start_index, end_index))
            if index == 0
            or tokens.token_to_word(index) != tokens.token_to_word(index - 1)
        }


class TokenCounter:
    """Counts the tokens of one text at a time, in chunks of about `chunk_chars`."""

    def __init__(
        self,
        tokenizer_json: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> None:
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("the overlap must be positive and no longer than a chunk")
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        self._guard = _LOOKAHEAD_CHARS + max(
            (len(token["content"]) for token in spec["added_tokens"]), default=0
        )
        self._word_counts = (
            WordCache(self._count_word) if _ignores_whitespace(spec) else None
        )

    def count(self, text: str) -> tuple[int, int, int]:
        """Return the token count, the chunk count and the number of times an overlap was widened."""
        if len(text) <= self.chunk_chars and self._word_counts is not None:
            # Fast path: a single chunk needs no offsets, so sum the cached per-word token counts.
            return sum(map(self._word_counts.__getitem__, text.encode().split())), 1, 0
        left = self._encode(text, 0, self.chunk_chars + self.overlap_chars)
        n_tokens = 0
        n_chunks = 1
        n_widenings = 0
        splice_offset = 0
        while left.end < len(text):
            right_start = max(left.end - self.overlap_chars, splice_offset)
            right = self._encode(text, right_start, left.end + self.chunk_chars)
            while not (
                splice_point := self._seam(text, left, right)
            ) and left.end < len(text):
                left = self._encode(
                    text, left.start, right_start + 2 * (left.end - right_start)
                )
                right = self._encode(text, right_start, left.end + self.chunk_chars)
                n_widenings += 1
            if splice_point:
                splice_offset, left_tokens, right_tokens = splice_point
                left = right
                n_tokens = n_tokens + left_tokens - right_tokens
                n_chunks = n_chunks + 1
        return n_tokens + len(left.tokens), n_chunks, n_widenings

    def _seam(
        self, text: str, left: _Chunk, right: _Chunk
    ) -> tuple[int, int, int] | None:
        """Return the offset of the first stable word start in both chunks and its token index in each, or None.

        Words are split left to right with no lookbehind and encoded independently. The left chunk is aligned with the
        full-text tokenization, so its word starts are correct unless a lookahead, a special token or a run of
        combining marks could cross its end. Once the right chunk starts a word at the same offset, far enough from
        its own start, it stays aligned.
        """
        end = left.end
        while right.start < end < len(text) and unicodedata.category(
            text[end]
        ).startswith("M"):
            end -= 1
        stable_range = right.start + self._guard, end - self._guard
        left_starts = left.word_starts(*stable_range)
        right_starts = right.word_starts(*stable_range)
        for offset in sorted(left_starts.keys() & right_starts.keys()):
            # Offsets are exact only where normalization leaves the text unchanged.
            context = text[offset - 2 : offset + 2]
            if unicodedata.is_normalized("NFC", context) and not unicodedata.combining(
                text[offset]
            ):
                return offset, left_starts[offset], right_starts[offset]
        return None

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        return _Chunk(
            start,
            min(end, len(text)),
            self._tokenizer.encode(text[start:end], add_special_tokens=False),
        )

    def _count_word(self, word: bytes) -> int:
        return len(self._tokenizer.encode(word.decode(), add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add the exact full-text token count `n_tokens`, and the chunking metrics `n_chunks` and `n_widenings`.

    No special tokens are added, and null or empty texts have zero tokens. Chunks are never spliced mid-word, so a
    chunk can grow to fit the longest word. Tokenizers whose word boundaries depend on non-local context are rejected.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    TokenCounter(tokenizer_json, chunk_chars, overlap_chars)
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    counts = map_slices(
        F.make_valid_utf8(text_or_empty(text_column)),
        "n_tokens bigint, n_chunks int, n_widenings int",
        lambda: to_slice_function(
            TokenCounter(broadcast_json.value, chunk_chars, overlap_chars).count
        ),
    )
    return with_struct_fields(docs, counts)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the `CONTEXT_TOKENS` context window."""
    docs = read_texts(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty("text")).cast("long")
    )
    return count_tokens(docs, get_tokenizer_path(VOCABULARY_FILE)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_chunks",
    )


def _ignores_whitespace(spec: dict) -> bool:
    """Return whether a tokenizer ignores whitespace between words; raise ValueError if its chunks can't be spliced."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    normalizers = get_steps(spec["normalizer"], "normalizers")
    *splitters, last_step = get_steps(spec["pre_tokenizer"], "pretokenizers") or [{}]
    is_plain_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    added_tokens_are_literal = not any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("lstrip", "rstrip", "normalized")
    )
    if (
        is_plain_byte_level
        and added_tokens_are_literal
        and not spec["model"].get("dropout")
    ):
        if splitters == [_SPACE_DROPPING_SPLIT] and all(
            step in _LOCAL_NORMALIZERS for step in normalizers
        ):
            return all(
                token["content"].split() == [token["content"]]
                for token in spec["added_tokens"]
            )
        if not splitters and not normalizers:
            return False
    raise ValueError("word boundaries are not known to be stable for this tokenizer")
