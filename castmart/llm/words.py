"""Words and word n-grams as arrays of 64-bit keys, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import xxhash

CACHED_WORDS = 170_000
_MAX_CACHED_WORD_LENGTH = 64
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
# No word holds white space, so these markers equal none.
TEXT_START, TEXT_END = b" start", b" end"


class WordCache(dict):
    """Remembers a function's result for short words, and starts afresh when full."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = compute

    def __missing__(self, word: str | bytes) -> Any:
        result = self._compute(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result


def split_words(text: bytes) -> list[bytes]:
    """The stretches between ASCII white space, with A to Z in lower case."""
    return text.lower().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """The key of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """The keys of ordered pairs."""
    keys = left.view(np.uint64) * np.uint64(GOLDEN_GAMMA)
    keys += np.asarray(right, np.int64).view(np.uint64)
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(multiplier)
    keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def hash_ngrams(words: np.ndarray, order: int) -> list[np.ndarray]:
    """For n from 1 to `order`, the keys of all runs of n words, by the place of their first word."""
    grams = [words]
    for length in range(1, order):
        grams.append(combine_hashes(grams[-1][:-1], words[length:]))
    return grams
