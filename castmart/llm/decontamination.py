"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton.

The automaton indexes every word n-gram of the normalized benchmark items. Each document is normalized the
same way and scanned once, map-side, and matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.llm.frames import (
    map_elements,
    hash_128,
    pack_columns,
    unique_column_name,
    utf8,
    text_or_empty,
)
from castmart.llm.tables import read_table, read_texts
from castmart.operators.joins import aggregate_for_skew_join, union_all
from castmart.runtime import staged

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# An automaton uses about 40 bytes of memory per byte of n-gram text.
MAX_AUTOMATON_BYTES = 4_000_000

# Every non-alphanumeric ASCII character is a word separator.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 32 for byte in range(256)
).lower()
_SCAN_SCHEMA = "n_words bigint, item_ids array<string>, runs array<struct<first: int, last: int, start: int, end: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `hit_spans` and `contaminated`.

    Each of `item_text_columns` (e.g. question and answer) is split separately into n-grams of `window_words` words;
    shorter text is a single n-gram. A document is contaminated if matches cover at least `threshold_percent` of its
    words. `item_ids` is sorted lexicographically, and `hit_spans` holds the code point ranges of the matched spans.

    Null and empty texts have no words, so they never match or produce n-grams. Duplicate items count once. Items with
    a null id match but are omitted from `item_ids`. An empty benchmark matches nothing. If the n-grams exceed
    `automaton_bytes`, they are broadcast in shards of that size, one scan each, and spans may overlap across shards.
    """
    items = benchmark.select(
        F.col(item_id_column).cast("string"),
        F.explode(F.array(*map(utf8, item_text_columns))),
    )
    automatons = map(
        docs.sparkSession.sparkContext.broadcast,
        _build_automatons(items, window_words, automaton_bytes),
    )
    scans_column = unique_column_name(docs, "scans")
    docs = _with_scans(docs, text_column, automatons, scans_column)

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        new_hits = F.greatest(
            span["last"] - F.greatest(acc["last"], span["first"] - 1), F.lit(0)
        )
        return F.struct(
            (acc["hit"] + new_hits).alias("hit"),
            F.greatest(acc["last"], span["last"]).alias("last"),
        )

    spans = F.sort_array(F.flatten(F.col(scans_column)["runs"]))
    n_words = F.col(scans_column)[0]["n_words"]
    n_hit = F.aggregate(
        spans, F.expr("named_struct('hit', 0L, 'last', -1)"), accumulate_coverage
    )["hit"]
    return docs.withColumns(
        {
            "n_words": n_words,
            "n_hit": n_hit,
            "item_ids": F.sort_array(
                F.array_distinct(F.flatten(F.col(scans_column)["item_ids"]))
            ),
            "hit_spans": F.transform(
                spans, lambda span: span.dropFields("first", "last")
            ),
            "contaminated": (n_hit > 0) & (100 * n_hit >= threshold_percent * n_words),
        }
    ).drop(scans_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the input columns unchanged."""
    return (
        find_contamination(pack_columns(docs), benchmark, f"row.{text_column}")
        .filter("not contaminated")
        .select("row.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match benchmark passages, and which items they match."""
    return find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.to_json("hit_spans").alias("hit_spans"),
    )


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding to one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automatons(
    items: DataFrame, window_words: int, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield one or more automatons that map each n-gram to its word count and benchmark item ids."""

    def build_automaton() -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for ngram, ids in ids_by_ngram.items():
            automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(ids - {None})))
        automaton.make_automaton()
        return automaton

    ids_by_ngram, shard_bytes = defaultdict(set), 0
    for item_id, text in items.toLocalIterator():
        words = bytes(text).translate(_NORMALIZATION_TABLE).split()
        for start in range(max(len(words) - window_words + 1, bool(words))):
            ngram = _join_padded_words(words[start : start + window_words])
            if ngram not in ids_by_ngram:
                if ids_by_ngram and shard_bytes + len(ngram) > max_bytes:
                    yield build_automaton()
                    ids_by_ngram, shard_bytes = defaultdict(set), 0
                shard_bytes += len(ngram)
            ids_by_ngram[ngram].add(item_id)
    yield build_automaton()


def _with_scans(
    docs: DataFrame,
    text_column: str,
    automatons: Iterator[Broadcast],
    output_column: str,
) -> DataFrame:
    """Add an array of scan results: one for the first automaton, plus one for each other automaton that matches."""

    def stage_matches(automaton: Broadcast) -> DataFrame:
        scanned = docs.select(
            text_hash.alias("hash"), _scan(text_column, automaton).alias("scan")
        )
        matches = staged(scanned.filter("size(scan.runs) > 0"), "benchmark-hits")
        automaton.destroy()
        return matches

    text_hash = hash_128(text_or_empty(text_column))
    first_scan = F.array(_scan(text_column, next(automatons)))
    extra_matches = list(map(stage_matches, automatons))
    if not extra_matches:
        return docs.withColumn(output_column, first_scan)
    join_key = unique_column_name(docs, "hash")
    scans_by_hash = aggregate_for_skew_join(
        union_all(extra_matches), "hash", F.collect_set("scan")
    ).toDF(join_key, output_column)
    joined = docs.join(scans_by_hash, text_hash == F.col(join_key), "left").drop(
        join_key
    )
    return joined.withColumn(
        output_column, F.concat(first_scan, F.coalesce(output_column, F.array()))
    )


def _scan(text_column: str, automaton: Broadcast) -> Column:
    def scan_text(text: bytes) -> tuple[int, list[str], list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = (
            list(automaton.value.iter(_join_padded_words(words)))
            if len(automaton.value)
            else []
        )
        item_ids = set(chain.from_iterable({ids for _, (_, ids) in matches}))
        return (
            len(words),
            sorted(item_ids),
            _find_hit_spans(text, words, matches) if matches else [],
        )

    return map_elements(utf8(text_column), _SCAN_SCHEMA, scan_text)


def _find_hit_spans(
    text: bytes, words: list[bytes], matches: list[tuple]
) -> list[tuple[int, int, int, int]]:
    """Return each matched span's first and last word indices and its start and end offsets in the original text."""
    word_end_offsets = np.cumsum([len(word) + 1 for word in words])
    ends = np.searchsorted(word_end_offsets, [offset for offset, _ in matches]) + 1
    starts = ends - [length for _, (length, _) in matches]
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(words) + 1)
        - np.bincount(ends, minlength=len(words) + 1)
    )
    boundaries = np.flatnonzero(np.diff(coverage > 0, prepend=False)).tolist()
    word_spans = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    return [
        (start, end - 1, word_spans[start][0], word_spans[end - 1][1])
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
