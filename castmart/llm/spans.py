"""Regex matches and their offsets, implemented as native column expressions.

A span is a struct whose first fields are `start`, `end` and `kind`. Offsets are zero-based code point positions, and
`end` is exclusive.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from castmart.functions.arrays import let

CONTEXT_CHARS = 40


def prefix_scan(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Uses doubling strides (a Hillis-Steele scan), since building the result by appending would take quadratic time.
    """

    def merge_stride(totals: Column, stride: Column) -> Column:
        merged = F.transform(
            totals,
            lambda total, index: merge(
                total, F.coalesce(F.get(totals, index - stride), F.lit(0))
            ),
        )
        return F.when(stride < F.size(totals), merged).otherwise(totals)

    return F.aggregate(
        F.expr(f"array{tuple(1 << power for power in range(31))}"),
        numbers,
        merge_stride,
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    Each match has `start`, `end`, `value`, and `before` and `after` context, up to `CONTEXT_CHARS` or the adjacent match.
    Spark has no function for the offsets of all matches, so they are a running sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, add),
            lambda end, index: F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the order of `kinds`, then by end."""
    kind_order = F.lit(list(kinds))
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"],
            F.array_position(kind_order, span["kind"]),
            span.alias("span"),
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[KIND]`. Spans must be sorted by start; overlapping spans share a placeholder."""

    def replace_spans(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Use fixed-width UTF-32, since slicing UTF-8 would rescan from the start of the string each time.
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            # With ends sorted too, a span starts a new redacted range iff as many spans have ended as started before it.
            previous_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            segment = F.concat(
                slice_text(previous_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(previous_end <= span["start"], segment)

        tail = slice_text(F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted = let(
        encoded,
        lambda utf32: let(
            F.sort_array(spans["end"]), lambda ends: replace_spans(utf32, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
