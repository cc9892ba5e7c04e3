"""String expressions for IDs, titles and URLs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(column: str) -> Column:
    """Return a filter condition for strings that are neither null nor empty."""
    return F.col(column) != ""


def surrogate_key(*columns: Column) -> Column:
    """Return the hex MD5 of the columns concatenated without a separator, treating nulls as empty strings."""
    return F.md5(F.concat_ws("", *columns))


def render_template(template: Column, values: Mapping[str, str]) -> Column:
    """Replace each literal `{name}` placeholder with its value."""
    for name, value in values.items():
        template = F.replace(template, F.lit(f"{{{name}}}"), F.lit(value))
    return template


def distinct_terms(text: Column) -> Column:
    """Tokenize text into distinct lowercase runs of Unicode letters, marks and numbers."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def language_label(language: Column) -> Column:
    """Lowercase a language code, returning 'unknown' if it is null or empty."""
    return F.when(language != "", F.lower(language)).otherwise("unknown")
