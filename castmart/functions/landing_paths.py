"""Helpers to build and parse landing paths of the form `COLLECTOR/FEED/FEED_yyyyMMdd_HHmmss.json`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_SUFFIX_PATTERN = r"_(\d{8}_\d{6})\.json\z"


def build_landing_path(collector: Column, feed: Column, pulled_at: Column) -> Column:
    """Build the file path for one feed of a pull, relative to the landing root."""
    path_timestamp = F.translate(
        F.substring(pulled_at.cast("string"), 1, 19), " -:", "_"
    )
    return F.format_string("%s/%s/%s_%s.json", collector, feed, feed, path_timestamp)


def pull_time(path: Column) -> Column:
    """Parse the timestamp suffix of a path, returning null if it is missing or invalid."""
    path_timestamp = F.nullif(
        F.regexp_extract(path, _TIMESTAMP_SUFFIX_PATTERN, 1), F.lit("")
    )
    formatted_timestamp = F.regexp_replace(
        path_timestamp, r"(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return formatted_timestamp.try_cast("timestamp_ntz")


def get_parent_folder(path: Column) -> Column:
    """Return the name of a file's parent folder, or null for a file at the root."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def parse_collector(path: Column) -> Column:
    """Return the path prefix before the feed folder and file name."""
    return F.regexp_replace(path, r"(\A|/)[^/]*/[^/]*\z", "")


def parse_feed(path: Column) -> Column:
    """Return the feed name if the full path matches the landing format, otherwise an empty string."""
    return F.regexp_extract(path, r"\A[^/]+/([^/]+)/\1" + _TIMESTAMP_SUFFIX_PATTERN, 1)
