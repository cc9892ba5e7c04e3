"""Field definitions for the three feeds, and parsing of raw JSON into typed rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmart.functions.casts import cast_or_fail, cast_or_null
from castmart.functions.json_text import read_objects
from castmart.operators.joins import union_all

FEEDS = ("streams", "users", "games")
PULL_INTERVAL = timedelta(minutes=15)


class Field(NamedTuple):
    """A payload field's JSON name and target Spark type."""

    name: str
    kind: str = "string"


# Mappings from column name to payload field, one per feed.
STREAM_FIELDS = {
    "stream_id": Field("id"),
    "user_id": Field("user_id"),
    "user_login": Field("user_login"),
    "user_name": Field("user_name"),
    "game_id": Field("game_id"),
    "game_name": Field("game_name"),
    "stream_type": Field("type"),
    "stream_title": Field("title"),
    "viewer_count": Field("viewer_count", "bigint"),
    "started_at_timestamp": Field("started_at", "timestamp_ntz"),
    "language": Field("language"),
    "is_mature": Field("is_mature", "boolean"),
}
# Stream fields omitted from the staging view; jobs can request them by name.
EXTRA_STREAM_FIELDS = {"tags": Field("tags", "variant")}
USER_FIELDS = {
    "user_id": Field("id"),
    "user_login": Field("login"),
    "display_name": Field("display_name"),
    "user_type": Field("type"),
    "description": Field("description"),
    "profile_image_url": Field("profile_image_url"),
    "created_at": Field("created_at", "timestamp_ntz"),
}
GAME_FIELDS = {
    "game_id": Field("id"),
    "game_name": Field("name"),
    "box_art_url": Field("box_art_url"),
}
FIELDS_BY_FEED = {"streams": STREAM_FIELDS, "users": USER_FIELDS, "games": GAME_FIELDS}


def select_fields(fields: Mapping[str, Field], *columns: str) -> dict[str, Field]:
    """Select the fields a job needs, since Spark can't push column pruning through the parser."""
    return {column: fields[column] for column in columns}


def union_feeds(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw tables, keyed by feed name, and add a `feed` column."""
    return union_all(df.withColumn("feed", F.lit(feed)) for feed, df in raw.items())


def flatten(
    raw: DataFrame,
    fields: Mapping[str, Field],
    *,
    strict: bool = False,
    counted: bool = False,
) -> DataFrame:
    """Explode `raw_json` into one row per array element, with `list_position` and the other input columns.

    Text that is not a valid JSON array yields no elements. Missing fields are null. Failed casts are also null,
    or raise an error if `strict` is set. If `counted` is set, the parsed array is reused to add `element_count`
    as `list_size`, and an input row with no elements is preserved as one row with a null position.
    """
    parse_schema = {
        name: "variant" if data_type == "variant" else "string"
        for name, data_type in fields.values()
    }
    passthrough_cols = [column for column in raw.columns if column != "raw_json"]
    objects = read_objects(F.col("raw_json"), parse_schema)
    explode = F.posexplode
    if counted:
        raw = raw.withColumn("_objects", objects).withColumn(
            "list_size", element_count(F.col("_objects"))
        )
        objects = F.col("_objects")
        explode = F.posexplode_outer
        passthrough_cols = [*passthrough_cols, "list_size"]
    elements = explode(objects).alias("list_position", "element")

    def cast_field(field: Field) -> Column:
        value = F.col(f"element.`{field.name}`")
        if field.kind == parse_schema[field.name]:
            return value
        return (
            cast_or_fail(value, field.kind, field.name)
            if strict
            else cast_or_null(value, field.kind)
        )

    return raw.select(*passthrough_cols, elements).select(
        *passthrough_cols,
        "list_position",
        *(cast_field(field).alias(column) for column, field in fields.items()),
    )


def element_count(parsed: Column | None = None) -> Column:
    """Count the elements in `raw_json`, reusing `parsed` if given; null if the text is not a valid JSON array."""
    return F.array_size(
        read_objects(F.col("raw_json"), {"id": "string"}) if parsed is None else parsed
    )


def load_key() -> Column:
    """Return a composite join key that identifies a load and matches even when `loaded_at` is null."""
    return F.struct("file_path", "loaded_at")


def most_recent_first() -> list[Column]:
    """Return the deduplication sort order: load time (nulls first), path and position, all descending."""
    return [F.desc_nulls_first("loaded_at"), *last_listed_first()]


def last_listed_first() -> list[Column]:
    """Return the tie-breaking sort order within a load: path, then array position, both descending."""
    return [F.desc("file_path"), F.desc("list_position")]
