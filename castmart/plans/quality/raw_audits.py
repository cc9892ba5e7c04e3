"""Raw feed audits for data quality issues that staging handles silently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castmart.functions.casts import cast_or_null
from castmart.functions.json_text import (
    to_json_object,
    is_json,
    parse_field_maps,
    read_objects,
    get_json_type,
)
from castmart.functions.landing_paths import parse_collector, parse_feed
from castmart.operators.joins import union_all
from castmart.plans.star.models import DATA_TESTS
from castmart.plans.star.staging import SNAPSHOT_KEY, stream_elements, with_pull_time
from castmart.sources.dataset import read_raw, read_raw_feeds
from castmart.sources.feeds import STREAM_FIELDS, Field, union_feeds, flatten
from castmart.sources.warehouse import TableSpec, Warehouse

BAD_STREAM_FIELDS = TableSpec(
    "stream_fields_quarantine",
    """file_path string, loaded_at timestamp_ntz, list_position int, field_name string, problem string,
        raw_value string, element string""",
)


def find_invalid_fields(raw_streams: DataFrame) -> DataFrame:
    """Return one row per `missing` required field or `uncastable` value, with the source element as JSON."""

    def build_check(field: str, label: str, is_invalid: Column) -> Column:
        details = (
            F.lit(field).alias("field_name"),
            F.lit(label).alias("problem"),
            F.col(field).alias("raw_value"),
        )
        return F.when(is_invalid, F.struct(*details))

    required_fields = [
        STREAM_FIELDS[column].name for column in DATA_TESTS["stg_streams"].required
    ]
    checks = [
        build_check(name, "missing", F.col(name).isNull()) for name in required_fields
    ] + [
        build_check(
            name,
            "uncastable",
            F.col(name).isNotNull() & cast_or_null(F.col(name), data_type).isNull(),
        )
        for name, data_type in STREAM_FIELDS.values()
        if data_type != "string"
    ]
    raw_fields = {name: Field(name) for name, _ in STREAM_FIELDS.values()}
    # Deduplicate the small result rather than the raw rows to avoid shuffling full file payloads.
    return (
        flatten(raw_streams, raw_fields)
        .select("*", F.inline(F.array_compact(F.array(*checks))))
        .withColumn("element", to_json_object(list(raw_fields)))
        .drop(*raw_fields)
        .distinct()
    )


def find_unreadable_files(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find files with a payload that is not a JSON array, with the reason and whether another load was valid."""
    raw_json = F.col("raw_json")
    problem = (
        F.when(raw_json.isNull() | (raw_json == ""), "no_text")
        .when(~is_json(raw_json), "invalid_json")
        .when(~raw_json.rlike(r"\A\s*\["), "not_an_array")
    )
    return (
        union_feeds(raw_feeds)
        .withColumn("finding", problem)
        .groupBy("feed", "file_path")
        .agg(
            F.min("finding").alias("problem"),
            F.count("finding").alias("unreadable_rows"),
            (F.count("finding") < F.count("*")).alias("is_recovered"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("unreadable_rows") > 0)
    )


def find_duplicate_streams(raw_streams: DataFrame) -> DataFrame:
    """The streams that occur more than once in a snapshot, and how far their viewer counts differ."""
    return (
        stream_elements(raw_streams, ["viewer_count"])
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("file_path").alias("files"),
            F.min("viewer_count").alias("min_viewers"),
            F.max("viewer_count").alias("max_viewers"),
        )
        .filter(F.col("copies") > 1)
    )


def profile_payload_fields(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the frequency and first and last load time of each top-level field and JSON type, per feed."""
    objects = union_feeds(raw_feeds).select(
        "feed",
        "loaded_at",
        F.explode(parse_field_maps(F.col("raw_json"))).alias("object"),
    )
    objects = objects.withColumn("last_first", F.reverse(F.map_keys("object")))
    # If an object has duplicate keys, count only the last occurrence.
    is_last_occurrence = F.expr(
        "place + array_position(last_first, field_name) = size(last_first)"
    )
    loaded_at = F.when(is_last_occurrence, F.col("loaded_at"))
    # Count each object once: at its first field, or at the null row posexplode_outer emits for an empty object.
    field_stats = (
        objects.select(
            "*", F.posexplode_outer("object").alias("place", "field_name", "value")
        )
        .groupBy("feed", "field_name", get_json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count_if(is_last_occurrence).alias("records"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("objects"),
            F.min(loaded_at).alias("first_loaded_at"),
            F.max(loaded_at).alias("last_loaded_at"),
        )
    )
    share = F.col("records") / F.sum("objects").over(Window.partitionBy("feed"))
    return field_stats.select(
        "feed",
        "field_name",
        "json_type",
        "records",
        share.alias("share"),
        "first_loaded_at",
        "last_loaded_at",
    ).filter(F.col("records") > 0)


def check_lookup_coverage(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the user and game ids referenced by each pull's streams, and those missing from its lookup files."""

    def explode_feed(feed: str, *fields: str) -> DataFrame:
        path = F.col("file_path")
        files = with_pull_time(raw_feeds[feed].filter(parse_feed(path) == feed))
        records = read_objects(F.col("raw_json"), dict.fromkeys(fields, "string"))
        return files.withColumn("collector", parse_collector(path)).select(
            *pull_keys, F.inline_outer(records)
        )

    pull_keys = ["collector", "pulled_at"]
    referenced_ids = (
        explode_feed("streams", "user_id", "game_id")
        .select(
            *pull_keys,
            F.col("user_id").alias("users"),
            F.nullif("game_id", F.lit("")).alias("games"),
        )
        .unpivot(pull_keys, ["users", "games"], "feed", "id")
        .withColumn("is_mention", F.lit(True))
    )
    lookup_dfs = [
        explode_feed(feed, "id").withColumns(
            {"feed": F.lit(feed), "is_mention": F.lit(False)}
        )
        for feed in ("users", "games")
    ]
    id_coverage = (
        union_all([referenced_ids, *lookup_dfs])
        .groupBy(*pull_keys, "feed", "id")
        .agg(
            F.bool_or("is_mention").alias("is_mentioned"),
            F.bool_and("is_mention").alias("is_missing"),
        )
        .filter("is_mentioned")
    )
    count_exprs = []
    for feed in ("users", "games"):
        is_referenced = (F.col("feed") == feed) & F.col("id").isNotNull()
        count_exprs += [
            F.count_if(is_referenced).alias(f"{feed}_mentioned"),
            F.count_if(is_referenced & F.col("is_missing")).alias(f"{feed}_missing"),
        ]
    return id_coverage.groupBy(*pull_keys).agg(*count_exprs)


def bad_stream_fields(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Quarantine the stream elements with missing or uncastable fields, and list each problem."""
    quarantine = (target or Warehouse.scratch(spark)).table(BAD_STREAM_FIELDS)
    quarantine.replace(find_invalid_fields(read_raw(spark, data_dir, "streams")))
    return quarantine.read().drop("element")


def repeated_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stream records that staging deduplicates, with the range of their viewer counts."""
    return find_duplicate_streams(read_raw(spark, data_dir, "streams"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in each feed to detect schema drift that fixed schemas hide."""
    return profile_payload_fields(read_raw_feeds(spark, data_dir))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pull's users and games files cover the ids in its streams file."""
    return check_lookup_coverage(read_raw_feeds(spark, data_dir))


def unreadable_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loaded files that staging cannot parse, so that they can be fetched again."""
    return find_unreadable_files(read_raw_feeds(spark, data_dir))
