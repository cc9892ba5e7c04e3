"""Full rebuild with strict casting: any failed cast rejects the entire load instead of producing a null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.casts import cast_or_null
from castmart.functions.json_text import read_objects
from castmart.operators.joins import as_lookup, union_all
from castmart.plans.star.models import FACT, TABLE_BY_FEED
from castmart.plans.star.quarantined_build import build_with_quarantine
from castmart.sources.dataset import RAW_SCHEMA, read_raw_feeds
from castmart.sources.feeds import (
    FIELDS_BY_FEED,
    Field,
    union_feeds,
    element_count,
    load_key,
)
from castmart.sources.warehouse import TableSpec, Warehouse

REFUSED_LOADS = TableSpec(
    "refused_loads",
    f"feed string, {RAW_SCHEMA}, failed_casts array<struct<list_position: int, field_name: string, raw_value: string>>",
)
_LOAD = ["feed", "file_path", "loaded_at"]


def build_strict(raw: Mapping[str, DataFrame], warehouse: Warehouse) -> bool:
    """Rebuild the star schema from valid loads and store rejected loads separately.

    Return True if no loads were rejected.
    """
    rejected_table = warehouse.table(REFUSED_LOADS)
    cast_fields = {
        feed: [
            field for field in FIELDS_BY_FEED[feed].values() if field.kind != "string"
        ]
        for feed in raw
    }
    checked = {
        feed: raw[feed].withColumn("failed_casts", _failed_casts(cast_fields[feed]))
        for feed in raw
        if cast_fields[feed]
    }
    rejected_table.replace(
        union_feeds(checked).filter("size(failed_casts) > 0").dropDuplicates(_LOAD)
    )
    rejected_keys = as_lookup(
        rejected_table.read().select("feed", load_key().alias("refused"))
    )
    is_rejected = load_key() == F.col("refused")
    accepted = {
        feed: df.join(rejected_keys, is_rejected & (F.col("feed") == feed), "left_anti")
        for feed, df in raw.items()
    }
    build_with_quarantine(accepted, warehouse)
    return rejected_keys.isEmpty()


def audit_load_admission(
    raw: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Return each load's status (`admitted` or `refused`) with its total, invalid and written record counts."""
    bad_record_count = F.size(F.array_distinct("failed_casts.list_position"))
    count_dfs = [
        union_feeds(raw).select(*_LOAD, F.lit("records"), element_count()),
        warehouse.read(REFUSED_LOADS).select(
            *_LOAD, F.lit("bad_records"), bad_record_count
        ),
    ]
    for feed, spec in TABLE_BY_FEED.items():
        lineage_cols = (
            F.lit(feed),
            "file_path",
            "snapshot_timestamp" if spec is FACT else "source_loaded_at",
        )
        count_dfs.append(
            warehouse.read(spec).groupBy(*lineage_cols, F.lit("written")).count()
        )
    metrics = ["records", "bad_records", "written"]
    return (
        union_all(df.toDF(*_LOAD, "what", "count") for df in count_dfs)
        .groupBy(*_LOAD)
        .agg(
            *(
                F.zeroifnull(
                    F.max(F.when(F.col("what") == name, F.col("count")))
                ).alias(name)
                for name in metrics
            )
        )
        .select(
            *_LOAD,
            F.expr("if(bad_records > 0, 'refused', 'admitted') as status"),
            *metrics,
        )
    )


def strict_load_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from loads with no failed casts, and return an audit report covering every load."""
    raw = read_raw_feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_strict(raw, warehouse)
    return audit_load_admission(raw, warehouse)


def _failed_casts(fields: list[Field]) -> Column:
    def check_record(record: Column, position: Column) -> Column:
        def check_cast(name: str, data_type: str) -> Column:
            cast_failed = (
                record[name].isNotNull()
                & cast_or_null(record[name], data_type).isNull()
            )
            return F.when(
                cast_failed,
                F.struct(
                    position.alias("position"), F.lit(name), record[name].alias("value")
                ),
            )

        return F.array_compact(F.array(*(check_cast(*field) for field in fields)))

    return F.flatten(
        F.transform(
            read_objects(F.col("raw_json"), {name: "string" for name, _ in fields}),
            check_record,
        )
    )
