"""Quarantine tables that store invalid records along with the data tests they failed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmart.functions.clock import utc_now
from castmart.functions.json_text import to_json_object
from castmart.operators.checks import has_any_null, null_column_names
from castmart.operators.merge import upsert
from castmart.sources.dataset import BY_LOAD_DATE
from castmart.sources.warehouse import TableSpec, Warehouse

_SCHEMA = """element_id string, file_path string, loaded_at timestamp_ntz, list_position int,
    failed_tests array<string>, record string, quarantined_at timestamp_ntz"""


def quarantine_spec(target: TableSpec) -> TableSpec:
    """Return the spec of the quarantine table for `target`."""
    return TableSpec(f"{target.name}_quarantine", _SCHEMA, BY_LOAD_DATE)


def build_quarantine_rows(
    elements: DataFrame, required: Sequence[str], load_time: str
) -> DataFrame:
    """Build one quarantine row for each distinct record with a null in a required column."""
    return (
        elements.filter(has_any_null(required))
        .distinct()
        .select(
            F.md5(
                to_json_object(
                    ["file_path", F.col(load_time).cast("string"), "list_position"]
                )
            ).alias("element_id"),
            "file_path",
            F.col(load_time).alias("loaded_at"),
            "list_position",
            F.transform(
                null_column_names(required),
                lambda column: F.concat(F.lit("not_null:"), column),
            ).alias("failed_tests"),
            to_json_object(elements.columns).alias("record"),
            utc_now().alias("quarantined_at"),
        )
    )


def set_aside(
    elements: DataFrame,
    required: Sequence[str],
    load_time: str,
    warehouse: Warehouse,
    target: TableSpec,
) -> None:
    """Idempotently upsert records with a null in a required column into the quarantine table for `target`."""
    upsert(
        warehouse.table(quarantine_spec(target)),
        build_quarantine_rows(elements, required, load_time),
        ["element_id"],
    )
