"""Erase closed accounts from the fact table and the raw JSON payloads, so that a rebuild can't restore them.

An account is closed if it is missing from the user directory. Only parts containing closed accounts are rewritten, and
each table is updated atomically, so a rerun completes an interrupted erasure. The old rows remain in retired parts,
the landing folder, the quarantines and the fact table's feed until those are expired.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import date_of
from castmart.functions.numbers import sum_or_zero
from castmart.operators.joins import as_lookup, union_all
from castmart.plans.ingest.loading import RAW_TABLES
from castmart.plans.star.dimensions import rebuild_dimension
from castmart.plans.star.fact import adopt_fact
from castmart.plans.star.models import DIM_STREAMERS, FACT
from castmart.plans.star.staging import stage_users
from castmart.runtime import run_concurrently, materialize, register_pickle_by_value
from castmart.sources.dataset import read_fact, read_table
from castmart.sources.feeds import Field, flatten, load_key
from castmart.sources.warehouse import BatchId, Part, Table, TableSpec, Warehouse

register_pickle_by_value(__name__)

_ACCOUNT_FIELDS = {"streams": Field("user_id"), "users": Field("id")}
_ELEMENT_PREFIX_PATTERN = re.compile(r"\s*[\[,]\s*(?=[^\s\]])")
_COUNT_COLUMNS = [
    "erased_records",
    "kept_records",
    "erased_accounts",
    "changed_rows",
    "unchecked_rows",
]


def erasure_log_spec(table: TableSpec) -> TableSpec:
    """Return the spec of a table's audit log, which records each erasure's counts by date."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return TableSpec(
        f"{table.name}_erasures", f"source_table string, record_date date, {counts_ddl}"
    )


def unchecked_rows_spec(table: TableSpec) -> TableSpec:
    """Return the spec of the table listing raw rows that aren't JSON arrays and need manual review."""
    return TableSpec(
        f"{table.name}_unchecked", "file_path string, loaded_at timestamp_ntz"
    )


def erase_closed_accounts(user_directory: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Erase closed accounts, rebuild the streamer dimension, and return this run's counts per table and date."""
    open_accounts = as_lookup(
        user_directory.select(F.col("user_id").alias("account")).distinct()
    )
    reports = run_concurrently(
        warehouse.spark,
        partial(_erase_from_fact, open_accounts, warehouse),
        *(
            partial(_erase_from_raw, feed, open_accounts, warehouse)
            for feed in _ACCOUNT_FIELDS
        ),
    )
    rebuild_dimension(
        stage_users(warehouse.read(RAW_TABLES["users"])), warehouse.table(DIM_STREAMERS)
    )
    return union_all(reports)


def remove_json_elements(array_text: str, positions: Collection[int]) -> str:
    """Remove the elements at `positions` from a valid JSON array, preserving the other elements verbatim."""
    decoder, elements, end = json.JSONDecoder(), [], 0
    while prefix := _ELEMENT_PREFIX_PATTERN.match(array_text, end):
        _, end = decoder.raw_decode(array_text, prefix.end())
        elements.append(array_text[prefix.end() : end])
    return f"[{','.join(element for index, element in enumerate(elements) if index not in positions)}]"


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from copies of the fact, raw streams and raw users tables, and return the report."""
    warehouse = Warehouse.scratch(spark)
    raw_tables = [warehouse.table(RAW_TABLES[feed]) for feed in _ACCOUNT_FIELDS]
    run_concurrently(
        spark,
        partial(adopt_fact, read_fact(spark, data_dir), warehouse),
        *(
            partial(table.replace, read_table(spark, data_dir, table.spec.name))
            for table in raw_tables
        ),
    )
    report = erase_closed_accounts(
        read_table(spark, data_dir, "user_directory"), warehouse
    )
    return report.replace(FACT.name, "fact_history", "source_table")


def _filter_closed_accounts(records: DataFrame, open_accounts: DataFrame) -> DataFrame:
    return records.dropna(subset="account").join(open_accounts, "account", "left_anti")


def _erase_from_fact(open_accounts: DataFrame, warehouse: Warehouse) -> DataFrame:
    fact = warehouse.table(FACT)
    account = F.col("user_id").alias("account")
    daily_counts = materialize(
        fact.read()
        .groupBy(date_of("snapshot_timestamp").alias("record_date"), account)
        .count()
    )
    to_erase = materialize(_filter_closed_accounts(daily_counts, open_accounts))
    erased_count = sum_or_zero("erased")
    closed_ids = as_lookup(
        to_erase.select(F.col("account").alias("user_id")).distinct()
    )
    report = (
        daily_counts.unionByName(
            to_erase.withColumnRenamed("count", "erased"), allowMissingColumns=True
        )
        .groupBy("record_date")
        .agg(
            erased_count,
            sum_or_zero("count") - erased_count,
            F.count("erased"),
            erased_count,
            F.lit(0),
        )
    )
    retired = _parts_to_rewrite(
        fact,
        to_erase.withColumnRenamed("record_date", "snapshot_timestamp"),
        closed_ids,
    )
    added = fact.write(
        fact.read_parts(retired).join(closed_ids, "user_id", "left_anti")
    )
    report = _log_and_publish(report, fact, added, retired, warehouse)
    # If no part was rewritten, reuse `to_erase`: it came from the same check on the same files.
    _verify_erasure(
        fact,
        (
            _filter_closed_accounts(fact.read().select(account), open_accounts)
            if retired
            else to_erase
        ),
    )
    return report


def _erase_from_raw(
    feed: str, open_accounts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    def find_closed_records() -> DataFrame:
        return _filter_closed_accounts(
            flatten(raw.read(), {"account": _ACCOUNT_FIELDS[feed]}), open_accounts
        )

    def with_positions(rows: DataFrame) -> DataFrame:
        return rows.join(positions, load_key() == F.col("load"), "left")

    raw = warehouse.table(RAW_TABLES[feed])
    to_erase, sizes = _find_closed_records_and_sizes(
        raw.read(), _ACCOUNT_FIELDS[feed], open_accounts
    )
    positions = as_lookup(
        to_erase.groupBy(load_key().alias("load")).agg(
            F.collect_set("list_position").alias("erased")
        )
    )
    erased_count = sum_or_zero(F.array_size("erased"))
    row_counts = F.count("erased"), F.count_if("is_unchecked")
    report = (
        with_positions(sizes)
        .unionByName(to_erase, allowMissingColumns=True)
        .groupBy("load_date")
        .agg(
            erased_count,
            sum_or_zero("list_size") - erased_count,
            F.count_distinct("account"),
            *row_counts,
        )
    )
    warehouse.table(unchecked_rows_spec(raw.spec)).replace(sizes.filter("is_unchecked"))
    retired = _parts_to_rewrite(raw, to_erase, positions.select("load.file_path"))
    redacted = F.arrow_udf(_remove_json_elements_batch, "string")(
        F.when(F.col("erased").isNotNull(), F.col("raw_json")), "erased"
    )
    added = raw.write(
        with_positions(raw.read_parts(retired)).withColumn(
            "raw_json", F.coalesce(redacted, "raw_json")
        )
    )
    report = _log_and_publish(report, raw, added, retired, warehouse)
    _verify_erasure(raw, find_closed_records() if retired else to_erase)
    return report


def _find_closed_records_and_sizes(
    raw: DataFrame, field: Field, open_accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the closed accounts' elements, and each raw row with its `list_size` and `is_unchecked`."""
    has_account = F.col("account").isNotNull()
    is_closed = has_account & F.col("open_account").isNull()
    is_first_in_row = F.col("list_position").isNull() | (F.col("list_position") == 0)
    parsed = materialize(
        flatten(
            raw.withColumn("has_text", F.col("raw_json").isNotNull()),
            {"account": field},
            counted=True,
        )
        .filter(has_account | is_first_in_row)
        .join(
            open_accounts.toDF("open_account"),
            F.col("account") == F.col("open_account"),
            "left",
        )
        .filter(is_closed | is_first_in_row)
    )
    load_columns = raw.drop("raw_json").columns
    is_unchecked = F.col("has_text") & F.col("list_size").isNull()
    return (
        parsed.filter(is_closed).select(*load_columns, "list_position", "account"),
        parsed.filter(is_first_in_row).select(
            *load_columns, "list_size", is_unchecked.alias("is_unchecked")
        ),
    )


def _parts_to_rewrite(table: Table, to_erase: DataFrame, keys: DataFrame) -> list[Part]:
    """Return the parts containing the `to_erase` records. Only partitions with several parts are scanned for `keys`."""
    parts = table.parts(set(table.partitions_of(to_erase)))
    part_counts = Counter(part.partition for part in parts)
    known_matches = [part for part in parts if part_counts[part.partition] == 1]
    return known_matches + table.parts_holding(
        keys, set(parts).difference(known_matches)
    )


def _remove_json_elements_batch(texts: pa.Array, positions: pa.Array) -> pa.Array:
    # Spark would reserialize the remaining elements and lose precision on long numbers.
    rows = zip(texts.to_pylist(), positions.to_pylist())
    return pa.array(
        [text and remove_json_elements(text, set(indices)) for text, indices in rows],
        pa.string(),
    )


def _log_and_publish(
    report: DataFrame,
    table: Table,
    added: list[Part],
    retired: list[Part],
    warehouse: Warehouse,
) -> DataFrame:
    """Log the date and `_COUNT_COLUMNS` from `report` once per table version, then publish the table changes."""
    log = warehouse.table(erasure_log_spec(table.spec))
    log_parts = log.write(
        report.toDF("record_date", *_COUNT_COLUMNS).withColumn(
            "source_table", F.lit(table.spec.name)
        )
    )
    log.publish(log_parts, batch=BatchId("erasure", table.version()))
    table.publish(added, retired)
    return log.read_parts(log_parts)


def _verify_erasure(table: Table, closed_records: DataFrame) -> None:
    if not closed_records.isEmpty():
        raise RuntimeError(f"{table.spec.name} still holds records of closed accounts")
