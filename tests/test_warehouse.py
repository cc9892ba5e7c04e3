"""Tests that table commits are atomic and merges rewrite only the affected parts."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from castmart.operators.merge import changed_rows, match_writes, upsert
from castmart.operators.ranking import keep_first
from castmart.sources.folders import Folder
from castmart.sources.warehouse import BatchId, Partitioning, TableSpec, Warehouse
from tests.builders import DAY, at, frame
from tests.support import assert_rows

SCHEMA = "id string, time timestamp_ntz, value bigint"
DAY_PARTITIONED_SPEC = TableSpec("readings", SCHEMA, Partitioning.by_day("day", "time"))
UNPARTITIONED_SPEC = TableSpec("readings", SCHEMA)
parametrize_table_specs = pytest.mark.parametrize(
    "spec", [DAY_PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=["by day", "flat"]
)


@pytest.fixture
def readings(spark):
    return lambda *rows: frame(
        spark, SCHEMA, [(row_id, at(minutes), value) for row_id, minutes, value in rows]
    )


@parametrize_table_specs
def test_table_is_empty_with_same_schema_before_and_after_empty_write(
    warehouse, readings, spec
):
    before_df = warehouse.read(spec)
    assert warehouse.find(spec.name) is None
    warehouse.table(spec).replace(readings())
    after_df = warehouse.find(spec.name).read()
    assert (
        before_df.dtypes == after_df.dtypes
        and before_df.collect() == after_df.collect() == []
    )


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    warehouse, readings
):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.append(readings(("a", 0, 1), ("b", DAY, 1), ("c", None, 1)))
    snapshot_df = table.read()
    replacement_df = readings(("d", DAY, 2), ("e", None, 2))
    table.replace(replacement_df, table.partitions_of(replacement_df))
    assert_rows(warehouse.read(DAY_PARTITIONED_SPEC), "id", "ade")
    assert_rows(table.read(["2025-03-10"]), "id", "d")
    assert_rows(snapshot_df, "id", "abc")


@parametrize_table_specs
def test_failed_or_interrupted_write_leaves_table_unchanged(
    warehouse, readings, stopped_at, spec
):
    warehouse.table(spec).replace(readings(("a", 0, 1)))
    with pytest.raises(Exception, match="lost task"):
        warehouse.table(spec).replace(
            readings(("b", 0, 1)).withColumn("value", F.raise_error("lost task"))
        )
    with stopped_at(spec.name):
        upsert(warehouse.table(spec), readings(("a", 0, 2), ("c", DAY, 2)), ["id"])
    assert_rows(warehouse.read(spec), "id value", [("a", 1)])


def test_batch_writes_are_idempotent_per_writer(warehouse, readings):
    for row_id, batch in zip(
        "abcd",
        [BatchId("one", 1), BatchId("one", 1), BatchId("one", 0), BatchId("other", 0)],
    ):
        warehouse.table(DAY_PARTITIONED_SPEC).append(readings((row_id, 0, 1)), batch)
    upsert(
        warehouse.table(DAY_PARTITIONED_SPEC),
        readings(("e", 0, 1)),
        ["id"],
        batch=BatchId("other", 0),
    )
    assert_rows(warehouse.read(DAY_PARTITIONED_SPEC), "id", "ad")


def test_stale_writer_fails_on_commit_conflict(warehouse, readings):
    stale_writer = warehouse.table(UNPARTITIONED_SPEC)
    concurrent_writer = warehouse.table(UNPARTITIONED_SPEC)
    concurrent_writer.append(readings(("a", 0, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(readings(("b", 0, 1)))
    assert_rows(warehouse.read(UNPARTITIONED_SPEC), "id", "a")


@parametrize_table_specs
def test_compaction_preserves_rows_and_deletes_no_files(warehouse, readings, spec):
    table = warehouse.table(spec)
    table.append(readings(("a", 0, 1), ("b", DAY, 1)))
    table.append(readings(("c", DAY, 1)))
    table.compact()
    assert_rows(table.read(), "id", "abc")
    assert len(table.parts()) == len(table.partitions())
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2 and all(
        any(Path(folder).glob("*.parquet")) for folder in unused_folders
    )
    assert not any(
        folder in file
        for folder in unused_folders
        for file in table.read().inputFiles()
    )


@parametrize_table_specs
def test_upsert_rewrites_only_parts_with_matching_keys(warehouse, readings, spec):
    table = warehouse.table(spec)
    first_commit = upsert(table, readings(("a", 0, 1), ("b", 0, 1)), ["id"])
    second_commit = upsert(table, readings(("c", 15, 1), ("d", DAY, 1)), ["id"])
    third_commit = upsert(table, readings(("a", 0, None), ("e", DAY, 2)), ["id"])
    assert second_commit.retired == [] and third_commit.retired == first_commit.added
    assert_rows(
        warehouse.read(spec),
        "id value",
        [("a", None), ("b", 1), ("c", 1), ("d", 1), ("e", 2)],
    )


@parametrize_table_specs
def test_upsert_conflict_resolver_can_keep_existing_row(warehouse, readings, spec):
    keep_max_value = partial(keep_first, keys=["id"], order=[F.desc("value")])
    warehouse.table(spec).append(readings(("a", 0, 5), ("b", None, 5), ("c", 0, 5)))
    upsert(
        warehouse.table(spec),
        readings(("a", 0, 1), ("b", None, 9), ("d", DAY, 1)),
        ["id"],
        resolve=keep_max_value,
    )
    assert_rows(
        warehouse.read(spec), "id value", [("a", 5), ("b", 9), ("c", 5), ("d", 1)]
    )


def test_upsert_can_move_a_key_to_another_partition(warehouse, readings):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.append(readings(("a", 0, 1)))
    upsert(table, readings(("a", DAY, 2)), ["id"], search_all_partitions=True)
    assert_rows(table.read(), "id value", [("a", 2)])
    assert table.partitions() == ["2025-03-10"]


@parametrize_table_specs
def test_multiple_merges_share_one_key_lookup(warehouse, readings, searches, spec):
    table = warehouse.table(spec)
    table.append(readings(("a", 0, 1), ("b", 0, 1)))
    table.append(readings(("c", None, 1), (None, None, 1)))
    change_dfs = (
        readings(("a", None, 2), ("d", DAY, 2)),
        readings(),
        readings(("c", DAY, 3)),
    )
    for staged_write in match_writes(
        table, [table.write(df) for df in change_dfs], ["id"]
    ):
        upsert(table, staged_write, ["id"], search_all_partitions=True)
    assert len(searches) == 1
    assert_rows(
        table.read(), "id value", [("a", 2), ("b", 1), ("c", 3), ("d", 2), (None, 1)]
    )


@parametrize_table_specs
def test_changed_rows_is_case_sensitive_and_null_safe(warehouse, readings, spec):
    table = warehouse.table(spec)
    source_df = readings(
        ("a", 0, None), ("b", 0, 0), ("C", 0, 1), ("d", None, 1), ("e", DAY, 1)
    )
    assert_rows(changed_rows(table, source_df), "id", "abCde")
    table.append(
        readings(
            ("a", 0, None), ("b", 0, None), ("c", 0, 1), ("d", None, 1), ("e", 0, 1)
        )
    )
    assert_rows(changed_rows(table, source_df), "id", "bCe")
    assert_rows(changed_rows(table, source_df, ignoring=["value"]), "id", "Ce")


def test_key_lookup_matches_across_integer_types_and_ignores_null_keys(
    spark, warehouse, readings
):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.append(readings(("a", 0, 1), ("b", DAY, None)))
    for dtype in ("int", "bigint"):
        keys_df = spark.sql(
            f"select id, cast(value as {dtype}) as value from values ('a', 1), ('b', null) as t(id, value)"
        )
        assert table.parts_holding(keys_df, table.parts()) == table.parts(
            ["2025-03-09"]
        )


@parametrize_table_specs
def test_round_trip_with_glob_characters_in_root_path(spark, tmp_path, readings, spec):
    warehouse = Warehouse(spark, str(tmp_path / "w[1] {a,b}*?"))
    warehouse.table(spec).append(readings(("a", 0, 1), ("b", DAY, 1)))
    assert_rows(warehouse.read(spec), "id", "ab")


def test_table_opens_without_listing_versions_and_reports_versions_to_expire(
    warehouse, monkeypatch
):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table_folder = Folder(
        warehouse.spark, f"{warehouse.root}/{UNPARTITIONED_SPEC.name}"
    )
    for _ in range(5):
        table.publish([])
    table_folder.write_text("recent_version", "")
    assert warehouse.table(UNPARTITIONED_SPEC).version() == 5
    assert [Path(file).name for file in table.old_versions(kept=3)] == [
        "0000000001.json",
        "0000000002.json",
    ]
    table_folder.write_text("recent_version", "3")
    monkeypatch.delattr(Folder, "names")
    assert warehouse.table(UNPARTITIONED_SPEC).version() == 5
