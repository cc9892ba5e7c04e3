"""Key-based upserts into warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmart.operators.joins import union_all
from castmart.runtime import run_concurrently
from castmart.sources.warehouse import BatchId, Part, Table


class MergeResult(NamedTuple):
    """The added parts containing the merged keys, and the retired parts that previously contained some of them."""

    added: list[Part]
    retired: list[Part]


class StagedWrite(NamedTuple):
    """An unpublished write and its key matches in the target table.

    `parts` lists all staged parts, `overlapping` the staged parts with a key already in the table, and
    `contested` the existing parts that contain those keys.
    """

    parts: list[Part]
    overlapping: list[Part]
    contested: list[Part]


def match_writes(
    table: Table, writes: Sequence[list[Part]], keys: Sequence[str]
) -> list[StagedWrite]:
    """Scan all partitions once for the keys of unpublished `writes`, and return one `StagedWrite` each for `upsert`.

    The writes must have disjoint keys, so that merging one doesn't change which rows another replaces.
    """
    partitioning = table.spec.partitioning
    partition = (F.expr(partitioning.expression) if partitioning else F.lit("")).alias(
        "_partition"
    )
    new_keys = union_all(
        table.read_parts(parts).select(
            *keys, F.lit(write_index).alias("_write"), partition
        )
        for write_index, parts in enumerate(writes)
    )
    matched_parts = table.parts_holding(
        new_keys, table.parts(), by=["_write", "_partition"]
    )
    staged_writes = []
    for write_index, parts in enumerate(writes):
        matches = {
            part: matched_parts.get((str(write_index), part.partition), [])
            for part in parts
        }
        staged_writes.append(
            StagedWrite(
                parts,
                [part for part in parts if matches[part]],
                sorted(set().union(*matches.values())),
            )
        )
    return staged_writes


def changed_rows(
    table: Table, rows: DataFrame, ignoring: Collection[str] = ()
) -> DataFrame:
    """Return the new or changed `rows`, using a null-safe comparison of all columns except those in `ignoring`.

    Upserting only these rows avoids rewriting unchanged parts. `rows` is read twice.
    """
    existing_rows = table.read_parts(table.parts(table.partitions_of(rows))).drop(
        *ignoring
    )
    join_conditions = [
        rows[column].eqNullSafe(existing_rows[column])
        for column in existing_rows.columns
    ]
    # Force a sort-merge join: Spark would broadcast based on size on disk, but full rows are far larger in memory.
    return rows.join(existing_rows.hint("merge"), join_conditions, "left_anti")


def upsert(
    table: Table,
    rows: DataFrame | StagedWrite,
    keys: Sequence[str],
    *,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
    withdrawn: DataFrame | None = None,
    search_all_partitions: bool = False,
    from_files: bool = False,
    batch: BatchId | None = None,
) -> MergeResult:
    """Upsert `rows`, which must have unique non-null keys, into the table in a single commit.

    The rows are computed and written once. Only existing parts with a matching key are rewritten, so
    merging only new keys is a plain append. Matching is limited to the partitions of `rows`, which is
    sufficient when the keys determine the partition; otherwise set `search_all_partitions`. By default
    the new row replaces the existing one. If given, `resolve` receives the new rows together with the
    matching existing rows and returns one row per key. Existing rows whose keys appear in `withdrawn`
    are deleted. `from_files` is passed to `Table.write`.

    Rows passed as a `StagedWrite` are already written. Their matches are recomputed only if a matched part
    has since been rewritten or `withdrawn` is given.
    """
    if table.has_taken(batch):
        return MergeResult([], [])
    staged = rows if isinstance(rows, StagedWrite) else None
    added_parts = staged.parts if staged else table.write(rows, from_files=from_files)
    new_rows = table.read_parts(added_parts)
    affected_keys = new_keys = (
        table.read_parts(staged.overlapping) if staged else new_rows
    ).select(*keys)
    partitions = {part.partition for part in added_parts}
    if withdrawn is not None and table.parts():
        affected_keys = new_keys.union(withdrawn.select(*keys))
        partitions.update(table.partitions_of(withdrawn))
    if staged and withdrawn is None and set(staged.contested).issubset(table.parts()):
        matched_parts = staged.contested
    else:
        matched_parts = table.parts_holding(
            affected_keys, table.parts(None if search_all_partitions else partitions)
        )
    carryover_parts = []
    if matched_parts:
        existing_rows = table.read_parts(matched_parts)
        matched_rows = existing_rows.join(new_keys, list(keys), "left_semi")
        carryover_parts, added_parts = run_concurrently(
            table.spark,
            lambda: table.write(
                existing_rows.join(affected_keys, list(keys), "left_anti")
            ),
            lambda: (
                table.write(resolve(new_rows.unionByName(matched_rows)))
                if resolve
                else added_parts
            ),
        )
    table.publish([*carryover_parts, *added_parts], matched_parts, batch)
    return MergeResult(added_parts, matched_parts)
