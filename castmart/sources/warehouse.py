"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job would leave a partial table. Instead,
each change is written to a new folder and committed by a small version file listing the active folders:

    TABLE/data/write_id=.../snapshot_date=2025-03-03/part-*.parquet
    TABLE/versions/0000000007.json
    TABLE/recent_version

A table supports one writer at a time. Nothing is ever deleted, so concurrent readers are unaffected.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castmart.runtime import aggregate_value, scratch_folder
from castmart.sources.folders import Folder, escape_glob_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""
_VERSION_HINT = "recent_version"
RETAINED_VERSIONS = 200
# By default Spark packs at most this many files into a task, so an already partitioned source stays within the limit.
_FILES_PER_TASK = 32


class Partitioning(NamedTuple):
    """A partition column (date, boolean or simple string) and the SQL expression that derives it.

    If `many_values` is set, rows are shuffled before writing to avoid one file per task in every partition.
    """

    column: str
    kind: str
    expression: str
    many_values: bool = False

    @classmethod
    def by_day(cls, column: str, timestamp_col: str) -> Partitioning:
        """Partition by the calendar date of `timestamp_col`."""
        return cls(column, "date", f"cast({timestamp_col} as date)", many_values=True)


class DedupRule(NamedTuple):
    """A merge-on-read rule that makes appends act as upserts: keep the first row per `key` in SQL `order`.

    Keys must be unique within each write. Compaction merges the writes into one.
    """

    key: str
    order: str


class TableSpec(NamedTuple):
    """A table's name, DDL schema, partitioning and read-time deduplication rule."""

    name: str
    schema: str
    partitioning: Partitioning | None = None
    winner: DedupRule | None = None


class Part(NamedTuple):
    """A data folder holding one write's output for one partition, whose value is stored as a string."""

    write_id: str
    partition: str


class BatchId(NamedTuple):
    """An idempotency key for a commit: the writer's name and a monotonically increasing batch number."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Version:
    """The contents of a version file: the active parts and each writer's last committed batch."""

    spec: TableSpec
    number: int = 0
    parts: list[Part] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    @staticmethod
    def file(number: int) -> str:
        return f"versions/{number:010}.json"

    @classmethod
    def read(cls, folder: Folder, number: int) -> _Version | None:
        if not folder.exists(cls.file(number)):
            return None
        metadata = json.loads(folder.read_text(cls.file(number)))
        name, schema, partitioning, dedup_rule = TableSpec(*metadata["spec"])
        spec = TableSpec(
            name,
            schema,
            partitioning and Partitioning(*partitioning),
            dedup_rule and DedupRule(*dedup_rule),
        )
        return cls(
            spec,
            number,
            [Part(*part) for part in metadata["parts"]],
            metadata["batches"],
        )

    @classmethod
    def latest(cls, folder: Folder) -> _Version | None:
        """Find the latest version by probing from the hint; list all versions only if it is missing or corrupt."""
        if not folder.exists("versions"):
            return None
        try:
            number = int(folder.read_text(_VERSION_HINT))
        except (Py4JJavaError, ValueError):
            number = int(
                max(folder.names("versions"), default="0").removesuffix(".json")
            )
        while folder.exists(cls.file(number + 1)):
            number += 1
        return cls.read(folder, number)


class Table:
    """A snapshot of a table as of when it was opened, plus changes committed through this instance.

    A table that doesn't exist yet is empty. Committing raises `FileExistsError` if another writer has
    changed the table in the meantime, because the change was computed from a stale snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(spec.schema)
        }
        self._version = _Version.latest(self._folder) or _Version(spec)

    def version(self) -> int:
        """Return the version number, which equals the number of commits."""
        return self._version.number

    def has_taken(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, is already committed."""
        return batch is not None and self.last_batch(batch.writer) >= batch.number

    def last_batch(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self._version.batches.get(writer, -1)

    def partitions(self) -> list[str]:
        """Return the table's partition values in lexicographic order, without scanning data."""
        return sorted({part.partition for part in self._version.parts})

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return [partition for (partition,) in self._distinct_places(df)]

    def parts(self, partitions: Collection[str] | None = None) -> list[Part]:
        """Return the active parts, optionally restricted to `partitions`."""
        return [
            part
            for part in self._version.parts
            if partitions is None or part.partition in partitions
        ]

    def parts_at(self, version: int) -> list[Part]:
        """Return the parts of an earlier version, or an empty list if that version doesn't exist."""
        snapshot = _Version.read(self._folder, version)
        return snapshot.parts if snapshot else []

    def parts_holding(
        self, keys: DataFrame, candidate_parts: Collection[Part], by: Sequence[str] = ()
    ) -> list[Part] | dict[tuple[str, ...], list[Part]]:
        """Find the parts containing a row that matches a row of `keys` on all key columns.

        Only 64-bit key hashes are shuffled, so collisions may cause false positives but never false negatives.
        To look up several groups of distinct keys in one scan, pass `by` columns that are not in the table.
        The result then maps each group with matches to its parts, with group values formatted like partition values.
        """
        if not candidate_parts:
            return {} if by else []
        key_cols = [name for name in keys.columns if name not in by]
        key_hash = F.xxhash64(
            *(F.col(name).cast(self._stored_types()[name]) for name in key_cols)
        )
        # Without the explode, Spark would push the join below the projection and shuffle the full keys.
        hashed_df = self._scan(candidate_parts).withColumn(
            "_key_hash", F.explode(F.array(key_hash))
        )
        lookup_hashes = keys.dropna(subset=key_cols).select(
            key_hash.alias("_key_hash"), *by
        )
        matches = hashed_df.join(
            lookup_hashes, "_key_hash", "inner" if by else "left_semi"
        )
        if not by:
            return [Part(*row) for row in self._distinct_places(matches, "write_id")]
        group_exprs = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in by
        }
        parts_by_group = {}
        for *group, write_id, partition in self._distinct_places(
            matches.withColumns(group_exprs), *by, "write_id"
        ):
            parts_by_group.setdefault(tuple(group), []).append(
                Part(write_id, partition)
            )
        return parts_by_group

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions, including the partition column to allow partition pruning."""
        parts = self.parts(partitions)
        dedup_rule = self.spec.winner
        df = self._scan(parts)
        if dedup_rule and len(parts) > 1:
            row_number = F.expr(
                f"row_number() over (partition by {dedup_rule.key} order by {dedup_rule.order})"
            )
            df = df.withColumn("_place", row_number).filter("_place = 1")
        return df.selectExpr(*self._stored_types())

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows in `df` belong to."""
        return self.read(self.partitions_of(df) if self.parts() else ())

    def read_parts(self, parts: Collection[Part]) -> DataFrame:
        """Read the declared columns from the given parts, whether active, uncommitted or superseded."""
        return self._scan(parts).selectExpr(*self._types)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append `df` to the table."""
        self.replace(df, (), batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Atomically remove `partitions` (all by default) and add `df`, whose rows may belong to any partition."""
        if not self.has_taken(batch):
            self.publish(self.write(df), self.parts(partitions), batch)

    def write(self, df: DataFrame, *, from_files: bool = False) -> list[Part]:
        """Write the declared columns of `df` to new parts, which are invisible to readers until committed.

        Set `from_files` if `df` is read directly from files and is therefore cheap to scan first. The shuffle
        is then skipped if each task holds only a few partition values.
        """
        write_id = f"w{uuid.uuid4().hex}"
        folder = f"data/write_id={write_id}"
        df = df.selectExpr(
            *(
                f"cast({name} as {data_type}) as {name}"
                for name, data_type in self._types.items()
            )
        )
        if not self.spec.partitioning:
            df.write.parquet(f"{self._folder.path}/{folder}")
            return [Part(write_id, _UNPARTITIONED)]
        column, _, expression, high_cardinality = self.spec.partitioning
        df = df.withColumn(column, F.expr(expression))
        if high_cardinality and not (
            from_files and _max_distinct_values_per_task(df, column) <= _FILES_PER_TASK
        ):
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            df = df.hint("rebalance", column)
        df.write.partitionBy(column).parquet(f"{self._folder.path}/{folder}")
        return [
            Part(write_id, name.partition("=")[2])
            for name in self._folder.names(folder)
        ]

    def publish(
        self,
        added: Collection[Part],
        removed: Collection[Part] = (),
        batch: BatchId | None = None,
    ) -> None:
        """Atomically commit the added and removed parts, unless `batch` is already committed."""
        if self.has_taken(batch):
            return
        parts = sorted({*self._version.parts, *added}.difference(removed))
        batches = self._version.batches | (
            {batch.writer: batch.number} if batch else {}
        )
        version = _Version(self.spec, self._version.number + 1, parts, batches)
        self._folder.publish_text(
            version.file(version.number), json.dumps(asdict(version))
        )
        self._folder.write_text(_VERSION_HINT, str(version.number))
        self._version = version

    def compact(self) -> None:
        """Rewrite partitions that repeated appends have fragmented into multiple parts."""
        part_counts = Counter(part.partition for part in self.parts())
        fragmented_partitions = {
            partition for partition, count in part_counts.items() if count > 1
        }
        if fragmented_partitions:
            self.replace(self.read(fragmented_partitions), fragmented_partitions)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded parts and orphaned writes, for a retention policy to expire."""
        active_folders = {self._part_folder(part) for part in self.parts()}
        folders = [f"data/{write_dir}" for write_dir in self._folder.names("data")]
        if self.spec.partitioning:
            folders = [
                f"{write_dir}/{name}"
                for write_dir in folders
                for name in self._folder.names(write_dir)
            ]
        return [
            f"{self._folder.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def old_versions(self, kept: int = RETAINED_VERSIONS) -> list[str]:
        """List the version files eligible for expiry: all but the latest `kept`."""
        return [
            f"{self._folder.path}/versions/{name}"
            for name in self._folder.names("versions")[:-kept]
        ]

    def _stored_types(self) -> dict[str, str]:
        partitioning = self.spec.partitioning
        return self._types | (
            {partitioning.column: partitioning.kind} if partitioning else {}
        )

    def _part_folder(self, part: Part) -> str:
        partitioning = self.spec.partitioning
        return f"data/write_id={part.write_id}" + (
            f"/{partitioning.column}={part.partition}" if partitioning else ""
        )

    def _scan(self, parts: Collection[Part]) -> DataFrame:
        columns = (self._stored_types() | {"write_id": "string"}).items()
        if not parts:
            null_exprs = (
                f"cast(null as {data_type}) as {name}" for name, data_type in columns
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return (
            self.spark.read.schema(
                ", ".join(f"{name} {data_type}" for name, data_type in columns)
            )
            .option("basePath", f"{self._folder.path}/data")
            .parquet(
                *(
                    escape_glob_path(f"{self._folder.path}/{self._part_folder(part)}")
                    for part in parts
                )
            )
        )

    def _distinct_places(self, df: DataFrame, *columns: str) -> list[tuple[str, ...]]:
        """Collect the distinct combinations of `columns` and partition value, bounded by the number of folders."""
        value = (
            F.expr(self.spec.partitioning.expression)
            if self.spec.partitioning
            else F.lit(_UNPARTITIONED)
        )
        distinct_df = df.select(*columns, value.alias("value")).distinct()
        return distinct_df.select(
            *columns, F.coalesce(F.col("value").cast("string"), F.lit(_NULL_PARTITION))
        ).collect()


def _max_distinct_values_per_task(df: DataFrame, column: str) -> int:
    task_values = df.select(F.spark_partition_id().alias("_task"), column).distinct()
    return aggregate_value(task_values.groupBy("_task").count(), F.max("count")) or 0


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Open the table described by `spec`, whether or not it exists yet."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(spec).read()

    def find(self, name: str) -> Table | None:
        """Open a table by name with its last committed schema and partitioning, or return None if it doesn't exist."""
        version = _Version.latest(Folder(self.spark, f"{self.root}/{name}"))
        return version and self.table(version.spec)

    def tables(self) -> list[Table]:
        """List all existing tables."""
        return list(
            filter(None, map(self.find, Folder(self.spark, self.root).names(".")))
        )
