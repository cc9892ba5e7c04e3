"""Shared DataFrame utilities for corpus operators: temporary columns, size-aware joins and Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from castmart.operators.joins import BROADCAST_LIMIT_BYTES
from castmart.runtime import staged

SLICE_BYTES = 1 << 19
BLOCK_BYTES = 1 << 21
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

SliceFunction = Callable[[pa.Array], list | pa.Array]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8(column: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def hash_128(text: Column) -> Column:
    """Return the 16-byte MD5 hash of `text`."""
    return digest_bytes(F.md5(text))


def digest_bytes(hex_digest: Column) -> Column:
    """Convert a hex digest to a compact join key, non-nullable so Spark doesn't recompute it for a null filter."""
    return F.coalesce(F.unhex(hex_digest), F.lit(b""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def pack_columns(df: DataFrame) -> DataFrame:
    """Pack all columns into a `row` struct so that columns added later can't overwrite them."""
    return df.select(F.struct("*").alias("row"))


def has_duplicates(df: DataFrame, column: str) -> bool:
    """Check whether a column contains duplicate values, treating nulls as equal."""
    return (
        not df.groupBy(F.col(column).alias("value"))
        .count()
        .where("count > 1")
        .isEmpty()
    )


def can_broadcast(df: DataFrame, row_bytes: int) -> bool:
    """Check whether a staged table fits within the broadcast limit, assuming at most `row_bytes` per row."""
    return df.count() * row_bytes <= BROADCAST_LIMIT_BYTES


def with_join_hint(df: DataFrame, row_bytes: int) -> DataFrame:
    """Hint a broadcast join if the staged table fits, otherwise a sort-merge join so Spark can split skewed keys."""
    return F.broadcast(df) if can_broadcast(df, row_bytes) else df.hint("merge")


def join_one_row_per_key(
    df: DataFrame, lookup: DataFrame, key: str, row_bytes: int
) -> DataFrame:
    """Join the staged `lookup` table to one arbitrary row of `df` per key. Rows sharing a key must be interchangeable.

    Both join strategies shuffle `df` once, after map-side deduplication.
    """
    if can_broadcast(lookup, row_bytes):
        return df.join(F.broadcast(lookup), key).dropDuplicates([key])
    return df.dropDuplicates([key]).join(lookup.hint("merge"), key)


def limit_arrow_batch_size() -> None:
    """Cap the size of Arrow batches sent to Python for the rest of the session, unless a limit is already set.

    Several copies of each batch are held off-heap, and Spark's default allows up to 64 MB of documents per batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def release_memory() -> None:
    """Return unused memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    source: Column, result_type: str, func_factory: Callable[[], SliceFunction]
) -> Column:
    """Apply an Arrow UDF to the string, binary or array column `source`. Only that column is sent to Python.

    Each task calls `func_factory` once. The returned function receives slices of about `SLICE_BYTES`,
    which bounds its memory usage, and must return one result per input value.
    """
    limit_arrow_batch_size()
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        func = func_factory()
        for batch in batches:
            yield from (
                pa.array(func(chunk), arrow_type) for chunk in iter_slices(batch)
            )
            release_memory()

    # Mark as nondeterministic so Spark doesn't re-evaluate the UDF for each filter or field access.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(source)


def map_elements(
    source: Column, result_type: str, func: Callable[[Any], Any]
) -> Column:
    """Apply `func` to each value of `source` using `map_slices`."""
    return map_slices(source, result_type, lambda: to_slice_function(func))


def to_slice_function(func: Callable[[Any], Any]) -> SliceFunction:
    """Wrap a scalar function so that it is applied to each value in a slice."""
    return lambda values: [func(value) for value in values.to_pylist()]


def pack_into_blocks(df: DataFrame, payload_column: str) -> DataFrame:
    """Pack rows into staged `items` arrays of about `BLOCK_BYTES` of `payload_column`, each with a unique `block` id.

    Blocks are built within each input partition, without a shuffle. Staging keeps them stable across task retries.
    """
    limit_arrow_batch_size()
    block_bytes = BLOCK_BYTES

    def build_block(chunks: list[pa.StructArray]) -> pa.RecordBatch:
        items = pa.concat_arrays(chunks)
        return pa.record_batch(
            [pa.ListArray.from_arrays([0, len(items)], items)], ["items"]
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            remaining = batch.to_struct_array()
            for chunk in iter_slices(batch[payload_column]):
                buffer.append(remaining[: len(chunk)])
                remaining = remaining[len(chunk) :]
                buffered_bytes = buffered_bytes + chunk.nbytes
                if buffered_bytes >= block_bytes:
                    yield build_block(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield build_block(buffer)

    blocks = df.mapInArrow(
        pack_batches, StructType().add("items", ArrayType(df.schema))
    )
    return staged(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split an Arrow array into non-empty slices of about `SLICE_BYTES` bytes (or elements, for list arrays)."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(np.append(0, lengths.fill_null(0))[:-1], dtype=np.int64)
        // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))
