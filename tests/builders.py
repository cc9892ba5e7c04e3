"""Builders for small test inputs. All ids, names and text are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from castmart.sources.dataset import SCHEMAS

START = datetime(2025, 3, 9)
DAY = 24 * 60

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float | None) -> datetime | None:
    """Return the timestamp `minutes` after `START`, or None if `minutes` is None."""
    return None if minutes is None else START + timedelta(minutes=minutes)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is an input table name or a DDL string."""
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def path(feed: str, pulled: float, collector: str = "c1") -> str:
    return f"{collector}/{feed}/{feed}_{at(pulled):%Y%m%d_%H%M%S}.json"


def stream(stream_id: object, **fields: object) -> dict:
    return {
        "id": stream_id,
        "user_id": "u1",
        "game_id": "g1",
        "viewer_count": 1,
        **fields,
    }


def raw_row(
    feed: str,
    loaded: float | None,
    *elements: object,
    pulled: float | None = None,
    collector: str = "c1",
):
    """Build a raw table row. The file's pull time defaults to its load time."""
    return (
        path(feed, (loaded or 0) if pulled is None else pulled, collector),
        json.dumps(elements),
        at(loaded),
    )


def raw_frame(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return frame(spark, "raw_streams", rows)


def fact_frame(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return frame(spark, "fact_history", rows)


def user(user_id: str, name: str | None = None):
    return user_id, name and name.lower(), name, "", None, None, "2020-01-02T03:04:05Z"


def page(
    pulled: float,
    page_number: int,
    *elements: object,
    cursor: str | None = None,
    status: int | None = 200,
):
    return (
        "c1",
        at(pulled),
        page_number,
        status,
        json.dumps({"data": elements, "pagination": {"cursor": cursor}}),
    )


def snapshot_key(stream_id: str, minutes: float) -> str:
    return md5(
        f"{stream_id}{at(minutes).isoformat(' ', 'milliseconds')}".encode()
    ).hexdigest()


def fact_row(
    stream_id,
    minutes,
    viewers=1,
    user="u1",
    game="g1",
    title="title",
    language="en",
    started=0,
):
    key = snapshot_key(stream_id or f"unnamed {user}", minutes)
    return (
        key,
        stream_id,
        user,
        game,
        viewers,
        title,
        language,
        at(started),
        at(minutes),
        at(minutes + 1),
    )
