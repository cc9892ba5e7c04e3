"""Write, list and read landing area files from Spark tasks.

Spark's file writers can't control file names. Its file readers skip empty files and names that
start with `_` or `.`, and can't filter files with a join before opening them. The landing area needs
all of these capabilities, so its file operations run inside tasks using Arrow's file systems.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.clock import to_utc_ntz
from castmart.runtime import materialize, register_pickle_by_value
from castmart.sources.folders import Folder, file_stream_reader, escape_glob_path

register_pickle_by_value(__name__)

_Batches = Iterator[pa.RecordBatch]
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "landed_at": pa.timestamp("us"),
        "file_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_FILES_PER_BATCH = 32

# Escapes for path segments that would be normalized away or traverse outside the landing folder.
_SEGMENT_ESCAPES = {"": "%00", ".": "%2E", "..": "%2E%2E"}
_SEGMENT_UNESCAPES = {
    escaped: original for original, escaped in _SEGMENT_ESCAPES.items()
}
# Appended to the stored name of a file whose path is also a folder, which object stores allow.
_FOLDER_COLLISION_SUFFIX = "%00"


def escape_folder_collisions(files: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Add a suffix to file paths that collide with a folder in `all_paths`, so a file system can store both.

    The files are still listed and read by their original paths.
    """
    parents_expr = "transform(sequence(0, size(split(file_path, '/')) - 1), n -> substring_index(file_path, '/', n))"
    folders = all_paths.selectExpr(
        f"explode({parents_expr}) as file_path",
        f"'{_FOLDER_COLLISION_SUFFIX}' as ending",
    ).distinct()
    stored_path = F.concat_ws("", "file_path", "ending")
    return (
        files.join(folders, "file_path", "left")
        .withColumn("file_path", stored_path)
        .drop("ending")
    )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's `content` to its `file_path` under `root`, overwriting existing files.

    Each file is written atomically, so task retries are safe. All files are written eagerly,
    and the input rows are returned without `content`.
    """
    writer = partial(_write, Folder(files.sparkSession, root).uri)
    return materialize(files.mapInArrow(writer, files.drop("content").schema))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return `file_path`, `landed_at` and `file_bytes` for all files under `root`, listing folders in parallel."""
    root = Folder(spark, root).uri
    schema = "file_path string, landed_at timestamp_ntz, file_bytes bigint, is_folder boolean"
    entries = spark.createDataFrame(
        pa.Table.from_batches([_list_entries(root, None, recursive=False)]), schema
    )
    for recursive in (False, True):
        entries = _repartition_by_path(entries).mapInArrow(
            partial(_expand_folders, root, recursive), entries.schema
        )
    return entries.filter(~F.col("is_folder")).drop("is_folder")


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Read only the listed files and add their text as a `content` column."""
    schema = files.withColumn("content", F.lit(None).cast("binary")).schema
    content_df = _repartition_by_path(files).mapInArrow(
        partial(_read_contents, Folder(files.sparkSession, root).uri), schema
    )
    return content_df.withColumn("content", F.col("content").cast("string"))


def read_file_stream(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving under `root` as rows of `file_path`, `landed_at` and `content`.

    Uses Spark's file source, which skips the files returned by `list_empty_or_hidden_files`.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    stream_df = file_stream_reader(spark, files_per_batch).load(
        escape_glob_path(root), "binaryFile", schema
    )
    return stream_df.select(
        F.substr("path", F.lit(len(Folder(spark, root).uri) + 2)).alias("file_path"),
        to_utc_ntz(F.col("modificationTime")).alias("landed_at"),
        F.col("content").cast("string"),
    )


def list_empty_or_hidden_files(spark: SparkSession, root: str) -> DataFrame:
    """List files that are empty or have a path segment starting with `_` or `.`."""
    return list_files(spark, root).filter(
        (F.col("file_bytes") == 0) | F.col("file_path").rlike(r"(\A|/)[_.]")
    )


def _repartition_by_path(files: DataFrame) -> DataFrame:
    # Each row is only a few bytes but triggers slow storage calls, which Spark's size estimates ignore.
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _resolve_filesystem(root: str) -> tuple[arrow_fs.FileSystem, str]:
    if root.startswith("file:"):
        return arrow_fs.LocalFileSystem(), root.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _replace_segments(path: str, replacements: dict[str, str]) -> str:
    return "/".join(replacements.get(segment, segment) for segment in path.split("/"))


def _write(root: str, batches: _Batches) -> _Batches:
    fs, base = _resolve_filesystem(root)
    # Object store uploads are atomic; file systems need a temporary file and a rename.
    needs_rename = fs.type_name in ("local", "hdfs")
    if needs_rename:
        fs.create_dir(f"{base}/.uploading")
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            target = f"{base}/{_replace_segments(path, _SEGMENT_ESCAPES)}"
            write_path = (
                f"{base}/.uploading/{uuid.uuid4().hex}" if needs_rename else target
            )
            with fs.open_output_stream(write_path, compression=None) as file:
                file.write(content.as_buffer() or b"")
            if needs_rename:
                fs.create_dir(posixpath.dirname(target))
                fs.move(write_path, target)
        yield batch.drop_columns("content")


def _list_entries(root: str, folder: str | None, recursive: bool) -> pa.RecordBatch:
    fs, base = _resolve_filesystem(root)
    folder_path = (
        base
        if folder is None
        else f"{base}/{_replace_segments(folder, _SEGMENT_ESCAPES)}"
    )
    entries = fs.get_file_info(
        arrow_fs.FileSelector(folder_path, allow_not_found=True, recursive=recursive)
    )
    return pa.record_batch(
        [
            [
                _replace_segments(
                    entry.path[len(base) + 1 :], _SEGMENT_UNESCAPES
                ).removesuffix(_FOLDER_COLLISION_SUFFIX)
                for entry in entries
            ],
            [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries],
            [entry.size for entry in entries],
            [not entry.is_file for entry in entries],
        ],
        schema=_LISTING_SCHEMA,
    )


def _expand_folders(root: str, recursive: bool, batches: _Batches) -> _Batches:
    """Pass files through and replace each folder with its entries."""
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_LISTING_SCHEMA)
        for folder in batch["file_path"].filter(is_folder).to_pylist():
            yield _list_entries(root, folder, recursive)


def _read_contents(root: str, batches: _Batches) -> _Batches:
    fs, base = _resolve_filesystem(root)

    def read_bytes(path: str) -> bytes:
        stored_path = f"{base}/{_replace_segments(path, _SEGMENT_ESCAPES)}"
        try:
            file = fs.open_input_stream(stored_path, compression=None)
        except OSError:
            file = fs.open_input_stream(
                stored_path + _FOLDER_COLLISION_SUFFIX, compression=None
            )
        with file:
            return file.read()

    for batch in batches:
        for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
            files = batch.slice(offset, _FILES_PER_BATCH)
            contents = [read_bytes(path) for path in files["file_path"].to_pylist()]
            yield files.append_column("content", pa.array(contents, pa.binary()))
