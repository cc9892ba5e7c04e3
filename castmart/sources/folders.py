"""File operations that use the session's Hadoop client to support any path Spark can write to."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a recursive stream reader that accepts arbitrarily late files, optionally limiting files per batch."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder on shared storage; all names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, as resolved by Spark."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted, non-hidden entry names in a subfolder, or an empty list if it doesn't exist."""
        folder = self._at(subfolder)
        if not self._fs.exists(folder):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(folder))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file. Not atomic: readers may see a partial write."""
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists.

        On a local disk or HDFS, only one of two concurrent writers succeeds. Object stores have no atomic
        rename, so both may succeed there.
        """
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        if self._fs.getUri().getScheme() != "file":
            self.write_text(temp_name, text)
            self.rename(temp_name, name)
            return
        # Use a hard link, which fails if the target exists; a local rename would overwrite it.
        source, target = (
            Path(self.uri.removeprefix("file:"), file) for file in (temp_name, name)
        )
        source.parent.mkdir(parents=True, exist_ok=True)
        source.write_text(text, encoding="utf-8")
        try:
            os.link(source, target)
        finally:
            source.unlink()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or subfolder, raising `FileExistsError` if the target exists."""
        destination = self._at(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{self.path}/{target}")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(source), destination):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
