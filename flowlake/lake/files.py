"""File utilities for the lake, on whichever file system Spark is configured to use."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Parquet has built-in checksums, and commits indicate when a write is complete, so skip Hadoop's
# _SUCCESS marker and the .crc sidecar files it would write on a local file system.
_NO_SIDECAR_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# A local rename overwrites its target, so threads must check and rename under a lock.
_RENAME_LOCK = threading.Lock()


def write_files(
    rows: DataFrame,
    url: str,
    partition_by: Sequence[str] = (),
    kind: str = "parquet",
    **options,
) -> None:
    """Write to a folder that doesn't exist yet. Parquet is compressed with zstd by default."""
    if kind == "parquet":
        options.setdefault("compression", "zstd")
    rows.write.options(**_NO_SIDECAR_OPTIONS, **options).partitionBy(
        *partition_by
    ).save(url, kind)


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()
        self._made: set[str] = set()

    def url(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._path(name))

    def names(self, name: str) -> list[str]:
        """List a subfolder's direct children, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        )

    def make(self, name: str) -> str:
        self._fs.mkdirs(self._path(name))
        return self.url(name)

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique name owned by this instance. Only owned paths can be deleted."""
        name = f"{prefix}{uuid4().hex}"
        self._made.add(name)
        return name

    def is_own(self, name: str) -> bool:
        """Return whether `name` or its direct parent was generated by `fresh_name`."""
        parent, _, child = name.rpartition("/")
        return name in self._made or (parent in self._made and child != "..")

    def remove_own(self, name: str, at_exit: bool = False) -> None:
        """Delete a path owned by this instance, either immediately or on application exit."""
        if not self.is_own(name):
            raise PermissionError(f"{self.url(name)} was not made by this run")
        if at_exit:
            self._fs.deleteOnExit(self._path(name))
        else:
            self._fs.delete(self._path(name), True)
            self._made.discard(name)

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename `temp_name` to `name`. Raise `FileExistsError` if `name` exists."""
        with _RENAME_LOCK:
            if self.exists(name) or not self._fs.rename(
                self._path(temp_name), self._path(name)
            ):
                self.remove_own(temp_name)
                raise FileExistsError(self.url(name))
        self._made.discard(temp_name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_name = self.fresh_name(f"{name}.draft-")
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def _path(self, name: str):
        return self._new_path(self.url(name))
