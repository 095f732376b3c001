"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession

# Parquet v2 uses delta encoding, which suits sorted ids, timestamps and strings.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@lru_cache(maxsize=8)
def _get_hadoop_handles(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


class Folder:
    """A folder on shared storage. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path, conf = _get_hadoop_handles(spark)
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._root)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern)) or []
        ]

    def last_number(self, template: str) -> int:
        """Count the consecutive files `template.format(1)`, `(2)`, ... by binary search, avoiding a directory listing."""

        def is_missing(number: int) -> bool:
            return not self._fs.exists(self._child(template.format(number)))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a file by renaming a temporary one. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._new_path(self._root, name)


class OwnedFolder(Folder):
    """A uniquely named folder that this instance creates under `parent`. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.create()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._root, True)

    def remove_part(self, name: str) -> None:
        """Delete the subfolder `name` and its contents."""
        self._fs.delete(self._child(name), True)


class TemporaryFolder(OwnedFolder):
    """A new folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, f"fleetmart-{label}-")
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._root)
        super().remove()
