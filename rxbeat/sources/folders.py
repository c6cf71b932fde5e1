"""Small-file access to any file system that Spark supports (HDFS, object stores, local disks)."""

from __future__ import annotations

import uuid
from os import PathLike

from pyspark.sql import SparkSession

Location = str | PathLike


class Folder:
    """A directory on a Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: Location):
        self.root = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern, sorted by path."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._resolve(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._resolve(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        self._fs.mkdirs(self._resolve(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
