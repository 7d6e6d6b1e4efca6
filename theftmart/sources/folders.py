"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import copy

from pyspark.sql import SparkSession


class Folder:
    """An absolute path, with the few file operations that the DataFrame API doesn't offer."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._to_path(self.path))

    def create(self) -> None:
        self._fs.mkdirs(self._to_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children; empty if it doesn't exist."""
        path = self._to_path(self.path)
        if not self._fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in self._fs.listStatus(path))

    def usage(self) -> tuple[int, int]:
        """Return the folder's recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._to_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file. Fails without overwriting if the file already exists."""
        stream = self._fs.create(self._to_path(f"{self.path}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        if not self._fs.rename(self._to_path(self.path), self._to_path(target.path)):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the path recursively. Use only for paths created by the current run."""
        self._fs.delete(self._to_path(self.path), True)
