"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, excluding those that Spark treats as hidden."""
        if not self.exists(directory):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def modified(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def discard(self, path: str) -> None:
        """Recursively delete a staging file or directory. Use only on paths that the caller has just created."""
        self._system.delete(self._path(path), True)
