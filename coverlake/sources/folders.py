"""Manage folders and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def first_data_file(self) -> Folder | None:
        """Return the first non-hidden file at or under this path, or None if there is none."""
        files = self._file_system.listFiles(self._hadoop_path, True)
        while files.hasNext():
            path = files.next().getPath()
            if not path.getName().startswith(("_", ".")):
                return Folder(self.spark, path.toString())
        return None

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def new_child(self, prefix: str) -> Folder:
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def new_temporary_child(self, prefix: str) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self.new_child(prefix)
        child.make()
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted when the context exits."""
        child = self.new_child(prefix)
        child.make()
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)

    def remove_children(self, prefix: str) -> None:
        """Delete the :meth:`new_child` paths with this prefix, which must be unique to this run."""
        for name in self.names():
            if name.startswith(f"{prefix}-"):
                self._file_system.delete((self / name)._hadoop_path, True)

    def head(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of this file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_all_json(self) -> list[dict]:
        return [self.read_json(name) for name in self.names() if name.endswith(".json")]

    def publish_json(self, name: str, content: dict) -> None:
        self.publish(name, json.dumps(content).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_file = self.new_child("_draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
