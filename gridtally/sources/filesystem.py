"""File utilities for any file system Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._root).isFile()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def move(self, name: str, destination: Folder) -> None:
        """Move an entry to another folder on the same file system. Fail if the target exists."""
        destination.create()
        if destination.contains(name):
            raise FileExistsError(f"{destination.path}/{name} is in the way")
        if not self._files.rename(self._child(name), destination._child(name)):
            raise OSError(f"could not move {self.path}/{name} to {destination.path}")

    def names(self) -> list[str]:
        """List entry names, skipping the markers and checksums that Spark also ignores."""
        entries = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return [name for name in entries if not name.startswith(("_", "."))]

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fail if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class NewFolder(Folder):
    """A folder that did not exist before this run. Only these folders support deletion.

    When used as a context manager, the folder is deleted if the block raises an exception.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} is not new")

    def __enter__(self) -> NewFolder:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        if exc_type:
            self.remove()

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)

    def remove_entry(self, name: str) -> None:
        """Delete an entry, then delete the folder if it is empty."""
        self._files.delete(self._child(name), True)
        self.remove_if_empty()

    def remove_if_empty(self) -> None:
        if self.exists() and not self.names():
            self.remove()


class TempFolder(NewFolder):
    """A uniquely named temporary folder, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._root)
