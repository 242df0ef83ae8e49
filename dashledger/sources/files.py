"""Hadoop FileSystem operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names(self, path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(path))
        ]

    def walk(self, path: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size of every file at or under ``path``, including hidden files."""
        for status in self._hadoop.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            yield from (
                self.walk(entry_path)
                if status.isDirectory()
                else [(entry_path, status.getLen())]
            )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def existing(self, path: str) -> str:
        """Return the fully qualified path, raising ``FileNotFoundError`` if it does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        return self.qualified(path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._hadoop.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._hadoop.getContentSummary(
            self._path(self.existing(path))
        ).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into memory."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def create_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._hadoop.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``."""
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def create_temporary_folder(self, parent: str, name: str) -> str:
        """Create a directory that is deleted on application exit, failing if it already exists."""
        temp_dir = self._path(parent, name)
        if self._hadoop.exists(temp_dir) or not self._hadoop.mkdirs(temp_dir):
            raise OSError(f"could not create {name} in {parent}")
        self._hadoop.deleteOnExit(temp_dir)
        return temp_dir.toString()
