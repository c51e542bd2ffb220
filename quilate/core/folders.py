"""Directory utilities for any file system Spark is configured for: local, HDFS or cloud storage."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from quilate.errors import MissingInputError


class ReadOnlyPath:
    """Read-only wrapper around a Hadoop path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jpath = self._hadoop_path(str(path))
        self._file_system = jpath.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._file_system.makeQualified(jpath)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))
        entries = (
            self._file_system.globStatus(self._hadoop_path(f"{escaped}/{pattern}"))
            or []
        )
        return sorted(
            entry.getPath().toString().removeprefix(f"{self}/") for entry in entries
        )


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``MissingInputError`` if it doesn't exist."""
    if not ReadOnlyPath(spark, path).exists():
        raise MissingInputError(f"there is no file or folder {path}")
    return path


class ManagedFolder(ReadOnlyPath):
    """A new, uniquely named directory. Moves and deletes are restricted to these directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    def move_to(self, target: str) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        destination = self._hadoop_path(target)
        moved = not self._file_system.exists(destination) and self._file_system.rename(
            self._path, destination
        )
        # If a concurrent writer created the target after the check, rename nested ours inside it.
        nested_path = self._hadoop_path(destination, self._path.getName())
        if moved and self._file_system.exists(nested_path):
            self._file_system.rename(nested_path, self._path)
            moved = False
        if not moved:
            raise FileExistsError(
                f"could not create {target}; is another job writing there?"
            )

    def delete_child(self, name: str) -> None:
        """Recursively delete an entry listed by :meth:`child_names`."""
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} is not the name of an entry")
        self._file_system.delete(self._path.suffix(f"/{name}"), True)

    def delete(self) -> None:
        """Recursively delete the directory. This is a no-op if it has been moved."""
        self._file_system.delete(self._path, True)


class NumberedFolders:
    """Atomically committed directories named ``<path>/<key>=<n>``.

    Each is written to a hidden staging path and then renamed. The rename is atomic on HDFS, on
    stores with a hierarchical namespace and on POSIX file systems.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._spark = spark
        self._path = path
        self._key = key

    def numbers(self) -> list[int]:
        """Return the committed directory numbers in ascending order."""
        names = ReadOnlyPath(self._spark, self._path).child_names()
        matches = (re.fullmatch(rf"{self._key}=(\d+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def has(self, number: int) -> bool:
        """Return whether the directory with this number has been committed."""
        return ReadOnlyPath(self._spark, self.folder(number)).exists()

    def next_number(self) -> int:
        """Return the highest committed number plus one, or 1 if there is none."""
        return max(self.numbers(), default=0) + 1

    def folder(self, number: int) -> str:
        """Return the path of the directory with this number."""
        return f"{self._path}/{self._key}={number}"

    @contextmanager
    def adding(self, number: int) -> Iterator[str]:
        """Yield a staging path and commit it as the numbered directory if the block succeeds."""
        staging_dir = ManagedFolder(self._spark, f"{self._path}/_drafts", self._key)
        try:
            yield str(staging_dir)
            staging_dir.move_to(self.folder(number))
        finally:
            staging_dir.delete()


def side_table_path(folder: str, name: str) -> str:
    """Return the path of a side table inside ``folder``, hidden from reads of ``folder`` itself."""
    return f"{folder}/_attached/{name}"


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty directory as a completion marker."""
    marker = ReadOnlyPath(spark, path)
    marker._file_system.mkdirs(marker._path)
