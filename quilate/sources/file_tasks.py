"""Executor-side helpers for listing, reading and creating individual files.

Spark's file source skips empty files and names that start with ``.`` or ``_``, fails on an
unreadable file, and can't write a file under a chosen name. Processing a website requires handling
all four cases. This module is pickled by value for the executors, so it imports nothing from this
package.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from uuid import uuid4

from pyarrow import fs


class FileStore:
    """Access to files under a root URI, addressed by absolute paths such as ``/sites/a.html``."""

    def __init__(self, root_uri: str) -> None:
        self._files, root = fs.FileSystem.from_uri(root_uri)
        self._root = root.rstrip("/")

    def entries(self, path: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(path, is_folder)`` for a file, or for each direct child of a folder."""
        full_path = self._root + path
        info = self._files.get_file_info(full_path)
        if info.type == fs.FileType.File:
            yield path, False
        elif info.type == fs.FileType.Directory:
            for entry in self._files.get_file_info(fs.FileSelector(full_path)):
                if entry.type in (fs.FileType.File, fs.FileType.Directory):
                    yield posixpath.join(path, entry.base_name), not entry.is_file

    def read(self, path: str) -> bytes | None:
        """Return the file's bytes, or None if it can't be read."""
        try:
            with self._files.open_input_stream(
                self._root + path, compression=None
            ) as stream:
                return stream.read()
        except OSError:
            return None

    def create(self, path: str, content: bytes) -> str | None:
        """Create a file without overwriting. Return None on success, or an error message.

        The write is atomic and idempotent: an existing file with identical content counts as
        success, so tasks and jobs are safe to retry.
        """
        if not path.startswith("/") or ".." in path.split("/"):
            return "the path does not lie under the output root"
        target_path = self._root + path
        try:
            if self._files.get_file_info(target_path).type != fs.FileType.NotFound:
                return (
                    None if self.read(path) == content else "another file has that name"
                )
            parent_dir = posixpath.dirname(target_path)
            self._files.create_dir(parent_dir)
            staging_path = posixpath.join(parent_dir, f".{uuid4().hex}.draft")
            with self._files.open_output_stream(
                staging_path, compression=None
            ) as stream:
                stream.write(content)
            self._files.move(staging_path, target_path)
        except (OSError, ValueError) as error:
            return str(error)
        return None
