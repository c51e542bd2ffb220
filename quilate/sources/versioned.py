"""A versioned Parquet table where each write adds a full snapshot alongside the previous ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quilate.core.folders import NumberedFolders, side_table_path
from quilate.core.parallel import run_concurrently
from quilate.errors import MissingInputError
from quilate.sources.tables import column_names, empty_table, read_folders


class VersionedTable:
    """A table stored as ``<path>/version=<n>``, where the highest version is current.

    Publishing is atomic, so readers see a consistent snapshot and a job can read the table while
    writing its next version. Old versions are kept; expiry is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folders = NumberedFolders(spark, path, "version")

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        return self._folders.numbers()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest. A table that was never published is empty."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return empty_table(self._spark, self._schema)
        return read_folders(self._spark, self._schema, [self._folder(version)])

    def read_attached(
        self, name: str, schema: str, versions: Iterable[int]
    ) -> DataFrame:
        """Read the side table ``name`` across the given versions."""
        folders = [side_table_path(self._folder(version), name) for version in versions]
        return read_folders(self._spark, schema, folders)

    def next_version(self) -> int:
        """Return the version number that the next :meth:`publish` will use."""
        return self._folders.next_number()

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], object] | None = None,
        attach: Mapping[str, DataFrame] | None = None,
    ) -> int:
        """Publish ``df`` as the new current version and return its number.

        Follows write-audit-publish: ``audit`` receives the staged rows before readers can see them.
        If it raises, the table is unchanged. Side tables in ``attach`` are stored with the version.
        """
        version = self.next_version()
        with self._folders.adding(version) as staging_path:
            projected_df = df.select(column_names(self._schema))
            writes = [
                partial(
                    projected_df.write.parquet,
                    staging_path,
                    "append",
                    list(partition_by),
                )
            ]
            for name, side_df in (attach or {}).items():
                writes.append(
                    partial(side_df.write.parquet, side_table_path(staging_path, name))
                )
            run_concurrently(self._spark, *writes)
            if audit:
                audit(read_folders(self._spark, self._schema, [staging_path]))
        return version

    def _folder(self, version: int) -> str:
        if not self._folders.has(version):
            raise MissingInputError(f"{self._path} has no version {version}")
        return self._folders.folder(version)
