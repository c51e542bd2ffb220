"""A results table partitioned by date or run, where a rerun replaces only its own partition."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilate.core.folders import ReadOnlyPath, NumberedFolders
from quilate.sources.sinks import FORMAT_OPTIONS
from quilate.sources.tables import column_names, empty_table, read_folders


class PartitionedTable:
    """A table stored as ``<path>/version=<n>/<column>=<value>``.

    Reads use the latest version of each partition. The partition column must not be null.

    Spark's dynamic partition overwrite is avoided because it deletes the old files, is not atomic,
    and leaves stale rows in a partition whose new result is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._column = partition_col
        self._format = file_format
        self._versions = NumberedFolders(spark, path, "version")

    def folders(self) -> list[str]:
        """Return the folder holding the latest version of each partition."""
        paths = ReadOnlyPath(self._spark, self._path).find(
            f"version=*/{self._column}=*"
        )
        paths.sort(
            key=lambda path: int(path.partition("/")[0].removeprefix("version="))
        )
        return list(
            {path.partition("/")[2]: f"{self._path}/{path}" for path in paths}.values()
        )

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        df = read_folders(
            self._spark, self._schema, self.folders(), self._path, self._format
        )
        # Spark reads an empty-string partition value back as null.
        return df.fillna("", self._column)

    def replace(self, df: DataFrame, dates: Iterable[date] = ()) -> None:
        """Atomically replace the partitions in ``df`` and those for ``dates``, even if empty."""
        projected_df = df.select(column_names(self._schema))
        options = {"format": self._format, **FORMAT_OPTIONS[self._format]}
        with self._versions.adding(self._versions.next_number()) as staging_path:
            projected_df.write.save(staging_path, partitionBy=self._column, **options)
            written_partitions = ReadOnlyPath(self._spark, staging_path).child_names()
            for name in {f"{self._column}={day}" for day in dates}.difference(
                written_partitions
            ):
                empty_df = empty_table(self._spark, self._schema).drop(self._column)
                empty_df.write.save(f"{staging_path}/{name}", **options)
