"""Output file layout helpers and report writers. Existing files are never modified or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from quilate.core.folders import NumberedFolders
from quilate.core.scratch import is_broadcastable

# For tables that keep every record in every version; Snappy compresses IDs and numbers poorly.
RECORD_COMPRESSION = "zstd"

FORMAT_OPTIONS = {
    "parquet": {},
    # Report consumers expect every field, including nulls.
    "json": {"encoding": "UTF-8", "ignoreNullFields": "false"},
    # Use RFC 4180 quoting and preserve leading and trailing whitespace.
    "csv": {
        "encoding": "UTF-8",
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def repartition_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition by the output partition columns to avoid small files, splitting large partitions.

    For small inputs the file count dominates the write cost, so they always use all cores.
    """
    if is_broadcastable(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return df.hint("rebalance", *partition_by)


def cluster_by(df: DataFrame, *columns: str, num_files: int | None = None) -> DataFrame:
    """Range-partition and sort by ``columns``, so that a lookup can skip all but one file.

    Rows are salted so that a skewed value is split across several files, even for identical rows.
    """
    salted_df = df.withColumn("_tie", xxhash64(*df.columns, spark_partition_id()))
    partitioned_df = salted_df.repartitionByRange(
        *([num_files] if num_files else []), *columns, "_tie"
    )
    return partitioned_df.drop("_tie").sortWithinPartitions(*columns)


def write_version(df: DataFrame, path: str, file_format: str = "parquet") -> str:
    """Write ``df`` to the next ``<path>/version=<n>`` folder and return its path."""
    folders = NumberedFolders(df.sparkSession, path, "version")
    version = folders.next_number()
    with folders.adding(version) as staging_path:
        df.write.save(staging_path, file_format, **FORMAT_OPTIONS[file_format])
    return folders.folder(version)


def read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    """Read back a Parquet folder using the schema and column order of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
