"""Read file trees into ``(path, content)`` DataFrames and write DataFrames of pages as files.

Paths are absolute within a ``root``, which is a local or mounted folder or an HDFS or cloud URI
that every executor can reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from quilate.core.folders import ReadOnlyPath
from quilate.core.scratch import materialize
from quilate.sources import file_tasks

cloudpickle.register_pickle_by_value(file_tasks)

_BYTES_PER_BATCH = 32 << 20
_ENTRIES_PER_BATCH = 10_000


def create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``path`` column from the given paths."""
    return spark.range(1).select(
        explode(lit(list(paths)).cast("array<string>")).alias("path")
    )


def list_entries(paths_df: DataFrame, root: str = "/") -> DataFrame:
    """Return ``(path, is_folder)`` for each input file and each direct child of an input folder."""
    root_uri = ReadOnlyPath(paths_df.sparkSession, root).uri
    row_type = pa.struct([("path", pa.string()), ("is_folder", pa.bool_())])

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = file_tasks.FileStore(root_uri)
        input_paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = chain.from_iterable(map(store.entries, input_paths))
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    entries_df = (
        _repartition_paths(paths_df)
        .distinct()
        .mapInArrow(list_partition, "path string, is_folder boolean")
    )
    return materialize(entries_df, "listing")


def list_files(paths_df: DataFrame, root: str = "/") -> DataFrame:
    """Recursively list the distinct ``path`` of every file at or below the input paths.

    The traversal is breadth-first, so a large subtree is redistributed across executors at each
    level.
    """
    files_df = paths_df.limit(0)
    while not paths_df.isEmpty():
        entries_df = list_entries(paths_df, root)
        files_df = files_df.union(entries_df.filter("NOT is_folder").select("path"))
        paths_df = entries_df.filter("is_folder").select("path")
    return files_df.distinct()


def read_files(paths_df: DataFrame, root: str = "/") -> DataFrame:
    """Read the listed files as ``(path, content)``; ``content`` is null for unreadable files."""
    root_uri = ReadOnlyPath(paths_df.sparkSession, root).uri
    row_type = pa.struct([("path", pa.string()), ("content", pa.binary())])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = file_tasks.FileStore(root_uri)
        buffer = []
        buffered_bytes = 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            content = store.read(path)
            buffer.append((path, content))
            buffered_bytes += len(path) + len(content or b"")
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return _repartition_paths(paths_df.select("path")).mapInArrow(
        read_partition, "path string, content binary"
    )


def create_files(files_df: DataFrame, root: str = "/") -> DataFrame:
    """Eagerly write each ``content`` to its ``path``, without overwriting existing files.

    Returns the rows with ``content`` replaced by an ``error`` column, which is null on success.
    """
    root_uri = ReadOnlyPath(files_df.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = file_tasks.FileStore(root_uri)
        for batch in batches:
            files = zip(batch["path"].to_pylist(), batch["content"])
            errors = [store.create(path, content.as_py()) for path, content in files]
            error_column = pa.array(errors, pa.string())
            yield batch.drop_columns("content").append_column("error", error_column)

    output_schema = (
        files_df.drop("content").withColumn("error", lit(None).cast("string")).schema
    )
    return materialize(files_df.mapInArrow(write_partition, output_schema), "created")


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition to an explicit count, as the size of the paths understates the I/O they cause."""
    num_partitions = int(paths_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths_df.repartition(num_partitions, "path")
