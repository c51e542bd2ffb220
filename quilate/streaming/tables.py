"""Streaming sink tables that write one folder per batch, making batch retries idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from quilate.core.folders import NumberedFolders
from quilate.core.rows import latest_per_key
from quilate.core.scratch import materialize
from quilate.core.skew import skew_safe_join
from quilate.functions.dates import utc_date
from quilate.operators.silver import drop_redeliveries
from quilate.sources.buckets import (
    bucket_count,
    list_bucket_folders,
    collect_key_hashes,
    write_buckets,
)
from quilate.sources.tables import column_names, read_folders

Resolver = Callable[[DataFrame], DataFrame]

FOLD_EVERY = 16


class AppendTable:
    """An append-only table stored in ``<path>/batch=<id>``, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark, self._schema = spark, schema
        self._folders = NumberedFolders(spark, path, "batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless the batch has already been committed."""
        if not self._folders.has(batch_id):
            with self._folders.adding(batch_id) as staging_path:
                df.select(column_names(self._schema)).write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        folders = [
            self._folders.folder(batch_id) for batch_id in self._folders.numbers()
        ]
        return read_folders(self._spark, self._schema, folders)


def make_latest_batch_resolver(*key: str) -> Resolver:
    """Return a resolver that keeps the most recently written row for each key."""
    return lambda df: latest_per_key(df, key, ["batch"])


class UpsertTable:
    """A keyed merge-on-read table that stores each batch's changes and merges them via ``resolve``.

    Write cost therefore scales with batch size rather than table size. To limit the folder count,
    every 16th batch compacts the previous 15, every 256th the previous 255, and so on. If
    ``lookup_key`` is set, the table is bucketed by it and lookups read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Resolver,
        lookup_key: str | None = None,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._columns = column_names(schema)
        self._folders = NumberedFolders(spark, path, "batch")
        self._resolve, self._key = resolve, lookup_key

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows, unless the batch has already been committed."""
        if self._folders.has(batch_id):
            return
        output_columns = [*self._columns, lit(batch_id).cast("long").alias("batch")]
        changes_df = df = df.select(output_columns)
        if batches_to_compact := [
            n
            for n in self._live_batches(batch_id)
            if n >= _get_compaction_start(batch_id)
        ]:
            changes_df = df.unionByName(self._changes(batches_to_compact))
            df = self._resolve(changes_df).select(output_columns)
        with self._folders.adding(batch_id) as staging_path:
            if self._key:
                write_buckets(
                    df, staging_path, self._key, bucket_count(changes_df.count())
                )
            else:
                df.write.parquet(staging_path)

    def read(
        self, keys_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read merged rows, optionally limited to ``keys_df`` and to batch ids below ``before``."""
        hashes = (
            collect_key_hashes(keys_df, self._key)
            if self._key and keys_df is not None
            else None
        )
        df = self._changes(self._live_batches(before), hashes)
        if keys_df is not None:
            df = skew_safe_join(df, keys_df, keys_df.columns, "left_semi", df.columns)
        return self._resolve(df).select(self._columns)

    def _changes(
        self, batch_ids: Sequence[int], hashes: Sequence[int] | None = None
    ) -> DataFrame:
        folders = [self._folders.folder(batch_id) for batch_id in batch_ids]
        if self._key:
            folders = list_bucket_folders(self._spark, folders, hashes)
        return read_folders(self._spark, f"{self._schema}, batch bigint", folders)

    def _live_batches(self, before: int | None) -> list[int]:
        """Return the ids of stored batches that have not been compacted into a later batch."""
        live_batch_ids = []
        for batch_id in reversed(self._folders.numbers()):
            if before is None or batch_id < before:
                live_batch_ids.append(batch_id)
                before = _get_compaction_start(batch_id)
        return live_batch_ids


def _get_compaction_start(batch_id: int) -> int:
    span = 1
    while (batch_id + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return batch_id + 1 - span


class RecordDeduplicator:
    """Deduplicates a stream by record id, no matter how late a duplicate arrives.

    Spark's streaming deduplication would keep every id in executor state indefinitely and shuffle
    all duplicates of a record to one task. This class merges duplicates before the shuffle and
    stores seen ids in files. A duplicate has the same id and timestamp as its original, so each
    batch is checked only against seen ids within its own dates and id range.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ids = UpsertTable(
            spark, path, "record_id bigint, day date", resolve=lambda df: df
        )

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per record not seen in an earlier batch, and mark those ids as seen."""
        records_df = batch_df.withColumn("day", utc_date("ingestion_ts"))
        record_id, day = col("record_id"), col("day")
        min_id, max_id, days = records_df.agg(
            F.min(record_id), F.max(record_id), collect_set(day)
        ).first()
        in_batch_range = record_id.between(min_id, max_id) & (
            day.isin(days) | day.isNull()
        )
        seen_df = self._ids.read(before=batch_id).filter(in_batch_range)
        new_df = materialize(
            drop_redeliveries(records_df).join(seen_df, "record_id", "left_anti"), "new"
        )
        self._ids.upsert(new_df, batch_id)
        return new_df.drop("day")
