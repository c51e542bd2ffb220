"""Maintenance jobs for any table with the Gold schema, such as a legacy one with no observations."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    nullif,
    xxhash64,
)

from quilate.core.rows import union_all
from quilate.errors import ContractViolationError
from quilate.functions.dates import as_date
from quilate.operators.history import merge_changes
from quilate.operators.periods import SNAPSHOTS_SCHEMA, build_snapshots
from quilate.sources.partitioned import PartitionedTable
from quilate.sources.sinks import cluster_by
from quilate.sources.versioned import VersionedTable


def merge_into(gold: VersionedTable, candidates: DataFrame) -> DataFrame:
    """Merge the candidates into the table and return the resulting rows with their ``outcome``."""
    merged = merge_changes(gold.read(), candidates)
    gold.publish(merged)
    return merged


def write_snapshots(
    gold: DataFrame, dates: Iterable[date | str], path: str
) -> DataFrame:
    """Write one point-in-time snapshot partition per date and return all stored snapshots."""
    snapshot_dates = [as_date(day) for day in dates]
    snapshot_table = PartitionedTable(
        gold.sparkSession, path, SNAPSHOTS_SCHEMA, "snapshot_date"
    )
    snapshot_table.replace(build_snapshots(gold, snapshot_dates), snapshot_dates)
    return snapshot_table.read()


def publish_clustered(df: DataFrame, target: VersionedTable) -> DataFrame:
    """Publish the rows partitioned by country and clustered by customer, and return layout stats.

    Empty country codes become null because partition paths can't distinguish the two. The version
    is published only if a checksum confirms that the rows are otherwise unchanged.
    """
    df = df.withColumn("country_code", nullif("country_code", lit("")))

    def verify_checksum(written: DataFrame) -> None:
        if (
            len(
                set(
                    _checksum(df).union(_checksum(written.select(df.columns))).collect()
                )
            )
            > 1
        ):
            raise ContractViolationError("the clustered table differs from its input")

    clustered = cluster_by(df, "country_code", "customer_id")
    target.publish(clustered, partition_by=["country_code"], audit=verify_checksum)
    return describe_layout(target.read())


def lookup_customers(gold: DataFrame, customer_ids: Iterable[str]) -> DataFrame:
    """Return all rows for the given customers, plus a ``found = false`` row per unmatched ID.

    The IDs are passed as literals so that Parquet predicate pushdown can skip the row groups of a
    clustered table that can't contain them.
    """
    ids = sorted(set(customer_ids))
    matched = gold.filter(col("customer_id").isin(ids)).withColumn("found", lit(True))
    requested = gold.sparkSession.range(1).select(
        explode(lit(ids).cast("array<string>")).alias("customer_id")
    )
    unmatched = requested.join(
        matched.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return union_all([matched, unmatched.withColumn("found", lit(False))])


def describe_layout(gold: DataFrame) -> DataFrame:
    """Return row, customer and file statistics per country. ``gold`` must be read from files."""
    return (
        gold.withColumn("file", col("_metadata.file_path"))
        .groupBy("country_code")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("valid_to")).alias("current_rows"),
            count_distinct("customer_id").alias("customers"),
            F.min("customer_id").alias("min_customer_id"),
            F.max("customer_id").alias("max_customer_id"),
            count_distinct("file").alias("files"),
        )
    )


def _checksum(df: DataFrame) -> DataFrame:
    """Compute an order-independent checksum: the row count and the sum of row hashes."""
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
