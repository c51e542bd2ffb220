"""Retention policy for personal data: 12 months for Bronze, 6 for Silver, indefinite for Gold.

The library only deletes data it created in the same run. It purges its own copies of a layer;
for a persistent layer it lists the expired partitions for the storage owner to delete.
"""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from quilate.core.folders import ReadOnlyPath, ManagedFolder
from quilate.core.parallel import run_concurrently
from quilate.core.rows import union_all
from quilate.functions.dates import as_date, utc_date
from quilate.sources.deliveries import DATE_COLUMN
from quilate.sources.sinks import repartition_for_write, read_with_matching_schema

# Retention period per layer. Layers not listed are retained indefinitely.
RETENTION_MONTHS = {"bronze": 12, "silver": 6}


def get_retention_cutoff(as_of: date | str, months: int) -> date:
    """Subtract ``months`` from ``as_of``, clamping to the last day of the resulting month."""
    as_of_date = as_date(as_of)
    year, month = divmod(as_of_date.year * 12 + as_of_date.month - 1 - months, 12)
    return date(
        year, month + 1, min(as_of_date.day, calendar.monthrange(year, month + 1)[1])
    )


def _has_expired(folder_name: str, cutoff: date) -> bool:
    key, _, value = folder_name.partition("=")
    return key == DATE_COLUMN and value[:1].isdigit() and value < cutoff.isoformat()


def list_expired_partitions(spark: SparkSession, path: str, cutoff: date) -> list[str]:
    """Recursively list a table's date partitions that are strictly older than ``cutoff``."""
    expired = []
    for name in ReadOnlyPath(spark, path).child_names():
        if _has_expired(name, cutoff):
            expired.append(f"{path}/{name}")
        elif "=" in name and not name.startswith(f"{DATE_COLUMN}="):
            expired += list_expired_partitions(spark, f"{path}/{name}", cutoff)
    return expired


class RetainedCopy:
    """A copy of a layer, partitioned by ingestion date in a new folder so it can be purged."""

    def __init__(self, df: DataFrame, parent_dir: str, layer: str) -> None:
        self._rows = df
        self._folder = ManagedFolder(df.sparkSession, parent_dir, layer)
        self.path = str(self._folder)
        repartition_for_write(df, DATE_COLUMN).write.parquet(
            self.path, partitionBy=DATE_COLUMN
        )

    def read(self) -> DataFrame:
        """Read the rows that have not been purged."""
        return read_with_matching_schema(self._rows, self.path)

    def purge(self, cutoff: date) -> int:
        """Delete expired partitions without rewriting data and return the number deleted."""
        expired = [
            name for name in self._folder.child_names() if _has_expired(name, cutoff)
        ]
        for name in expired:
            self._folder.delete_child(name)
        return len(expired)


def apply_retention(
    layers: Mapping[str, DataFrame],
    parent_dir: str,
    as_of: date | str,
    retention_months: Mapping[str, int] = RETENTION_MONTHS,
) -> DataFrame:
    """Copy each layer that has a retention period to ``parent_dir`` and purge the copy.

    Returns row counts per layer and ingestion date, before and after the purge.
    """

    def count_by_date(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(DATE_COLUMN).agg(count("*").alias(alias))

    def apply_to_layer(layer: str) -> DataFrame:
        df = layers[layer].withColumn(DATE_COLUMN, utc_date("ingestion_ts"))
        counts_before = count_by_date(df, "rows_before")
        if layer in retention_months:
            layer_copy = RetainedCopy(df, parent_dir, layer)
            layer_copy.purge(get_retention_cutoff(as_of, retention_months[layer]))
            df = layer_copy.read()
        return union_all([counts_before, count_by_date(df, "rows_after")]).withColumn(
            "layer", lit(layer)
        )

    spark = next(iter(layers.values())).sparkSession
    counts = union_all(
        run_concurrently(spark, *(partial(apply_to_layer, layer) for layer in layers))
    )
    return counts.groupBy("layer", DATE_COLUMN).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after"))
    )
