"""An append-only table that ingests each delivery (one source's rows for one run) exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from quilate.core.folders import (
    ReadOnlyPath,
    NumberedFolders,
    side_table_path,
    write_marker,
)
from quilate.core.parallel import run_concurrently
from quilate.core.scratch import is_broadcastable, materialize_with_metric
from quilate.core.skew import skew_safe_join
from quilate.errors import ConfigurationError
from quilate.sources.sinks import RECORD_COMPRESSION, repartition_for_write
from quilate.sources.tables import column_names, read_folders

DELIVERY_KEY = ["source_system", "run_id"]
DATE_COLUMN = "ingestion_date"

# Manifest names: each load records its deliveries as either new or revalidated.
_ADDED, _REVISED = "added", "revised"


class DeliveryTable:
    """A Parquet table stored as ``<path>/load=<n>/ingestion_date=<day>``.

    Each write is one load, committed atomically with a manifest of its deliveries. Late-arriving
    rows are written to their own date partition without modifying existing data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self.path = path
        self._schema = schema
        self._loads = NumberedFolders(spark, path, "load")

    def deliveries(self) -> DataFrame:
        """Return each stored delivery and the ``load`` that ingested it."""
        manifest_paths = [
            side_table_path(self._loads.folder(n), _ADDED)
            for n in self._loads_with(_ADDED)
        ]
        return read_folders(
            self._spark, "source_system string, run_id string, load int", manifest_paths
        )

    def read(self, runs_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or filter by the ``run_id`` values in ``runs_df``, pruning other loads."""
        if runs_df is None:
            return self._read_loads(self._loads_with(_ADDED))
        loads_df = (
            self.deliveries()
            .join(runs_df, "run_id", "left_semi")
            .select("load")
            .distinct()
        )
        return _filter_by_keys(
            self._read_loads([row.load for row in loads_df.collect()]),
            runs_df,
            ["run_id"],
        )

    def append(
        self,
        df: DataFrame,
        deliveries_df: DataFrame | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Append the deliveries that aren't stored yet and return their rows.

        If the delivery keys are already known, pass them as ``deliveries_df`` to avoid a scan.
        Set ``gathered`` to skip the shuffle if the rows are already partitioned by date.
        """
        deliveries_df = (
            (df if deliveries_df is None else deliveries_df)
            .select(DELIVERY_KEY)
            .distinct()
        )
        new_deliveries_df, (new_count, non_null_count) = materialize_with_metric(
            deliveries_df.join(self.deliveries(), DELIVERY_KEY, "left_anti"),
            expr("array(count(*), count(source_system, run_id))"),
            "deliveries",
        )
        if non_null_count < new_count:
            raise ConfigurationError(
                "every delivered row needs a source_system and a run_id"
            )
        if not new_count:
            return df.limit(0)
        new_rows_df = (
            _filter_by_keys(df, new_deliveries_df, DELIVERY_KEY)
            if self._loads.numbers()
            else df
        )
        self._add(
            new_rows_df,
            new_deliveries_df,
            _ADDED,
            gathered=gathered and is_broadcastable(new_deliveries_df),
        )
        return new_rows_df

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if an earlier attempt committed it.

        A delivery may span many micro-batches; :meth:`append` treats it as stored after the first.
        """
        marker = f"batch-{batch_id}"
        if not self._loads_with(marker):
            self._add(df, df.select(DELIVERY_KEY).distinct(), _ADDED, marker)

    def revise_dates(self, df: DataFrame, gathered: bool = False) -> None:
        """Supersede all stored rows for the dates in ``df``, without adding new deliveries."""
        deliveries_df = self.deliveries()
        revised_df = _filter_by_keys(df, deliveries_df, DELIVERY_KEY)
        self._add(
            revised_df,
            deliveries_df,
            _REVISED,
            gathered=gathered and is_broadcastable(deliveries_df),
        )

    def _add(
        self,
        df: DataFrame,
        deliveries_df: DataFrame,
        manifest_name: str,
        *markers: str,
        gathered: bool = False,
    ) -> None:
        load_id = self._loads.next_number()
        with self._loads.adding(load_id) as staging_path:
            projected_df = df.select(column_names(self._schema))
            partitioned_df = (
                projected_df
                if gathered
                else repartition_for_write(projected_df, DATE_COLUMN)
            )
            manifest_df = deliveries_df.withColumn("load", lit(load_id))
            run_concurrently(
                self._spark,
                lambda: partitioned_df.write.parquet(
                    staging_path, "append", DATE_COLUMN, RECORD_COMPRESSION
                ),
                lambda: manifest_df.write.parquet(
                    side_table_path(staging_path, manifest_name)
                ),
            )
            for marker in markers:
                write_marker(self._spark, side_table_path(staging_path, marker))

    def _loads_with(self, name: str) -> list[int]:
        paths = ReadOnlyPath(self._spark, self.path).find(
            side_table_path("load=*", name)
        )
        return sorted(
            int(path.partition("/")[0].removeprefix("load=")) for path in paths
        )

    def _read_loads(self, load_ids: list[int]) -> DataFrame:
        revision_ids = self._loads_with(_REVISED)
        folders = [self._loads.folder(load_id) for load_id in load_ids + revision_ids]
        df = read_folders(
            self._spark, f"{self._schema}, load int", folders, base=self.path
        )
        for load_id in revision_ids:
            partition_names = ReadOnlyPath(
                self._spark, self._loads.folder(load_id)
            ).child_names()
            is_revised = concat(lit(f"{DATE_COLUMN}="), DATE_COLUMN).isin(
                partition_names
            )
            df = df.filter((col("load") >= load_id) | ~is_revised.eqNullSafe(True))
        return df.drop("load")


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    return skew_safe_join(
        df, keys_df, join_keys, "left_semi", spread_by=["record_id"]
    ).select(df.columns)
