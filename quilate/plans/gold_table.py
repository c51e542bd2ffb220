"""The Gold phone table, with incremental publishing, contract enforcement and rollback."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    collect_set,
    count,
    lit,
    regexp_extract,
    split,
)

from quilate.config.contract import DataContract, load_contract
from quilate.core.folders import NumberedFolders, side_table_path
from quilate.core.parallel import run_concurrently
from quilate.core.rows import union_all
from quilate.core.scratch import is_broadcastable, materialize, materialize_with_metric
from quilate.core.skew import skew_safe_join
from quilate.errors import MissingInputError
from quilate.functions.dates import utc_date
from quilate.operators.candidates import CANDIDATES_SCHEMA
from quilate.operators.history import Ranking, build_phone_history
from quilate.plans.contract_jobs import enforce_contract
from quilate.sources.buckets import (
    bucket_count,
    list_bucket_folders,
    get_bucket_id,
    write_buckets,
)
from quilate.sources.tables import GOLD_SCHEMA, column_names, read_folders

_CUSTOMER_KEY = "customer_id"
_STORED_SCHEMA = f"{GOLD_SCHEMA}, last_observed date"
_RUNS_SCHEMA = "run_id string, verdict string, version int, load int"
_MANIFEST_SCHEMA = "buckets int, earlier_folders array<string>"


@dataclass(frozen=True)
class Observations:
    """Candidates stored alongside Gold, whether or not their runs are published."""

    rows: DataFrame
    load: int
    buckets: int


class GoldTable:
    """Versioned phone history, bucketed and sorted by customer.

    Each version rewrites only the buckets of affected customers, and its manifest references the
    existing folders for the rest. The history collapses repeated observations, which late-arriving
    data can turn into changes, so the observations are stored too. Each version also lists its
    source runs. Restoring a version restores that list, so a rolled-back run has no effect on
    later versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        contract: DataContract | None = None,
        ranking: Ranking | None = None,
    ) -> None:
        self._spark, self._path = spark, path
        self._versions = NumberedFolders(spark, path, "version")
        self._loads = NumberedFolders(spark, f"{path}/observations", "load")
        self._contract = contract or load_contract()
        self._ranking = ranking

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        return self._versions.numbers()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest. The result is empty if nothing was published."""
        return read_folders(self._spark, GOLD_SCHEMA, self._contents(version)[1])

    def runs(self) -> DataFrame:
        """Return the current version's runs with their ``verdict`` and publishing ``version``."""
        return self._attached("runs", _RUNS_SCHEMA).drop("load")

    def restore(self, version: int) -> int:
        """Roll back to an earlier version by publishing a new, metadata-only version."""
        (buckets, folders), new_version = (
            self._contents(version),
            self._versions.next_number(),
        )
        with self._versions.adding(new_version) as staging:
            self._describe(
                staging, self._attached("runs", _RUNS_SCHEMA, version), buckets, folders
            )
        return new_version

    def bucket(self, expected_rows: int) -> Column:
        """Return the bucket ID expression that :meth:`store` uses for candidates."""
        return get_bucket_id(_CUSTOMER_KEY, bucket_count(expected_rows))

    def store(
        self, candidates: DataFrame, expected_rows: int, gathered: bool = False
    ) -> Observations:
        """Write the candidates and read them back. ``expected_rows`` determines the bucket count.

        Set ``gathered`` to skip the shuffle if they are already partitioned by :meth:`bucket`.
        """
        load_id = self._loads.next_number()
        buckets = bucket_count(expected_rows)
        with self._loads.adding(load_id) as staging:
            write_buckets(candidates, staging, _CUSTOMER_KEY, buckets, gathered)
        folders = list_bucket_folders(self._spark, [self._loads.folder(load_id)])
        stored = read_folders(self._spark, candidates.schema.toDDL(), folders)
        return Observations(stored, load_id, buckets)

    def publish(self, candidates: DataFrame | Observations, runs: DataFrame) -> int:
        """Apply the ``(run_id, verdict)`` runs to Gold and return the new version number.

        Republishing a run replaces its previous data, and a run with the verdict ``error`` is
        retracted. Nothing is published if the result violates the contract.
        """
        passed = runs.filter("verdict <> 'error'").select("run_id", "verdict")
        if isinstance(candidates, DataFrame):
            accepted = _filter_by_runs(candidates, passed, ["run_id"])
            candidates = self.store(accepted, accepted.count())
        incoming = _filter_by_runs(candidates.rows, passed, ["run_id"])
        version = self._versions.next_number()
        existing_runs = self._attached("runs", _RUNS_SCHEMA)
        retained_runs = existing_runs.join(runs, "run_id", "left_anti")
        new_runs = passed.withColumns(
            {"version": lit(version), "load": lit(candidates.load)}
        )

        (prev_buckets, folders), buckets, unchanged = (
            self._contents(),
            candidates.buckets,
            [],
        )
        if folders:
            replaced = self._observations(
                existing_runs.join(runs, "run_id", "left_semi")
            )
            affected, hashes = _materialize_with_buckets(
                _get_affected_customers(incoming, replaced)
            )
            # Estimate the table size from one bucket. If more buckets are needed, rebucket all rows.
            row_estimate = (
                prev_buckets
                * read_folders(self._spark, GOLD_SCHEMA, folders[:1]).count()
            )
            buckets = max(buckets, prev_buckets, bucket_count(row_estimate))
            if buckets == prev_buckets:
                bucket_ids = {str(key_hash % buckets) for key_hash in hashes}
                unchanged = [
                    path
                    for path in folders
                    if path.rpartition("=")[2] not in bucket_ids
                ]
            gold = read_folders(
                self._spark, _STORED_SCHEMA, sorted(set(folders) - set(unchanged))
            )
            history = self._updated(gold, incoming, affected, retained_runs)
        else:
            history = self._history(
                _get_affected_customers(incoming, incoming.limit(0)),
                incoming,
                among=incoming,
            )

        with self._versions.adding(version) as staging:
            write_buckets(history, staging, _CUSTOMER_KEY, buckets)
            to_revalidate = (
                [] if self._contract.is_checked_per(_CUSTOMER_KEY) else unchanged
            )
            to_validate = list_bucket_folders(self._spark, [staging]) + to_revalidate
            run_concurrently(
                self._spark,
                lambda: enforce_contract(
                    read_folders(self._spark, GOLD_SCHEMA, to_validate), self._contract
                ),
                lambda: self._describe(
                    staging, retained_runs.unionByName(new_runs), buckets, unchanged
                ),
            )
        return version

    def _updated(
        self,
        gold: DataFrame,
        incoming: DataFrame,
        affected: DataFrame,
        retained_runs: DataFrame,
    ) -> DataFrame:
        """Return the given Gold buckets with the history of affected customers rebuilt.

        If all of a customer's incoming observations are newer than their last stored one, their
        existing history rows can be reused. Stored observations are reread only for the others.
        """
        watermarks = gold.groupBy(_CUSTOMER_KEY).agg(
            F.max("last_observed").alias("known")
        )
        affected = affected.join(watermarks, _CUSTOMER_KEY, "left").selectExpr(
            _CUSTOMER_KEY,
            "greatest(last_observed, known) AS last_observed",
            "replaced OR (first_observed <= known) <=> true AS late",
        )
        affected = materialize(affected, "customers")
        late_keys, hashes = _materialize_with_buckets(
            affected.filter("late").select(_CUSTOMER_KEY)
        )
        stored = self._observations(retained_runs, hashes)
        rebuilt = self._history(
            affected,
            incoming,
            skew_safe_join(
                stored, late_keys, [_CUSTOMER_KEY], "left_semi", spread_by=["record_id"]
            ),
            gold.join(affected.filter("NOT late"), _CUSTOMER_KEY, "left_semi"),
            among=union_all([incoming, stored]),
        )
        return gold.join(affected, _CUSTOMER_KEY, "left_anti").unionByName(rebuilt)

    def _history(
        self, customers: DataFrame, *observations: DataFrame, among: DataFrame
    ) -> DataFrame:
        """Build the customers' history, using the stored rows in ``among`` to detect hot keys."""
        combined = union_all(observations).select(column_names(CANDIDATES_SCHEMA))
        watermarks = customers.select(_CUSTOMER_KEY, "last_observed")
        history = build_phone_history(
            combined, self._ranking, None if is_broadcastable(among) else among
        )
        return history.join(watermarks, _CUSTOMER_KEY, "left")

    def _observations(
        self, runs: DataFrame, hashes: Collection[int] | None = None
    ) -> DataFrame:
        """Read the runs' observations, pruning buckets by customer key ``hashes`` if given."""
        paths = [
            self._loads.folder(row.load)
            for row in runs.select("load").distinct().collect()
        ]
        folders = list_bucket_folders(self._spark, paths, hashes)
        stored = read_folders(self._spark, CANDIDATES_SCHEMA, folders)
        if not folders:
            return stored
        load_id = regexp_extract("_metadata.file_path", r".*/load=(\d+)/", 1).cast(
            "int"
        )
        return _filter_by_runs(
            stored.withColumn("load", load_id), runs, ["run_id", "load"]
        )

    def _contents(self, version: int | None = None) -> tuple[int, list[str]]:
        """Return a version's bucket count and the folders of its non-empty buckets."""
        folders = self._folder_of(version)
        if not folders:
            return 0, []
        buckets, reused_paths = self._attached(
            "contents", _MANIFEST_SCHEMA, version
        ).first()
        return buckets, list_bucket_folders(self._spark, folders) + [
            self._path + path for path in reused_paths
        ]

    def _describe(
        self, staging: str, runs: DataFrame, buckets: int, reused_paths: list[str]
    ) -> None:
        relative_paths = lit(
            " ".join(folder.removeprefix(self._path) for folder in reused_paths)
        )
        manifest = self._spark.range(1, numPartitions=1).select(
            lit(buckets).alias("buckets"),
            array_remove(split(relative_paths, " "), "").alias("earlier_folders"),
        )
        manifest.write.parquet(side_table_path(staging, "contents"))
        runs.write.parquet(side_table_path(staging, "runs"))

    def _attached(
        self, name: str, schema: str, version: int | None = None
    ) -> DataFrame:
        folders = [side_table_path(folder, name) for folder in self._folder_of(version)]
        return read_folders(self._spark, schema, folders)

    def _folder_of(self, version: int | None) -> list[str]:
        """Return the given or latest version's folder as a list, empty if nothing was published."""
        if version is None:
            return [self._versions.folder(latest) for latest in self.versions()[-1:]]
        if version not in self.versions():
            raise MissingInputError(f"{self._path} has no version {version}")
        return [self._versions.folder(version)]


def _get_affected_customers(incoming: DataFrame, replaced: DataFrame) -> DataFrame:
    """Return each customer's incoming date range and whether any prior observation is replaced."""
    inserts = incoming.select(_CUSTOMER_KEY, utc_date("ingestion_ts").alias("day"))
    deletes = replaced.select(_CUSTOMER_KEY, lit(True).alias("lost"))
    changes = union_all([inserts, deletes]).groupBy(_CUSTOMER_KEY)
    return changes.agg(
        F.min("day").alias("first_observed"),
        F.max("day").alias("last_observed"),
        (count("lost") > 0).alias("replaced"),
    )


def _materialize_with_buckets(customers: DataFrame) -> tuple[DataFrame, list[int]]:
    return materialize_with_metric(
        customers, collect_set(get_bucket_id(_CUSTOMER_KEY)), "customers"
    )


def _filter_by_runs(
    observations: DataFrame, runs: DataFrame, key: list[str]
) -> DataFrame:
    return skew_safe_join(
        observations, runs.select(key), key, "left_semi", spread_by=["record_id"]
    )
