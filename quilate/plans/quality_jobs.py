"""Data quality jobs that compute and persist metrics, reports, alerts and the review queue."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, md5, struct, to_json, unix_micros, when

from quilate.config.thresholds import Thresholds
from quilate.core.folders import ReadOnlyPath, NumberedFolders
from quilate.core.parallel import run_concurrently
from quilate.core.scratch import materialize, materialize_if_large
from quilate.core.skew import skew_safe_join
from quilate.errors import MissingInputError
from quilate.functions.phones import mask_long_numbers
from quilate.operators import alerts, gates, kpis
from quilate.operators.candidates import (
    SHARED_NUMBERS_SCHEMA,
    gold_candidates,
    find_shared_numbers,
)
from quilate.operators.phone_rules import PhoneRules
from quilate.operators.silver import drop_redeliveries
from quilate.sources.partitioned import PartitionedTable
from quilate.sources.sinks import repartition_for_write, write_version
from quilate.sources.tables import (
    JOB_RUNS_SCHEMA,
    LINEAGE_SCHEMA,
    METRICS_SCHEMA,
    read_folders,
)
from quilate.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

RUN_COUNTERS_SCHEMA = (
    "run_id string, layer string, total_records bigint, valid_count bigint, invalid_count bigint, "
    "suspect_count bigint, duplicate_pairs bigint, missing_phones bigint, format_errors bigint, "
    "ended_ts timestamp, processing_time_seconds double"
)


@dataclass(frozen=True)
class MeasuredRuns:
    """Per-run counts and KPIs, the small aggregates from which all quality outputs are derived."""

    counts: DataFrame
    kpis: DataFrame


@dataclass(frozen=True)
class MetricsOutcome:
    """The updated metric history and the job's runs that breached an error threshold."""

    history: DataFrame
    failed_runs: DataFrame
    failed: bool


def filter_by_run(df: DataFrame, run_id: str | None) -> DataFrame:
    """Filter to ``run_id``, raising if it does not exist. Return all rows if it is None."""
    if run_id is None:
        return df
    run_df = df.filter(col("run_id") == run_id)
    if run_df.isEmpty():
        raise MissingInputError(f"there is no run {run_id}")
    return run_df


def measure_runs(
    silver: DataFrame, candidates: DataFrame, customers: DataFrame
) -> MeasuredRuns:
    """Compute per-run counts and KPIs, and materialize them for reuse across outputs."""
    counts, coverage = run_concurrently(
        silver.sparkSession,
        lambda: materialize(kpis.record_counts(silver), "counts"),
        lambda: materialize(kpis.candidate_counts(candidates, customers), "coverage"),
    )
    return MeasuredRuns(
        counts, materialize(kpis.run_kpis(counts, coverage, customers), "kpis")
    )


def measure_silver(
    silver: DataFrame,
    rules: PhoneRules,
    customers: DataFrame,
    run_id: str | None = None,
    sampled_from: DataFrame | None = None,
) -> MeasuredRuns:
    """Compute metrics for one or all runs from validated records that may include redeliveries.

    Large inputs are materialized with only the required columns, so validation runs once.
    """
    records = materialize_if_large(
        filter_by_run(silver, run_id).drop("phone", "ingestion_date"), "records"
    )
    candidates = gold_candidates(records, rules, sampled_from)
    return measure_runs(drop_redeliveries(records), candidates, customers)


def check_release(
    silver: DataFrame,
    rules: PhoneRules,
    customers: DataFrame,
    run_id: str,
    profile: gates.ReleaseProfile = gates.ReleaseProfile(),
) -> Row:
    """Return a staged run's release gate decision, including ``passed`` and ``failed_checks``."""
    run_metrics = measure_silver(silver, rules, customers, run_id)
    decision = gates.release_gate(run_metrics.kpis, profile).first()
    log.info("release on run %s: %s", run_id, "pass" if decision.passed else "block")
    return decision


class QualityStore:
    """Stores quality job outputs under one root folder. A rerun overwrites only its own output."""

    def __init__(
        self, spark: SparkSession, root: str, dashboard_link: str | None = None
    ) -> None:
        def create_run_table(
            name: str, schema: str, file_format: str = "parquet"
        ) -> PartitionedTable:
            return PartitionedTable(
                spark, f"{root}/{name}", schema, "run_id", file_format
            )

        self._root = root
        self._link = dashboard_link or ReadOnlyPath(spark, f"{root}/reports").uri
        self.metrics = create_run_table("dq_metrics_phone", METRICS_SCHEMA)
        self.lineage = create_run_table("lineage_logs", LINEAGE_SCHEMA)
        self.reports = create_run_table("reports", gates.RUN_REPORTS_SCHEMA, "json")
        self.run_log = create_run_table("run_log", JOB_RUNS_SCHEMA)
        self.counters = create_run_table("run_counters", RUN_COUNTERS_SCHEMA)
        self.review_queue = VersionedTable(
            spark, f"{root}/review_queue", SHARED_NUMBERS_SCHEMA
        )

    def add_metrics(
        self, run_metrics: MeasuredRuns, thresholds: Thresholds
    ) -> MetricsOutcome:
        """Write the runs' KPIs to the metric history before checking whether any run failed."""
        metrics_df = kpis.metric_rows(run_metrics.counts, run_metrics.kpis)
        self.metrics.replace(repartition_for_write(metrics_df, "run_id"))
        failed_runs = gates.publication_gate(run_metrics.kpis, thresholds).filter(
            "NOT published"
        )
        failure_count = failed_runs.count()
        if failure_count:
            log.error("%d runs are beyond an error threshold", failure_count)
        return MetricsOutcome(self.metrics.read(), failed_runs, failure_count > 0)

    def write_reports(
        self, run_metrics: MeasuredRuns, thresholds: Thresholds
    ) -> DataFrame:
        """Write each run's JSON report to its ``run_id=<id>`` partition and return all reports."""
        self.reports.replace(
            gates.build_run_reports(run_metrics.counts, run_metrics.kpis, thresholds)
        )
        return self.reports.read()

    def log_runs(
        self,
        outcomes: DataFrame,
        started_at: datetime,
        counters: DataFrame | None = None,
    ) -> None:
        """Log ``(run_id, succeeded, error_message)`` outcomes and counters for runs ending now.

        The run log shares the scheduler log's schema, so the same monitoring can read both.
        """
        ended_at = datetime.now(timezone.utc)
        timing_columns = {"started_ts": lit(started_at), "ended_ts": lit(ended_at)}
        masked = outcomes.withColumn(
            "error_message", mask_long_numbers("error_message")
        )
        writes = [partial(self.run_log.replace, masked.withColumns(timing_columns))]
        if counters is not None:
            timing_columns["processing_time_seconds"] = lit(
                (ended_at - started_at).total_seconds()
            )
            writes.append(
                partial(self.counters.replace, counters.withColumns(timing_columns))
            )
        run_concurrently(outcomes.sparkSession, *writes)

    def write_review_queue(self, silver: DataFrame, rules: PhoneRules) -> DataFrame:
        """Queue the runs' widely shared numbers for manual review and return the full queue."""
        queued = self.review_queue.read()
        run_ids = silver.select("run_id").distinct()
        other_runs_df = skew_safe_join(
            queued, run_ids, ["run_id"], "left_anti", ["phone_e164"]
        )
        self.review_queue.publish(
            other_runs_df.unionByName(find_shared_numbers(silver, rules))
        )
        return self.review_queue.read()

    def write_threshold_alerts(
        self, history: DataFrame, thresholds: Thresholds
    ) -> DataFrame:
        """Write a JSON payload per threshold breach in the latest run and return the alerts."""
        alerts_df = alerts.threshold_alerts(history, thresholds)
        return self._write_payloads(alerts_df, "threshold_alerts")

    def write_failure_alerts(
        self, runs: DataFrame, history: DataFrame, thresholds: Thresholds
    ) -> DataFrame:
        """Write a JSON payload for each failed or low-valid-rate run and return the alerts."""
        alerts_df = alerts.failure_alerts(runs, history, thresholds["valid_rate"].error)
        return self._write_payloads(alerts_df, "failure_alerts")

    def write_staleness_alerts(
        self, runs: DataFrame, bronze: DataFrame, now: datetime, thresholds: Thresholds
    ) -> DataFrame:
        """Write a JSON payload for each freshness breach and return the alerts.

        Payloads are deduplicated across checks, so each breach is written once per severity.
        """
        spark = runs.sparkSession
        freshness_limits = thresholds["freshness_hours"]
        alerts_df = materialize(
            alerts.staleness_alerts(runs, bronze, now, freshness_limits), "alerts"
        )
        dedup_key = struct(
            "layer", "source_system", unix_micros("silent_since"), "severity"
        )
        threshold = when(col("severity") == "error", freshness_limits.error).otherwise(
            freshness_limits.warning
        )
        payloads = alerts_df.withColumnRenamed(
            "silent_hours", "current_value"
        ).withColumns(
            {
                "alert_id": md5(to_json(dedup_key)),
                "metric": lit("freshness_hours"),
                "threshold": threshold.cast("double"),
            }
        )
        alert_versions = NumberedFolders(
            spark, f"{self._root}/staleness_alerts", "version"
        )
        folders = [
            alert_versions.folder(version) for version in alert_versions.numbers()
        ]
        existing_ids = read_folders(
            spark, "alert_id string", folders, file_format="json"
        )
        self._write_payloads(
            payloads.join(existing_ids, "alert_id", "left_anti"), "staleness_alerts"
        )
        return alerts_df

    def _write_payloads(self, alerts_df: DataFrame, name: str) -> DataFrame:
        alerts_df = materialize(alerts_df, "alerts")
        payloads = alerts_df.withColumn("dashboard_link", lit(self._link))
        write_version(payloads, f"{self._root}/{name}", "json")
        return alerts_df
