"""Data quality metrics and quality gates for phone pipeline runs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quilate.config.thresholds import load_thresholds
from quilate.core.scratch import scratch_path
from quilate.operators import gates, kpis, sampling
from quilate.operators.silver import validate_records
from quilate.plans.quality_jobs import MeasuredRuns, QualityStore, measure_silver
from quilate.queries.inputs import PhoneInputs
from quilate.sources.tables import read_table

NOW = datetime(2024, 12, 15, 8, tzinfo=timezone.utc)


def new_quality_store(spark: SparkSession) -> QualityStore:
    """Create an empty scratch store for one query's metrics, reports or alerts."""
    return QualityStore(spark, scratch_path(spark, "quality"))


def _get_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.record_counts(PhoneInputs(spark, data_dir).silver)


def _measure_runs(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> MeasuredRuns:
    inputs = PhoneInputs(spark, data_dir)
    return measure_silver(inputs.validated, inputs.rules, inputs.customers, run_id)


def dq_metrics_calculate(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Add the KPIs for one run, or all runs, to the metric history and return the history."""
    run_metrics = _measure_runs(spark, data_dir, run_id)
    return new_quality_store(spark).add_metrics(run_metrics, load_thresholds()).history


def dq_run_report(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write the JSON quality report for one run, or all runs, and read it back."""
    run_metrics = _measure_runs(spark, data_dir, run_id)
    return new_quality_store(spark).write_reports(run_metrics, load_thresholds())


def publication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run can be published; errors block it and warnings only flag it."""
    return gates.publication_gate(
        _measure_runs(spark, data_dir).kpis, load_thresholds()
    )


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged run meets the strict thresholds required for deployment."""
    return gates.release_gate(_measure_runs(spark, data_dir).kpis)


def sampled_release_gate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Run the release gate on a staging sample, measuring coverage over the sampled customers.

    Shared numbers are detected across all customers, including those outside the sample.
    """
    inputs = PhoneInputs(spark, data_dir)
    sample = validate_records(
        sampling.sample_records(inputs.raw, fraction, seed), inputs.rules
    )
    customers = sampling.sample_customers(inputs.customers, fraction, seed)
    run_metrics = measure_silver(
        sample, inputs.rules, customers, sampled_from=inputs.validated
    )
    return gates.release_gate(run_metrics.kpis)


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's lineage edges and return the lineage log."""
    lineage_log = new_quality_store(spark).lineage
    lineage_log.replace(gates.lineage_edges(publication_gate(spark, data_dir)))
    return lineage_log.read()


def valid_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality rates by source, per run and overall, to identify sources of bad data."""
    return kpis.rates_by_source(_get_record_counts(spark, data_dir))


def invalid_reason_share(
    spark: SparkSession, data_dir: str, reasons: int = 10
) -> DataFrame:
    """Return each run's most frequent invalid reasons, with the share and top source of each."""
    return kpis.top_reasons(_get_record_counts(spark, data_dir), reasons)


def duplicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-run rates of duplicate (customer, number) pairs and multi-customer numbers."""
    return kpis.duplicate_rates(PhoneInputs(spark, data_dir).silver)


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed and failed records per run and layer, with the change in volume."""
    inputs = PhoneInputs(spark, data_dir)
    counts = kpis.record_counts(inputs.silver)
    return kpis.layer_counters(inputs.raw, counts, inputs.candidates)


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the time since the last ingestion, per source and overall."""
    thresholds = load_thresholds()["freshness_hours"]
    return kpis.source_freshness(
        read_table(spark, data_dir, "phone_raw"), now, thresholds
    )


def gold_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion-to-Gold lag per run and source, including delays from blocked runs."""
    candidates = PhoneInputs(spark, data_dir).candidates
    gate = publication_gate(spark, data_dir)
    return kpis.publication_lag(candidates, gate, load_thresholds()["freshness_hours"])


def approx_phone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and number counts per source and month, with totals."""
    return kpis.estimate_coverage(PhoneInputs(spark, data_dir).silver)
