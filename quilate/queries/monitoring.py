"""Dashboard and alert queries over the metric history, scheduler log and lineage log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quilate.config.contract import load_contract
from quilate.config.thresholds import load_thresholds
from quilate.models import anomalies
from quilate.operators import lineage, monitoring
from quilate.operators import run_health as health
from quilate.queries.inputs import AS_OF
from quilate.queries.quality import NOW, new_quality_store
from quilate.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dq_metrics_history")


def threshold_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored KPI values against their thresholds, deduplicating retries."""
    return monitoring.threshold_verdicts(_history(spark, data_dir), load_thresholds())


def dq_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily JSON alerts for the latest run's threshold breaches."""
    store = new_quality_store(spark)
    return store.write_threshold_alerts(_history(spark, data_dir), load_thresholds())


def run_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a JSON alert for each run that failed or had a low valid rate."""
    runs = read_table(spark, data_dir, "job_runs")
    store = new_quality_store(spark)
    return store.write_failure_alerts(
        runs, _history(spark, data_dir), load_thresholds()
    )


def kpi_trend_30d(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Return the daily trend of the four main KPIs over the last 30 days."""
    return monitoring.kpi_trend(_history(spark, data_dir), as_of, days=30)


def daily_traffic_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the daily valid rate as green, yellow or red, overall and per source."""
    daily_rates = monitoring.daily_valid_rates(_history(spark, data_dir))
    return monitoring.traffic_lights(daily_rates, load_thresholds()["valid_rate"])


def valid_rate_vs_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's valid rate with the mean of the previous seven days."""
    return monitoring.compare_to_past_week(
        monitoring.daily_valid_rates(_history(spark, data_dir))
    )


def valid_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid rate relative to its source's baseline."""
    return anomalies.valid_rate_anomalies(_history(spark, data_dir))


def monthly_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate monthly compliance with the quality and freshness SLOs."""
    return monitoring.evaluate_monthly_slos(
        _history(spark, data_dir), load_thresholds()
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's duration against the 15-minute target and the previous success time."""
    return health.run_health(read_table(spark, data_dir, "job_runs"))


def lineage_impact(
    spark: SparkSession, data_dir: str, table: str = "phone_trusted"
) -> DataFrame:
    """Return all tables directly or transitively upstream or downstream of ``table``."""
    return lineage.trace_lineage_impact(
        read_table(spark, data_dir, "lineage_logs"), table
    )


def contract_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the upstream tables of each run that wrote Gold match the data contract."""
    logs = read_table(spark, data_dir, "lineage_logs")
    contract = load_contract()
    return lineage.check_declared_lineage(
        logs, contract.table, contract.upstream_tables
    )


def staleness_alerts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write and return a JSON alert for each long gap in updates to Gold or from a source."""
    runs, bronze = (
        read_table(spark, data_dir, name) for name in ("job_runs", "phone_raw")
    )
    return new_quality_store(spark).write_staleness_alerts(
        runs, bronze, now, load_thresholds()
    )
