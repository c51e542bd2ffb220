"""Build alert rows. Downstream consumers handle delivery by chat or email."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, struct, when

from quilate.config.thresholds import Limits, Thresholds
from quilate.core.rows import union_all
from quilate.functions.dates import MICROS_PER_HOUR, elapsed, time_bucket
from quilate.functions.phones import mask_phones_in_text
from quilate.functions.states import ERROR, OK, severity, state_name
from quilate.operators.monitoring import (
    lookup_by_metric,
    evaluate_readings,
    get_latest_readings,
)

WARNING_CHANNELS = "chat"
ERROR_CHANNELS = "chat,email"


def threshold_alerts(history: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the latest run's threshold breaches, with the threshold and notification channels."""
    latest_run = history.agg(F.max(struct("run_ts", "run_id"))["run_id"]).scalar()
    evaluated = evaluate_readings(
        history.filter(col("run_id") == latest_run), thresholds
    )
    level = col("level")
    threshold = lookup_by_metric(
        thresholds,
        lambda limits: when(level == ERROR, limits.error).otherwise(limits.warning),
    )
    return evaluated.filter(level != OK).select(
        "run_id",
        "layer",
        "source_system",
        col("metric_name").alias("metric"),
        col("metric_value").alias("current_value"),
        threshold.cast("double").alias("threshold"),
        state_name(level).alias("severity"),
        _channels_for_level(level),
    )


def failure_alerts(
    runs: DataFrame, history: DataFrame, min_valid_rate: float
) -> DataFrame:
    """Return runs that failed or fell below ``min_valid_rate``, masking phone numbers in errors."""
    overall_metrics = history.filter("layer = 'silver' AND source_system IS NULL")
    rates = get_latest_readings(overall_metrics, ["valid_rate"]).selectExpr(
        "run_id", "metric_value AS valid_rate"
    )
    failed = ~col("succeeded")
    low_rate = col("valid_rate") < min_valid_rate
    cause = (
        when(failed & low_rate, "both")
        .when(failed, "job_failed")
        .otherwise("low_valid_rate")
    )
    return (
        runs.join(rates, "run_id", "left")
        .filter(failed | low_rate)
        .select(
            "run_id",
            cause.alias("cause"),
            "valid_rate",
            mask_phones_in_text("error_message").alias("error_message"),
        )
    )


def staleness_alerts(
    runs: DataFrame, bronze: DataFrame, now: datetime, limits: Limits
) -> DataFrame:
    """Return past and ongoing gaps in Gold or source updates that exceed the freshness limits.

    Gold is updated when a run succeeds, and a source whenever a record is ingested. If Gold has
    never been updated, an error alert with null timestamps is returned. Updates are pre-aggregated
    into time buckets too short to hide a reportable gap, so each window partition is bounded by the
    time range rather than the record count.
    """
    gold = runs.filter("succeeded").selectExpr("'gold' AS layer", "ended_ts AS ts")
    sources = bronze.selectExpr(
        "'bronze' AS layer", "source_system", "ingestion_ts AS ts"
    )
    updates = union_all([gold, sources]).filter(col("ts") <= now)
    # This null-timestamp sentinel sorts first, so it is the last row only if Gold has no updates.
    updates = union_all(
        [updates, runs.sparkSession.range(1).selectExpr("'gold' AS layer")]
    )
    bucket = time_bucket("ts", max(int(limits.warning * MICROS_PER_HOUR), 1))
    buckets = updates.groupBy("layer", "source_system", bucket).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("silent_since")
    )
    source_window = Window.partitionBy("layer", "source_system").orderBy("first_ts")
    gap_hours = elapsed(
        "silent_since", coalesce("resumed_ts", lit(now)), MICROS_PER_HOUR
    )
    level = severity(gap_hours, limits)
    return (
        buckets.withColumn("resumed_ts", lead("first_ts").over(source_window))
        .filter((level != OK) & expr("silent_since IS NOT NULL OR resumed_ts IS NULL"))
        .select(
            "layer",
            "source_system",
            "silent_since",
            "resumed_ts",
            gap_hours.alias("silent_hours"),
            state_name(level).alias("severity"),
            _channels_for_level(level),
        )
    )


def _channels_for_level(level: Column) -> Column:
    return (
        when(level == ERROR, ERROR_CHANNELS)
        .otherwise(WARNING_CHANNELS)
        .alias("channels")
    )
