"""Metric history reports: threshold states, dashboard series and service-level objectives."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    max_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from quilate.config.thresholds import Limits, Thresholds
from quilate.core.rows import latest_per_key
from quilate.functions.dates import as_date, utc_date
from quilate.functions.states import severity, state_name
from quilate.operators.kpis import MAIN_KPIS

LIGHTS = ["green", "yellow", "red"]
SERIES_KEY = ["layer", "source_system"]


def get_latest_readings(
    history: DataFrame, metrics: Iterable[str] = MAIN_KPIS
) -> DataFrame:
    """Return the value from the latest retry for each run, layer, metric and source.

    NaN is converted to null. A null source denotes the aggregate across all sources.
    """
    key = ["run_id", "layer", "metric_name", "source_system"]
    readings = history.filter(col("metric_name").isin(*metrics)).selectExpr(
        *key, "run_ts", "nanvl(metric_value, NULL) AS metric_value"
    )
    return latest_per_key(readings, key, ["run_ts", "metric_value"])


def lookup_by_metric(
    thresholds: Thresholds, build_expr: Callable[[Limits], Column]
) -> Column:
    """Return a column that applies ``build_expr`` to the limits for each row's ``metric_name``."""
    name = col("metric_name")
    cases = (
        when(name == metric, build_expr(limits))
        for metric, limits in thresholds.items()
    )
    return coalesce(*cases)


def evaluate_readings(history: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the latest readings of metrics that have thresholds, with a severity ``level``."""
    level = lookup_by_metric(
        thresholds, lambda limits: severity(col("metric_value"), limits)
    )
    return get_latest_readings(history, thresholds).withColumn("level", level)


def threshold_verdicts(history: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return each reading with its ``state`` and ``run_state``, the run's worst overall state."""
    overall_level = when(isnull("source_system"), col("level"))
    max_level = F.max(overall_level).over(Window.partitionBy("run_id"))
    state_columns = {
        "state": state_name(col("level")),
        "run_state": state_name(max_level),
    }
    return (
        evaluate_readings(history, thresholds).withColumns(state_columns).drop("level")
    )


def _dated_values(history: DataFrame, metrics: Iterable[str]) -> DataFrame:
    readings = get_latest_readings(history, metrics).filter("metric_value IS NOT NULL")
    return readings.withColumn("metric_date", utc_date("run_ts"))


def kpi_trend(history: DataFrame, as_of: date | str, days: int = 30) -> DataFrame:
    """Return the daily last, minimum and maximum overall value of each main KPI up to ``as_of``."""
    end_date = as_date(as_of)
    return (
        _dated_values(history.filter("source_system IS NULL"), MAIN_KPIS)
        .filter(col("metric_date").between(end_date - timedelta(days - 1), end_date))
        .groupBy("metric_date", "layer", "metric_name")
        .agg(
            max_by("metric_value", struct("run_ts", "run_id")).alias("last_value"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
            count("*").alias("readings"),
        )
    )


def daily_valid_rates(history: DataFrame) -> DataFrame:
    """Return the latest valid rate for each day, layer and source."""
    key = ["metric_date", *SERIES_KEY]
    daily = latest_per_key(
        _dated_values(history, ["valid_rate"]), key, ["run_ts", "run_id"]
    )
    return daily.selectExpr(*key, "run_id", "metric_value AS valid_rate")


def traffic_lights(daily: DataFrame, limits: Limits) -> DataFrame:
    """Add a green, yellow or red ``light`` to daily valid rates."""
    return daily.withColumn(
        "light", state_name(severity(col("valid_rate"), limits), LIGHTS)
    )


def compare_to_past_week(daily: DataFrame) -> DataFrame:
    """Compare each daily valid rate with the mean of the seven calendar days before it."""
    week = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("metric_date"))
        .rangeBetween(-7, -1)
    )
    with_baseline = daily.drop("run_id").withColumns(
        {"week_days": count("*").over(week), "week_mean": avg("valid_rate").over(week)}
    )
    return with_baseline.withColumn("week_ratio", try_divide("valid_rate", "week_mean"))


def evaluate_monthly_slos(history: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Evaluate the quality and freshness SLOs and count incidents for each month.

    The SLO targets are the warning limits. A valid rate below the error limit is an incident.
    """
    quality = thresholds["valid_rate"]
    freshness = thresholds["freshness_hours"]
    overall = history.filter("source_system IS NULL")
    in_scope = overall.filter("metric_name <> 'valid_rate' OR layer = 'silver'")
    readings = _dated_values(in_scope, ["valid_rate", "freshness_hours"])
    valid_rate = expr("if(metric_name = 'valid_rate', metric_value, NULL)")
    freshness_hours = expr("if(metric_name = 'freshness_hours', metric_value, NULL)")
    return readings.groupBy(trunc("metric_date", "month").alias("month_start")).agg(
        count(valid_rate).alias("runs"),
        avg(valid_rate).alias("mean_valid_rate"),
        F.min(valid_rate).alias("min_valid_rate"),
        count_if(valid_rate < quality.error).alias("incidents"),
        (F.round(avg(valid_rate), 10) >= quality.warning).alias("quality_met"),
        count_if(freshness_hours >= freshness.warning).alias("stale_readings"),
        bool_and(freshness_hours < freshness.warning).alias("freshness_met"),
    )
