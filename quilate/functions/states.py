"""Evaluating a KPI against its thresholds. Severity is the state's index, so higher is worse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

from quilate.config.thresholds import Limits

STATES = ["ok", "warning", "error"]
OK, WARNING, ERROR = range(len(STATES))


def severity(value: Column, limits: Limits) -> Column:
    """Return the severity of the worst threshold breached. A null KPI counts as an error."""

    def is_within(limit: float) -> Column:
        return value >= limit if limits.lower_is_worse else value <= limit

    return (
        when(is_within(limits.warning), OK)
        .when(is_within(limits.error), WARNING)
        .otherwise(ERROR)
    )


def state_name(level: Column, names: list[str] = STATES) -> Column:
    """Return the state name for a severity level."""
    return get(lit(names), level)


def classify_state(value: Column, limits: Limits) -> Column:
    """Classify a KPI value as ``ok``, ``warning`` or ``error``."""
    return state_name(severity(value, limits))
