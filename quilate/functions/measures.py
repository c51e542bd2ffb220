"""Helper expressions shared by the data quality reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, try_divide, when

KPI_DECIMALS = 4


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a KPI ratio, rounded half up; null when the denominator is zero."""
    return F.round(try_divide(numerator, denominator), KPI_DECIMALS)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))
