"""Materialize the steps of a long job to truncate lineage and clean up shuffle files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from quilate.core.parallel import task_count
from quilate.core.scratch import materialize, materialize_with_metric
from quilate.core.skew import shuffle_partitions

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small, since each is copied off-heap several times on its way to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and release its upstream shuffle files."""
    with _step_settings(df.sparkSession):
        return materialize(df, label)


def store_with_total(
    df: DataFrame, column: Column | str, label: str
) -> tuple[DataFrame, int]:
    """Like :func:`store`, but also return the sum of ``column`` for sizing the next step."""
    with _step_settings(df.sparkSession):
        return materialize_with_metric(df, coalesce(F.sum(column), lit(0)), label)


def shuffle_task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the partition count for a Python step, which AQE would coalesce by byte size alone."""
    return max(task_count(spark, total_size, size_per_task), shuffle_partitions(spark))


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    for name, value in _STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
