"""Helpers for running Spark actions concurrently and tuning parallelism."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quilate.core.scratch import estimated_bytes, input_bytes, is_broadcastable
from quilate.core.skew import shuffle_partitions


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently to use idle cores, and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``size_per_task``, at least one per core."""
    return max(
        math.ceil(total_size / size_per_task), spark.sparkContext.defaultParallelism
    )


def tasks_for_input(df: DataFrame, bytes_per_task: int) -> int | None:
    """Return a task count scaled to the input size, or ``None`` if the input fits in one task.

    The count is never below the session's shuffle partitions; otherwise a join would reshuffle.
    """
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    if size_bytes <= bytes_per_task:
        return None
    return max(task_count(spark, size_bytes, bytes_per_task), shuffle_partitions(spark))


def repartition_if_small(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input across all cores before costly work; large ones have enough splits."""
    if is_broadcastable(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *key_cols
        )
    return df


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table across all cores if its scan would leave most of them idle.

    Spark can't split a row group, and a file often has only one. A table with at least one full
    split per core, or one file per two cores, is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if (
        estimated_bytes(df) < num_cores * split_bytes
        and 2 * len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df
