"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from quilate.core.folders import ManagedFolder
from quilate.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_register_cleanup: ContextVar[Callable] = ContextVar(
    "clean_up_later", default=atexit.register
)


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new scratch directory under ``spark.checkpoint.dir``.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at process exit.
    """
    folder = ManagedFolder(spark, get_scratch_root(spark), f"quilate-{label}")
    _register_cleanup.get()(_delete_if_possible, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, invalidating DataFrames that read them."""
    with ExitStack() as stack:
        stack.callback(_register_cleanup.reset, _register_cleanup.set(stack.callback))
        yield


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return the path of a new :func:`scratch_folder`."""
    return str(scratch_folder(spark, label))


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage, enables downstream column pruning, and gives the planner the true size.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric: Column, label: str
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and collect an aggregate metric during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("value")), label)
    return materialized, observation.get["value"]


def materialize_counting(rows: DataFrame, flag: str) -> tuple[DataFrame, int]:
    """Materialize one iteration's result and count the rows where ``flag`` is true."""
    return materialize_with_metric(rows, count_if(flag), "step")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which is based on compressed file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables, excluding those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size != default_size)


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def materialize_if_large(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Materialize a large DataFrame for reuse. Small ones are cheaper to recompute."""
    return rows if is_broadcastable(rows) else materialize(rows, label)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _delete_if_possible(folder: ManagedFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.delete()
