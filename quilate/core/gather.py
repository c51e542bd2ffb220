"""Repartitioning that lets an aggregation and its partitioned write share a single shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64, zeroifnull

from quilate.core.parallel import task_count

TASK = "_task"
ROWS_PER_TASK = 500_000


def repartition_for_write(
    df: DataFrame, partition_col: Column, key: Sequence[str], sized_as: DataFrame
) -> DataFrame:
    """Distribute rows evenly across tasks so that each output partition spans few tasks.

    Rows with the same ``partition_col`` and ``key`` go to one task, identified by the ``TASK``
    column; grouping by it and the key needs no further shuffle. Row counts from ``sized_as`` give
    each output partition a contiguous offset range. The full range is divided equally among tasks,
    so large partitions are split and small ones share a task.
    """
    spark = df.sparkSession
    part_hash = xxhash64(partition_col)
    sizes = (
        sized_as.groupBy(part_hash.alias("_folder"))
        .agg(count("*").alias("_size"))
        .toArrow()
    )
    *offsets, total_rows = accumulate(sizes["_size"].to_pylist(), initial=0)
    ranges = spark.createDataFrame(
        sizes.append_column("_start", pa.array(offsets, pa.int64()))
    )
    num_tasks = task_count(spark, total_rows, ROWS_PER_TASK)
    row_offset = col("_start") + pmod(xxhash64(*key), "_size")
    task_id = zeroifnull(
        (row_offset / max(math.ceil(total_rows / num_tasks), 1)).cast("int")
    )
    joined = df.join(broadcast(ranges), part_hash == col("_folder"), "left")
    return joined.select(*df.columns, task_id.alias(TASK)).repartitionById(
        num_tasks, TASK
    )
