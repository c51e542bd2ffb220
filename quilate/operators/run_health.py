"""Health metrics for scheduled runs: duration and the end time of the previous successful run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from quilate.core.scratch import materialize_if_large
from quilate.core.skew import skew_safe_join
from quilate.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    elapsed,
    time_bucket,
)

TARGET_MINUTES = 15


def run_health(runs: DataFrame, target_minutes: float = TARGET_MINUTES) -> DataFrame:
    """Return each run's state, duration against the target, and last success before it started."""
    events = runs.selectExpr(
        "stack(2, started_ts, NULL, if(succeeded, ended_ts, NULL), ended_ts) AS (ts, success_ts)"
    )
    timestamped_events = events.filter("ts IS NOT NULL")
    timeline = timestamped_events.groupBy("ts").agg(
        F.max("success_ts").alias("success_ts")
    )
    prior_successes = _with_earlier_success(
        timeline, (MICROS_PER_MINUTE, MICROS_PER_DAY)
    )
    by_start = prior_successes.selectExpr(
        "ts AS started_ts", "earlier_ts AS last_success_ts"
    )

    state = when(isnull("ended_ts"), "unfinished").when(col("succeeded"), "succeeded")
    minutes = elapsed("started_ts", "ended_ts", MICROS_PER_MINUTE)
    duration = when(minutes >= 0, minutes)
    return skew_safe_join(
        runs, by_start, ["started_ts"], "left", spread_by=["run_id"]
    ).select(
        "run_id",
        state.otherwise("failed").alias("state"),
        duration.alias("duration_minutes"),
        (duration < target_minutes).alias("on_target"),
        "last_success_ts",
    )


def _with_earlier_success(
    timeline: DataFrame, bucket_sizes: tuple[int, ...]
) -> DataFrame:
    """Add ``earlier_ts``, the maximum ``success_ts`` among rows with an earlier ``ts``.

    A global running maximum would execute in a single task. Instead, it is computed within each
    time bucket, and the value carried over from earlier buckets is computed recursively from the
    bucket aggregates. The only unpartitioned window is over one row per day.
    """
    preceding = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    if not bucket_sizes:
        return timeline.withColumn("earlier_ts", F.max("success_ts").over(preceding))
    df = materialize_if_large(timeline).withColumn(
        "period", time_bucket("ts", bucket_sizes[0])
    )
    per_bucket = df.groupBy("period").agg(
        F.min("ts").alias("ts"), F.max("success_ts").alias("success_ts")
    )
    carryover = _with_earlier_success(
        per_bucket.drop("period"), bucket_sizes[1:]
    ).select(
        time_bucket("ts", bucket_sizes[0]).alias("period"),
        col("earlier_ts").alias("carried_ts"),
    )
    running_max = F.max("success_ts").over(preceding.partitionBy("period"))
    joined = df.join(carryover, "period")
    return joined.select("ts", coalesce(running_max, "carried_ts").alias("earlier_ts"))
