"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which rules out joining to an aggregate, and it can't anticipate rows that grow in the join. Joins
on keys such as catch-all customers, call-centre numbers or a site-wide logo are salted here instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    element_at,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from quilate.core.scratch import is_broadcastable

SaltColumns = Sequence[str]
SaltCounts = dict[int, int]

# Salt buckets hash to arbitrary partitions. Small ones even out; partition-sized ones would collide.
_SALTS_PER_PARTITION = 4
_PARTITIONS_PER_SKETCH, _COUNTERS = 16, 64
_MOST_BROADCAST_BYTES = 64 << 20
_BYTES_PER_HASHED_ROW = 32
_LEFT_SLICE = "_left_slice"
_RIGHT_SLICE = "_right_slice"


def skew_safe_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: SaltColumns,
    hot_as: DataFrame | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, on, how)`` when the facts may be skewed on the join key.

    A lookup within the session's broadcast threshold is broadcast; a larger one goes through
    :func:`salted_join`. The size is the planner's estimate, so this suits narrow lookups only.
    If the facts are expensive to compute, pass ``hot_as`` to detect hot keys from it instead.
    """
    if is_broadcastable(lookup):
        # Without the hint, the planner may re-estimate the size in the join and shuffle the hot key.
        return facts.join(broadcast(lookup), list(on), how)
    salt_counts = hot_key_slices(facts if hot_as is None else hot_as, on)
    return salted_join(facts, lookup, on, how, spread_by, salt_counts)


def size_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: SaltColumns,
) -> DataFrame:
    """Join like :func:`skew_safe_join`, for a stored lookup whose compression ratio is unknown.

    A lookup estimated to be small is scanned again, and broadcast only if its measured size fits.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_HASHED_ROW
    if (
        is_broadcastable(lookup)
        and (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= _MOST_BROADCAST_BYTES
    ):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, spread_by)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: SaltColumns,
    salt_counts: SaltCounts | None = None,
) -> DataFrame:
    """Run a salted sort-merge join that never broadcasts, whatever the lookup's estimated size.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Each hot key's facts are spread
    across tasks by a hash of ``spread_by``, and only that key's lookup rows are replicated.
    Joins of the same facts on the same key can reuse ``salt_counts`` from :func:`hot_key_slices`.
    """
    salt_counts = hot_key_slices(facts, on) if salt_counts is None else salt_counts
    facts, lookup = _salt_hot_keys(
        facts, lookup, on, salt_counts, spread_by, _LEFT_SLICE
    )
    return facts.join(lookup.hint("merge"), [*on, _LEFT_SLICE], how).drop(_LEFT_SLICE)


def many_to_many_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_salt_by: SaltColumns,
    right_salt_by: SaltColumns,
) -> DataFrame:
    """Left join two DataFrames when either or both may be skewed on the join key."""
    if is_broadcastable(left) and is_broadcastable(right):
        return left.join(broadcast(right), list(on), "left")
    left_salt_counts = hot_key_slices(left, on)
    right_salt_counts = hot_key_slices(right, on)
    right_keys = right.select(*on).distinct()
    unmatched = salted_join(
        left, right_keys, on, "left_anti", left_salt_by, left_salt_counts
    )
    left, right = _salt_hot_keys(
        left, right, on, left_salt_counts, left_salt_by, _LEFT_SLICE
    )
    right, left = _salt_hot_keys(
        right, left, on, right_salt_counts, right_salt_by, _RIGHT_SLICE
    )
    matched = left.join(right, [*on, _LEFT_SLICE, _RIGHT_SLICE]).drop(
        _LEFT_SLICE, _RIGHT_SLICE
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def preaggregate_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    hot_as: DataFrame | None = None,
) -> DataFrame:
    """Aggregate only the rows with hot keys, ahead of a shuffle by that key.

    When most keys have only a row or two, pre-aggregating them all would cost a second full shuffle.
    """
    hot_key_hashes = list(hot_key_slices(df if hot_as is None else hot_as, key))
    if not hot_key_hashes:
        return df
    is_hot = xxhash64(*key).isin(hot_key_hashes)
    return df.filter(~is_hot).unionByName(aggregate(df.filter(is_hot)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_slices(df: DataFrame, key: Sequence[str]) -> SaltCounts:
    """Map each hot key's hash to the number of salt buckets it needs.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions regardless of table size. They are detected in one scan by merging per-task
    frequent-items sketches; an inexact count affects only how evenly rows are distributed. Keys
    are sharded across many small sketches so that no single task has to merge them all.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sketch_id = pmod("key", lit(math.ceil(num_partitions / _PARTITIONS_PER_SKETCH)))
    sketches = (
        df.select(xxhash64(*key).alias("key"))
        .groupBy(sketch_id)
        .agg(F.count("*"), expr(f"approx_top_k(key, {_COUNTERS}, {_COUNTERS})"))
        .collect()
    )
    rows_per_partition = sum(count for _, count, _ in sketches) / num_partitions
    key_loads = {
        k: count / rows_per_partition
        for *_, top_keys in sketches
        for k, count in top_keys
    }
    return {
        k: math.ceil(load * _SALTS_PER_PARTITION)
        for k, load in key_loads.items()
        if load > 1
    }


def _salt_hot_keys(
    skewed: DataFrame,
    replicated: DataFrame,
    key: Sequence[str],
    salt_counts: SaltCounts,
    spread_by: SaltColumns,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    if not salt_counts:
        return skewed.withColumn(salt_column, lit(0)), replicated.withColumn(
            salt_column, lit(0)
        )
    key_hash = xxhash64(*key)
    count_map = expr(
        "map({})".format(", ".join(f"{k}L, {n}L" for k, n in salt_counts.items()))
    )
    num_salts = when(
        key_hash.isin(list(salt_counts)), element_at(count_map, key_hash)
    ).otherwise(1)
    # The partition id spreads even identical rows and, unlike a random salt, is stable across retries.
    salt = xxhash64(*spread_by, spark_partition_id())
    return (
        skewed.withColumn(salt_column, pmod(salt, num_salts)),
        replicated.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1))),
    )
