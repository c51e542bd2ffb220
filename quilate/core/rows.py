"""Generic DataFrame transformations used by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Catalyst inlines a column's expression into every filter that uses it, so expensive parsing
    would run several times per row. A generator acts as an optimization barrier. Filters on the
    other columns are still pushed down to the scan.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(computed)))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols`` with nulls lowest.

    Partial aggregation reduces a heavily skewed key before the shuffle. The remaining columns
    break ties, so the result is deterministic across task retries.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *other_cols)).alias("latest")
    )
    return latest.select(
        [name if name in key_cols else f"latest.{name}" for name in df.columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
