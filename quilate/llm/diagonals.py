"""Group text-pattern matches into alignments by diagonal (text position minus pattern position)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, lag


def with_alignments(
    matches: DataFrame, pair_keys: Sequence[str], max_drift: Column | int
) -> DataFrame:
    """Add an ``alignment`` id for each run of diagonals with gaps of at most ``max_drift``.

    An inserted or deleted word shifts the rest of a match to an adjacent ``diagonal``.
    ``pair_keys`` identifies one text and one pattern, so text length bounds each window partition.
    """
    by_diagonal = Window.partitionBy(*pair_keys).orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(by_diagonal)
    return (
        matches.withColumn("apart", gap > max_drift)
        .withColumn("alignment", count_if("apart").over(by_diagonal))
        .drop("apart")
    )
