"""Partition arbitrarily large groups into task-sized tiles for pairwise comparison.

Members flagged as ``guest`` need not be compared with each other; non-guests must be compared with
every other member of their group. Guests and non-guests are hashed into separate blocks, and a tile
is a pair of blocks with ``low <= high``. Comparing across each tile's two blocks, or within the
block when ``low == high``, covers every required pair exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, when

from quilate.core.skew import size_aware_join, shuffle_partitions
from quilate.llm.steps import store

_MIN_BLOCK_BYTES = 64 << 10


def get_balanced_block_bytes(
    spark: SparkSession, total_bytes: int, max_bytes: int
) -> int:
    """Size blocks to the average shuffle partition, with a floor and a cap of ``max_bytes``."""
    return min(
        max_bytes, max(_MIN_BLOCK_BYTES, total_bytes // shuffle_partitions(spark))
    )


def deal_into_tiles(
    members: DataFrame, group_cols: Sequence[str], block_bytes: int
) -> DataFrame:
    """Replicate ``(*group_cols, node, weight, guest)`` per tile, adding ``block, low, high``."""
    weight, is_guest = col("weight"), col("guest")
    block_counts = members.groupBy(*group_cols).agg(
        _block_count(when(~is_guest, weight), block_bytes).alias("own_blocks"),
        _block_count(when(is_guest, weight), block_bytes).alias("guest_blocks"),
    )
    block_counts = store(block_counts.filter("own_blocks > 0"), "tiles")
    block = """if(guest, own_blocks + pmod(xxhash64(node), greatest(guest_blocks, 1)),
                  pmod(xxhash64(node), own_blocks))"""
    partners = "sequence(0, own_blocks + if(guest, 0, guest_blocks) - 1)"
    return (
        size_aware_join(members, block_counts, group_cols, "inner", spread_by=["node"])
        .selectExpr(
            *members.columns, f"{block} AS block", f"explode({partners}) AS partner"
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def _block_count(weight: Column, block_bytes: int) -> Column:
    """Build an aggregate for the number of blocks needed by members with a non-null weight."""
    return least(ceil(F.sum(weight) / block_bytes), count(weight))
