"""Find the connected members of each group without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, least, lit, struct

from quilate.core.skew import size_aware_join
from quilate.llm.steps import shuffle_task_count, store, store_with_total
from quilate.llm.tasks import map_rows
from quilate.llm.tiles import deal_into_tiles, get_balanced_block_bytes

# Takes a tile's payloads and returns a function that reports which candidates match a given member.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_PROBES_PER_GROUP = 8
_BYTES_PER_TASK = 64 << 20
_TILE_KEYS = ["group", "low", "high"]


def link_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_bytes: int
) -> DataFrame:
    """Return ``(node, root)`` links with the same connectivity as all matching pairs per group.

    ``members`` is ``(group, node, weight)`` and ``payloads`` is ``(node, payload)``; ``weight`` is
    the approximate payload size in bytes. A group that fits in ``block_bytes`` takes one pass.
    Larger groups are split into blocks that share a few probe members (``scout``). Members
    connected to the same probe form the dominant component and need no further comparison with
    each other. Only the remaining members are compared against the whole group, so the cost is
    linear for large groups of similar members.
    """
    spark = members.sparkSession
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.sum("weight").alias("bytes")
    )
    sizes, total_bytes = store_with_total(sizes.filter("size > 1"), "bytes", "groups")
    block_bytes = get_balanced_block_bytes(spark, total_bytes, block_bytes)
    num_partitions = shuffle_task_count(spark, total_bytes, _BYTES_PER_TASK)

    def search(tiles: DataFrame) -> DataFrame:
        with_payloads = tiles.join(payloads.hint("merge"), "node").repartition(
            num_partitions, *_TILE_KEYS
        )
        ordered = with_payloads.sortWithinPartitions(*_TILE_KEYS, desc("scout"), "node")
        return map_rows(
            ordered.select(*_TILE_KEYS, "block", "node", "weight", "split", "payload"),
            partial(_search_tiles, matcher),
            "group long, node long, root long, weight long, split boolean",
        )

    with_sizes = size_aware_join(members, sizes, ["group"], "inner", spread_by=["node"])
    block_roots = search(_assign_blocks_with_probes(with_sizes, block_bytes))
    block_roots, split_count = store_with_total(
        block_roots, col("split").cast("int"), "found"
    )
    links = block_roots.select("node", "root")
    if not split_count:
        return links
    remaining = deal_into_tiles(
        _flag_dominant_components(block_roots.filter("split")), ["group"], block_bytes
    )
    remaining = remaining.withColumns({"scout": lit(False), "split": lit(False)})
    return links.union(search(remaining).select("node", "root"))


def _assign_blocks_with_probes(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member to one block of its group, and replicate probes to every block."""
    probe_count_sql = f"least({_PROBES_PER_GROUP}, size DIV blocks)"
    hash_block_sql = "array(pmod(xxhash64(node), blocks))"
    return (
        members.withColumn("blocks", least(ceil(col("bytes") / block_bytes), "size"))
        .withColumn(
            "scout", expr(f"pmod(xxhash64(group, node), size) < {probe_count_sql}")
        )
        .withColumn(
            "block",
            expr(f"explode(if(scout, sequence(0, blocks - 1), {hash_block_sql}))"),
        )
        .selectExpr("*", "block AS low", "block AS high", "blocks > 1 AS split")
    )


def _flag_dominant_components(block_roots: DataFrame) -> DataFrame:
    """Return split-group members, flagging those with their group's most common root as ``guest``."""
    counts = block_roots.groupBy("group", "root").count()
    dominant_roots = counts.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("core")
    )
    joined = size_aware_join(
        block_roots,
        store(dominant_roots, "cores"),
        ["group"],
        "inner",
        spread_by=["node"],
    )
    members = joined.groupBy("group", "node").agg(
        F.max("weight").alias("weight"), expr("bool_or(root = core) AS guest")
    )
    return store(members, "members")


def _search_tiles(matcher: Matcher, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (group, low, high), tile in groupby(rows, itemgetter(0, 1, 2)):
        *_, blocks, nodes, weights, split, payloads = zip(*tile)
        block_ids = None if low == high else np.array(blocks)
        roots = _find_roots(len(nodes), block_ids, matcher(payloads))
        for node, weight, root in zip(nodes, weights, roots.tolist()):
            if split[0] or node != nodes[root]:
                yield group, node, nodes[root], weight, split[0]


def _find_roots(
    count: int,
    block_ids: np.ndarray | None,
    is_linked: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the lowest index in each member's connected component, skipping visited members."""
    roots = np.arange(count)
    unvisited = np.arange(count)
    while unvisited.size > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and unvisited.size:
            member = frontier.pop()
            candidates = (
                unvisited
                if block_ids is None
                else unvisited[block_ids[unvisited] != block_ids[member]]
            )
            if candidates.size:
                neighbours = candidates[is_linked(member, candidates)]
                roots[neighbours] = root
                frontier.extend(neighbours)
                unvisited = unvisited[roots[unvisited] != root]
    return roots
