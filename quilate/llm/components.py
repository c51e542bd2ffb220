"""Connected components of documents or vectors: union-find within tasks, star contraction across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, size

from quilate.core.graph import connected_components
from quilate.core.parallel import task_count
from quilate.core.skew import size_aware_join
from quilate.llm.steps import store, store_with_total

LINKS_SCHEMA = "node long, root long"


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while left.size:
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def find_connected_components(
    edges: DataFrame, links_per_task: int = 2_000_000
) -> DataFrame:
    """Return ``(node, component)`` for every edge endpoint; a component's id is its smallest node.

    Each task contracts one bounded range partition of the edges. Only roots that share a node go on
    to the distributed pass. There are few of them, as a root's edges mostly fall in one partition.
    """
    edges, num_edges = store_with_total(edges.filter("node <> root"), lit(1), "links")
    num_tasks = task_count(edges.sparkSession, num_edges, links_per_task)
    contracted = edges.repartitionByRange(num_tasks, "root", "node").mapInArrow(
        _contract, LINKS_SCHEMA
    )
    nodes = contracted.groupBy("node").agg(
        F.min("root").alias("root"), collect_set("root").alias("roots")
    )
    nodes, num_root_edges = store_with_total(nodes, size("roots") - 1, "nodes")
    if not num_root_edges:
        return nodes.selectExpr("node", "root AS component")
    root_edges = nodes.selectExpr(
        "explode(array_remove(roots, root)) AS node", "root AS smaller"
    )
    components = connected_components(store(root_edges.distinct(), "bridges")).toDF(
        "root", "component"
    )
    return size_aware_join(
        nodes, components, ["root"], "left", spread_by=["node"]
    ).selectExpr("node", "coalesce(component, root) AS component")


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        root_indices = label_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[root_indices]})
