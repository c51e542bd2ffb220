"""Find near-duplicate embeddings with an exact range join on the unit sphere.

For unit vectors, a cosine similarity of at least c means a distance of at most ``sqrt(2 - 2c)``,
the radius. Each vector is assigned to the Voronoi cell of its nearest pivot. By the triangle
inequality, it can have a neighbour in another cell only if that cell's pivot is at most twice the
radius farther away than its own. If it is also within the radius of the hyperplane bisecting the
two pivots, it is replicated to that cell and flagged as ``guest``. Each cell is then self-joined
independently, in tiles of bounded size.

Pivots prune well on clustered data. No exact method prunes much on uniform high-dimensional data,
where the cost approaches an all-pairs comparison per label, run as blocked matrix products.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_distinct,
    exists,
    first,
    forall,
    lit,
    lpad,
    pmod,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from quilate.core.skew import size_aware_join
from quilate.errors import ConfigurationError
from quilate.llm.components import find_connected_components, label_components
from quilate.llm.steps import store, store_with_total
from quilate.llm.tiles import deal_into_tiles, get_balanced_block_bytes

_CELL_KEYS = ["label", "dimensions", "cell"]
# Maximum total size of the pivots, which are sent to every executor.
_PIVOT_BYTES = 32 << 20
_DOT_PRODUCTS_PER_BATCH = 1 << 20
# Distances are derived from rounded cosines, so widen cell boundaries by more than the error.
_ROUNDING_TOLERANCE = 1e-6


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    cell_size: int = 1024,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label and length are linked if their double-precision cosine similarity is
    at least ``min_cosine``; identical vectors are always linked. ``n_links`` counts a vector's
    direct links, ``component_id`` is the smallest id in its connected component, and the vector
    with that id is ``kept``. A row has no links and is kept if its id, label or vector is null, or
    if the vector is empty, zero, or contains a null or non-finite value. Duplicate rows count as
    one vector, and rows that share an id share a component. Other columns are ignored.
    ``cell_size`` and ``block_bytes`` affect the query plan, not the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ConfigurationError("a cosine lies between -1 and 1")
    rows = _with_digests(embeddings)
    vectors = _deduplicate_vectors(rows.filter("digest IS NOT NULL"))
    radius = math.sqrt(2 - 2 * min_cosine)
    assigned = vectors.withColumn(
        "cells", _assign_cells(_sample_pivots(vectors, cell_size), radius)
    )
    assigned, total_bytes = store_with_total(
        assigned, col("weight") * size("cells"), "cells"
    )

    members = assigned.selectExpr("*", "posexplode(cells) AS (visit, cell)").selectExpr(
        *_CELL_KEYS,
        "node",
        "digest",
        "copies",
        "weight",
        "embedding",
        "visit > 0 AS guest",
    )
    tiles = deal_into_tiles(
        members,
        _CELL_KEYS,
        get_balanced_block_bytes(rows.sparkSession, total_bytes, block_bytes),
    )
    edges = tiles.groupBy(*_CELL_KEYS, "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, min_cosine),
        "digest binary, node long, root long, links long",
    )
    edges = store(edges, "neighbours").unionByName(
        vectors.selectExpr("digest", "node", "node AS root", "copies - 1 AS links")
    )
    totals = edges.groupBy("digest").agg(
        F.min("node").alias("root"), F.sum("links").alias("links")
    )
    with_counts = size_aware_join(
        rows.select("node", "digest"),
        store(totals, "totals"),
        ["digest"],
        "left",
        ["node"],
    )
    with_counts = store(with_counts, "vectors")
    components = find_connected_components(
        edges.select("node", "root").union(with_counts.select("node", "root"))
    )
    return with_counts.join(components, "node", "left").selectExpr(
        "node AS vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component_id",
        "coalesce(component = node, true) AS kept",
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add a digest of the label and vector, or null for rows that cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    halves = (F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in (1, 2))
    digest = unhex(concat(*(lpad(half, 16, "0") for half in halves)))
    return embeddings.select(
        col("vec_id").cast("long").alias("node"),
        "label",
        "embedding",
        when(has_id_and_label & is_valid, digest).alias("digest"),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate vectors by digest, keeping the smallest id."""
    vectors = rows.groupBy("digest").agg(
        F.min("node").alias("node"),
        count_distinct("node").alias("copies"),
        first("label").alias("label"),
        first("embedding").alias("embedding"),
    )
    dimensions = size("embedding")
    with_sizes = vectors.withColumns(
        {"dimensions": dimensions, "weight": 8 * dimensions + 256}
    )
    return store(
        with_sizes.withColumn("space", xxhash64("label", "dimensions")), "vectors"
    )


def _sample_pivots(vectors: DataFrame, cell_size: int) -> dict[int, np.ndarray]:
    """Deterministically sample unit pivots, keyed by space. A space without pivots is one cell."""
    count, max_weight = vectors.agg(F.count("*"), F.max("weight")).first()
    pivot_count = min(count // cell_size, _PIVOT_BYTES // max_weight) if count else 0
    sample_key = pmod(xxhash64("digest"), lit(max(count, 1)))
    sampled = (
        vectors.filter(sample_key < 2 * pivot_count)
        .orderBy(sample_key, "digest")
        .limit(pivot_count)
    )
    pivots = defaultdict(list)
    for space, vector in sampled.select("space", "embedding").collect():
        pivots[space].append(vector)
    return {
        space: _normalize_vectors(np.array(sample, np.float64))
        for space, sample in pivots.items()
    }


def _assign_cells(pivots: dict[int, np.ndarray], radius: float) -> Column:
    """Return each vector's primary cell, followed by the cells it is replicated to."""

    def assign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            spaces = batch.field("space").to_numpy()
            cells = [[0]] * len(batch)
            for space in pivots.keys() & set(spaces.tolist()):
                rows = np.flatnonzero(spaces == space)
                for chunk in _iter_batches(rows, len(pivots[space])):
                    vectors = _normalize_vectors(
                        _to_matrix(batch.field("embedding").take(chunk))
                    )
                    for row, cell_ids in zip(
                        chunk, find_candidate_cells(vectors, pivots[space], radius)
                    ):
                        cells[row] = cell_ids
            yield pa.array(cells, pa.list_(pa.int32()))

    return arrow_udf(assign_batches, "array<int>")(struct("space", "embedding"))


def find_candidate_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> list[list[int]]:
    """Return each unit vector's primary cell, then the other cells to search for neighbours."""
    distances = _pairwise_distances(vectors, pivots)
    primary = distances.argmin(axis=1)[:, None]
    cell_ids = np.arange(len(pivots))
    min_distances = distances.min(axis=1)[:, None]
    near_boundary = distances <= min_distances + 2 * radius + _ROUNDING_TOLERANCE
    pivot_distances = _pairwise_distances(pivots[primary[:, 0]], pivots)
    near_boundary &= (
        distances**2 - min_distances**2
        <= 2 * radius * pivot_distances + _ROUNDING_TOLERANCE
    )
    # Both vectors of a cross-cell pair are near the boundary, so replicate in one direction only.
    can_replicate = (primary != cell_ids) & (
        (primary < cell_ids) == ((primary + cell_ids) % 2 == 0)
    )
    replica_masks = near_boundary & can_replicate
    return [
        [cell, *cell_ids[mask].tolist()]
        for cell, mask in zip(primary[:, 0].tolist(), replica_masks)
    ]


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's link count and component root within this tile."""
    vectors = _rescale_vectors(_to_matrix(tile["embedding"].combine_chunks()))
    norms = np.linalg.norm(vectors, axis=1)
    copies = tile["copies"].to_numpy()
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    right = np.flatnonzero(block == high)
    link_counts = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for left in _iter_batches(np.flatnonzero(block == low), len(right)):
        is_similar = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        if low[0] == high[0]:
            is_similar &= left[:, None] < right
        rows, columns = np.nonzero(is_similar)
        src, dst = left[rows], right[columns]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        root = label_components(len(tile), root[src], root[dst])[root]
    columns = {
        "digest": tile["digest"],
        "node": tile["node"],
        "root": tile["node"].take(root),
    }
    return pa.table({**columns, "links": link_counts}).filter(link_counts > 0)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _iter_batches(rows: np.ndarray, comparisons_per_row: int) -> Iterator[np.ndarray]:
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // max(1, comparisons_per_row))
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row so squaring cannot overflow, using a power of two to avoid rounding."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]
