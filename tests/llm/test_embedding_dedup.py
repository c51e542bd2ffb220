"""Tests for the embedding range join against a brute-force pairwise comparison."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from quilate.llm import queries, queries_sql
from quilate.llm.embedding_dedup import cluster_embeddings, find_candidate_cells
from tests.llm.corpora import classes, run_corpus_sql
from tests.support import to_multiset, table

EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<double>, label int, node string, cell string"
)


@pytest.mark.parametrize("dimensions", [3, 32])
def test_many_cells_and_blocks_match_brute_force(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(12, dimensions))
    vectors = centres[rng.integers(0, 12, 500)] + rng.normal(0, 0.28, (500, dimensions))
    vectors[:150], labels = vectors[0], rng.integers(0, 2, 500)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    edges = np.argwhere(adjacency).tolist()
    degrees = Counter(src for src, _ in edges)
    expected = [
        (n, degrees[n], m, n == m) for n, m in classes(range(500), edges).items()
    ]

    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        list(zip(range(500), vectors.tolist(), labels.tolist())),
    )
    assert to_multiset(
        cluster_embeddings(embeddings_df, cell_size=25, block_bytes=12_000)
    ) == to_multiset(expected)


def test_replicates_only_vectors_near_cell_boundary():
    angles = np.radians([0, 44, 46, 180])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    pivots = np.array([[1.0, 0], [0, 1], [-1, 0]])
    assert find_candidate_cells(vectors, pivots, radius=0.1) == [[0], [0], [1, 0], [2]]


def test_vector_far_from_bisecting_hyperplane_is_not_replicated():
    # The vector's distances to the two pivots differ by less than twice the radius.
    vectors = np.array([[0, 0.6, 0.8]])
    pivots = np.eye(3)[:2]
    assert find_candidate_cells(vectors, pivots, radius=0.37) == [[1]]
    assert find_candidate_cells(vectors, pivots, radius=0.43) == [[1, 0]]


@pytest.mark.parametrize(
    "dimensions, radius", [(2, 0.05), (3, 0.37), (6, 0.6), (16, 1.0)]
)
def test_each_similar_pair_is_compared_in_exactly_one_cell(dimensions, radius):
    vectors = np.random.default_rng(dimensions).normal(size=(800, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    cells = find_candidate_cells(vectors, vectors[[0, *range(30)]], radius)
    similar_pairs = np.argwhere(np.triu(vectors @ vectors.T >= 1 - radius**2 / 2, 1))
    assert len(similar_pairs) > 1000
    for (primary_a, *replicas_a), (primary_b, *replicas_b) in (
        (cells[a], cells[b]) for a, b in similar_pairs
    ):
        assert (primary_a == primary_b) + (primary_a in replicas_b) + (
            primary_b in replicas_a
        ) == 1


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [(30, [1e300, 0.0], 1), (31, [1e-300, 0.0], 1), (31, [1e-300, 0.0], 1)]
    # The second vector's norm is 100, so the cosine similarity is exactly 0.93.
    rows += [(40, [1.0, 0, 0, 0, 0, 0], 1), (41, [93.0, 36, 7, 2, 1, 1], 1)]
    clustered = [
        (30, 1, 30, True),
        *[(31, 1, 30, False)] * 2,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    result = cluster_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows), cell_size=1)
    assert to_multiset(result) == to_multiset(singletons + clustered)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.EMBEDDING_DUPLICATES, sample_dir)
    assert to_multiset(queries.embedding_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )
