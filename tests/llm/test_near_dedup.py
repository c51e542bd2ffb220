"""Tests for HyperMinHash sketches, and near-duplicate clusters against a brute-force reference."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from quilate.llm import group_links, hyperminhash, queries, queries_sql
from quilate.llm.components import LINKS_SCHEMA, find_connected_components
from quilate.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from quilate.llm.tiles import deal_into_tiles
from tests.llm.corpora import (
    classes,
    run_corpus_sql,
    create_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import to_multiset, table


def compute_reference_clusters(rows, shingle_size):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets.items() if shingles], 2
    )
    edges = [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)]
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in classes(shingle_sets, edges).items()
    ]


def simulate_estimates(size, n_shared, trials=60):
    rng = np.random.default_rng(size)
    probabilities = hyperminhash.register_probabilities(np.array([size, size]))
    for _ in range(trials):
        hashes = rng.integers(0, 1 << 64, 2 * size - n_shared, np.uint64)
        sketches = np.stack(
            [
                hyperminhash.build_sketch(np.sort(h))
                for h in (hashes[:size], hashes[-size:])
            ]
        )
        yield hyperminhash.estimate_jaccard(sketches, probabilities, 0, np.array([1]))[
            0
        ][0]


def test_register_encodes_leading_zeros_and_mantissa_bits():
    hashes = np.array(
        [0x00_2C << 48, 0x00_FF << 48, 0x01_FF << 48, 0xFF << 56], np.uint64
    )
    registers = hyperminhash.build_sketch(hashes)
    assert registers[[0, 1, 2, 255]].tolist() == [0x36, 0x1F, 0, 0xF0]


@pytest.mark.parametrize("size", [90, 900, 45_000])
def test_corrected_jaccard_estimate_is_unbiased(size):
    assert np.mean(list(simulate_estimates(size, 0))) == pytest.approx(0, abs=0.003)
    assert np.mean(list(simulate_estimates(size, size * 8 // 9))) == pytest.approx(
        0.8, abs=0.01
    )


@pytest.mark.parametrize("shared", [4, 8, 40, 400])
def test_pairs_at_threshold_pass_lsh_and_estimate_filters(shared):
    config = SimilarityConfig(shingle_words=1)
    band_width = hyperminhash.band_width(0.8, 1e-5)
    for trial in range(300):
        words = [b"%d-%d" % (trial, n) for n in range(shared * 5 // 4)]
        sketches = [config.summarize(b" ".join(w))[2] for w in (words, words[:shared])]
        registers = (
            np.frombuffer(s[-hyperminhash.BUCKETS :], np.uint8) for s in sketches
        )
        assert np.intersect1d(
            *(hyperminhash.band_keys(r, band_width) for r in registers)
        ).size
        assert config.by_estimate(sketches)(0, np.array([1]))[0]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 9000], ids=["whole groups", "split groups"]
)
def test_sparse_clusters_and_chains_match_brute_force(spark, block_bytes):
    base_text = generate_text(1, 150)
    words = generate_text(2, 400).split()
    texts = [replace_random_words(base_text, 1 + n % 6, n) for n in range(120)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(n, 20)} {generate_text('passage', 60)}" for n in range(40)
    ] + [generate_text(3, 50)] * 30
    rows = list(zip(Random(1).sample(range(-500, 500), len(texts)), texts))
    result = cluster_near_duplicates(
        create_documents_df(spark, rows), block_bytes=block_bytes
    )
    assert to_multiset(result) == to_multiset(compute_reference_clusters(rows, 5))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tile_dfs = []

    def spy_deal_into_tiles(*args):
        tile_dfs.append(deal_into_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(group_links, "deal_into_tiles", spy_deal_into_tiles)
    base_text = generate_text(1, 300)
    rows = [(n, f"{base_text} {n}") for n in range(600)]
    result = cluster_near_duplicates(
        create_documents_df(spark, rows), block_bytes=60_000
    )
    assert to_multiset(result.select("component_id")) == {(0,): 600}
    assert tile_dfs and sum(tiles.count() for tiles in tile_dfs) < 600


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(spark):
    text = generate_text(1, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Two  words"),
        (5, "two\nWORDS"),
        (None, text),
    ]
    rows += [(6, text), (7, text), (7, text), (8, "É"), (9, "é"), (10, "a " * 50_000)]
    rows += [
        (11, "a a a a"),
        (12, "a b c d e f g"),
        (13, "a b c d e f g h"),
        (14, "a b c d e f"),
    ]
    result = cluster_near_duplicates(
        create_documents_df(spark, [*rows, (13, " ")]), SimilarityConfig(4)
    )
    singletons = [
        (n, size, n, True)
        for n, size in [(1, 0), (2, 0), (3, 0), (8, 1), (9, 1), (14, 3)]
    ]
    representatives = [
        (4, 1, 4, True),
        (6, 27, 6, True),
        (10, 1, 10, True),
        (12, 4, 12, True),
    ]
    duplicates = [
        (5, 1, 4, False),
        *[(7, 27, 6, False)] * 2,
        (11, 1, 10, False),
        (13, 5, 12, False),
    ]
    assert to_multiset(result) == to_multiset(
        [
            *singletons,
            *representatives,
            *duplicates,
            (13, 0, 12, False),
            (None, 27, None, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_connected_components_merge_across_tasks(spark):
    nodes = Random(1).sample(range(10_000), 500)
    edges = [*pairwise(nodes[:300]), *((nodes[300], node) for node in nodes[301:])]
    result = find_connected_components(
        table(spark, LINKS_SCHEMA, edges), links_per_task=40
    )
    assert to_multiset(result) == to_multiset(classes(nodes, edges).items())


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATES, sample_dir)
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )
