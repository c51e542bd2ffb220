"""Tests for mixture planning against hand-computed targets, and resampling to meet them."""

from collections import Counter

import pytest

from quilate.llm import mixing, queries
from tests.llm.corpora import create_documents_df
from tests.support import to_multiset, session_settings, table, collect_tuples

WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    names = [
        "",
        "B",
        "a",
        "src10",
        "src2",
        "é",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
        None,
    ]
    docs = create_documents_df(
        spark, [(n, "", "en", name) for n, name in enumerate(names * 2)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = mixing.assign_round_robin_weights(docs, [5, 2, 1])
    assert to_multiset(weights) == to_multiset(zip(names, [5.0, 2.0, 1.0] * 3))


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_excess_from_capped_sources(spark):
    counts = {"a": 100, "b": 250, "c": 1000, None: 650}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = create_documents_df(
        spark, [(n, "two\twords", "en", source) for n, source in enumerate(sources)]
    )
    sizes = mixing.document_sizes(docs)
    plan = queries.plan_standard_mixture(sizes)

    # The budget is 6000 words. Source "a" reaches its cap first, then "b" and the null source.
    targets = {"a": 400.0, "b": 1000.0, "c": 2000.0, None: 2600.0}
    assert to_multiset(plan.select("source", "target")) == to_multiset(targets.items())
    resampled_df = mixing.resample_documents(docs, plan)
    assert to_multiset(resampled_df.select("source")) == {
        (name,): words / 2 for name, words in targets.items()
    }
    assert resampled_df.columns == [*docs.columns, "copy_no"]


def test_fractional_sampling_rate_adds_extra_copies_proportionally(spark):
    docs = create_documents_df(
        spark, [(n, "word", "en", "ab"[n % 2]) for n in range(4000)]
    )
    sizes = mixing.document_sizes(docs)
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 23.0), ("b", 4.0)])
    plan = mixing.plan_mixture(sizes, weights, volume=1.35, seeds=[7])
    report = mixing.mixture_report(sizes, plan)

    copies = Counter(
        (n % 2, count) for n, count in collect_tuples(report.select("doc_id", "copies"))
    )
    assert copies.keys() == {(0, 2), (0, 3), (1, 0), (1, 1)}
    assert (copies[0, 3], copies[1, 1]) == pytest.approx((600, 800), abs=70)
    copy_counts_df = (
        mixing.resample_documents(docs.repartition(7), plan).groupBy("doc_id").count()
    )
    assert to_multiset(copy_counts_df) == to_multiset(
        report.filter("copies > 0").select("doc_id", "copies")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "empty"),
        (2, " \n", None, "empty"),
        (3, "w " * 90_000, None, "a"),
    ]
    rows += [
        (None, "x", None, "a"),
        *[(4, "x y", None, "a")] * 2,
        (5, "x", None, "unweighted"),
    ]
    sizes = mixing.document_sizes(create_documents_df(spark, rows))
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("a", None), ("empty", 9.0), ("absent", 1.0)],
    )
    plan = mixing.plan_mixture(sizes, weights, volume=5, max_repeats=2)
    report = mixing.mixture_report(sizes, plan).select("doc_id", "size", "taken")
    sampled_rows = [(3, 90_000, 180_000), (None, 1, 2), (4, 2, 4), (4, 2, 4)]
    assert to_multiset(report) == to_multiset(
        [(1, 0, 0), (2, 0, 0), (5, 1, 0), *sampled_rows]
    )


def test_empty_input_returns_no_rows(spark):
    sizes = mixing.document_sizes(create_documents_df(spark, []))
    assert mixing.mixture_report(sizes, queries.plan_standard_mixture(sizes)).isEmpty()


def test_sample_corpus_sources_meet_targets_within_tolerance(spark, sample_dir):
    rows = collect_tuples(queries.source_mixture(spark, sample_dir))
    sampled_words = Counter()
    for _, size, source_size, target, words, _ in rows:
        assert words <= 2 * size
        sampled_words[source_size, target] += words
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row[1] for row in rows)
    )
    assert all(
        words == pytest.approx(target, rel=0.05)
        for (_, target), words in sampled_words.items()
    )
    assert to_multiset(queries.source_mixture(spark, sample_dir)) == to_multiset(rows)
