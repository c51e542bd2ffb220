"""Tests for rank-order n-gram profiles: parity with a Python reference and held-out accuracy."""

import re
import zlib
from collections import Counter

import pytest

from quilate.llm import language_id, queries
from quilate.llm.language_id import (
    filter_by_language_score,
    detect_language,
    train_profiles,
)
from tests.llm.corpora import SYLLABLES, create_documents_df, generate_text
from tests.support import (
    to_multiset,
    evaluate,
    get_physical_plan,
    read_table_rows,
    collect_tuples,
)

LABELLED_ROWS = [
    (n, generate_text(n, 200, language), language)
    for n, language in enumerate([*SYLLABLES] * 3)
]


def build_reference_profile(texts, size):
    counts = Counter()
    for text in texts:
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        counts.update(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def predict_languages(spark, profiles, texts, **options):
    predictions = evaluate(
        spark, lambda text: detect_language(text, profiles, **options), texts
    )
    return [tuple(prediction.values()) for prediction in predictions]


def test_rank_distances_match_reference_implementation(spark):
    reference_profiles = {
        name: build_reference_profile(
            [text for _, text, lang in LABELLED_ROWS if lang == name], 150
        )
        for name in SYLLABLES
    }
    texts = [
        generate_text(f"new{n}", 3 * n, lang).title() + "!?"
        for n in (1, 9)
        for lang in SYLLABLES
    ]
    expected = []
    for doc_profile in (build_reference_profile([text], 60) for text in texts):
        distance, name = min(
            (
                sum(
                    abs(ngrams.index(g) - r) if g in ngrams else 150
                    for r, g in enumerate(doc_profile)
                ),
                name,
            )
            for name, ngrams in reference_profiles.items()
        )
        expected.append((name, pytest.approx(1 - distance / (150 * len(doc_profile)))))

    profiles = train_profiles(create_documents_df(spark, LABELLED_ROWS), size=150)
    assert predict_languages(spark, profiles, texts, top_grams=60) == expected
    assert [name for name, _ in expected] == [*SYLLABLES] * 2


def test_chunking_preserves_ngram_counts(monkeypatch):
    unchunked = language_id.gram_counts(generate_text(1, 300, "de"))
    monkeypatch.setattr(language_id, "_CHARS_AT_A_TIME", 7)
    chunked = language_id.gram_counts(generate_text(1, 300, "de"))
    assert [array.tolist() for array in chunked] == [
        array.tolist() for array in unchunked
    ]


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (None, None, "en"),
        (20, "123", "digits"),
        (21, generate_text(1, 50), None),
        *LABELLED_ROWS[:1],
    ]
    same_text_rows = [(30, "zzz qqq", "second"), (31, "zzz qqq", "first")]
    profiles = train_profiles(
        create_documents_df(spark, LABELLED_ROWS + edge_case_rows + same_text_rows)
    )
    assert profiles.languages == ["de", "en", "es", "first", "second"]

    mixed_language_text = f"{generate_text(1, 500)} {generate_text(2, 20_000, 'es')}"
    predictions = predict_languages(
        spark, profiles, [None, "", "12 + 3 = ²", mixed_language_text, "qqq"]
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [name for name, _ in predictions[3:]] == ["es", "first"]


def test_filters_out_unknown_languages(spark):
    unknown_rows = [
        (50, None),
        (51, "$$$ 42"),
        (52, "совсем другой язык"),
        (53, "xkx jvj kxvj vvx"),
    ]
    docs = create_documents_df(spark, LABELLED_ROWS + unknown_rows)
    filtered_df = filter_by_language_score(docs, train_profiles(docs))
    assert to_multiset(filtered_df) == to_multiset(
        create_documents_df(spark, LABELLED_ROWS)
    )


def test_language_udf_runs_once_after_repartition(spark):
    docs = create_documents_df(spark, LABELLED_ROWS)
    plan = get_physical_plan(
        filter_by_language_score(docs.repartition(4), train_profiles(docs))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Exchange")


def test_empty_training_set_yields_no_languages(spark):
    profiles = train_profiles(create_documents_df(spark, []))
    assert predict_languages(spark, profiles, ["some text"]) == [("und", 0.0)]
    filtered_df = filter_by_language_score(
        create_documents_df(spark, [(1, "some text"), (2, "42")]), profiles
    )
    assert collect_tuples(filtered_df.select("doc_id")) == [(1,)]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {
        doc_id: lang for doc_id, _, lang, *_ in read_table_rows(sample_dir, "documents")
    }
    rows = collect_tuples(queries.document_languages(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(labels)
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 4 == 2) and 0 <= score <= 1
        for n, held_out, _, score in rows
    )
    is_correct = [
        labels[doc_id] == prediction
        for doc_id, held_out, prediction, _ in rows
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
