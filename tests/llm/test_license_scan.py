"""Tests for exact license phrases against a reference scan, and fuzzy matching of edited notices."""

import re

import pytest

from quilate.errors import ConfigurationError
from quilate.llm import queries
from quilate.llm.license_scan import find_licenses, summarize_licenses
from quilate.llm.license_templates import BASE_PHRASES, DEFAULT_TEMPLATES, Template
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import (
    to_multiset,
    get_physical_plan,
    read_table_rows,
    collect_tuples,
)

NOTICES = {
    template.label: template.text
    for template in DEFAULT_TEMPLATES
    if not template.exact
}


def reference_license_scan(rows):
    for doc_id, text, *_ in rows:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        phrases = [
            (label, phrase.lower().encode().split())
            for label, phrase, _ in BASE_PHRASES
        ]
        matches = [
            (offset, label)
            for label, phrase in phrases
            for offset, word in enumerate(words)
            if word == phrase[0] and words[offset : offset + len(phrase)] == phrase
        ]
        starts = [offset for offset, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first = min(starts, default=None)
        last = max(starts, default=None)
        yield doc_id, len(words), len(matches), first, last, labels


def test_base_phrases_in_edge_case_rows_match_reference_scan(spark):
    texts = [
        None,
        "",
        "cc",
        "CC_BY cc-by,cc\nby",
        "mit licensed",
        "MİT license",
        "mit\xa0license",
    ]
    texts += [
        "gnu general public gnu general public license",
        "gnu general x public license",
    ]
    texts += [
        f"{generate_text(1, 30_000)} Apache License (MIT License)",
        "cc by " * 5000,
    ]
    rows = [
        *enumerate(texts),
        *[(50, "MIT license")] * 2,
        (50, "none"),
        (None, "the mit license"),
    ]
    result = summarize_licenses(create_documents_df(spark, rows)).drop(
        "labels", "score"
    )
    assert to_multiset(result) == to_multiset(reference_license_scan(rows))


def test_each_notice_matches_only_its_own_template(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {text} {generate_text(n, 5)}")
        for n, text in enumerate(NOTICES.values())
    ]
    notices = [template for template in DEFAULT_TEMPLATES if not template.exact]
    spans = find_licenses(create_documents_df(spark, rows), notices)
    expected = [(n, label, 20, 1.0) for n, label in enumerate(NOTICES)]
    assert to_multiset(
        spans.select("row_key.doc_id", "label", "first_word", "score")
    ) == to_multiset(expected)


def test_merges_nearby_alignment_diagonals_into_one_span(spark):
    words = [f"w{n}" for n in range(20)]
    edited = [*words[:7], "new", "words", *words[7:12], *words[13:]]
    with_long_gap = [*words[:10], *["gap"] * 30, *words[10:]]
    texts = [
        ["before", *edited],
        with_long_gap,
        words[:12],
        [*words, "again", *words],
        words[::-1],
    ]
    docs = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    spans = find_licenses(docs, [Template("own", " ".join(words))])
    result = spans.select("row_key.doc_id", "first_word", "last_word", "score")
    assert to_multiset(result) == to_multiset(
        [(0, 1, 21, 19 / 21), (3, 0, 19, 1.0), (3, 21, 40, 1.0)]
    )


def test_template_matching_extends_base_labels(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (2, NOTICES["isc"].replace("fee", "a charge")),
    ]
    result = collect_tuples(
        summarize_licenses(create_documents_df(spark, [*rows, (3, "plain")])).orderBy(
            "doc_id"
        )
    )
    assert [row[5:7] for row in result] == [
        ("cc-by", "cc-by,cc-by-nc"),
        ("", "isc"),
        ("", ""),
    ]
    assert [row[7] for row in result] == pytest.approx([1, 0.94, 0], abs=0.01)


def test_empty_input_returns_no_rows_and_empty_template_raises(spark):
    assert summarize_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ConfigurationError):
        find_licenses(create_documents_df(spark, []), [Template("blank", "...")])


def test_sample_corpus_matches_reference_scan_without_python_udfs(spark, sample_dir):
    result = queries.document_licenses(spark, sample_dir)
    expected = reference_license_scan(read_table_rows(sample_dir, "documents"))
    assert to_multiset(result.drop("labels", "score")) == to_multiset(expected)
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Arrow", "Pandas")
    )
