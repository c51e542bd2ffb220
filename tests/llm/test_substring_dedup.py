"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quilate.llm import queries
from quilate.llm.shared_passages import anchor_runs
from quilate.llm.substring_dedup import remove_duplicate_substrings
from quilate.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.corpora import create_documents_df, generate_text, replace_random_words
from tests.support import to_multiset, read_table_rows


def reference_substring_dedup(rows, window):
    """Deduplicate by brute force, yielding ``(doc_id, spans, kept_bytes)`` for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (text[i : i + window], doc_id) for i in range(len(text) - window + 1)
        )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if doc_id is not None and min_doc_ids[text[i : i + window]] < doc_id:
                duplicate_mask[i : i + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


def run_substring_dedup(spark, rows, **options):
    result_df = remove_duplicate_substrings(create_documents_df(spark, rows), **options)
    return to_multiset(result_df.select("doc.doc_id", "spans", "kept_bytes"))


def assert_suffix_and_lcp_arrays(text):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [b"", *(text[i:] for i in suffix_array)]
    expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert (
        build_plcp_array(symbols, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(max_examples=300, deadline=None)
@given(
    st.binary(max_size=40)
    | st.lists(st.sampled_from(b"\0a\xff"), max_size=80).map(bytes)
)
def test_suffix_and_lcp_arrays_for_short_texts(text):
    assert_suffix_and_lcp_arrays(text)


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 700,
        b"ab" * 500,
        b"aaab" * 400 + b"bbba" * 400,
        bytes(Random(1).choices(b"ab", k=6000)),
        (generate_text(1, 700) + generate_text(2, 50) * 4).encode(),
    ],
    ids=["one run", "periodic", "short runs", "two symbols", "prose with repeats"],
)
def test_suffix_and_lcp_arrays_with_large_buckets(text):
    assert_suffix_and_lcp_arrays(text)


@pytest.mark.parametrize(
    ("window", "anchor"), [(1, 1), (5, 3), (12, 8), (50, 33), (50, 50)]
)
def test_anchor_depends_only_on_window_content(window, anchor):
    text = generate_text(1, 60).encode()
    run_starts, anchors = anchor_runs(text, window, anchor, 7)
    for i in range(len(text) - window + 1):
        full_text_anchor = anchors[np.searchsorted(run_starts, i, "right") - 1]
        assert anchor_runs(text[i : i + window], window, anchor, 7)[1].tolist() == [
            full_text_anchor
        ]


def test_dedup_matches_hand_computed_spans(spark):
    rows = [
        (1, "abcdef"),
        (2, "xabcdyycdefz"),
        (3, "abc"),
        (4, "defxab"),
        (5, "qqqqqqqq"),
    ]
    assert run_substring_dedup(
        spark, [*rows, (6, "abcdcdef")], window=4
    ) == to_multiset(
        [
            (1, [], b"abcdef"),
            (2, [(1, 5), (7, 11)], b"xyyz"),
            (3, [], b"abc"),
            (4, [], b"defxab"),
            (5, [], b"qqqqqqqq"),
            (6, [(0, 8)], b""),
        ]
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 2000], ids=["whole owners", "sliced owners"]
)
def test_dedup_matches_reference_with_edge_cases_and_skew(spark, shard_bytes):
    hot_passage = generate_text("hot", 30, "es")
    long_text = generate_text("long", 9000)
    rows = [
        (n, f"{generate_text(n, 12)} {hot_passage} {generate_text(-n, 5)}")
        for n in range(100, 220)
    ]
    rows += [
        (n, replace_random_words(generate_text("near", 200), 4, n))
        for n in range(20, 30)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, hot_passage),
        (7, long_text),
        (-8, replace_random_words(long_text, 9, 1)),
    ]
    rows += [(9, generate_text(9, 40))] * 2 + [
        (9, generate_text(9, 30) + hot_passage),
        (10, "é" * 25),
        (11, "é" * 26),
    ]
    rows += [(12, "z" * 49), (13, "z" * 49)]
    size_options = {"shard_bytes": shard_bytes, "chunk_bytes": 4 * shard_bytes}
    assert run_substring_dedup(spark, rows, **size_options) == to_multiset(
        reference_substring_dedup(rows, 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_substring_dedup(spark, [])


def test_dedup_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, spans, kept_bytes in reference_substring_dedup(
        read_table_rows(sample_dir, "documents"), 50
    ):
        removed_length = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(kept_bytes) + removed_length,
                removed_length,
                len(spans),
                digest,
            )
        )
    assert to_multiset(queries.repeated_substrings(spark, sample_dir)) == to_multiset(
        expected
    )
