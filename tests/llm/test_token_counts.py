"""Tests that incremental token counts match a full re-encode of the edited text."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quilate.llm.token_counts import TokenCounter, attach_edits
from quilate.llm.token_tree import TokenTree
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import to_multiset, table, collect_tuples

EDIT_LOG_SCHEMA = (
    "doc_id long, edit_no int, start long, length long, replacement string"
)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "it",
    "'s",
    "'",
    "l",
    "42",
    "é",
    "世",
    "。",
    ".",
    "_",
    "\x1c",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def count():
    """Return a reference token counter: the default vocabulary loaded by an independent library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(
    TEXT_STRATEGY,
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 20), TEXT_STRATEGY)),
    st.integers(1, 9),
)
def test_token_tree_matches_full_recount_after_each_edit(
    count, text, edits, leaf_chars
):
    tree = TokenTree.of_text(text, count, leaf_chars)
    assert tree.total == count(text)
    for offset, length, replacement in edits:
        start = offset % (len(text) + 1)
        stop = min(start + length, len(text))
        text = text[:start] + replacement + text[stop:]
        tree.recount(text, start, stop, count, leaf_chars)
        assert (tree.total, tree.chars[1]) == (count(text), len(text))


def test_applies_edit_log_with_edge_cases_to_stored_trees(spark, count, tmp_path):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, "it is <|endoftext|>")] * 2,
        (None, "no id"),
    ]
    edit_log = [
        (2, 1, 5, 5, "new"),
        (3, 1, 1000, 4, None),
        (4, 2, 0, 1, "I"),
        (None, 1, 0, 9, ""),
    ]
    edit_log += [
        *[(4, 1, 2, 2, "'")] * 2,
        (4, 3, None, 1, "x"),
        (4, 4, -5, 2, "“"),
        (9, 1, 0, 0, "x"),
    ]
    counter = TokenCounter(spark)
    docs_df = create_documents_df(spark, rows).selectExpr("*", "'old' AS n_tokens")
    counter.count(docs_df).write.parquet(str(tmp_path / "counted"))
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        (doc_id, count(text)) for doc_id, text in rows
    )

    edited_df = counter.apply_edits(
        attach_edits(counts_df, table(spark, EDIT_LOG_SCHEMA, edit_log))
    )

    expected_texts = [
        None,
        "new",
        long_text[:1000] + long_text[1004:],
        *["“It's <|endoftext|>"] * 2,
        "no id",
    ]
    assert to_multiset(edited_df.select("text", "n_tokens")) == to_multiset(
        (text, count(text)) for text in expected_texts
    )
    assert max(collect_tuples(edited_df.select("n_reencoded"))) < (600,)
    assert edited_df.columns == [*counts_df.columns, "n_reencoded"]


def test_counts_very_long_pre_tokens_without_splitting(spark, count):
    rows = list(
        enumerate(["a" + " " * 1_100_000 + "b \n c", "\n" * 1_100_000, "a" * 300_000])
    )
    counts_df = (
        TokenCounter(spark)
        .count(create_documents_df(spark, rows))
        .select("doc_id", "n_tokens")
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, count(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    counter = TokenCounter(spark)
    pending_df = attach_edits(
        counter.count(create_documents_df(spark, [])), table(spark, EDIT_LOG_SCHEMA, [])
    )
    assert not collect_tuples(counter.apply_edits(pending_df))
