"""Tests for the five pipeline stages, using a synthetic corpus with a case for each stage."""

import pytest

from corpus_pipeline import STAGES, main
from quilate.llm.steps import store
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import to_multiset, collect_tuples, write_table

ITEM = generate_text("item", 25)
FOOTER = generate_text("footer", 10)
CLEAN_ROWS = [
    (n, generate_text(n, 80, language), language)
    for n, language in enumerate(["en", "de"] * 8)
]
DIRTY_ROWS = [
    *[(20, None, "en"), (21, "", None), (22, "4 8 15 16", "en")],
    *((n, f"{generate_text(n, 40)}\n{FOOTER}", "en") for n in range(31, 35)),
    (30, FOOTER, "en"),
    *[
        (40, CLEAN_ROWS[0][1], "en"),
        (41, replace_random_words(CLEAN_ROWS[2][1], 1, 1), "en"),
    ],
    (50, f"{generate_text(50, 20_000)} {ITEM}", "en"),
    *[(60, generate_text(60, 30), None)] * 2,
    (None, generate_text("no id", 30), "en"),
]
ROWS = [(*row, None, len(row[1] or "")) for row in CLEAN_ROWS + DIRTY_ROWS]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_table(corpus_dir / "documents.parquet", DOCUMENTS_SCHEMA, ROWS)
    write_table(
        corpus_dir / "benchmark.parquet", "item_id long, text string", [(1, ITEM)]
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    docs = create_documents_df(spark, ROWS)
    for (name, stage), dropped_ids in zip(STAGES, [{20, 21, 22}, {30}, {40, 41}, {50}]):
        output_df = store(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        expected = [
            row
            for row in collect_tuples(docs.select("doc_id", "doc"))
            if row[0] not in dropped_ids
        ]
        assert to_multiset(output_df.select("doc_id", "doc")) == to_multiset(
            expected
        ), name
        docs = output_df
    assert collect_tuples(docs.filter(docs.text.contains(FOOTER)).select("doc_id")) == [
        (34,)
    ]
    assert docs.filter("n_chars <> length(text)").isEmpty()


def test_end_to_end_run_upsamples_retained_words_by_50_percent(
    spark, data_dir, tmp_path
):
    main(["--tables", data_dir, "--out", str(tmp_path)])
    output_rows = collect_tuples(
        spark.read.parquet(str(tmp_path / "version=1")).select(
            "doc_id", "text", "copy_no"
        )
    )
    assert {row[0] for row in output_rows} == {*range(16), 31, 32, 33, 34, 60, None}
    word_counts = [
        sum(len(text.split()) for _, text, n in output_rows if n == copy_no)
        for copy_no in range(3)
    ]
    assert word_counts[1:] == pytest.approx([word_counts[0] / 2, 0], rel=0.1)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert store(stage(spark, create_documents_df(spark, []), data_dir), name).isEmpty()
