"""Tests for line deduplication and the LSM-style line frequency index."""

import pytest
from pyspark.sql import functions as F

from quilate.errors import ConfigurationError
from quilate.llm import queries, queries_sql
from quilate.llm.line_dedup import dedup_lines, hash_lines
from quilate.llm.line_runs import LineFrequencyIndex
from tests.llm.corpora import run_corpus_sql, create_documents_df
from tests.support import to_multiset, get_physical_plan

DUPLICATE_LINE = "Subscribe to our newsletter for all the news"


def run_line_dedup(spark, rows, **options):
    result = dedup_lines(create_documents_df(spark, rows), **options)
    return to_multiset(result.select("doc.doc_id", "kept_text", "n_lines", "n_dropped"))


def test_line_shared_by_five_documents_is_kept_only_in_last(spark):
    infrequent_line = "x" * 40
    short_line = "é" * 39
    accented_line = "É" * 40
    variants = [
        DUPLICATE_LINE,
        f"\t{DUPLICATE_LINE} \r",
        DUPLICATE_LINE.upper(),
        f"{DUPLICATE_LINE}\n{DUPLICATE_LINE}",
    ]
    kept_text = f"{infrequent_line}\n{short_line}\n{accented_line}\n"
    rows = [(n, f"{line}\n{kept_text}") for n, line in enumerate(variants)]
    last_text = (
        f"{DUPLICATE_LINE}\n{short_line}\n{accented_line.lower()}\n{DUPLICATE_LINE}"
    )
    expected = [
        (0, kept_text, 5, 1),
        (1, kept_text, 5, 1),
        (2, kept_text, 5, 1),
        (3, kept_text, 6, 2),
        (9, last_text, 4, 0),
    ]
    assert run_line_dedup(spark, [*rows, (9, last_text)]) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(spark):
    rare_line = "y" * 40
    rows = [
        (1, None),
        (2, ""),
        (None, DUPLICATE_LINE),
        (3, DUPLICATE_LINE),
        (4, f"{DUPLICATE_LINE}\nown\n" * 20_000),
    ]
    rows += [
        *[(5, f"{DUPLICATE_LINE}\n{rare_line}")] * 3,
        (5, f"other\n{DUPLICATE_LINE}"),
        (6, f"{DUPLICATE_LINE}\n{rare_line}"),
    ]
    assert run_line_dedup(spark, rows, min_docs=3, batches=2) == to_multiset(
        [(1, None, 1, 0), (2, "", 1, 0), (None, DUPLICATE_LINE, 1, 0), (3, "", 1, 1)]
        + [
            (4, "own\n" * 20_000, 40_001, 20_000),
            *[(5, rare_line, 2, 1)] * 3,
            (5, "other", 2, 1),
        ]
        + [(6, f"{DUPLICATE_LINE}\n{rare_line}", 2, 0)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_high_frequency_line_is_kept_in_one_document(spark):
    rows = [(n, f"{n:040}\n{DUPLICATE_LINE if n % 3 == 0 else n}") for n in range(6000)]
    modified_df = (
        dedup_lines(create_documents_df(spark, rows))
        .where("n_dropped = 1")
        .select("doc.doc_id")
    )
    assert to_multiset(modified_df) == to_multiset((n,) for n in range(0, 5997, 3))


def test_empty_input_returns_no_rows(spark):
    assert not run_line_dedup(spark, [])


def test_index_compacts_runs_skips_known_frequent_lines_and_survives_restart(
    spark, tmp_path
):
    def open_index():
        return LineFrequencyIndex(
            spark, str(tmp_path / "line runs"), min_docs=2, buckets=2, fanout=2
        )

    def create_batch(doc_id):
        return hash_lines(
            create_documents_df(spark, [(doc_id, f"{DUPLICATE_LINE}\n{doc_id:040}")])
        )

    for batch_number, doc_id in enumerate([50, 40, 30, 60, 20], start=1):
        open_index().add(create_batch(doc_id), batch_number)
    index = open_index()
    index.add(create_batch(20), 5)

    assert index.live_runs() == [(0, 5), (2, 1)]
    unique_line_entries = [(1, doc_id) for doc_id in (50, 40, 30, 60, 20)]
    assert to_multiset(index.entries().drop("line_hash")) == to_multiset(
        [(3, 60), *unique_line_entries]
    )
    assert to_multiset(index.frequent().select("keeper")) == to_multiset([(60,)])
    assert "Exchange" not in get_physical_plan(index.frequent())
    assert not spark.catalog.listTables()
    with pytest.raises(ConfigurationError):
        index.add(create_batch(10), 7)
    with pytest.raises(ConfigurationError):
        LineFrequencyIndex(
            spark, str(tmp_path / "line runs"), min_docs=2, buckets=3, fanout=2
        )


def test_sample_corpus_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result = queries.repeated_lines(spark, sample_dir)
    assert to_multiset(result) == to_multiset(
        run_corpus_sql(queries_sql.REPEATED_LINES, sample_dir)
    )
    assert result.agg(F.sum("n_dropped")).first()[0] > 0
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Arrow", "Pandas")
    )
