"""Five-stage pipeline that builds a training mix from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table
directory. It takes the full output of the previous stage and preserves all input columns. Empty
input produces empty output. Rows that share a ``doc_id`` count as one document but are never
merged. Rows with a null id are filtered on their text but excluded from deduplication.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from quilate.llm.decontamination import drop_contaminated
from quilate.llm.language_id import filter_by_language_score, train_profiles
from quilate.llm.line_dedup import dedup_lines
from quilate.llm.mixing import document_sizes, resample_documents
from quilate.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from quilate.llm.queries import plan_standard_mixture
from quilate.llm.steps import store
from quilate.llm.tables import read_corpus_table, read_documents
from quilate.session import build_session
from quilate.sources.sinks import write_version


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language."""
    return filter_by_language_score(docs, train_profiles(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents, and drop documents this leaves blank.

    ``n_chars`` is recomputed when the text changes.
    """
    doc, text = col("doc"), col("kept_text")
    cleaned_doc = doc.withField("text", text)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        cleaned_doc = cleaned_doc.withField("n_chars", length(text).cast(n_chars_type))
    is_unchanged = col("n_dropped") == 0
    # Checking for blank text in a filter would rebuild each text a second time.
    retained = when(is_unchanged, array(doc)).when(
        text.rlike(r"\S"), array(cleaned_doc)
    )
    return dedup_lines(docs).select(inline(retained))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights; ``copy_no`` numbers the copies."""
    return resample_documents(docs, plan_standard_mixture(document_sizes(docs)))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table, materializing each stage as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build the training mix from corpus tables and write it as a new Parquet table version."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the versions of the mix"
    )
    args = parser.parse_args(argv)
    print(write_version(run(build_session("corpus-pipeline"), args.tables), args.out))


if __name__ == "__main__":
    main()
