"""Predefined reports over a directory of corpus tables, called as ``query(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quilate.llm import mixing
from quilate.llm.decontamination import flag_contaminated
from quilate.llm.embedding_dedup import cluster_embeddings
from quilate.llm.language_id import detect_language, train_profiles
from quilate.llm.license_scan import summarize_licenses
from quilate.llm.line_dedup import dedup_lines
from quilate.llm.main_text import extract_main_text
from quilate.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from quilate.llm.substring_dedup import remove_duplicate_substrings
from quilate.llm.tables import read_corpus_table, read_documents


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout set, excluded from training and used to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def plan_standard_mixture(sizes: DataFrame) -> DataFrame:
    """Plan a mixture of 150% of all words: round-robin source weights 5, 2, 1, at most 2 epochs."""
    weights = mixing.assign_round_robin_weights(sizes, [5, 2, 1])
    return mixing.plan_mixture(sizes, weights, volume=1.5, max_repeats=2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different template values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language, using profiles trained on the non-holdout documents."""
    docs = read_documents(spark, data_dir)
    prediction = detect_language("text", train_profiles(docs.filter(~is_held_out())))
    results = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return results.select("doc_id", "held_out", "guess.*")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and cluster within its label, at cosine similarity 0.93."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license names and notices found in each document."""
    return summarize_licenses(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over 4-word shingles."""
    config = SimilarityConfig(shingle_words=4, min_percent=80)
    return cluster_near_duplicates(read_documents(spark, data_dir), config)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words :func:`plan_standard_mixture` takes from each document."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    return mixing.mixture_report(sizes, plan_standard_mixture(sizes))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and a hash of the rest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_duplicate_substrings(docs, window=50).selectExpr(
        "doc.doc_id",
        "bigint(coalesce(octet_length(doc.text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many documents; report counts and a hash of each remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return dedup_lines(docs, min_chars=40, min_docs=5).selectExpr(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )
