"""Deduplicate lines shared by many documents, using only built-in Spark functions."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    split,
    unhex,
)

from quilate.core.scratch import scratch_path
from quilate.core.skew import size_aware_join, shuffle_partitions
from quilate.llm.line_runs import LineFrequencyIndex
from quilate.llm.steps import store
from quilate.llm.tables import row_key, join_results
from quilate.llm.text import ASCII_SPACE, ascii_lower, null_to_empty


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Hash each normalized line, returning ``(doc_id, row_key, line_no, line_hash)``.

    Normalization trims ASCII whitespace and lowercases ASCII letters. Lines left with fewer than
    ``min_chars`` code points are skipped. The 128-bit hash makes the risk of accidental collisions
    negligible, even in a very large corpus.
    """
    lines = (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", row_key(), "text")
        .select(
            "doc_id",
            "row_key",
            posexplode(_split_lines("text")).alias("line_no", "line"),
        )
    )
    stripped = btrim("line", lit(ASCII_SPACE))
    return lines.filter(length(stripped) >= min_chars).select(
        "doc_id",
        "row_key",
        "line_no",
        unhex(md5(ascii_lower(stripped))).alias("line_hash"),
    )


def remove_frequent_lines(
    docs: DataFrame, lines: DataFrame, index: LineFrequencyIndex
) -> DataFrame:
    """Remove frequent lines based on the current counts in ``index``.

    ``lines`` is the output of :func:`hash_lines` for ``docs``. Returns
    ``(doc, kept_text, n_lines, n_dropped)``, where ``doc`` is the original row.
    """
    frequent = store(index.frequent(), "frequent")
    matches = size_aware_join(
        lines, frequent, ["line_hash"], "inner", spread_by=["doc_id"]
    )
    lines_to_drop = (
        matches.filter("doc_id <> keeper")
        .groupBy("row_key")
        .agg(collect_set("line_no").alias("dropped"))
    )
    split_docs = join_results(docs, lines_to_drop).withColumn(
        "lines", _split_lines("doc.text")
    )
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    return split_docs.selectExpr(
        "doc",
        f"if(dropped IS NULL, doc.text, array_join({kept_lines_sql}, '\\n')) AS kept_text",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 5
) -> DataFrame:
    """Index a ``(doc_id, text)`` corpus in batches, then apply :func:`remove_frequent_lines`.

    A line whose normalized form appears in at least ``min_docs`` documents is removed everywhere
    except in the one with the highest id. Null or empty text counts as one empty line and is left
    unchanged. Rows that share an id count as one document. Rows with a null id are neither counted
    nor modified. The number of batches affects how much is shuffled at once, but not the result.
    """
    spark, doc_id = docs.sparkSession, col("doc_id")
    lines = store(hash_lines(docs, min_chars), "lines")
    index = LineFrequencyIndex(
        spark, scratch_path(spark, "line-runs"), min_docs, shuffle_partitions(spark)
    )
    quantiles = [batch / batches for batch in range(batches)]
    (split_points,) = lines.agg(percentile_approx(doc_id, quantiles, 100)).first()
    # Process ids in descending order, so a line's first batch includes the document that retains it
    # and later batches can skip the line once it is frequent.
    bounds = [None, *sorted(set(split_points or []), reverse=True)[:-1], None]
    for batch, (upper, lower) in enumerate(pairwise(bounds), start=1):
        batch_lines = lines if upper is None else lines.filter(doc_id < upper)
        index.add(
            batch_lines if lower is None else batch_lines.filter(doc_id >= lower), batch
        )
    return remove_frequent_lines(docs, lines, index)


def _split_lines(text_col: str) -> Column:
    return split(null_to_empty(text_col), "\n")
