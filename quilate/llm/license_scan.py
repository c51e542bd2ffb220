"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each k-word shingle in a document is hashed and joined to the template shingles. Each match votes
for a diagonal: its position in the document minus its position in the template. Nearby diagonals
are merged, and the span they cover is verified against the template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    rank,
    regexp_extract_all,
    when,
    xxhash64,
)

from quilate.errors import ConfigurationError
from quilate.llm.diagonals import with_alignments
from quilate.llm.license_templates import BASE_PHRASES, DEFAULT_TEMPLATES, Template
from quilate.llm.tables import row_key
from quilate.llm.text import ascii_lower, count_words, null_to_empty, window_starts

# Matches ASCII letters and digits, plus all non-ASCII characters. Excluded characters are listed
# individually because Java checks such a list with one table lookup, but checks ranges sequentially.
_WORD = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
# Limit the total template size, since template shingles are broadcast with one row per word.
_MAX_TEMPLATE_WORDS = 1_000_000
_TEMPLATE_COLUMNS = ["template", "label", "exact", "length", "k"]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``(row_key, template, label, first_word, last_word, score)`` per verified span.

    ``template`` is an index into ``templates``. Word positions are zero-based, and matching ignores
    ASCII case. The score is the number of matched template words divided by the greater of the
    template length and the span length. An exact template must match in full on one diagonal, and
    each occurrence produces a row. Other templates may drift by ``max_drift`` words at a time and
    must reach ``min_score``. Where these fuzzy matches overlap, only the best fit is kept, with
    ties broken by template order.
    """
    lengths = [len(re.findall(_WORD, template.text)) for template in templates]
    if k < 1 or not lengths or min(lengths) < 1 or sum(lengths) > _MAX_TEMPLATE_WORDS:
        raise ConfigurationError(
            f"templates need words, {_MAX_TEMPLATE_WORDS} in all at most"
        )
    # A template shorter than k words forms a single shingle of its own length.
    shingle_sizes = sorted({min(k, length) for length in lengths})

    tokenized = docs.select(row_key(), _tokenize("text").alias("words"))
    shingles = _hash_shingles(
        tokenized.withColumn("k", explode(lit(shingle_sizes))), shingle_sizes
    ).drop("k")
    matches = shingles.join(
        broadcast(
            _build_template_shingles(docs.sparkSession, templates, k, shingle_sizes)
        ),
        "hash",
    )
    words_match = F.slice("words", col("start") + 1, col("k")) == col("expected")
    votes = matches.groupBy(
        "row_key", *_TEMPLATE_COLUMNS, expr("start - offset AS diagonal")
    ).agg(collect_set(when(words_match, col("offset"))).alias("offsets"))
    drift = when(col("exact"), 0).otherwise(max_drift)
    aligned = with_alignments(
        votes.repartition("row_key"), ["row_key", "template"], drift
    )
    threshold = when(col("exact"), 1.0).otherwise(min_score)
    verified = _resolve_overlapping_spans(
        _aggregate_spans(aligned).filter(col("score") >= threshold)
    )
    return verified.select(
        "row_key", "template", "label", "first_word", "last_word", "score"
    )


def summarize_licenses(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Summarize :func:`find_licenses` matches over the full text of each ``(doc_id, text)`` row.

    ``n_base`` counts occurrences of the base phrases, which are always included in the scan.
    ``first_word`` and ``last_word`` are their minimum and maximum start positions, or null if there
    are none. ``base_labels`` lists their labels and ``labels`` lists those of all spans; both are
    deduplicated, sorted and comma-separated. ``score`` is the highest span score, or 0. Null text
    has no words. Each row is scanned independently, even if its id is null or duplicated. Other
    columns are ignored.
    """
    spans = find_licenses(docs, list(dict.fromkeys([*BASE_PHRASES, *templates])))
    is_base = col("template") < len(BASE_PHRASES)
    summary = spans.groupBy("row_key").agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("first_word"))).alias("first_word"),
        F.max(when(is_base, col("first_word"))).alias("last_word"),
        collect_set(when(is_base, col("label"))).alias("base_labels"),
        collect_set("label").alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = docs.select(row_key(), count_words("text", _WORD).alias("n_words"))
    return word_counts.join(summary, "row_key", "left").selectExpr(
        "row_key.doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "bigint(first_word) AS first_word",
        "bigint(last_word) AS last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "coalesce(score, 0) AS score",
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty(text_col)), lit(_WORD), 0)


def _hash_shingles(tokenized: DataFrame, shingle_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``k``-word shingle, adding ``start`` and ``hash``."""
    tokens = [
        get("words", col("start") + offset) for offset in range(max(shingle_sizes))
    ]
    hashes = (
        when(col("k") == size, xxhash64(*tokens[:size])) for size in shingle_sizes
    )
    shingles = tokenized.withColumn("start", explode(window_starts("words", col("k"))))
    # A non-nullable join key avoids recomputing the hash for the join's null check.
    return shingles.withColumn("hash", coalesce(*hashes, lit(0)))


def _build_template_shingles(
    spark: SparkSession,
    templates: Sequence[Template],
    k: int,
    shingle_sizes: Sequence[int],
) -> DataFrame:
    labels, texts, exact_flags = (lit(list(values)) for values in zip(*templates))
    indices = spark.range(len(templates), numPartitions=1).selectExpr(
        "int(id) AS template"
    )
    fields = {"label": labels, "text": texts, "exact": exact_flags}
    tokenized = (
        indices.withColumns(
            {name: get(values, "template") for name, values in fields.items()}
        )
        .withColumn("words", _tokenize("text"))
        .withColumns({"length": F.size("words"), "k": least(F.size("words"), lit(k))})
    )
    return _hash_shingles(tokenized, shingle_sizes).selectExpr(
        *_TEMPLATE_COLUMNS,
        "hash",
        "start AS offset",
        "slice(words, start + 1, k) AS expected",
    )


def _aggregate_spans(aligned: DataFrame) -> DataFrame:
    """Compute each alignment's document span and score its template coverage."""
    spans = aligned.groupBy("row_key", *_TEMPLATE_COLUMNS, "alignment").agg(
        expr("min(diagonal + array_min(offsets)) AS first_word"),
        expr("max(diagonal + array_max(offsets)) + k - 1 AS last_word"),
        expr("array_distinct(flatten(collect_set(offsets))) AS offsets"),
    )
    n_matched = expr(
        "size(array_distinct(flatten(transform(offsets, o -> sequence(o, o + k - 1)))))"
    )
    max_length = expr("greatest(length, last_word - first_word + 1)")
    return spans.withColumns(
        {"score": n_matched / max_length, "fit": 2 * n_matched - max_length}
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all exact matches and the best fit from each group of overlapping fuzzy matches.

    Notices in the same license family differ by only a few words, so one passage can match several.
    """
    position_window = Window.partitionBy("row_key", "exact").orderBy(
        "first_word", "template", "alignment"
    )
    prev_max_end = F.max("last_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("row_key", "exact", "passage").orderBy(
        desc("fit"), "template"
    )
    return (
        spans.withColumn("apart", col("exact") | (col("first_word") > prev_max_end))
        .withColumn("passage", count_if("apart").over(position_window))
        .withColumn("place", rank().over(rank_window))
        .filter("place = 1")
    )
