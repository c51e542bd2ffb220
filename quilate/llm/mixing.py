"""Mix data sources to target weights by resampling their documents."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quilate.core.skew import size_aware_join
from quilate.errors import ConfigurationError
from quilate.llm.steps import store
from quilate.llm.tables import flatten_doc
from quilate.llm.text import count_words

_RANDOM_BITS = 53
# The low bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_NUMBER_BITS = 33


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, source, size)`` per row; ``size`` is the word count, or 0 for null text."""
    return store(
        docs.select("doc_id", "source", count_words("text").alias("size")), "sizes"
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in source code point order, nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    row_index = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
    ordered = store(
        sources.withColumns({"part": spark_partition_id(), "place": row_index}), "turns"
    )
    counts = dict(ordered.groupBy("part").count().collect())
    partition_sizes = (
        counts.get(partition, 0) for partition in range(max(counts, default=0))
    )
    partition_offsets = [
        offset % len(weights) for offset in accumulate(partition_sizes, initial=0)
    ]
    weight_index = (get(lit(partition_offsets), "part") + col("place")) % len(weights)
    weight = get(lit([float(weight) for weight in weights]), weight_index.cast("int"))
    return ordered.select("source", weight.alias("weight"))


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: float = 4.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute ``(source, source_size, target, rate, seed)`` from document sizes and source weights.

    A budget of ``volume`` times the total size is allocated to sources by weight. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed until no
    target exceeds its cap. ``rate`` is the target divided by the source size. A null source is
    treated like any other. Sources with no words or no positive weight get a target of 0. If a
    source has multiple weights, the highest is used.

    Sampling variance from a few long documents can push a small source far from its target, so each
    source uses the seed in ``seeds`` whose sample comes closest. Ties go to the smallest seed.
    """
    if volume < 0 or max_repeats < 0 or not seeds:
        raise ConfigurationError(
            "volume and repeats can't be negative, and a seed is needed"
        )
    totals = sizes.groupBy(_null_safe_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    weighted = totals.join(
        valid_weights.groupBy(_null_safe_source_key()).agg(
            F.max("weight").alias("weight")
        ),
        "source_key",
        "left",
    )
    sources = store(weighted.fillna(0), "sources")
    targets = sources.withColumn("target", _capped_share(sources, volume, max_repeats))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates = targets.withColumn("rate", least(rate, lit(float(max_repeats))))

    sizes_with_rates = size_aware_join(
        sizes.select("doc_id", "size", _null_safe_source_key()),
        rates,
        ["source_key"],
        "inner",
        ["doc_id"],
    )
    abs_errors = (
        F.abs(F.sum(col("size") * _copy_count(lit(s))) - col("target")) for s in seeds
    )
    candidates = (
        struct(e.alias("miss"), lit(s).alias("seed")) for e, s in zip(abs_errors, seeds)
    )
    plan = sizes_with_rates.groupBy(
        "source_key.source", "source_size", "target", "rate"
    ).agg(array_min(array(*candidates))["seed"].alias("seed"))
    return store(plan, "mixture")


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample documents according to ``plan``, returning one row per copy with all its columns.

    Each document appears ``floor(rate)`` times, plus once more if a hash of its id and the seed
    falls below the fractional part of the rate. Results are therefore deterministic across reruns
    and task retries, and rows with the same id, including null, are sampled alike. ``copy_no`` is
    zero-based and overwrites any column of that name. Sources missing from the plan are dropped.
    """
    copies = _copy_count(col("seed"))
    copy_numbers = explode(when(copies > 0, sequence(lit(0), copies - 1)))
    return flatten_doc(
        _join_plan(docs, plan).withColumn("copy_no", copy_numbers), "copy_no"
    )


def mixture_report(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Report each row's contribution as ``(doc_id, size, source_size, target, taken, copies)``."""
    copies = _copy_count(col("seed"))
    return _join_plan(sizes, plan).select(
        "doc_id",
        "doc.size",
        "source_size",
        "target",
        (col("doc.size") * copies).alias("taken"),
        copies.alias("copies"),
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("source_key")


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        struct("*").alias("doc"), "doc_id", _null_safe_source_key()
    )
    keyed_plan = plan.select("*", _null_safe_source_key())
    return size_aware_join(
        keyed_docs, keyed_plan, ["source_key"], "inner", spread_by=["doc_id"]
    )


def _copy_count(seed: Column) -> Column:
    id_hash = xxhash64(seed.cast("long"), "doc_id")
    uniform_sample = shiftrightunsigned(id_hash, 64 - _RANDOM_BITS) / 2.0**_RANDOM_BITS
    return floor("rate") + (uniform_sample < col("rate") % 1).cast("long")


def _capped_share(sources: DataFrame, volume: float, max_repeats: float) -> Column:
    """Compute targets by water-filling: raise words per unit weight until no new cap is reached."""
    size = col("source_size")
    weight = col("weight").cast("double")
    cap = size * float(max_repeats)
    scale = 0.0
    prev_n_uncapped = None
    while True:
        below_cap = (weight > 0) & (weight * scale < cap)
        total_size, capped_size, uncapped_weight, n_uncapped = sources.agg(
            F.sum(size),
            F.sum(when((weight > 0) & ~below_cap, size).otherwise(0)),
            F.sum(when(below_cap, weight)),
            count_if(below_cap),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return least(weight * scale, cap)
        scale = max(
            scale, (volume * total_size - max_repeats * capped_size) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped
