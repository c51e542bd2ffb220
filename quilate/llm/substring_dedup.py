"""Deduplicate long substrings using suffix arrays over shards of the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quilate.core.rows import union_all
from quilate.core.skew import size_aware_join
from quilate.errors import ConfigurationError
from quilate.llm.shared_passages import find_shared_passages
from quilate.llm.steps import shuffle_task_count, store, store_with_total
from quilate.llm.suffix_array import build_plcp_array, build_suffix_array
from quilate.llm.tables import row_key, join_results
from quilate.llm.tasks import map_rows
from quilate.llm.text import utf8_bytes
from quilate.llm.tiles import get_balanced_block_bytes

_BYTES_PER_TASK = 64 << 20
_SENTINEL_RANK = np.iinfo(np.int32).max
_RUNS_SCHEMA = "doc_id long, text_hash long, start long, stop long, undecided binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 1 << 20,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``(doc, spans, kept_bytes)`` per ``(doc_id, text)`` row; ``doc`` is the input row.

    A byte of the UTF-8 text is removed if it is in a substring of ``window`` bytes that also occurs
    in a document with a smaller id. Substrings may overlap, never cross documents, and are matched
    against the original input. ``spans`` lists the maximal removed ranges as zero-based
    ``(start, stop)`` offsets. ``kept_bytes`` is the remainder, and may contain partial characters
    at span boundaries.

    Null texts are treated as empty, and texts are never truncated. Rows that share an id are not
    deduplicated against each other. Rows with a null id are excluded from matching and left intact.

    Each suffix array covers about ``shard_bytes``, and text is prefiltered in chunks of
    ``chunk_bytes``. A task needs memory of about 60 times ``shard_bytes`` or 12 times
    ``chunk_bytes``. Larger chunks reduce shuffle size on a large corpus. Neither setting affects
    the result.
    """
    if window < 1:
        raise ConfigurationError("a window has at least one byte")
    keyed = docs.filter("doc_id IS NOT NULL").select(
        row_key(), utf8_bytes("text").alias("bytes")
    )
    texts = keyed.selectExpr("row_key.*", "0L AS start", "bytes")
    runs = union_all(_find_repeated_runs(texts, window, shard_bytes, chunk_bytes))
    with_spans = join_results(docs, _merge_spans(runs)).select(
        "doc",
        coalesce("spans", array()).alias("spans"),
        utf8_bytes("doc.text").alias("bytes"),
    )
    parts_sql = """zip_with(array_prepend(spans.stop, 0), array_append(spans.start, length(bytes)),
                         (start, stop) -> string(substring(bytes, start + 1, stop - start)))"""
    return with_spans.selectExpr(
        "doc", "spans", f"binary(array_join({parts_sql}, '')) AS kept_bytes"
    )


def find_repeated_windows(
    texts: Sequence[bytes], ids: Sequence[int], window: int
) -> np.ndarray:
    """Flag each offset in the concatenated texts whose window occurs in a text with a smaller id.

    Identical texts are added to the suffix array only once, under their smallest id.
    """
    ranks = np.unique(ids, return_inverse=True)[1].astype(np.int32)
    descending = np.argsort(-ranks).tolist()
    rank_by_text = dict(
        zip(map(texts.__getitem__, descending), ranks[descending].tolist())
    )
    min_ranks = _min_rank_per_window(
        list(rank_by_text), list(rank_by_text.values()), window
    )

    lengths = np.array([len(text) for text in texts])
    offset_by_text = dict(
        zip(rank_by_text, accumulate(map(len, rank_by_text), initial=0))
    )
    shifts = np.array([offset_by_text[text] for text in texts]) - (
        np.cumsum(lengths) - lengths
    )
    return min_ranks[shifts.repeat(lengths) + np.arange(lengths.sum())] < ranks.repeat(
        lengths
    )


def _min_rank_per_window(
    texts: Sequence[bytes], ranks: Sequence[int], window: int
) -> np.ndarray:
    """Return, per offset in the concatenated texts, the smallest rank of a text with that window.

    Suffixes that start with the same window are adjacent in the suffix array, with a common prefix
    of at least ``window`` bytes. A window that overruns its text gets ``_SENTINEL_RANK``.
    """
    shard = np.frombuffer(b"".join(texts), np.uint8)
    lengths = [len(text) for text in texts]
    is_full = _full_window_mask(lengths, window)
    sa = build_suffix_array(shard)
    text_ranks = np.where(
        is_full, np.array(ranks, np.int32).repeat(lengths), _SENTINEL_RANK
    )[sa]
    group_starts = np.flatnonzero(build_plcp_array(shard, sa)[sa] < window)
    min_ranks = np.empty_like(text_ranks)
    group_sizes = np.diff(group_starts, append=len(shard))
    min_ranks[sa] = np.minimum.reduceat(text_ranks, group_starts).repeat(group_sizes)
    return np.where(is_full, min_ranks, _SENTINEL_RANK)


def _full_window_mask(lengths: Sequence[int], window: int) -> np.ndarray:
    ends = np.cumsum(lengths, dtype=np.int32).repeat(lengths)
    return np.arange(window, len(ends) + window, dtype=np.int32) <= ends


def _find_repeated_runs(
    texts: DataFrame, window: int, shard_bytes: int, chunk_bytes: int
) -> Iterator[DataFrame]:
    """Yield the runs of repeated windows found in each pass.

    A skewed owner is salted into slices, and the first occurrences of a window in each slice carry
    over to the next pass. Later passes use the whole window as the anchor, so only true duplicates
    are shuffled again. Once a pass no longer halves the text, the remainder is either small or
    repeated within single documents, and is searched without salting.
    """
    anchor_length = max(1, 2 * window // 3)
    previous_bytes = math.inf
    while True:
        passages = find_shared_passages(texts, window, anchor_length, chunk_bytes)
        passages, total_bytes = store_with_total(passages, length("bytes"), "passages")
        slice_bytes = get_balanced_block_bytes(
            texts.sparkSession, total_bytes, shard_bytes
        )
        shards = _partition_passages(
            passages,
            total_bytes,
            slice_bytes if 2 * total_bytes < previous_bytes else total_bytes,
        )
        runs = map_rows(
            shards, partial(_search_partition, window, shard_bytes), _RUNS_SCHEMA
        )
        runs, undecided_bytes = store_with_total(runs, length("undecided"), "repeats")
        yield runs.filter("undecided IS NULL").drop("undecided")
        if not undecided_bytes:
            return
        texts = runs.filter("undecided IS NOT NULL").withColumnRenamed(
            "undecided", "bytes"
        )
        anchor_length = window
        previous_bytes = total_bytes


def _partition_passages(
    passages: DataFrame, total_bytes: int, slice_bytes: int
) -> DataFrame:
    """Partition and sort passages by owner and ``slice``, a salt that is null for small owners."""
    spark = passages.sparkSession
    slice_count = ceil(F.sum(length("bytes")) / slice_bytes)
    skewed_owners = (
        passages.groupBy("owner").agg(slice_count.alias("slices")).filter("slices > 1")
    )
    with_slice_counts = size_aware_join(
        passages, store(skewed_owners, "owners"), ["owner"], "left", ["doc_id"]
    )
    return (
        with_slice_counts.withColumn(
            "slice", pmod(xxhash64("doc_id", "start"), "slices")
        )
        .repartition(
            shuffle_task_count(spark, total_bytes, _BYTES_PER_TASK), "owner", "slice"
        )
        .sortWithinPartitions("owner", "slice")
        .select("owner", "slice", "doc_id", "text_hash", "start", "bytes")
    )


def _search_partition(
    window: int, shard_bytes: int, passages: Iterable[tuple]
) -> Iterator[tuple]:
    shard, size = [], 0
    for _, group in groupby(passages, itemgetter(0, 1)):
        for passage in group:
            shard.append(passage)
            size += len(passage[-1])
        if size >= shard_bytes:
            yield from _search_shard(shard, window)
            shard, size = [], 0
    if shard:
        yield from _search_shard(shard, window)


def _search_shard(passages: Sequence[tuple], window: int) -> Iterator[tuple]:
    _, slices, ids, text_hashes, starts, texts = zip(*passages)
    lengths = [len(text) for text in texts]
    offsets = np.cumsum(lengths) - lengths
    repeated = find_repeated_windows(texts, ids, window)
    salted = np.array([slice_id is not None for slice_id in slices]).repeat(lengths)
    undecided = salted & ~repeated & _full_window_mask(lengths, window)

    is_run_start = np.append(
        True, (repeated[1:] != repeated[:-1]) | (undecided[1:] != undecided[:-1])
    )
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    runs = np.column_stack([run_starts, np.append(run_starts[1:], len(is_run_start))])
    runs = runs[(repeated | undecided)[run_starts]]
    text_indices = np.searchsorted(offsets, runs[:, 0], "right") - 1
    local_spans = (runs - offsets[text_indices, None] + (0, window - 1)).tolist()
    for i, (start, stop), is_repeated in zip(
        text_indices.tolist(), local_spans, repeated[runs[:, 0]].tolist()
    ):
        undecided_text = None if is_repeated else texts[i][start:stop]
        yield ids[i], text_hashes[i], starts[i] + start, starts[
            i
        ] + stop, undecided_text


def _merge_spans(runs: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping runs and return ``(row_key, spans)``."""
    key_cols = ["doc_id", "text_hash"]
    window_spec = Window.partitionBy(*key_cols).orderBy("start")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("apart", col("start") > previous_max_stop)
        .withColumn("span", count_if("apart").over(window_spec))
        .groupBy(*key_cols, "span")
        .agg(expr("int(min(start)) AS start"), expr("int(max(stop)) AS stop"))
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
        .select(struct(*key_cols).alias("row_key"), "spans")
    )
