"""Shard text so that identical byte windows are co-located and unique text is filtered out.

A window's *anchor* is its minimizer: the smallest hash among its substrings of a given length.
Identical windows therefore have identical anchors. Texts are split into segments, each with a
pseudorandom tag. If an anchor occurs in several segments, the smallest of their tags is its
*owner*; any other anchor cannot belong to a repeated window. Consecutive windows with the same
owner form a passage, and the owner is its shard key. Hash or tag collisions can only send extra
text to a shard, never drop any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quilate.core.parallel import task_count
from quilate.llm.steps import shuffle_task_count

PASSAGES_SCHEMA = "doc_id long, text_hash long, start long, owner int, bytes binary"

_ANCHOR_BATCH_SCHEMA = "bucket int, sender int, anchors array<int>, tags array<int>"
_WINDOWS_PER_SEGMENT = 16 << 10
_CHUNKS_PER_BUCKET = 2
_BYTES_PER_TASK = 128 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_passages(
    texts: DataFrame, window: int, anchor: int, chunk_bytes: int
) -> DataFrame:
    """Return the passages of ``(doc_id, text_hash, start, bytes)`` whose windows may be repeated.

    Each such window is in exactly one passage, and identical windows get the same owner. Segments
    are shuffled in chunks of about ``chunk_bytes``. A chunk emits each anchor at most twice, so
    even an anchor that occurs in every document does not create a skewed group.
    """
    spark = texts.sparkSession
    eligible_texts = texts.where(F.length("bytes") >= window)
    (total_bytes,) = eligible_texts.agg(
        coalesce(F.sum(F.length("bytes")), lit(0))
    ).first()
    n_chunks = task_count(spark, total_bytes, chunk_bytes)
    n_tasks = min(n_chunks, shuffle_task_count(spark, total_bytes, _BYTES_PER_TASK))
    n_buckets = task_count(spark, n_chunks, _CHUNKS_PER_BUCKET)
    offsets = sequence(lit(0), F.length("bytes") - window, lit(_WINDOWS_PER_SEGMENT))
    segment = substring("bytes", col("offset") + 1, _WINDOWS_PER_SEGMENT + window - 1)
    segments = (
        eligible_texts.withColumn("offset", explode(offsets))
        .withColumns({"bytes": segment, "start": col("start") + col("offset")})
        .withColumn("tag", F.hash("doc_id", "text_hash", "start"))
        .withColumn(
            "chunk", pmod(xxhash64("doc_id", "start"), lit(n_chunks)).cast("int")
        )
        .repartitionById(n_tasks, "chunk")
    )
    find_runs = partial(anchor_runs, window=window, anchor=anchor, buckets=n_buckets)
    anchor_batches = segments.groupBy("chunk").applyInArrow(
        lambda chunk: _emit_anchors(chunk, find_runs), _ANCHOR_BATCH_SCHEMA
    )
    by_bucket = anchor_batches.repartitionById(
        min(n_tasks, n_buckets), "bucket"
    ).groupBy("bucket")
    owners = by_bucket.applyInArrow(_assign_owners, _ANCHOR_BATCH_SCHEMA)
    row_type = to_arrow_type(StructType.fromDDL(PASSAGES_SCHEMA))

    def build_passage_table(chunk: pa.Table, owner_batches: pa.Table) -> pa.Table:
        passages = list(_extract_passages(chunk, owner_batches, window, find_runs))
        return pa.Table.from_struct_array(pa.array(passages, row_type))

    owners_by_chunk = owners.repartitionById(n_tasks, "sender").groupBy("sender")
    return (
        segments.groupBy("chunk")
        .cogroup(owners_by_chunk)
        .applyInArrow(build_passage_table, PASSAGES_SCHEMA)
    )


def anchor_runs(
    stretch: bytes, window: int, anchor: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of consecutive windows that share an anchor.

    An anchor packs a bucket number into its high 32 bits and more of the hash into its low 32 bits.
    """
    hashes = _substring_hashes(stretch, anchor)
    n_windows = max(len(stretch) - window + 1, 0)
    span = 1
    while step := min(span, len(hashes) - n_windows):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    rehashed = hashes[run_starts] * _HASH_MULTIPLIER
    return run_starts, ((rehashed >> 32) % buckets << 32 | rehashed & 0xFFFFFFFF).view(
        np.int64
    )


def _substring_hashes(stretch: bytes, target_length: int) -> np.ndarray:
    """Hash all substrings of ``target_length`` bytes by repeatedly combining shorter ones."""
    length = 8 if target_length >= 8 else 1
    words = np.ndarray(len(stretch) - length + 1, f"<u{length}", stretch, strides=(1,))
    hashes = words.astype(np.uint64)
    while True:
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
        if not (step := min(length, target_length - length)):
            return hashes
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        length = length + step


def _emit_anchors(chunk: pa.Table, find_runs: Callable) -> pa.Table:
    """Emit each anchor in a chunk with its smallest tag, plus its largest if segments share it."""
    chunk = chunk.sort_by("tag")
    segment_anchors = [find_runs(segment)[1] for segment in chunk["bytes"].to_pylist()]
    anchors = np.concatenate(segment_anchors)
    segment_ids = np.repeat(
        np.arange(len(segment_anchors)), [len(values) for values in segment_anchors]
    )
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(np.diff(anchors[order], prepend=-1))
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    selected = np.sort(np.append(first, last[segment_ids[first] != segment_ids[last]]))
    tags = chunk["tag"].to_numpy()[segment_ids[selected]]
    sender = chunk["chunk"][0].as_py()
    return _pack_anchor_batches(
        anchors[selected] >> 32, np.full(len(selected), sender), anchors[selected], tags
    )


def _assign_owners(reports: pa.Table) -> pa.Table:
    """Return, per sending chunk, the owner (smallest tag) of each anchor emitted more than once."""
    bucket, senders, anchors, tags = _unpack_anchor_batches(reports)
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(np.diff(anchors[order], prepend=-1))
    counts = np.diff(group_starts, append=len(order))
    owners = np.empty_like(tags)
    is_shared = np.empty(len(order), bool)
    owners[order] = np.minimum.reduceat(tags[order], group_starts).repeat(counts)
    is_shared[order] = (counts > 1).repeat(counts)
    return _pack_anchor_batches(
        bucket[is_shared], senders[is_shared], anchors[is_shared], owners[is_shared]
    )


def _extract_passages(
    chunk: pa.Table, owner_batches: pa.Table, window: int, find_runs: Callable
) -> Iterator[tuple]:
    if not len(owner_batches):
        return
    *_, shared_anchors, owners = _unpack_anchor_batches(owner_batches)
    order = np.argsort(shared_anchors)
    shared_anchors = shared_anchors[order]
    owners = owners[order].astype(np.int64)
    no_owner = 1 << 32
    columns = (
        chunk[name].to_pylist() for name in ("doc_id", "text_hash", "start", "bytes")
    )
    for doc_id, text_hash, start, segment in zip(*columns):
        run_starts, anchors = find_runs(segment)
        indices = np.searchsorted(shared_anchors[:-1], anchors)
        run_owners = np.where(
            shared_anchors[indices] == anchors, owners[indices], no_owner
        )
        changes = np.flatnonzero(np.append(True, run_owners[1:] != run_owners[:-1]))
        boundaries = [*run_starts[changes].tolist(), len(segment) - window + 1]
        for owner, offset, end in zip(
            run_owners[changes].tolist(), boundaries, boundaries[1:]
        ):
            if owner != no_owner:
                yield doc_id, text_hash, start + offset, owner, segment[
                    offset : end + window - 1
                ]


def _pack_anchor_batches(
    buckets: np.ndarray, senders: np.ndarray, anchors: np.ndarray, tags: np.ndarray
) -> pa.Table:
    """Pack anchors into one row per bucket and sender, using arrays to reduce shuffle size.

    Either ``buckets`` or ``senders`` must be constant.
    """
    keys = buckets + senders
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    return pa.table(
        {
            "bucket": buckets[order[group_starts]].astype(np.int32),
            "sender": senders[order[group_starts]].astype(np.int32),
            "anchors": pa.ListArray.from_arrays(
                offsets, anchors[order].astype(np.int32)
            ),
            "tags": pa.ListArray.from_arrays(offsets, tags[order]),
        }
    )


def _unpack_anchor_batches(
    batches: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    anchors, tags = (batches[name].combine_chunks() for name in ("anchors", "tags"))
    sizes = anchors.value_lengths().to_numpy()
    buckets, senders = (
        batches[name].to_numpy().repeat(sizes) for name in ("bucket", "sender")
    )
    low_bits = anchors.flatten().to_numpy().view(np.uint32)
    return (
        buckets,
        senders,
        buckets.astype(np.int64) << 32 | low_bits,
        tags.flatten().to_numpy(),
    )
