"""Suffix arrays by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

The algorithms follow Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix
Array" (2009). A suffix is *S-type* if it sorts before the next one, and *L-type* otherwise. An
S-type suffix preceded by an L-type suffix is *leftmost S-type* (LMS). The end of the text is an
implicit sentinel that sorts before every symbol.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Vectorized induction is faster than a scalar loop for ranges of at least this many slots.
_MIN_VECTORIZED_SIZE = 160
_COMPARISON_BATCH_BYTES = 1 << 22


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix offsets of an array of small non-negative integers, sorted by suffix."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    if len(lms_positions) > 1:
        initial_sa = _induced_sort(text, is_s_type, lms_positions)
        sorted_lms = initial_sa[is_lms[initial_sa]]
        lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
        ranks = _rank_lms_substrings(text, lms_positions, lms_order)
        all_unique = ranks[lms_order[-1]] == len(ranks) - 1
        lms_positions = (
            sorted_lms if all_unique else lms_positions[build_suffix_array(ranks)]
        )
    return _induced_sort(text, is_s_type, lms_positions)


def build_plcp_array(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array.

    If both suffixes are preceded by the same symbol, the value is reducible: it is one less than
    at the previous position. Only irreducible positions are compared directly.
    """
    size = len(text)
    if not size:
        return np.empty(0, np.int32)
    previous = np.empty(size, np.int32)
    previous[sa] = np.append(size, sa[:-1])
    is_reducible = (previous[1:] == previous[:-1] + 1) & (
        text[:-1] == text[previous[1:] - 1]
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    ends = np.zeros(size, np.int32)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last one."""
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    is_ascending = np.append(text[:-1] < text[1:], False)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Rank the LMS substrings, given the indices ``lms_order`` that sort them."""
    starts = lms_positions[lms_order]
    # The last substring includes the sentinel, so it is always unique.
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_order]
    is_equal = lengths[1:] == lengths[:-1]
    pairs = np.flatnonzero(is_equal)
    lcp = _common_prefix_lengths(text, starts[pairs], starts[pairs + 1], lengths[pairs])
    is_equal[pairs] = lcp == lengths[pairs]
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.append(0, np.cumsum(~is_equal))
    return ranks


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return each suffix pair's LCP length, up to its limit, comparing blocks of growing width."""
    limits = len(text) - np.maximum(left, right) if limits is None else limits
    padded = np.concatenate([text, text, text[:1]])
    lcp = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    width = 2
    while active.size:
        max_width = _COMPARISON_BATCH_BYTES // (active.size * text.itemsize)
        width = max(1, min(2 * width, max_width, len(text)))
        blocks = sliding_window_view(padded, width)
        matched = lcp[active]
        mismatches = blocks[left[active] + matched] != blocks[right[active] + matched]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lcp[active] = matched = matched + np.where(has_mismatch, first_mismatch, width)
        active = active[~has_mismatch & (matched < limits[active])]
    return np.minimum(lcp, limits)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the LMS seeds at their bucket tails, then induce the L-type and S-type suffixes."""
    counts = np.bincount(text)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(counts))
    symbols = text.astype(np.int16 if len(counts) < 1 << 15 else np.int32)
    sa = np.zeros(len(text), np.int32)
    seed_starts = np.cumsum(counts) - np.bincount(symbols[seeds], minlength=len(counts))
    _append_to_buckets(sa, seed_starts, seeds, symbols[seeds])
    _induce_pass(sa, np.where(is_s_type, -1, symbols), counts, counts - s_type_counts)
    # The S-type pass mirrors the L-type pass: right to left, over the reversed alphabet.
    sa = sa[::-1].copy()
    reversed_buckets = np.where(is_s_type, len(counts) - 1 - symbols, -1)
    _induce_pass(sa, reversed_buckets, counts[::-1], s_type_counts[::-1])
    return sa[::-1]


def _induce_pass(
    sa: np.ndarray, buckets: np.ndarray, counts: np.ndarray, induced_counts: np.ndarray
) -> None:
    """Scan ``sa``, appending each suffix's predecessor in the text to its bucket, in place.

    ``buckets`` is -1 for suffixes that this pass skips. The scan fills the first ``induced_counts``
    slots of each bucket. Empty slots hold 0, which has no predecessor.
    """
    prev_buckets = np.roll(buckets, 1)
    prev_buckets[0] = -1
    starts = np.cumsum(counts) - counts
    heads = starts.copy()
    if buckets[-1] >= 0:
        # The implicit sentinel sorts before all slots, and its predecessor is the last suffix.
        _append_to_buckets(sa, heads, np.array([len(sa) - 1]), buckets[-1:])
    sa_view = memoryview(sa)
    prev_buckets_view = memoryview(prev_buckets)
    heads_view = memoryview(heads)

    def induce_scalar(start: int, stop: int) -> None:
        for suffix in sa_view[start:stop]:
            bucket = prev_buckets_view[suffix]
            if bucket >= 0:
                slot = heads_view[bucket]
                sa_view[slot] = suffix - 1
                heads_view[bucket] = slot + 1

    def induce_vectorized(start: int, stop: int) -> None:
        suffixes = sa[start:stop]
        targets = prev_buckets.take(suffixes)
        selected = np.flatnonzero(targets >= 0)
        _append_to_buckets(
            sa, heads, suffixes.take(selected) - 1, targets.take(selected)
        )

    cursor = 0
    for bucket in np.flatnonzero(counts >= _MIN_VECTORIZED_SIZE).tolist():
        start = int(starts[bucket])
        induce_scalar(cursor, start)
        cursor = start
        induced_end = start + int(induced_counts[bucket])
        end = start + int(counts[bucket])
        while (head := heads_view[bucket]) - cursor >= _MIN_VECTORIZED_SIZE:
            induce_vectorized(cursor, head)
            cursor = head
        if end - induced_end >= _MIN_VECTORIZED_SIZE:
            induce_scalar(cursor, induced_end)
            induce_vectorized(induced_end, end)
            cursor = end
    induce_scalar(cursor, len(sa))


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Write the suffixes to their buckets in stable order, and advance the bucket ``heads``."""
    if not suffixes.size:
        return
    order = buckets.argsort(kind="stable")
    buckets = buckets.take(order)
    boundaries = np.flatnonzero(
        np.concatenate(([True], buckets[1:] != buckets[:-1], [True]))
    )
    bucket_ids = buckets.take(boundaries[:-1])
    sizes = boundaries[1:] - boundaries[:-1]
    slots = (heads[bucket_ids] - boundaries[:-1]).repeat(sizes) + np.arange(
        len(buckets)
    )
    sa[slots] = suffixes.take(order)
    heads[bucket_ids] += sizes
