"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "MinHash in LogLog space", 2017).

A hash's first byte selects one of 256 buckets. Each bucket's one-byte register encodes its minimum
hash as the leading zero count and the four bits after the first set bit. A value of 0 means empty.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 256

_VALUE_BITS = 56
_MANTISSA_BITS = 4
_LAST_EXPONENT = 15
_MANTISSAS = 1 << _MANTISSA_BITS
_MAX_BAND_WIDTH = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _register_edges() -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the subinterval of [0, 1) that each non-empty register value encodes."""
    exponent, mantissa = np.divmod(np.arange(_MANTISSAS, 256), _MANTISSAS)
    has_leading_one = exponent < _LAST_EXPONENT
    step = 2.0 ** -(np.minimum(exponent, _LAST_EXPONENT - 1) + _MANTISSA_BITS)
    low = (mantissa + _MANTISSAS * has_leading_one) * step
    return low, low + step


_LOG_NONE_BELOW = np.log1p(-np.stack(_register_edges()) / BUCKETS)
# For each bucket, a fixed random ranking of the source buckets used to fill it when it is empty.
_DENSIFICATION_RANKS = (
    np.random.RandomState(0).rand(BUCKETS, BUCKETS).argsort(axis=1).astype(np.uint8)
)


def build_sketch(sorted_hashes: np.ndarray) -> np.ndarray:
    """Build a set's registers from its unsigned 64-bit hashes, sorted in ascending order."""
    buckets = (sorted_hashes >> _VALUE_BITS).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(buckets, prepend=-1))
    width = _LAST_EXPONENT - 1 + _MANTISSA_BITS
    leading_bits = (
        (sorted_hashes[min_indices] >> (_VALUE_BITS - width)) % (1 << width)
    ).astype(np.int64)
    exponent = np.minimum(width + 1 - np.frexp(leading_bits)[1], _LAST_EXPONENT)
    mantissa = (
        leading_bits >> np.maximum(_LAST_EXPONENT - 1 - exponent, 0)
    ) % _MANTISSAS
    registers = np.zeros(BUCKETS, np.uint8)
    registers[buckets[min_indices]] = exponent * _MANTISSAS + mantissa
    return registers


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the most registers per LSH band that meet ``miss_rate`` at this similarity, or 1."""
    widths = range(1, _MAX_BAND_WIDTH + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one 64-bit key per LSH band of a non-empty sketch.

    Empty buckets are densified with a filled bucket's register and index. Otherwise all short texts
    would collide on their empty bands.
    """
    filled = np.flatnonzero(registers)
    empty = registers == 0
    source_buckets = np.arange(BUCKETS)
    source_buckets[empty] = filled[
        _DENSIFICATION_RANKS[empty].take(filled, axis=1).argmin(axis=1)
    ]
    bands = BUCKETS // width
    values = (source_buckets * 256 + registers[source_buckets])[: bands * width].astype(
        np.uint64
    )
    factors = np.cumprod(np.full(width, _HASH_MULTIPLIER))
    return (values.reshape(bands, width) @ factors).view(np.int64) ^ np.arange(bands)


def register_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return, per set size, the probability that a bucket holds each non-empty register value."""
    survival = np.exp(set_sizes[:, None, None] * _LOG_NONE_BELOW)
    return (survival[:, 0] - survival[:, 1]).astype(np.float32)


def estimate_jaccard(
    registers: np.ndarray,
    probabilities: np.ndarray,
    query_index: int,
    candidate_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard estimates and occupied bucket counts for one sketch against each candidate.

    Registers are small enough that unrelated sets collide by chance. The expected collision count
    for the two set sizes is subtracted from both the matching and the occupied bucket counts.
    """
    query = registers[query_index]
    candidates = registers[candidate_indices]
    occupied = ((query | candidates) != 0).sum(axis=1)
    matching = occupied - (query != candidates).sum(axis=1)
    collisions = BUCKETS * (
        probabilities[candidate_indices] @ probabilities[query_index]
    )
    return (matching - collisions) / (occupied - collisions), occupied
