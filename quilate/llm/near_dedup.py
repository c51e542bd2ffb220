"""Near-duplicate detection with HyperMinHash: LSH banding, estimation and exact verification.

1. Sketch each text into 256 one-byte registers, and collapse exact duplicates.
2. Bucket the documents that match on a band of registers.
3. Within each bucket, prune pairs whose collision-corrected Jaccard estimate is far below the
   threshold. The connected components of the remaining pairs are the candidate clusters.
4. Fetch only the candidates' texts, and verify pairs within each cluster on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, expr, lit
from xxhash import xxh3_64_intdigest

from quilate.core.skew import size_aware_join
from quilate.llm import hyperminhash
from quilate.llm.components import find_connected_components
from quilate.llm.group_links import link_within_groups
from quilate.llm.sieve import prefilter_by_bitmap
from quilate.llm.steps import store
from quilate.llm.tasks import map_rows, build_row_udf
from quilate.llm.text import ASCII_SPACE, utf8_bytes

_SKETCH_DTYPE = np.dtype(
    [("size", "<i8"), ("registers", np.uint8, hyperminhash.BUCKETS)]
)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
# Prune a pair only if its estimate is this many standard deviations below the threshold.
_DEVIATIONS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH false-negative rate for near-duplicate detection.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text's shingle set holds
    its distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if it has
    fewer. Two texts match if their Jaccard similarity is at least ``min_percent``. ``miss_rate`` is
    the false-negative rate for a pair exactly at the threshold; it drops steeply above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the share must be 1 to 100 percent"
            )

    def shingles(self, words: Sequence[bytes]) -> Iterable[tuple[bytes, ...]]:
        """Return the word shingles of a text, including duplicates."""
        return zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))

    def can_differ(self, size: int) -> bool:
        """Return whether a shingle set of this size can match a non-identical set."""
        return 100 * size >= self.min_percent * (size + 1)

    def summarize(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the distinct shingle count, an exact-duplicate digest and a sketch if needed."""
        words = text.lower().split()
        if not words:
            return 0, None, None
        hashes = np.sort(self._shingle_hashes(words))
        size = 1 + np.count_nonzero(hashes[1:] != hashes[:-1])
        if not self.can_differ(size):
            serialized = b"\n".join(sorted(map(b" ".join, set(self.shingles(words)))))
            return size, hashlib.sha256(serialized).digest()[:16], None
        sketch = np.array(
            (size, hyperminhash.build_sketch(hashes)), _SKETCH_DTYPE
        ).tobytes()
        return size, hashlib.sha256(b" ".join(words)).digest()[:16], sketch

    def by_estimate(
        self, sketches: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate that flags a sketch's candidate matches by estimated similarity."""
        parsed = np.frombuffer(b"".join(sketches), _SKETCH_DTYPE)
        registers = parsed["registers"]
        probs = hyperminhash.register_probabilities(parsed["size"])
        threshold = self.min_percent / 100
        cutoff = threshold - _DEVIATIONS * math.sqrt(
            threshold * (1 - threshold) / hyperminhash.BUCKETS
        )

        def is_candidate(index: int, others: np.ndarray) -> np.ndarray:
            estimate, occupied = hyperminhash.estimate_jaccard(
                registers, probs, index, others
            )
            # In a tiny set, two shingles colliding in a bucket shift the estimate by a full bucket.
            return estimate + 1 / occupied >= cutoff

        return is_candidate

    def by_full_sets(
        self, texts: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate that flags a text's matches by exact Jaccard similarity of shingles."""
        vocab = defaultdict(count().__next__)
        shingle_sets = (set(self.shingles(text.lower().split())) for text in texts)
        id_sets = [
            np.fromiter(map(vocab.__getitem__, shingles), np.int32)
            for shingles in shingle_sets
        ]
        sizes = np.array([len(ids) for ids in id_sets])
        mask = np.zeros(len(vocab), np.int32)

        def is_match(index: int, others: np.ndarray) -> np.ndarray:
            mask[id_sets[index]] = 1
            other_ids = np.concatenate([id_sets[other] for other in others.tolist()])
            overlap = np.add.reduceat(
                mask.take(other_ids), np.cumsum(sizes[others]) - sizes[others]
            )
            mask[id_sets[index]] = 0
            return 100 * overlap >= self.min_percent * (
                sizes[index] + sizes[others] - overlap
            )

        return is_match

    def _shingle_hashes(self, words: Sequence[bytes]) -> np.ndarray:
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes ^= hashes >> 32
            hashes *= _HASH_MULTIPLIER
        return hashes


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Null texts and texts without words match nothing. Rows with a null id also match nothing and
    are kept. Rows that share an id are one document, which can match through any of its texts.
    Texts are never truncated, and other columns are ignored. Each task compares about twice
    ``block_bytes`` at a time.
    """

    def summarize(rows: Iterable[tuple]) -> Iterable[tuple]:
        return ((node, *config.summarize(text)) for node, text in rows)

    texts = docs.select(
        expr("bigint(doc_id) AS node"), utf8_bytes("text").alias("text")
    )
    schema = "node long, n_shingles long, digest binary, sketch binary"
    summaries = store(map_rows(texts, summarize, schema), "sketches")
    duplicate_edges, sketches = _collapse_exact_duplicates(summaries, config)

    buckets = sketches.selectExpr(
        "explode(bands) AS group", "node", "length(sketch) AS weight"
    )
    payloads = sketches.selectExpr("node", "sketch AS payload")
    candidate_edges = link_within_groups(
        buckets, payloads, config.by_estimate, block_bytes
    )
    members = _materialize_candidate_texts(
        texts, store(find_connected_components(candidate_edges), "families")
    )
    verified_edges = link_within_groups(
        members.drop("payload"),
        members.select("node", "payload"),
        config.by_full_sets,
        block_bytes,
    )
    return summaries.join(
        find_connected_components(verified_edges.union(duplicate_edges)), "node", "left"
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "coalesce(component = node, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`cluster_near_duplicates` keeps, with all their columns."""
    duplicates = cluster_near_duplicates(docs, config).filter("NOT kept")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _collapse_exact_duplicates(
    summaries: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to their lowest-id root, and the banded root sketches."""
    band_width = hyperminhash.band_width(config.min_percent / 100, config.miss_rate)

    def compute_band_keys(sketch: bytes | None) -> np.ndarray | None:
        if sketch is None:
            return None
        return hyperminhash.band_keys(
            np.frombuffer(sketch, _SKETCH_DTYPE)["registers"][0], band_width
        )

    comparable = summaries.filter("node IS NOT NULL AND digest IS NOT NULL")
    roots = comparable.groupBy("digest").agg(
        F.min("node").alias("root"),
        F.min("sketch").alias("sketch"),
        F.count("*").alias("copies"),
    )
    banded = roots.withColumn(
        "bands", build_row_udf(lambda: compute_band_keys, "array<long>", "sketch")
    )
    roots = store(banded, "bands")
    duplicate_roots = roots.filter("copies > 1").select("digest", "root")
    edges = size_aware_join(
        comparable, duplicate_roots, ["digest"], "inner", spread_by=["node"]
    )
    sketches = roots.filter("sketch IS NOT NULL").withColumnRenamed("root", "node")
    return edges.select("node", "root"), sketches


def _materialize_candidate_texts(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    non_blank = texts.filter(btrim("text", lit(ASCII_SPACE.encode())) != b"")
    candidates = (
        prefilter_by_bitmap(non_blank, clusters, "node")
        .join(clusters.hint("merge"), "node")
        .distinct()
    )
    members = candidates.selectExpr(
        "component AS group",
        "node",
        f"length(text) + {_SKETCH_DTYPE.itemsize} AS weight",
        "text AS payload",
    )
    return store(members, "texts")
