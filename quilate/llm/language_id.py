"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character 1-, 2- and 3-grams of a text, or of all texts in a
language, by descending count. Ties are broken by shorter n-gram, then by lower code point. Text is
lower-cased, each run of non-letters is collapsed to one space, and both ends are padded with a space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    when,
)

from quilate.errors import ConfigurationError
from quilate.llm.steps import store_with_total
from quilate.llm.tasks import map_rows, build_row_udf
from quilate.llm.text import null_to_empty

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARS_AT_A_TIME = 1 << 20
# Limit the total number of profile entries, because the model is sent to every executor.
_MAX_ENTRIES = 2_000_000


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, as packed integers in ascending order, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keep_mask = is_letter | np.append(True, is_letter[:-1])
    normalized = np.where(is_letter, code_points, _SPACE)[keep_mask]
    starts = range(0, len(normalized), _CHARS_AT_A_TIME)
    return _merge_counts(
        [
            _count_chunk_ngrams(normalized[start : start + _CHARS_AT_A_TIME + 2])
            for start in starts
        ]
    )


class LanguageProfiles:
    """The ranked n-grams of each language, indexed by n-gram."""

    def __init__(self, ranked_grams: Mapping[str, Sequence[int]], size: int) -> None:
        self.languages = sorted(ranked_grams)
        self.size = size
        entries = sorted(
            (gram, language_index, rank)
            for language_index, language in enumerate(self.languages)
            for rank, gram in enumerate(ranked_grams[language])
        )
        self._grams, self._owners, self._ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def identify(self, text: str, top_grams: int) -> tuple[str, float]:
        """Return the closest language and a score from 0 to 1, breaking ties by language name.

        The out-of-place distance sums the rank differences between the text's top n-grams and a
        language's profile, with a penalty of the profile size for each missing n-gram. The score
        is 1 minus the ratio of this distance to the maximum possible distance.
        """
        grams, counts = gram_counts(text)
        if not grams.size or not self.languages:
            return UNDETERMINED, 0.0
        text_profile = grams[
            np.argsort(-counts, kind="stable")[: min(top_grams, self.size)]
        ]
        starts = np.searchsorted(self._grams, text_profile)
        match_counts = np.searchsorted(self._grams, text_profile, "right") - starts
        text_ranks = np.repeat(np.arange(len(text_profile)), match_counts)
        entries = (starts + match_counts - np.cumsum(match_counts))[
            text_ranks
        ] + np.arange(len(text_ranks))
        gram_scores = self.size - np.abs(self._ranks[entries] - text_ranks)
        scores = np.bincount(self._owners[entries], gram_scores, len(self.languages))
        return self.languages[scores.argmax()], scores.max() / (
            self.size * len(text_profile)
        )


def train_profiles(labelled: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Train profiles of ``size`` n-grams on all ``(text, lang)`` rows, including duplicates.

    Rows with a null language or no letters are ignored. Counts are pre-aggregated per task before
    the shuffle, so the corpus can be heavily skewed towards one language.
    """
    texts = labelled.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), _sanitize_utf8("text")
    )
    partial_counts = map_rows(
        texts, _count_ngrams_by_language, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_grams = counts.withColumn("rank", rank).filter(col("rank") <= size)
    top_grams, entry_count = store_with_total(top_grams, lit(1), "profiles")
    if entry_count > _MAX_ENTRIES:
        raise ConfigurationError(
            f"{entry_count} profile entries are too many; is lang a language?"
        )
    ranked_grams = defaultdict(list)
    for _, language, gram in sorted(top_grams.select("rank", "lang", "gram").collect()):
        ranked_grams[language].append(gram)
    return LanguageProfiles(ranked_grams, size)


def detect_language(
    text: Column | str, profiles: LanguageProfiles, top_grams: int = 300
) -> Column:
    """Return a ``(lang_pred, score)`` struct based only on the text, without truncating it.

    The result is ``("und", 0)`` if the text is null or has no letters, or if ``profiles`` is empty.
    """
    return build_row_udf(
        lambda: lambda value: profiles.identify(value, top_grams),
        "struct<lang_pred: string, score: double>",
        _sanitize_utf8(text),
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """Return the unchanged rows whose ``text`` has a language score of at least ``min_score``.

    This drops texts without letters, as well as unknown scripts and gibberish that match no
    profile. If ``profiles`` is empty, nothing can be scored and every text with a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = detect_language("text", profiles)
    is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    # Avoid a filter: predicate pushdown would move it below the shuffle that parallelizes the work.
    return docs.select(inline(when(is_identified, array(struct("*")))))


def _sanitize_utf8(text: Column | str) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _count_chunk_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams starting in a chunk. The input overlaps the next chunk by two characters."""
    unigrams = code_points.astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    chunk_grams = [grams[:_CHARS_AT_A_TIME] for grams in (unigrams, bigrams, trigrams)]
    return np.unique(np.concatenate(chunk_grams), return_counts=True)


def _merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    grams, counts = map(np.concatenate, zip(*partial_counts))
    unique_grams, inverse_indices = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_ngrams_by_language(
    rows: Iterator[tuple[str, str]],
) -> Iterator[tuple[str, int, int]]:
    totals = defaultdict(list)
    for batch in _batch_by_language(rows):
        for language, texts in batch.items():
            totals[language] = [
                _merge_counts([*totals[language], *map(gram_counts, texts)])
            ]
    for language, [(grams, counts)] in totals.items():
        yield from (
            (language, *entry) for entry in zip(grams.tolist(), counts.tolist())
        )


def _batch_by_language(
    rows: Iterator[tuple[str, str]],
) -> Iterator[dict[str, list[str]]]:
    """Yield size-bounded batches of texts, grouped by language."""
    batch, char_count = defaultdict(list), 0
    for language, text in rows:
        batch[language].append(text)
        char_count += len(text) + 1
        if char_count >= _CHARS_AT_A_TIME:
            yield batch
            batch, char_count = defaultdict(list), 0
    yield batch
