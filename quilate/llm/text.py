"""ASCII-based word counting and lowercasing, consistent across locales and engines."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sequence,
    size,
    translate,
    when,
)

ASCII_SPACE = " \t\n\v\f\r"
# Spark regexes treat only the ASCII_SPACE characters as whitespace.
NON_WHITESPACE_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def count_words(
    text: Column | str, word_pattern: str = NON_WHITESPACE_PATTERN
) -> Column:
    """Count matches of ``word_pattern``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(word_pattern)).cast("long")


def window_starts(items: Column | str, window_size: Column | int) -> Column:
    """Return the zero-based start index of each sliding window over an array."""
    last_start = size(items) - window_size
    return when(last_start >= 0, sequence(lit(0), last_start))
