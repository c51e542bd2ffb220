"""A fixed-size bitmap filter that prunes the large side of a join before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftright

# The broadcast bitmap has at most this many rows of two integers, regardless of the key count.
_BITMAP_WORDS = 1 << 20


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose integer key is in ``keys_df``, plus some false positives.

    With n keys, the false-positive rate is about n in 67 million, so an exact join must follow.
    """
    bitmap = keys_df.groupBy(_word_index(key).alias("_word")).agg(
        bit_or(_bit_mask(key)).alias("_bits")
    )
    is_set = (_word_index(key) == col("_word")) & (
        col("_bits").bitwiseAND(_bit_mask(key)) != 0
    )
    return df.join(broadcast(bitmap), is_set, "left_semi")


def _word_index(key: str) -> Column:
    return shiftright(col(key).cast("long"), 6).bitwiseAND(_BITMAP_WORDS - 1)


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int({key} & 63))")
