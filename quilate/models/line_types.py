"""Predict line types from the labeled phone numbers in Gold.

Carriers allocate numbers in blocks, so the model predicts the most frequent type for each prefix,
backing off to shorter prefixes for blocks not seen in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    explode,
    isnotnull,
    least,
    left,
    length,
    lit,
    max_by,
    sequence,
)

from quilate.core.scratch import materialize, materialize_if_large
from quilate.core.skew import skew_safe_join

LINE_TYPES = ("home", "mobile", "work")
BLOCK_LENGTH = 6


def _most_frequent_type(column: str) -> Column:
    """Return the group's most frequent line type, breaking ties alphabetically."""
    type_counts = array(
        *(count_if(col(column) == line_type) for line_type in LINE_TYPES)
    )
    mode_index = array_position(type_counts, array_max(type_counts)).cast("int")
    return element_at(lit(list(LINE_TYPES)), mode_index)


def _with_prefixes(df: DataFrame, column: str) -> DataFrame:
    max_length = least(lit(BLOCK_LENGTH), length(column))
    exploded = df.withColumn("length", explode(sequence(lit(0), max_length)))
    return exploded.withColumn("prefix", left(column, "length"))


def is_held_out(phone: Column) -> Column:
    """Return whether a number is in the holdout set used to measure accuracy."""
    return phone.endswith("0")


def get_labeled_numbers(gold: DataFrame) -> DataFrame:
    """Return the most frequent recorded type for each number with a known line type."""
    labeled = gold.filter(col("phone_type").isin(*LINE_TYPES) & isnotnull("phone_e164"))
    return labeled.groupBy("phone_e164").agg(
        _most_frequent_type("phone_type").alias("known_type")
    )


def fit(labels: DataFrame) -> DataFrame:
    """Fit a model mapping each ``prefix`` of the labeled numbers to a ``predicted_type``."""
    prefixes = _with_prefixes(labels, "phone_e164")
    return prefixes.groupBy("prefix").agg(
        _most_frequent_type("known_type").alias("predicted_type")
    )


def predict(numbers: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` by longest prefix match, defaulting to ``unknown``."""
    with_block = numbers.withColumn("block", left("phone_e164", lit(BLOCK_LENGTH)))
    block_types = (
        _with_prefixes(with_block.select("block").distinct(), "block")
        .join(model, "prefix")
        .groupBy("block")
        .agg(max_by("predicted_type", "length").alias("predicted_type"))
    )
    predictions = skew_safe_join(
        with_block, materialize(block_types), ["block"], "left", ["phone_e164"]
    )
    return predictions.drop("block").fillna({"predicted_type": "unknown"})


def predict_line_types(numbers: DataFrame, gold: DataFrame) -> DataFrame:
    """Train on Gold, excluding the holdout set, and classify each distinct ``phone_e164``."""
    labels = materialize_if_large(get_labeled_numbers(gold), "labels")
    distinct_numbers = materialize_if_large(
        numbers.select("phone_e164").distinct(), "numbers"
    )
    held_out = is_held_out(col("phone_e164"))
    predictions = predict(distinct_numbers, fit(labels.filter(~held_out)))
    return predictions.join(labels, "phone_e164", "left").select(
        "phone_e164", "known_type", held_out.alias("held_out"), "predicted_type"
    )
