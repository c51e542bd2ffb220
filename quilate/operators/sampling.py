"""Deterministic customer-level sampling for staging data.

Sampling hashes the seed and the trimmed customer ID, so it is independent of row order and
partitioning. The same seed selects the same customers in every table without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from quilate.errors import ConfigurationError
from quilate.functions.text import strip_to_null
from quilate.operators.silver import drop_redeliveries


def _is_sampled(fraction: float, seed: int, *key_cols: Column) -> Column:
    if not 0 <= fraction <= 1:
        raise ConfigurationError(f"the fraction must be from 0 to 1, got {fraction}")
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) < int(
        fraction * 2**53
    )


def sample_records(raw: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all records of the sampled customers, deduplicated.

    Records without a customer are sampled individually by ``record_id``.
    """
    customer_id = strip_to_null("customer_id")
    fallback_key = when(customer_id.isNull(), col("record_id"))
    return drop_redeliveries(
        raw.filter(_is_sampled(fraction, seed, customer_id, fallback_key))
    )


def sample_customers(customers: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Filter to the customers that :func:`sample_records` selects with the same arguments."""
    return customers.filter(_is_sampled(fraction, seed, strip_to_null("customer_id")))
