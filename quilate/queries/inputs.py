"""Default parameters and shared inputs for the predefined queries."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quilate.operators.candidates import gold_candidates
from quilate.operators.phone_rules import PhoneRules
from quilate.operators.silver import build_silver, validate_records
from quilate.sources.tables import read_table

AS_OF = date(2024, 12, 15)
MIN_MONTHS = 3


class PhoneInputs:
    """The phone tables in ``data_dir`` and the DataFrames lazily derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        self.raw = read_table(spark, data_dir, "phone_raw")
        self.rules = PhoneRules(read_table(spark, data_dir, "phone_rules"))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer master table."""
        return read_table(self._spark, self._data_dir, "customer_master")

    @cached_property
    def silver(self) -> DataFrame:
        """The Silver table of validated, deduplicated records."""
        return build_silver(self.raw, self.rules)

    @cached_property
    def validated(self) -> DataFrame:
        """Validated rows without deduplication, sufficient when records are not being counted."""
        return validate_records(self.raw, self.rules)

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate records for the Gold table."""
        return gold_candidates(self.validated, self.rules)
