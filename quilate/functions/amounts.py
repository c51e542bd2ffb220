"""Parsing balances as integer amounts and bucketing them into debt levels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, rint, translate, when

from quilate.errors import ConfigurationError
from quilate.functions.text import strip

_LONG_LIMIT = float(2**63)


def parse_amount(number: Column, text: Column) -> Column:
    """Parse an integer amount from a cell's number, or its text if there is none; null if invalid.

    Numbers are rounded half to even. In text, commas and periods are thousands separators and
    everything else must be an ASCII digit, so ``1234.56`` is 123456 and ``-5`` is invalid.
    """
    rounded = rint(number)
    in_range = (rounded >= -_LONG_LIMIT) & (rounded < _LONG_LIMIT)
    digits = regexp_substr(translate(strip(text), ",.", ""), lit(r"^\d++\z"))
    return when(number.isNull(), digits.try_cast("long")).when(
        in_range, rounded.cast("long")
    )


@dataclass(frozen=True)
class LevelScale:
    """Debt levels: ``labels[i]`` applies when ``bounds[i - 1] <= balance < bounds[i]``."""

    # The portfolio's standard levels and the lower bounds of N1 to N4.
    labels: tuple[str, ...] = ("N0", "N1", "N2", "N3", "N4")
    bounds: tuple[int, ...] = (300_000, 1_000_000, 3_000_000, 5_000_000)

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ConfigurationError(
                "a level scale needs one label more than it has bounds"
            )
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ConfigurationError("the bounds of a level scale must rise")

    def level(self, balance: Column) -> Column:
        """Return the level label for a balance. A null balance maps to the lowest level."""
        level_expr = when(balance.isNull(), self.labels[0])
        for upper_bound, label in zip(self.bounds, self.labels):
            level_expr = level_expr.when(balance < upper_bound, label)
        return level_expr.otherwise(self.labels[-1])


STANDARD_LEVELS = LevelScale()
