"""Warning and error thresholds for the data quality KPIs, loaded from JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path

from quilate.errors import ConfigurationError


@dataclass(frozen=True)
class Limits:
    """Thresholds for one KPI. Both are strict: a value equal to a threshold does not breach it.

    ``worse`` is ``below`` or ``above``. If omitted, it is inferred from the order of the
    thresholds, which must then differ.
    """

    warning: float
    error: float
    worse: str | None = None

    def __post_init__(self) -> None:
        if any(type(limit) not in (int, float) for limit in (self.warning, self.error)):
            raise ConfigurationError(f"limits must be numbers: {self}")
        valid_by_direction = {
            None: self.error != self.warning,
            "below": self.error <= self.warning,
            "above": self.error >= self.warning,
        }
        if not valid_by_direction.get(self.worse):
            raise ConfigurationError(
                f"can't tell whether below or above is worse: {self}"
            )

    @property
    def lower_is_worse(self) -> bool:
        """Whether the KPI breaches its thresholds by falling below them."""
        return self.worse == "below" or self.error < self.warning


Thresholds = Mapping[str, Limits]


def load_thresholds(path: str | Path | None = None) -> Thresholds:
    """Load ``{"<metric>": {"warning": x, "error": y}}`` from ``path`` or the bundled defaults."""
    source = Path(path) if path else files(__package__) / "thresholds.json"
    try:
        entries = json.loads(source.read_text(encoding="utf-8"))
        thresholds = {metric: Limits(**limits) for metric, limits in entries.items()}
    except (AttributeError, OSError, TypeError, ValueError) as error:
        raise ConfigurationError(f"bad thresholds in {source}: {error}") from error
    if not thresholds:
        raise ConfigurationError(f"{source} sets no threshold")
    return thresholds
