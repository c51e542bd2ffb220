"""Data contracts loaded from YAML: a table's schema, validation rules and PII fields."""

from __future__ import annotations

from dataclasses import dataclass, field
from importlib.resources import files
from pathlib import Path

from quilate.errors import ConfigurationError

try:
    import yaml
except ImportError:
    yaml = None

SEVERITIES = ("warning", "error")
COLUMN_TYPES = (
    "string",
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "binary",
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigurationError(message)


def _is_non_empty_list(value: object) -> bool:
    return isinstance(value, list) and bool(value)


@dataclass(frozen=True)
class ColumnSpec:
    """A column's Spark type and whether it must be non-null."""

    type: str
    required: bool = False

    def __post_init__(self) -> None:
        _require(self.type in COLUMN_TYPES, f"unknown column type {self.type!r}")
        _require(isinstance(self.required, bool), "required must be true or false")


@dataclass(frozen=True)
class Rule:
    """A named validation rule, reported against one column."""

    name: str
    column: str
    severity: str


@dataclass(frozen=True)
class NotNullRule(Rule):
    """The column must not contain nulls."""


@dataclass(frozen=True)
class PatternRule(Rule):
    """Every value must fully match a regular expression."""

    pattern: str

    def __post_init__(self) -> None:
        _require(isinstance(self.pattern, str), f"{self.name}: pattern must be text")


@dataclass(frozen=True)
class ValuesRule(Rule):
    """Every value must be in the list of allowed values."""

    values: list[str]

    def __post_init__(self) -> None:
        _require(_is_non_empty_list(self.values), f"{self.name}: values must be a list")


@dataclass(frozen=True)
class UniqueRule(Rule):
    """The ``unique`` columns must form a unique key among current rows that satisfy ``where``."""

    unique: list[str]
    where: str = "true"

    def __post_init__(self) -> None:
        _require(
            _is_non_empty_list(self.unique),
            f"{self.name}: unique must be a list of columns",
        )


@dataclass(frozen=True)
class ShareRule(Rule):
    """The fraction of all rows that satisfy ``where`` must be at least ``min_share``."""

    min_share: float
    where: str

    def __post_init__(self) -> None:
        _require(
            0 <= self.min_share <= 1, f"{self.name}: min_share must be from 0 to 1"
        )


_RULE_BY_KEYWORD = {
    "pattern": PatternRule,
    "values": ValuesRule,
    "unique": UniqueRule,
    "min_share": ShareRule,
}


@dataclass(frozen=True)
class DataContract:
    """The schema and data quality guarantees that a table's consumers can rely on."""

    table: str
    columns: dict[str, ColumnSpec]
    rules: list[Rule]
    personal_fields: list[str]
    current_rows: str = "true"
    upstream_tables: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        _require(
            isinstance(self.upstream_tables, list), "upstream_tables must be a list"
        )
        referenced = {*self.personal_fields, *(rule.column for rule in self.rules)}
        referenced.update(
            name for rule in self.rules_of(UniqueRule) for name in rule.unique
        )
        _require(bool(self.columns), "no column is declared")
        _require(
            referenced <= set(self.columns),
            f"undeclared columns {referenced - set(self.columns)}",
        )
        rule_keys = [(rule.name, rule.column) for rule in self.rules]
        _require(
            len(rule_keys) == len(set(rule_keys)),
            "a rule is given twice for one column",
        )
        for rule in self.rules:
            _require(
                rule.severity in SEVERITIES,
                f"{rule.name}: bad severity {rule.severity!r}",
            )

    def rules_of(self, *rule_types: type[Rule]) -> list:
        """Return the rules of the given types, in declaration order."""
        return [rule for rule in self.rules if isinstance(rule, rule_types)]

    def is_checked_per(self, column: str) -> bool:
        """Return whether all error rules can be checked independently per value of ``column``."""
        table_rules = (
            r for r in self.rules_of(UniqueRule, ShareRule) if r.severity == "error"
        )
        return all(
            isinstance(rule, UniqueRule) and column in rule.unique
            for rule in table_rules
        )


def load_contract(path: str | Path | None = None) -> DataContract:
    """Load and validate a contract, defaulting to the Gold phone table's contract."""
    _require(yaml is not None, "reading a data contract needs the PyYAML package")
    source = Path(path) if path else files(__package__) / "phone_trusted.yaml"
    try:
        config = {
            "personal_fields": [],
            **yaml.safe_load(source.read_text(encoding="utf-8")),
        }
        columns = {
            name: ColumnSpec(**spec) for name, spec in config.pop("columns").items()
        }
        required_columns = (name for name, spec in columns.items() if spec.required)
        rules: list[Rule] = [
            NotNullRule("not_null", name, "error") for name in required_columns
        ]
        rules += [_parse_rule(entry) for entry in config.pop("rules", [])]
        return DataContract(columns=columns, rules=rules, **config)
    except (
        AttributeError,
        KeyError,
        OSError,
        TypeError,
        ValueError,
        yaml.YAMLError,
    ) as error:
        raise ConfigurationError(f"bad data contract in {source}: {error}") from error


def _parse_rule(entry: dict) -> Rule:
    rule_types = [
        rule_type for keyword, rule_type in _RULE_BY_KEYWORD.items() if keyword in entry
    ]
    _require(
        len(rule_types) == 1,
        f"a rule needs exactly one of {', '.join(_RULE_BY_KEYWORD)}",
    )
    return rule_types[0](**entry)
