"""Tests for load-time validation of configuration files."""

import pytest

from quilate.config.contract import load_contract
from quilate.config.thresholds import load_thresholds
from quilate.errors import ConfigurationError
from quilate.sources.tables import GOLD_SCHEMA

_BASE_YAML = "table: t\ncolumns: {a: {type: string}}\n"


def test_default_contract_matches_gold_schema():
    contract = load_contract()
    assert (
        ", ".join(f"{name} {spec.type}" for name, spec in contract.columns.items())
        == GOLD_SCHEMA
    )
    assert (len(contract.rules), contract.personal_fields) == (13, ["phone_e164"])


@pytest.mark.parametrize(
    "text",
    [
        "",
        "table: [unclosed",
        "table: t",
        "table: t\ncolumns: {a: {type: text}}",
        _BASE_YAML + "personal_fields: [b]",
        _BASE_YAML + "rule: []",
        _BASE_YAML + "rules: [{name: r, column: a, severity: fatal, values: [x]}]",
        _BASE_YAML + "rules: [{name: r, column: a, severity: error, values: x}]",
        _BASE_YAML + "rules: [{name: r, column: a, severity: error}]",
        _BASE_YAML + "rules: [{name: r, column: a, severity: error, unique: [b]}]",
        _BASE_YAML
        + "rules: [{name: r, column: a, severity: error, min_share: 98, where: a = 1}]",
    ],
)
def test_rejects_malformed_contract(tmp_path, text):
    (tmp_path / "contract.yaml").write_text(text)
    with pytest.raises(ConfigurationError):
        load_contract(tmp_path / "contract.yaml")


def test_threshold_direction_is_inferred_from_limits_or_set_explicitly(tmp_path):
    assert [
        name
        for name, threshold in load_thresholds().items()
        if threshold.lower_is_worse
    ] == ["valid_rate"]
    (tmp_path / "limits.json").write_text(
        '{"m": {"warning": 1, "error": 1, "worse": "below"}}'
    )
    assert load_thresholds(tmp_path / "limits.json")["m"].lower_is_worse


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "{}",
        "[]",
        '{"m": {"warning": 1}}',
        '{"m": {"warning": "1", "error": 2}}',
        '{"m": {"warning": 1, "error": 1}}',
        '{"m": {"warning": 1, "error": 2, "worse": "below"}}',
    ],
)
def test_rejects_malformed_thresholds(tmp_path, text):
    (tmp_path / "limits.json").write_text(text)
    with pytest.raises(ConfigurationError):
        load_thresholds(tmp_path / "limits.json")
