"""Validate tables against their data contracts and mask personal fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from quilate.config.contract import (
    DataContract,
    NotNullRule,
    PatternRule,
    Rule,
    ShareRule,
    UniqueRule,
    ValuesRule,
)
from quilate.core.rows import union_all
from quilate.errors import ContractViolationError
from quilate.functions.measures import true_condition_names
from quilate.functions.phones import mask_digits

_ROW_RULES = (NotNullRule, PatternRule, ValuesRule)


def require_schema(df: DataFrame, contract: DataContract) -> None:
    """Raise unless the column names and types exactly match the contract, ignoring order."""
    expected = {name: spec.type for name, spec in contract.columns.items()}
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')} but should be {expected.get(name, 'absent')}"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise ContractViolationError(f"{contract.table}: {'; '.join(mismatches)}")


def _violates_rule(rule: Rule) -> Column:
    """Return whether a row violates the rule. Nulls pass pattern and allowed-value rules."""
    value = col(rule.column)
    if isinstance(rule, PatternRule):
        return ~value.rlike(rf"\A(?:{rule.pattern})\z")
    if isinstance(rule, ValuesRule):
        return ~value.isin(rule.values)
    if isinstance(rule, ShareRule):
        return ~expr(rule.where).eqNullSafe(True)
    return value.isNull()


def _build_rule_result(rule: Rule, violations: Column, passed: Column) -> Column:
    return struct(
        lit(rule.name).alias("rule"),
        lit(rule.column).alias("column_name"),
        lit(rule.severity).alias("severity"),
        violations.alias("violations"),
        passed.alias("passed"),
    )


def _find_duplicate_keys(
    df: DataFrame, contract: DataContract, rule: UniqueRule
) -> DataFrame:
    return (
        df.filter(contract.current_rows)
        .filter(rule.where)
        .groupBy(*rule.unique)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def validate(df: DataFrame, contract: DataContract) -> DataFrame:
    """Return one row per rule with its ``violations`` count and ``passed`` flag.

    Row-level rules share a single scan; each uniqueness rule needs its own aggregation.
    """
    require_schema(df, contract)
    row_count = count("*")

    def evaluate_rule(rule: Rule) -> Column:
        violations = count_if(_violates_rule(rule))
        if isinstance(rule, ShareRule):
            meets_min_share = (
                try_divide(row_count - violations, row_count) >= rule.min_share
            )
            return _build_rule_result(
                rule, violations, meets_min_share.eqNullSafe(True)
            )
        return _build_rule_result(rule, violations, violations == 0)

    results = [
        _find_duplicate_keys(df, contract, rule).agg(
            _build_rule_result(rule, row_count, row_count == 0).alias("finding")
        )
        for rule in contract.rules_of(UniqueRule)
    ]
    row_rule_results = array(
        *map(evaluate_rule, contract.rules_of(*_ROW_RULES, ShareRule))
    )
    results.append(
        df.agg(row_rule_results.alias("all")).select(explode("all").alias("finding"))
    )
    return union_all(results).select("finding.*")


def find_key_violations(df: DataFrame, contract: DataContract) -> DataFrame:
    """Return the duplicate keys for each uniqueness rule, with their row counts."""
    rules = contract.rules_of(UniqueRule)
    key_columns = dict.fromkeys(name for rule in rules for name in rule.unique)
    return union_all(
        _find_duplicate_keys(df, contract, rule).withColumn("rule", lit(rule.name))
        for rule in rules
    ).select("rule", *key_columns, "row_count")


def flag_rule_violations(df: DataFrame, contract: DataContract) -> DataFrame:
    """Add each row's ``failed_rules`` and their highest ``severity`` (null for valid rows)."""
    require_schema(df, contract)
    rules = {
        f"{rule.name}:{rule.column}": rule for rule in contract.rules_of(*_ROW_RULES)
    }
    error_labels = [label for label, rule in rules.items() if rule.severity == "error"]
    severity = when(
        arrays_overlap("failed_rules", lit(error_labels).cast("array<string>")), "error"
    ).when(size("failed_rules") > 0, "warning")
    failed = true_condition_names(
        {label: _violates_rule(rules[label]) for label in sorted(rules)}
    )
    return df.withColumn("failed_rules", failed).withColumn("severity", severity)


def mask_personal_fields(df: DataFrame, contract: DataContract) -> DataFrame:
    """Mask each personal field, leaving at most four digits visible."""
    return df.withColumns(
        {name: mask_digits(col(name)) for name in contract.personal_fields}
    )
