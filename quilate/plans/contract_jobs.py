"""Data contract jobs: validation, quarantine and masked export."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from quilate.config.contract import DataContract
from quilate.core.parallel import run_concurrently
from quilate.core.scratch import materialize
from quilate.errors import ContractViolationError
from quilate.operators import contract_checks
from quilate.sources.sinks import read_with_matching_schema, write_version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContractOutcome:
    """Contract validation result: the findings for all rules, and the failed error-level rules."""

    findings: DataFrame
    errors: list[Row]

    @property
    def passed(self) -> bool:
        """Whether all error-level rules passed. Warnings do not fail validation."""
        return not self.errors


def check_contract(df: DataFrame, contract: DataContract) -> ContractOutcome:
    """Evaluate every rule and log the failures. A schema mismatch raises immediately."""
    findings = materialize(contract_checks.validate(df, contract), "findings")
    failed = findings.filter("NOT passed").collect()
    for finding in failed:
        log.warning("%s breaks %s", contract.table, _describe(finding))
    return ContractOutcome(
        findings, [finding for finding in failed if finding.severity == "error"]
    )


def enforce_contract(df: DataFrame, contract: DataContract) -> None:
    """Raise ``ContractViolationError`` if any error-level rule fails."""
    errors = check_contract(df, contract).errors
    if errors:
        raise ContractViolationError(
            f"{contract.table} breaks {', '.join(map(_describe, errors))}"
        )


def quarantine_invalid_rows(
    df: DataFrame, contract: DataContract, root: str
) -> DataFrame:
    """Write rows with errors to ``<root>/quarantine`` and all others to ``<root>/accepted``.

    Return the written rows that violate any rule, including warning-level rules.
    """
    flagged = contract_checks.flag_rule_violations(df, contract)
    quarantine_path, accepted_path = run_concurrently(
        df.sparkSession,
        lambda: write_version(
            flagged.filter("severity <=> 'error'"), f"{root}/quarantine"
        ),
        lambda: write_version(
            flagged.filter("NOT severity <=> 'error'"), f"{root}/accepted"
        ),
    )
    warning_rows = read_with_matching_schema(flagged, accepted_path).filter(
        "severity IS NOT NULL"
    )
    return read_with_matching_schema(flagged, quarantine_path).unionByName(warning_rows)


def export_masked(df: DataFrame, contract: DataContract, path: str) -> DataFrame:
    """Export the table for diagnostics, masking PII fields before anything is written."""
    masked = contract_checks.mask_personal_fields(df, contract)
    return read_with_matching_schema(masked, write_version(masked, path))


def _describe(finding: Row) -> str:
    details = f"{finding.severity}, {finding.violations} violations"
    return f"{finding.rule} on {finding.column_name} ({details})"
