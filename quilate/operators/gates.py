"""Quality gates for publication and release, and run reports, based on each run's KPIs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from quilate.config.thresholds import Thresholds
from quilate.errors import ConfigurationError
from quilate.functions.measures import true_condition_names
from quilate.functions.states import ERROR, OK, WARNING, severity, state_name
from quilate.operators.kpis import MAIN_KPIS, TOP_REASONS, top_reasons

RUN_REPORTS_SCHEMA = (
    "run_id string, total_records bigint, valid_count bigint, invalid_count bigint, "
    "valid_rate double, missing_rate double, duplicates_rate double, freshness_hours double, "
    "warning_metrics array<string>, error_metrics array<string>, "
    "top_invalid_reasons array<struct<reason: string, records: bigint>>, verdict string"
)


@dataclass(frozen=True)
class ReleaseProfile:
    """Thresholds a staged run must meet before deployment; stricter than those for publication."""

    min_valid_rate: float = 0.98
    max_missing_rate: float = 0.05
    max_duplicate_pairs: int = 0


def _severities(kpis: DataFrame, thresholds: Thresholds) -> dict[str, Column]:
    unknown = sorted(set(thresholds) - set(kpis.columns))
    if unknown:
        raise ConfigurationError(
            f"there are thresholds for unknown KPIs: {', '.join(unknown)}"
        )
    return {name: severity(col(name), thresholds[name]) for name in sorted(thresholds)}


def _verdict(severities: dict[str, Column]) -> Column:
    return state_name(greatest(lit(OK), *severities.values())).alias("verdict")


def publication_gate(kpis: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return each run's highest KPI severity as its ``verdict``. Only errors block publication."""
    verdicts = kpis.select(
        "run_id", *MAIN_KPIS, _verdict(_severities(kpis, thresholds))
    )
    return verdicts.withColumn("published", col("verdict") != "error")


def run_outcomes(kpis: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return each run's ``succeeded`` flag and an ``error_message`` listing error-level KPIs."""
    severities = _severities(kpis, thresholds)
    failed_kpis = true_condition_names(
        {name: level == ERROR for name, level in severities.items()}
    )
    message = concat(lit("beyond the error threshold: "), array_join(failed_kpis, ", "))
    return kpis.select(
        "run_id",
        (size(failed_kpis) == 0).alias("succeeded"),
        when(size(failed_kpis) > 0, message).alias("error_message"),
    )


def release_gate(
    kpis: DataFrame, profile: ReleaseProfile = ReleaseProfile()
) -> DataFrame:
    """Return each run's ``failed_checks`` against the profile. A null KPI fails its check."""
    checks = {
        "duplicate_pairs": col("duplicate_pairs") <= profile.max_duplicate_pairs,
        "missing_rate": col("missing_rate") <= profile.max_missing_rate,
        "valid_rate": col("valid_rate") >= profile.min_valid_rate,
    }
    failed = true_condition_names(
        {name: ~check.eqNullSafe(True) for name, check in checks.items()}
    )
    results = kpis.select(
        "run_id",
        "valid_rate",
        "missing_rate",
        "duplicate_pairs",
        failed.alias("failed_checks"),
    )
    return results.withColumn("passed", size("failed_checks") == 0)


def build_run_reports(
    counts: DataFrame, kpis: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Build one report per run with counts, KPIs, their severities and the top invalid reasons."""
    entry = expr(
        "struct(reason_rank, struct(invalid_reason AS reason, records) AS reason)"
    )
    reasons_by_run = top_reasons(counts, TOP_REASONS).groupBy("run_id")
    ranked_reasons = reasons_by_run.agg(sort_array(collect_list(entry)).alias("ranked"))
    severities = _severities(kpis, thresholds)

    def get_metrics_by_severity(target: int) -> Column:
        return true_condition_names(
            {name: level == target for name, level in severities.items()}
        )

    return kpis.join(ranked_reasons, "run_id", "left").select(
        "run_id",
        "total_records",
        "valid_count",
        "invalid_count",
        *MAIN_KPIS,
        get_metrics_by_severity(WARNING).alias("warning_metrics"),
        get_metrics_by_severity(ERROR).alias("error_metrics"),
        coalesce("ranked.reason", array()).alias("top_invalid_reasons"),
        _verdict(severities),
    )


def lineage_edges(gate_results: DataFrame) -> DataFrame:
    """Return each run's table-level lineage edges. Blocked runs have no edge into Gold."""
    edges = gate_results.selectExpr(
        """stack(3,
            'phone_raw', 'phone_valid', 'normalize and validate', true,
            'phone_valid', 'dq_metrics_phone', 'measure quality', true,
            'phone_valid', 'phone_trusted', 'deduplicate and keep history', published
        ) AS (upstream_table, downstream_table, transformation_applied, travelled)""",
        "run_id",
    )
    return edges.filter("travelled").drop("travelled")
