"""Validation, lookup and maintenance queries for the Gold table inherited from a legacy system."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilate.config.contract import load_contract
from quilate.core.scratch import scratch_path
from quilate.functions.dates import month_ends
from quilate.operators import contract_checks, kpis, periods
from quilate.operators.candidates import backfill_countries
from quilate.operators.phone_rules import PhoneRules
from quilate.plans import contract_jobs, gold_jobs
from quilate.plans.retention import apply_retention
from quilate.queries.inputs import AS_OF, PhoneInputs
from quilate.sources.tables import GOLD_SCHEMA, read_with_inferred_schema, read_table
from quilate.sources.versioned import VersionedTable


def _read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phone_trusted_prior")


def _read_gold_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, f"{data_dir}/phone_trusted_prior.parquet")


def _create_scratch_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, scratch_path(spark, "gold"), GOLD_SCHEMA)


def contract_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data contract rule. A schema mismatch is an error."""
    return contract_jobs.check_contract(
        _read_gold_as_stored(spark, data_dir), load_contract()
    ).findings


def contract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate a row-level rule and quarantine those with error severity."""
    root = scratch_path(spark, "quarantine")
    return contract_jobs.quarantine_invalid_rows(
        _read_gold_as_stored(spark, data_dir), load_contract(), root
    )


def contract_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a duplicate phone number or multiple primary numbers."""
    return contract_checks.find_key_violations(
        _read_gold(spark, data_dir), load_contract()
    )


def pii_masked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold for diagnostics with its PII columns masked."""
    path = scratch_path(spark, "masked")
    return contract_jobs.export_masked(
        _read_gold(spark, data_dir), load_contract(), path
    )


def phone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested customer's phone numbers as of the lookup date."""
    lookups = read_table(spark, data_dir, "phone_lookups")
    return periods.phones_as_of(_read_gold(spark, data_dir), lookups)


def history_interval_audit(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Find phone histories whose validity periods overlap, have gaps or are malformed."""
    return periods.audit_periods(_read_gold(spark, data_dir), as_of)


def gold_run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the valid rate and customer coverage of each run in Gold."""
    customers = read_table(spark, data_dir, "customer_master")
    return kpis.published_kpis(_read_gold(spark, data_dir), customers)


def gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest candidates into Gold and return each row with its merge outcome."""
    table = _create_scratch_table(spark)
    table.publish(_read_gold(spark, data_dir))
    return gold_jobs.merge_into(table, PhoneInputs(spark, data_dir).candidates)


def gold_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: date | str = date(2022, 10, 31),
    last: date | str = date(2023, 9, 30),
) -> DataFrame:
    """Write and return month-end snapshots of Gold between ``first`` and ``last``."""
    path = scratch_path(spark, "snapshots")
    return gold_jobs.write_snapshots(
        _read_gold(spark, data_dir), month_ends(first, last), path
    )


def gold_cluster_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish Gold partitioned by country and clustered by customer, and summarize the layout."""
    return gold_jobs.publish_clustered(
        _read_gold(spark, data_dir), _create_scratch_table(spark)
    )


def customer_phone_lookup(
    spark: SparkSession, data_dir: str, customer_ids: Sequence[str] | None = None
) -> DataFrame:
    """Look up all phone numbers for the given customers in a clustered copy of Gold.

    Defaults to the catch-all customer ID, an unknown ID and the lowest ID in the customer master.
    """
    if customer_ids is None:
        customers = read_table(spark, data_dir, "customer_master")
        first = customers.selectExpr("min(customer_id)").first()
        customer_ids = [
            "G0000000001",
            "NO-SUCH-CUSTOMER",
            *(c for c in first if c is not None),
        ]
    table = _create_scratch_table(spark)
    gold_jobs.publish_clustered(_read_gold(spark, data_dir), table)
    return gold_jobs.lookup_customers(table.read(), customer_ids)


def gold_country_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill countries from the phone prefix, falling back to the profile, and republish Gold."""
    rules = PhoneRules(read_table(spark, data_dir, "phone_rules"))
    profiles = read_table(spark, data_dir, "customer_master")
    backfilled = backfill_countries(_read_gold(spark, data_dir), rules, profiles)
    _create_scratch_table(spark).publish(backfilled)
    return backfilled


def retention_apply(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Return row counts per layer and ingestion date, before and after purging expired data."""
    inputs = PhoneInputs(spark, data_dir)
    layers = {
        "bronze": inputs.raw,
        "silver": inputs.silver,
        "gold": _read_gold(spark, data_dir),
    }
    return apply_retention(layers, scratch_path(spark, "retention"), as_of)
