"""Ingest raw feeds into the Bronze layer and validate them into the Silver layer."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, upper, when

from quilate.core.gather import TASK, repartition_for_write
from quilate.core.rows import compute_once, union_all
from quilate.core.skew import preaggregate_hot_keys
from quilate.functions.dates import utc_date
from quilate.functions.phones import is_e164, normalize_phone
from quilate.functions.text import strip, strip_to_null
from quilate.operators.phone_rules import PhoneRules
from quilate.sources.tables import RAW_PHONES_SCHEMA, column_names, empty_table

BRONZE_SCHEMA = f"{RAW_PHONES_SCHEMA}, ingestion_date date"
SILVER_SCHEMA = (
    f"{BRONZE_SCHEMA}, normalized_phone string, is_valid boolean, invalid_reason string"
)


def add_audit_columns(
    feed: DataFrame, source_system: str, run_id: str, ingestion_ts: datetime
) -> DataFrame:
    """Add the source system, run ID and ingestion timestamp to a feed without audit columns."""
    audit_values = {
        "source_system": source_system,
        "run_id": run_id,
        "ingestion_ts": ingestion_ts,
    }
    return feed.withColumns({name: lit(value) for name, value in audit_values.items()})


def to_bronze(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union the feeds unchanged and add the UTC ``ingestion_date``. Missing columns are null."""
    combined = union_all(feeds)
    aligned = union_all(
        [empty_table(combined.sparkSession, RAW_PHONES_SCHEMA), combined]
    )
    bronze = aligned.withColumn("ingestion_date", utc_date("ingestion_ts"))
    return bronze.select(column_names(BRONZE_SCHEMA))


def validate_records(raw: DataFrame, rules: PhoneRules) -> DataFrame:
    """Normalize each row and record its first validation failure, if any. No rows are dropped."""
    normalized = compute_once(
        raw,
        customer_id=strip_to_null("customer_id"),
        normalized_phone=normalize_phone("phone", rules.home),
    )
    flagged = rules.flag_listed(
        normalized, "placeholder", upper(strip("phone")), "blacklisted"
    )
    reason = (
        when(isnull("customer_id"), "missing_customer")
        .when(isnull("normalized_phone"), "missing_phone")
        .when(col("blacklisted"), "placeholder")
        .when(~is_e164(col("normalized_phone")), "bad_format")
    )
    validated = flagged.withColumn("invalid_reason", reason).withColumns(
        {
            "ingestion_date": utc_date("ingestion_ts"),
            "is_valid": isnull("invalid_reason"),
        }
    )
    return validated.select(column_names(SILVER_SCHEMA))


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``. Redeliveries are exact copies, so any row can be kept."""
    return records.dropDuplicates(["record_id"])


def build_silver(raw: DataFrame, rules: PhoneRules, by_date: bool = False) -> DataFrame:
    """Validate and deduplicate raw records.

    Steps unaffected by duplicates use :func:`validate_records` directly to avoid this shuffle.
    Duplicates share the original's ingestion timestamp, so with ``by_date`` the same shuffle also
    co-locates rows by ingestion date for writing.
    """
    if not by_date:
        return drop_redeliveries(validate_records(raw, rules))
    records = preaggregate_hot_keys(raw, ["record_id"], drop_redeliveries)
    shuffled = repartition_for_write(
        records, utc_date("ingestion_ts"), ["record_id"], sized_as=raw
    )
    return validate_records(shuffled.dropDuplicates([TASK, "record_id"]), rules)


def valid_records(silver: DataFrame) -> DataFrame:
    """Return the valid records, with the normalized phone number as ``phone_e164``."""
    return silver.filter("is_valid").selectExpr(
        "run_id",
        "customer_id",
        "normalized_phone AS phone_e164",
        "record_id",
        "country_code",
        "source_system",
        "ingestion_ts",
    )
