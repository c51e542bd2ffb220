"""Cross-run audit views: phone lineage, run-over-run changes and customers with no valid phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    first,
    get,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    upper,
    when,
)

from quilate.core.rows import union_all
from quilate.core.scratch import materialize, materialize_if_large
from quilate.core.skew import skew_safe_join
from quilate.functions.text import strip_to_null

# Reasons a customer has no valid phone in a run, ordered from worst to best data quality.
_CAUSES = ["no_record", "only_invalid", "only_suspect"]
_NO_RECORD, _INVALID, _SUSPECT, _USABLE = range(4)


def run_sequence(records: DataFrame) -> DataFrame:
    """Return each run with its 1-based ``run_no`` and previous and next run IDs, by ID order."""
    run_window = Window.orderBy("run_id")
    runs = records.select("run_id").distinct()
    return materialize(
        runs.withColumns(
            {
                "run_no": row_number().over(run_window),
                "previous_run_id": lag("run_id").over(run_window),
                "next_run_id": lead("run_id").over(run_window),
            }
        ),
        "runs",
    )


def trace_phones(silver: DataFrame, gate: DataFrame) -> DataFrame:
    """Return the first source, last invalid reason and publishing run per customer and phone."""
    keyed_records = silver.filter(
        "customer_id IS NOT NULL AND normalized_phone IS NOT NULL"
    )
    verdicts = materialize_if_large(gate.select("run_id", "published"), "verdicts")
    records = skew_safe_join(
        keyed_records, verdicts, ["run_id"], "left", spread_by=["record_id"]
    )
    is_valid = col("is_valid")
    order_cols = ("ingestion_ts", "record_id")
    lineage = records.groupBy("customer_id", "normalized_phone").agg(
        F.min(struct(*order_cols, "source_system", "run_id")).alias("earliest"),
        F.max("ingestion_ts").alias("last_seen_ts"),
        count("*").alias("records"),
        count("invalid_reason").alias("invalid_records"),
        F.max(when(~is_valid, struct(*order_cols, "invalid_reason"))).alias(
            "last_invalid"
        ),
        F.min(when(is_valid & col("published"), col("run_id"))).alias(
            "published_run_id"
        ),
    )
    return lineage.selectExpr(
        "customer_id",
        "normalized_phone",
        "earliest.source_system AS first_source",
        "earliest.run_id AS first_run_id",
        "earliest.ingestion_ts AS first_seen_ts",
        "last_seen_ts",
        "records",
        "invalid_records",
        "last_invalid.invalid_reason AS last_invalid_reason",
        "published_run_id",
    )


def run_changes(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the phones added, removed or changed in status between consecutive runs.

    Each candidate is emitted as the new side of its own run's diff and the old side of the next
    run's diff, so a single aggregation replaces a self-join.
    """
    joined = skew_safe_join(
        candidates, runs, ["run_id"], "inner", ["customer_id", "phone_e164"]
    )
    stacked = joined.selectExpr(
        "customer_id",
        "phone_e164",
        "stack(2, run_id, previous_run_id, NULL, status, next_run_id, run_id, status, NULL)"
        " AS (run_id, previous_run_id, old_status, new_status)",
    )
    key_cols = ["run_id", "customer_id", "phone_e164", "previous_run_id"]
    changed = (
        stacked.filter("run_id IS NOT NULL AND previous_run_id IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            F.max("old_status").alias("old_status"),
            F.max("new_status").alias("new_status"),
        )
        .filter("old_status IS DISTINCT FROM new_status")
    )
    change_type = (
        when(isnull("old_status"), "added")
        .when(isnull("new_status"), "removed")
        .otherwise("status_changed")
    )
    return changed.select(
        *key_cols, change_type.alias("change"), "old_status", "new_status"
    )


def customers_without_phone(
    customers: DataFrame, silver: DataFrame, candidates: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the customers with no valid phone in each run, along with the ``cause``.

    Missing runs are derived from the gaps in each customer's run sequence. This avoids a cross
    join of runs and customers, so the cost scales with the input and output sizes.
    """
    invalid = silver.filter("NOT is_valid AND customer_id IS NOT NULL")
    score_expr = f"if(status = 'valid', {_USABLE}, {_SUSPECT}) AS best"
    scored = invalid.selectExpr("run_id", "customer_id", f"{_INVALID} AS best").union(
        candidates.selectExpr("run_id", "customer_id", score_expr)
    )
    with_run_no = skew_safe_join(
        scored, runs, ["run_id"], "inner", spread_by=["customer_id"]
    )
    # A sentinel row before the first run marks a known customer and starts their first gap.
    sentinels = customers.selectExpr("customer_id", "0 AS run_no", f"{_USABLE} AS best")
    grouped = union_all([with_run_no, sentinels]).groupBy("customer_id", "run_no")
    best_scores = grouped.agg(F.max("best").alias("best"))

    window = Window.partitionBy("customer_id").orderBy("run_no")
    next_run_no = lead("run_no", default=runs.count() + 1).over(window)
    without_phone = (
        best_scores.withColumns(
            {"first": first("run_no").over(window), "until": next_run_no - 1}
        )
        .filter("first = 0")
        .selectExpr(
            "customer_id",
            "best",
            "posexplode(sequence(run_no, until)) AS (step, run_no)",
        )
        .withColumn(
            "cause", get(lit(_CAUSES), expr(f"if(step = 0, best, {_NO_RECORD})"))
        )
        .filter("cause IS NOT NULL")
    )
    joined = skew_safe_join(
        without_phone, runs, ["run_no"], "inner", spread_by=["customer_id"]
    )
    return joined.select("run_id", "customer_id", "cause")


def profile_conflicts(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the current phones whose country is not in the customer's ``profile_countries``."""
    profiles = (
        customers.withColumn("country", upper(strip_to_null("country_code")))
        .filter("country IS NOT NULL")
        .groupBy("customer_id")
        .agg(sort_array(collect_set("country")).alias("profile_countries"))
    )
    current_phones = history.filter("valid_to IS NULL").select(
        "customer_id", "phone_e164", "is_primary", "status", "country_code"
    )
    joined = current_phones.join(profiles, "customer_id")
    return joined.filter("NOT array_contains(profile_countries, country_code)")
