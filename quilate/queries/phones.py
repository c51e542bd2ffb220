"""Queries for the phone pipeline, from raw feed ingestion to the trusted history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quilate.config.thresholds import load_thresholds
from quilate.core.parallel import run_concurrently
from quilate.core.scratch import materialize, scratch_path
from quilate.models.line_types import predict_line_types
from quilate.operators import candidates, history, sampling, silver, tracing
from quilate.operators.households import group_households
from quilate.plans.phone_lake import PhoneLake
from quilate.queries.inputs import PhoneInputs
from quilate.queries.quality import publication_gate
from quilate.sources.tables import read_table

# Placeholder numbers that pass validation and were identified after the blacklist was created.
LATE_PLACEHOLDERS = ("3999999999", "+573999999999", "9999999999", "+579999999999")
# A switchboard number confirmed in review as legitimately shared.
LATE_WHITELIST = ("+576000000100",)


def _create_scratch_lake(spark: SparkSession) -> PhoneLake:
    return PhoneLake(spark, scratch_path(spark, "phones"))


def _build_lake(inputs: PhoneInputs) -> PhoneLake:
    lake = _create_scratch_lake(inputs.raw.sparkSession)
    lake.build([inputs.raw], inputs.rules, inputs.customers, load_thresholds())
    return lake


def trusted_phones_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all runs and return Gold, built from those that passed the publication gate."""
    return _build_lake(PhoneInputs(spark, data_dir)).gold.read()


def phone_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return its run log with per-layer counters, outcomes and timings."""
    store = _build_lake(PhoneInputs(spark, data_dir)).quality
    counters = store.counters.read().drop("ended_ts")
    *count_cols, duration_col = counters.columns
    log_cols = ["succeeded", "error_message", "started_ts", "ended_ts"]
    return counters.join(store.run_log.read(), "run_id").select(
        *count_cols, *log_cols, duration_col
    )


def gold_reprocess(
    spark: SparkSession,
    data_dir: str,
    placeholders: Sequence[str] = LATE_PLACEHOLDERS,
    whitelisted: Sequence[str] = LATE_WHITELIST,
) -> DataFrame:
    """Reprocess all runs with an extended blacklist and whitelist; return changed Gold rows."""
    inputs = PhoneInputs(spark, data_dir)
    rules = inputs.rules.with_placeholders(placeholders).with_whitelisted(whitelisted)
    return _build_lake(inputs).reprocess_gold(
        rules, inputs.customers, load_thresholds()
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw records, retry the latest run and return the Bronze table."""
    raw = read_table(spark, data_dir, "phone_raw")
    lake = _create_scratch_lake(spark)
    lake.ingest([raw])
    latest_run = lake.bronze.deliveries().agg(F.max("run_id")).scalar()
    lake.ingest([raw.filter(col("run_id") == latest_run)])
    return lake.bronze.read()


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write normalized records with validity flags to Silver and read the table back."""
    inputs = PhoneInputs(spark, data_dir)
    lake = _create_scratch_lake(spark)
    lake.validate(inputs.raw, inputs.rules)
    return lake.silver.read()


def silver_reprocess(
    spark: SparkSession, data_dir: str, placeholders: Sequence[str] = LATE_PLACEHOLDERS
) -> DataFrame:
    """Rebuild Silver with an extended blacklist; return records whose validation result changed."""
    inputs = PhoneInputs(spark, data_dir)
    lake = _create_scratch_lake(spark)
    run_concurrently(
        spark,
        lambda: lake.ingest([inputs.raw]),
        lambda: lake.validate(inputs.raw, inputs.rules),
    )
    return lake.reprocess(inputs.rules.with_placeholders(placeholders))


def staging_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all raw records for a deterministic sample of customers, for use in staging."""
    return sampling.sample_records(
        read_table(spark, data_dir, "phone_raw"), fraction, seed
    )


def phone_country_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each valid record's country and line type by prefix and flag country mismatches."""
    inputs = PhoneInputs(spark, data_dir)
    with_country = candidates.with_country(
        silver.valid_records(inputs.silver), inputs.rules
    )
    with_type = candidates.with_phone_type(with_country, inputs.rules)
    return with_type.select(
        "record_id", "phone_e164", "country_code", "country_mismatch", "phone_type"
    )


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review queue of numbers shared by more than three customers in a run."""
    inputs = PhoneInputs(spark, data_dir)
    return _create_scratch_lake(spark).quality.write_review_queue(
        inputs.validated, inputs.rules
    )


def phone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as valid, invalid or suspect, with the reasons."""
    inputs = PhoneInputs(spark, data_dir)
    return candidates.record_status(inputs.silver, inputs.rules)


def gold_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records deduplicated by run, customer and number, marked valid or suspect."""
    return PhoneInputs(spark, data_dir).candidates.drop("repeated")


def phone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 phone history from all runs, with one primary phone per customer."""
    return history.build_phone_history(gold_candidates(spark, data_dir))


def primary_phones(
    spark: SparkSession, data_dir: str, ranking: history.Ranking | None = None
) -> DataFrame:
    """Return each customer's golden record: their primary phone and other current numbers."""
    return history.primary_phones(phone_history(spark, data_dir), ranking)


def profile_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current numbers whose country does not match the customer's profile."""
    inputs = PhoneInputs(spark, data_dir)
    return tracing.profile_conflicts(
        history.build_phone_history(inputs.candidates), inputs.customers
    )


def gold_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all runs without the publication gate, roll back the latest and return Gold."""
    inputs = PhoneInputs(spark, data_dir)
    gold = _create_scratch_lake(spark).gold
    candidate_records = materialize(inputs.candidates, "candidates")
    runs = tracing.run_sequence(inputs.raw).withColumn("verdict", lit("ungated"))
    last_good_version = gold.publish(
        candidate_records, runs.filter("next_run_id IS NOT NULL")
    )
    gold.publish(candidate_records, runs.filter("next_run_id IS NULL"))
    gold.restore(last_good_version)
    return gold.read()


def phone_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each number's first source, the run that published it and its last invalid reason."""
    records = PhoneInputs(spark, data_dir).silver
    return tracing.trace_phones(records, publication_gate(spark, data_dir))


def run_phone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbers that were added, were removed or changed status in each run."""
    inputs = PhoneInputs(spark, data_dir)
    return tracing.run_changes(inputs.candidates, tracing.run_sequence(inputs.raw))


def customers_without_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers counted in each run's missing rate, with the cause."""
    inputs = PhoneInputs(spark, data_dir)
    return tracing.customers_without_phone(
        inputs.customers,
        inputs.validated,
        inputs.candidates,
        tracing.run_sequence(inputs.raw),
    )


def phone_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components linked by shared numbers.

    Used to distinguish families from suspicious clusters.
    """
    inputs = PhoneInputs(spark, data_dir)
    return group_households(inputs.validated, inputs.rules)


def phone_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming number's line type with a model trained on labeled Gold numbers."""
    valid_records = silver.valid_records(PhoneInputs(spark, data_dir).validated)
    return predict_line_types(
        valid_records, read_table(spark, data_dir, "phone_trusted_prior")
    )
