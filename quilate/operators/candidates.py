"""Classify valid phone records within each run and deduplicate them into Gold candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    upper,
    when,
)

from quilate.core.gather import TASK, repartition_for_write
from quilate.core.scratch import materialize_if_large
from quilate.core.skew import preaggregate_hot_keys, skew_safe_join
from quilate.functions.measures import true_condition_names
from quilate.functions.text import strip_to_null
from quilate.operators.phone_rules import PhoneRules
from quilate.operators.silver import drop_redeliveries, valid_records
from quilate.sources.tables import column_names

CANDIDATES_SCHEMA = (
    "run_id string, customer_id string, phone_e164 string, record_id bigint, country_code string, "
    "phone_type string, status string, source_system string, ingestion_ts timestamp"
)
SHARED_NUMBERS_SCHEMA = "run_id string, phone_e164 string, customers bigint, records bigint, sources array<string>"

_RUN_PHONE_KEY = ["run_id", "phone_e164"]
_CANDIDATE_KEY = ["phone_e164", "run_id", "customer_id"]
_RECORD_COLUMNS = ["ingestion_ts", "record_id", "country_code", "source_system"]


def with_country(records: DataFrame, rules: PhoneRules) -> DataFrame:
    """Set ``country_code`` by prefix, defaulting to the declared one; add ``country_mismatch``."""
    declared_country = upper(strip_to_null("country_code"))
    prefix_country = col("prefix_country")
    return (
        rules.match_prefix(records, "country", "phone_e164", "prefix_country")
        .withColumns(
            {
                "country_mismatch": (prefix_country != declared_country).eqNullSafe(
                    True
                ),
                "country_code": coalesce(prefix_country, declared_country),
            }
        )
        .drop("prefix_country")
    )


def backfill_countries(
    gold: DataFrame, rules: PhoneRules, profiles: DataFrame | None = None
) -> DataFrame:
    """Correct ``country_code`` by prefix, adding ``previous_country_code`` and ``country_source``.

    If ``profiles`` is given, numbers with an unknown prefix fall back to the customer's profile
    country, provided there is exactly one distinct value. All other rows keep the stored value.
    """
    enriched = rules.match_prefix(gold, "country", "phone_e164", "prefix")
    if profiles is None:
        enriched = enriched.withColumn("profile", lit(None).cast("string"))
    else:
        country = upper(strip_to_null("country_code"))
        unique_country = when(F.min(country) == F.max(country), F.min(country)).alias(
            "profile"
        )
        profile_countries = profiles.groupBy("customer_id").agg(unique_country)
        enriched = skew_safe_join(
            enriched,
            profile_countries,
            ["customer_id"],
            "left",
            spread_by=["phone_e164"],
        )
    source = when(isnotnull("prefix"), "prefix").when(isnotnull("profile"), "profile")
    corrected = coalesce("prefix", "profile", "country_code").alias("country_code")
    return enriched.select(
        *(corrected if name == "country_code" else name for name in gold.columns),
        col("country_code").alias("previous_country_code"),
        source.otherwise("stored").alias("country_source"),
    )


def with_phone_type(records: DataFrame, rules: PhoneRules) -> DataFrame:
    """Add ``phone_type`` by prefix lookup, defaulting to ``unknown``."""
    with_type = rules.match_prefix(records, "type", "phone_e164", "phone_type")
    return with_type.fillna({"phone_type": "unknown"})


def exclude_whitelisted(numbers: DataFrame, rules: PhoneRules) -> DataFrame:
    """Drop rows whose ``phone_e164`` is on the shared-number whitelist."""
    flagged = rules.flag_listed(numbers, "whitelist", col("phone_e164"), "allowed")
    return flagged.filter("NOT allowed").drop("allowed")


def filter_over_customer_limit(numbers: DataFrame, rules: PhoneRules) -> DataFrame:
    """Return non-whitelisted numbers whose ``customers`` count exceeds ``rules.max_customers``."""
    return exclude_whitelisted(
        numbers.filter(col("customers") > rules.max_customers), rules
    )


def find_shared_numbers(silver: DataFrame, rules: PhoneRules) -> DataFrame:
    """Build the review queue of numbers shared by too many customers within a run.

    A row-count prefilter eliminates most numbers, so distinct customers, records and sources are
    computed only for the rest. ``silver`` may still contain redelivered duplicates.
    """
    prefiltered = _prefilter_shared_records(valid_records(silver), rules)
    grouped = drop_redeliveries(prefiltered).groupBy(*_RUN_PHONE_KEY)
    phone_stats = grouped.agg(
        count_distinct("customer_id").alias("customers"),
        count("*").alias("records"),
        sort_array(collect_set("source_system")).alias("sources"),
    )
    return filter_over_customer_limit(phone_stats, rules)


def _prefilter_shared_records(records: DataFrame, rules: PhoneRules) -> DataFrame:
    """Keep records whose number has enough rows in its run to exceed the customer limit."""
    upper_bounds = records.groupBy(*_RUN_PHONE_KEY).agg(count("*").alias("customers"))
    possibly_shared = materialize_if_large(
        filter_over_customer_limit(upper_bounds, rules), "crowded"
    )
    return skew_safe_join(
        records, possibly_shared, _RUN_PHONE_KEY, "left_semi", spread_by=["record_id"]
    )


def _flag_shared(
    df: DataFrame,
    records: DataFrame,
    rules: PhoneRules,
    hot_as: DataFrame | None = None,
) -> DataFrame:
    """Add a ``shared`` flag for numbers that exceed the customer limit in the valid ``records``."""
    customer_phones = records.select(*_RUN_PHONE_KEY, "customer_id").distinct()
    customer_counts = customer_phones.groupBy(*_RUN_PHONE_KEY).agg(
        count("*").alias("customers")
    )
    shared = filter_over_customer_limit(customer_counts, rules).select(
        *_RUN_PHONE_KEY, lit(True).alias("shared")
    )
    lookup = materialize_if_large(shared, "shared")
    joined = skew_safe_join(df, lookup, _RUN_PHONE_KEY, "left", ["record_id"], hot_as)
    return joined.fillna({"shared": False})


def record_status(silver: DataFrame, rules: PhoneRules) -> DataFrame:
    """Return each record's ``status`` (valid, invalid or suspect) and the ``reasons`` for it."""
    silver = materialize_if_large(silver.drop("phone", "ingestion_date"), "silver")
    records = with_country(
        silver.withColumn("phone_e164", col("normalized_phone")), rules
    )
    suspect_reasons = true_condition_names(
        {name: col(name) for name in ("country_mismatch", "shared")}
    )
    return _flag_shared(records, valid_records(silver), rules).select(
        "record_id",
        "run_id",
        "customer_id",
        "normalized_phone",
        when(col("is_valid"), _valid_record_status())
        .otherwise("invalid")
        .alias("status"),
        when(col("is_valid"), suspect_reasons)
        .otherwise(array("invalid_reason"))
        .alias("reasons"),
    )


def gold_candidates(
    silver: DataFrame,
    rules: PhoneRules,
    full_silver: DataFrame | None = None,
    gather_by: Column | None = None,
) -> DataFrame:
    """Return the latest valid record per run, customer and number, marked valid or suspect.

    The extra ``repeated`` column flags customer-number pairs with multiple records in the run.
    Redelivered duplicates do not affect the result, so ``silver`` may still contain them. If it is
    a sample, pass ``full_silver`` to count the customers per number over the full dataset.

    If ``gather_by`` is set to an expression derived from the customer, such as a bucket, the result
    is ready for a write partitioned by that expression. This trades shuffles for narrow scans, so
    it works best when Silver is already materialized.
    """
    records = reference_records = valid_records(silver)
    if full_silver is not None:
        sampled_numbers = materialize_if_large(
            records.select(_RUN_PHONE_KEY).distinct(), "numbers"
        )
        all_records = valid_records(full_silver)
        reference_records = skew_safe_join(
            all_records, sampled_numbers, _RUN_PHONE_KEY, "left_semi", ["record_id"]
        )
    if gather_by is None:
        flagged = _flag_shared(
            _get_latest_per_candidate_key(records),
            reference_records,
            rules,
            hot_as=records,
        )
    else:
        preaggregated = preaggregate_hot_keys(
            records, _CANDIDATE_KEY, _get_latest_and_boundary_records
        )
        with_shared = _flag_shared(
            preaggregated,
            _prefilter_shared_records(reference_records, rules),
            rules,
            hot_as=records,
        )
        repartitioned = repartition_for_write(
            with_shared, gather_by, _CANDIDATE_KEY, sized_as=records
        )
        flagged = _get_latest_per_candidate_key(repartitioned, TASK, "shared")
    enriched = with_phone_type(with_country(flagged, rules), rules)
    with_status = enriched.withColumn("status", _valid_record_status())
    return with_status.select(*column_names(CANDIDATES_SCHEMA), "repeated")


def _get_latest_per_candidate_key(
    records: DataFrame, *extra_group_cols: str
) -> DataFrame:
    latest = F.max(struct(*_RECORD_COLUMNS))
    is_repeated = F.min("record_id") < F.max("record_id")
    return (
        records.groupBy(*_CANDIDATE_KEY, *extra_group_cols)
        .agg(latest.alias("newest"), is_repeated.alias("repeated"))
        .select(*_CANDIDATE_KEY, *extra_group_cols, "newest.*", "repeated")
    )


def _get_latest_and_boundary_records(records: DataFrame) -> DataFrame:
    """Return the latest record and those with the min and max ``record_id`` per candidate key."""
    record = struct(*_RECORD_COLUMNS)
    selected = array(
        F.max(record), min_by(record, "record_id"), max_by(record, "record_id")
    )
    per_key = records.groupBy(*_CANDIDATE_KEY).agg(selected.alias("deciding"))
    return per_key.select(*_CANDIDATE_KEY, inline("deciding"))


def _valid_record_status() -> Column:
    return expr("if(shared OR country_mismatch, 'suspect', 'valid')")
