"""DuckDB reference queries for Silver and the Gold candidates, reused by other queries."""

from quilate.queries.common_sql import SPACE, trimmed, utc_day


def build_silver_sql(extra_placeholders: list[str]) -> str:
    """Return SQL that builds Silver using the configured blacklist plus ``extra_placeholders``."""
    return rf"""
    WITH cleaned AS (
        SELECT DISTINCT * REPLACE ({trimmed("customer_id")} AS customer_id),
            {utc_day("ingestion_ts")} AS ingestion_date,
            regexp_replace({trimmed("phone")}, '[{SPACE}()-]', '', 'g') AS bare
        FROM phone_raw
    ), judged AS (
        SELECT * EXCLUDE (bare),
            CASE
                WHEN regexp_full_match(bare, '\d{{10}}') THEN '+57' || bare
                WHEN regexp_full_match(bare, '57\d{{10}}') THEN '+' || bare
                ELSE bare
            END AS normalized_phone,
            CASE
                WHEN customer_id IS NULL THEN 'missing_customer'
                WHEN bare IS NULL THEN 'missing_phone'
                WHEN upper({trimmed("phone")}) IN (
                    SELECT match_text FROM phone_rules WHERE rule_kind = 'placeholder'
                    UNION SELECT unnest({extra_placeholders}::VARCHAR[])
                ) THEN 'placeholder'
                WHEN NOT regexp_full_match(normalized_phone, '\+[1-9]\d{{6,14}}') THEN 'bad_format'
            END AS invalid_reason
        FROM cleaned
    )
    SELECT * EXCLUDE (invalid_reason), invalid_reason IS NULL AS is_valid, invalid_reason
    FROM judged
    """


def _prefix_lookup_sql(rule_kind: str) -> str:
    return f"""(
        SELECT arg_max(outcome, length(match_text)) FROM phone_rules
        WHERE rule_kind = '{rule_kind}' AND starts_with(normalized_phone, match_text)
    )"""


SILVER_BUILD = build_silver_sql([])

WHITELIST = "SELECT match_text FROM phone_rules WHERE rule_kind = 'whitelist'"

CLASSIFIED_VALID_RECORDS = f"""
SELECT run_id, customer_id, normalized_phone AS phone_e164, record_id,
    coalesce(by_prefix, declared) AS country_code, coalesce(line, 'unknown') AS phone_type,
    source_system, ingestion_ts, coalesce(by_prefix <> declared, false) AS country_mismatch,
    count(DISTINCT customer_id) OVER (PARTITION BY run_id, normalized_phone) > 3
        AND normalized_phone NOT IN ({WHITELIST}) AS shared
FROM (
    SELECT *, upper({trimmed("country_code")}) AS declared,
        {_prefix_lookup_sql("country")} AS by_prefix, {_prefix_lookup_sql("type")} AS line
    FROM ({SILVER_BUILD})
    WHERE is_valid
)
"""

GOLD_CANDIDATES = f"""
SELECT DISTINCT ON (run_id, customer_id, phone_e164)
    run_id, customer_id, phone_e164, record_id, country_code, phone_type,
    if(shared OR country_mismatch, 'suspect', 'valid') AS status, source_system, ingestion_ts
FROM ({CLASSIFIED_VALID_RECORDS})
ORDER BY ingestion_ts DESC, record_id DESC
"""
