"""DuckDB reference queries for :mod:`quilate.queries.gold`."""

from quilate.queries.common_sql import rounded_rate, trimmed, utc_day
from quilate.queries.inputs_sql import GOLD_CANDIDATES, SILVER_BUILD

_REQUIRED_COLUMNS = (
    "customer_id phone_e164 is_primary status source_system ingestion_ts run_id".split()
)
_PHONE_TYPES = ("mobile", "home", "work", "unknown")

# Row-level contract rules: (name, column, severity, violation predicate).
_ROW_RULES = [
    *(
        ("not_null", column, "error", f"{column} IS NULL")
        for column in _REQUIRED_COLUMNS
    ),
    (
        "e164_format",
        "phone_e164",
        "error",
        r"NOT regexp_full_match(phone_e164, '\+[1-9]\d{6,14}')",
    ),
    ("allowed_values", "phone_type", "warning", f"phone_type NOT IN {_PHONE_TYPES}"),
    (
        "allowed_values",
        "status",
        "error",
        "status NOT IN ('valid', 'invalid', 'suspect')",
    ),
]
_ROW_RULE_COUNTS = " UNION ALL ".join(
    f"SELECT '{rule}', '{column}', '{severity}', count(*) FROM phone_trusted_prior WHERE {predicate}"
    for rule, column, severity, predicate in _ROW_RULES
)
_FAILED_RULES = " || ".join(
    f"if({predicate}, ['{rule}:{column}'], [])"
    for rule, column, _, predicate in _ROW_RULES
)

CONTRACT_KEY_VIOLATIONS = """
SELECT 'duplicate_phone_per_customer' AS rule, customer_id, phone_e164, count(*) AS row_count
FROM phone_trusted_prior WHERE valid_to IS NULL
GROUP BY ALL HAVING row_count > 1
UNION ALL
SELECT 'primary_phone_per_customer', customer_id, NULL, count(*) AS row_count
FROM phone_trusted_prior WHERE valid_to IS NULL AND is_primary
GROUP BY ALL HAVING row_count > 1
"""

CONTRACT_VALIDATE = f"""
WITH repeated AS ({CONTRACT_KEY_VIOLATIONS}),
counted (rule, column_name, severity, violations) AS (
    {_ROW_RULE_COUNTS}
    UNION ALL
    SELECT 'primary_phone_per_customer', 'is_primary', 'error', count(*)
    FROM repeated WHERE rule = 'primary_phone_per_customer'
    UNION ALL
    SELECT 'duplicate_phone_per_customer', 'phone_e164', 'error', count(*)
    FROM repeated WHERE rule = 'duplicate_phone_per_customer'
)
SELECT *, violations = 0 AS passed FROM counted
UNION ALL
SELECT 'minimum_valid_rate', 'status', 'warning', count(*) FILTER (status IS DISTINCT FROM 'valid'),
    count(*) > 0 AND 100 * count(*) FILTER (status = 'valid') >= 98 * count(*)
FROM phone_trusted_prior
"""

CONTRACT_QUARANTINE = f"""
SELECT *, list_sort({_FAILED_RULES}) AS failed_rules,
    if(failed_rules = ['allowed_values:phone_type'], 'warning', 'error') AS severity
FROM phone_trusted_prior
WHERE len(failed_rules) > 0
"""

PII_MASKED_EXPORT = r"""
SELECT * EXCLUDE (shown) REPLACE (
    regexp_replace(left(phone_e164, length(phone_e164) - length(shown)), '\d', '*', 'g') || shown
        AS phone_e164
)
FROM (
    SELECT *, regexp_extract(phone_e164, '\d\D*((\d\D*){4})$', 1) AS shown FROM phone_trusted_prior
)
"""

PHONE_AS_OF = """
SELECT lookup_id, l.customer_id, lookup_date, phone_e164, min(valid_from) AS valid_from
FROM phone_lookups l
LEFT JOIN (FROM phone_trusted_prior WHERE phone_e164 IS NOT NULL) g
    ON g.customer_id = l.customer_id
    AND lookup_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
"""

HISTORY_INTERVAL_AUDIT = """
WITH versions AS (
    SELECT *, (customer_id, phone_type) AS line
    FROM phone_trusted_prior WHERE customer_id IS NOT NULL
), covered AS (
    SELECT line, day::DATE AS day, count(*) AS cover
    FROM (
        SELECT line, unnest(generate_series(
            valid_from, least(valid_to, DATE '2024-12-15'), INTERVAL 1 DAY)) AS day
        FROM versions
    )
    GROUP BY ALL
), days AS (
    SELECT line, count(*) FILTER (cover > 1) AS overlap, max(day) - min(day) + 1 - count(*) AS gap
    FROM covered GROUP BY line
)
SELECT customer_id, phone_type, count(*) AS versions,
    count(*) FILTER (valid_from IS NULL) AS undated,
    count(*) FILTER (valid_to < valid_from) AS reversed,
    coalesce(max(overlap), 0) AS overlap_days, coalesce(max(gap), 0) AS gap_days
FROM versions LEFT JOIN days ON days.line IS NOT DISTINCT FROM versions.line
GROUP BY customer_id, phone_type
HAVING undated + reversed + overlap_days + gap_days > 0
"""

GOLD_RUN_KPIS = f"""
SELECT run_id, total_records, valid_count,
    {rounded_rate("valid_count", "total_records")} AS valid_rate,
    total_customers, customers_with_phone,
    {rounded_rate("total_customers - customers_with_phone", "total_customers")} AS missing_rate
FROM (
    SELECT run_id, count(*) AS total_records, count(*) FILTER (status = 'valid') AS valid_count,
        (SELECT count(DISTINCT customer_id) FROM customer_master) AS total_customers,
        count(DISTINCT customer_id) FILTER (
            status = 'valid' AND customer_id IN (SELECT customer_id FROM customer_master)
        ) AS customers_with_phone
    FROM phone_trusted_prior
    WHERE run_id IS NOT NULL
    GROUP BY run_id
)
"""

GOLD_MERGE = f"""
WITH changes AS (
    SELECT DISTINCT ON (customer_id, phone_type) *, {utc_day("ingestion_ts")} AS day
    FROM ({GOLD_CANDIDATES})
    ORDER BY ingestion_ts DESC, record_id DESC
), applied AS (
    SELECT c.*, coalesce(bool_or(t.is_primary), false) AS was_primary
    FROM changes c
    LEFT JOIN (FROM phone_trusted_prior WHERE valid_to IS NULL) t USING (customer_id, phone_type)
    GROUP BY ALL
    HAVING bool_or(t.phone_e164 = c.phone_e164 AND t.status = c.status OR t.valid_from >= day)
        IS NOT TRUE
)
SELECT g.* REPLACE (
        if(day IS NULL, is_primary, false) AS is_primary, coalesce(day - 1, valid_to) AS valid_to),
    if(day IS NULL, 'kept', 'closed') AS outcome
FROM phone_trusted_prior g
LEFT JOIN applied a
    ON a.customer_id = g.customer_id AND a.phone_type = if(valid_to IS NULL, g.phone_type, NULL)
UNION ALL
SELECT customer_id, phone_e164, country_code, phone_type, was_primary, status, source_system,
    day, NULL, ingestion_ts, run_id, 'inserted'
FROM applied
"""

GOLD_MONTHLY_SNAPSHOTS = """
SELECT snapshot_date, customer_id, phone_e164, phone_type, status, valid_from
FROM (SELECT last_day(DATE '2022-10-01' + to_months(range::INT)) AS snapshot_date FROM range(12))
JOIN phone_trusted_prior
    ON snapshot_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
"""

GOLD_BY_COUNTRY = """
SELECT nullif(country_code, '') AS country_code, count(*) AS row_count,
    count(*) FILTER (valid_to IS NULL) AS current_rows, count(DISTINCT customer_id) AS customers,
    min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id
FROM phone_trusted_prior
GROUP BY 1
"""

RETENTION_APPLY = f"""
SELECT layer, {utc_day("ingestion_ts")} AS ingestion_date, count(*) AS rows_before,
    count(*) FILTER (kept_from IS NULL OR {utc_day("ingestion_ts")} >= kept_from) AS rows_after
FROM (
    SELECT 'bronze' AS layer, ingestion_ts, DATE '2023-12-15' AS kept_from FROM phone_raw
    UNION ALL SELECT 'silver', ingestion_ts, DATE '2024-06-15' FROM ({SILVER_BUILD})
    UNION ALL SELECT 'gold', ingestion_ts, NULL FROM phone_trusted_prior
)
GROUP BY 1, 2
"""

CUSTOMER_PHONE_LOOKUP = """
SELECT * REPLACE (found IS NOT NULL AS found)
FROM (
    SELECT DISTINCT unnest(['G0000000001', 'NO-SUCH-CUSTOMER', min(customer_id)]) AS customer_id
    FROM customer_master
) LEFT JOIN (SELECT *, true AS found FROM phone_trusted_prior) USING (customer_id)
WHERE customer_id IS NOT NULL
"""

GOLD_COUNTRY_BACKFILL = f"""
SELECT * EXCLUDE (prefix, profile)
        REPLACE (coalesce(prefix, profile, country_code) AS country_code),
    country_code AS previous_country_code,
    if(prefix IS NOT NULL, 'prefix', if(profile IS NOT NULL, 'profile', 'stored')) AS country_source
FROM (
    SELECT *, (
        SELECT first(outcome ORDER BY length(match_text) DESC, rule_id) FROM phone_rules
        WHERE rule_kind = 'country' AND starts_with(phone_e164, match_text)
    ) AS prefix
    FROM phone_trusted_prior LEFT JOIN (
        SELECT customer_id, min(country) AS profile
        FROM (SELECT customer_id, upper({trimmed("country_code")}) AS country FROM customer_master)
        GROUP BY customer_id HAVING count(DISTINCT country) = 1
    ) USING (customer_id)
)
"""
