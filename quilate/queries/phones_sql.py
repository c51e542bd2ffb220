"""DuckDB SQL equivalents of the queries in :mod:`quilate.queries.phones`."""

from quilate.queries.common_sql import trimmed, utc_day
from quilate.queries.inputs_sql import (
    GOLD_CANDIDATES,
    CLASSIFIED_VALID_RECORDS,
    SILVER_BUILD,
    WHITELIST,
    build_silver_sql,
)
from quilate.queries.quality_sql import PUBLICATION_GATE

_PUBLISHED_RUNS = f"SELECT run_id FROM ({PUBLICATION_GATE}) WHERE published"
_RANKING = "status = 'valid' DESC, ingestion_ts DESC, phone_e164"


def _history(run_filter: str) -> str:
    return f"""
    WITH daily AS (
        SELECT DISTINCT ON (customer_id, phone_type, valid_from)
            *, {utc_day("ingestion_ts")} AS valid_from
        FROM ({GOLD_CANDIDATES})
        WHERE {run_filter}
        ORDER BY ingestion_ts DESC, record_id DESC
    ), starts AS (
        FROM daily
        WINDOW line AS (PARTITION BY customer_id, phone_type ORDER BY valid_from)
        QUALIFY lag(phone_e164 || status) OVER line IS DISTINCT FROM phone_e164 || status
    ), versions AS (
        SELECT *, lead(valid_from) OVER (
            PARTITION BY customer_id, phone_type ORDER BY valid_from) - 1 AS valid_to
        FROM starts
    )
    SELECT customer_id, phone_e164, country_code, phone_type,
        valid_to IS NULL AND row_number() OVER (
            PARTITION BY customer_id, valid_to ORDER BY {_RANKING}) = 1 AS is_primary,
        status, source_system, valid_from, valid_to, ingestion_ts, run_id
    FROM versions
    """


PHONE_HISTORY = _history("true")
TRUSTED_PHONES_BUILD = _history(f"run_id IN ({_PUBLISHED_RUNS})")
GOLD_ROLLBACK = _history("run_id < (SELECT max(run_id) FROM phone_raw)")

BRONZE_INGEST = f"SELECT *, {utc_day('ingestion_ts')} AS ingestion_date FROM phone_raw"

SILVER_REPROCESS = f"""
SELECT record_id, o.run_id, o.customer_id, o.normalized_phone,
    o.invalid_reason AS old_reason, n.invalid_reason AS new_reason
FROM ({SILVER_BUILD}) o
JOIN ({build_silver_sql(["3999999999", "+573999999999", "9999999999", "+579999999999"])}) n
    USING (record_id)
WHERE o.invalid_reason IS DISTINCT FROM n.invalid_reason
"""

PHONE_COUNTRY_TYPE = f"""
SELECT record_id, phone_e164, country_code, country_mismatch, phone_type
FROM ({CLASSIFIED_VALID_RECORDS})
"""

SHARED_PHONES = f"""
SELECT run_id, phone_e164, count(DISTINCT customer_id) AS customers, count(*) AS records,
    list_sort(list(DISTINCT source_system)) AS sources
FROM ({CLASSIFIED_VALID_RECORDS})
WHERE shared
GROUP BY run_id, phone_e164
"""

PHONE_STATUS = f"""
SELECT record_id, run_id, customer_id, normalized_phone, 'invalid' AS status,
    [invalid_reason] AS reasons
FROM ({SILVER_BUILD})
WHERE NOT is_valid
UNION ALL
SELECT record_id, run_id, customer_id, phone_e164,
    if(shared OR country_mismatch, 'suspect', 'valid'),
    if(country_mismatch, ['country_mismatch'], []) || if(shared, ['shared'], [])
FROM ({CLASSIFIED_VALID_RECORDS})
"""

PRIMARY_PHONES = f"""
SELECT customer_id,
    unnest(first(
        struct_pack(phone_e164, phone_type, status, source_system, valid_from)
        ORDER BY {_RANKING})),
    list(phone_e164 ORDER BY {_RANKING})[2:] AS other_phones
FROM ({PHONE_HISTORY})
WHERE valid_to IS NULL
GROUP BY customer_id
"""

PROFILE_COUNTRY_CONFLICTS = f"""
SELECT customer_id, phone_e164, is_primary, status, country_code,
    list_sort(list(DISTINCT country)) AS profile_countries
FROM ({PHONE_HISTORY})
JOIN (SELECT customer_id, upper({trimmed("country_code")}) AS country FROM customer_master)
    USING (customer_id)
WHERE valid_to IS NULL AND country IS NOT NULL
GROUP BY customer_id, phone_e164, is_primary, status, country_code
HAVING bool_and(country <> country_code)
"""

PHONE_TRACE = f"""
SELECT customer_id, normalized_phone,
    first(source_system ORDER BY ingestion_ts, record_id) AS first_source,
    first(run_id ORDER BY ingestion_ts, record_id) AS first_run_id,
    min(ingestion_ts) AS first_seen_ts, max(ingestion_ts) AS last_seen_ts,
    count(*) AS records, count(*) FILTER (NOT is_valid) AS invalid_records,
    last(invalid_reason ORDER BY ingestion_ts, record_id) FILTER (NOT is_valid)
        AS last_invalid_reason,
    min(run_id) FILTER (is_valid AND run_id IN ({_PUBLISHED_RUNS})) AS published_run_id
FROM ({SILVER_BUILD})
WHERE customer_id IS NOT NULL AND normalized_phone IS NOT NULL
GROUP BY customer_id, normalized_phone
"""

RUN_PHONE_CHANGES = f"""
WITH candidates AS ({GOLD_CANDIDATES}),
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM phone_raw)
), earlier AS (
    SELECT runs.*, customer_id, phone_e164, status AS old_status
    FROM runs JOIN candidates ON candidates.run_id = previous_run_id
), later AS (
    SELECT runs.*, customer_id, phone_e164, status AS new_status
    FROM runs JOIN candidates USING (run_id)
    WHERE previous_run_id IS NOT NULL
)
SELECT run_id, customer_id, phone_e164, previous_run_id,
    CASE
        WHEN old_status IS NULL THEN 'added'
        WHEN new_status IS NULL THEN 'removed'
        ELSE 'status_changed'
    END AS change,
    old_status, new_status
FROM earlier FULL JOIN later USING (run_id, previous_run_id, customer_id, phone_e164)
WHERE old_status IS DISTINCT FROM new_status
"""

CUSTOMERS_WITHOUT_PHONE = f"""
SELECT run_id, customer_id,
    CASE WHEN NOT usable THEN 'only_suspect' WHEN seen THEN 'only_invalid' ELSE 'no_record' END
        AS cause
FROM (
    FROM (SELECT DISTINCT run_id FROM phone_raw), (SELECT DISTINCT customer_id FROM customer_master)
)
LEFT JOIN (
    SELECT run_id, customer_id, bool_or(status = 'valid') AS usable
    FROM ({GOLD_CANDIDATES}) GROUP BY ALL
) USING (run_id, customer_id)
LEFT JOIN (SELECT DISTINCT run_id, customer_id, true AS seen FROM ({SILVER_BUILD}))
    USING (run_id, customer_id)
WHERE usable IS NOT TRUE
"""

PHONE_HOUSEHOLDS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, normalized_phone FROM ({SILVER_BUILD}) WHERE is_valid
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY normalized_phone) AS b
    FROM holders WHERE normalized_phone NOT IN ({WHITELIST})
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM holders
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS household_id,
    count(*) OVER (PARTITION BY min(origin)) AS household_size
FROM reached
GROUP BY customer_id
"""
