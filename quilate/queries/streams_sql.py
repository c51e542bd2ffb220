"""DuckDB SQL batch equivalents of the final tables of :mod:`quilate.queries.streams`."""

from quilate.queries.common_sql import severity_level_sql, rounded_rate, state_name_sql
from quilate.queries.inputs_sql import CLASSIFIED_VALID_RECORDS, SILVER_BUILD, WHITELIST

HOURLY_QUALITY = f"""
SELECT to_timestamp(floor(epoch(ingestion_ts) / 3600) * 3600) AS window_start, source_system,
    count(*) AS records, count(*) FILTER (is_valid) AS valid_records,
    {rounded_rate("valid_records", "records")} AS valid_rate,
    {state_name_sql(severity_level_sql("'valid_rate'", "valid_rate"))} AS state
FROM ({SILVER_BUILD})
GROUP BY window_start, source_system
"""

NUMBERS_SHARED_SINCE = f"""
SELECT phone_e164, count(*) AS customers, list(since ORDER BY since)[4] AS shared_since
FROM (
    SELECT phone_e164, customer_id, min(ingestion_ts) AS since
    FROM ({CLASSIFIED_VALID_RECORDS}) GROUP BY ALL
)
WHERE phone_e164 NOT IN ({WHITELIST})
GROUP BY phone_e164
HAVING customers > 3
"""

CURRENT_PHONES = f"""
SELECT DISTINCT ON (customer_id, phone_type)
    customer_id, phone_type, phone_e164, record_id, source_system, ingestion_ts, run_id
FROM ({CLASSIFIED_VALID_RECORDS})
ORDER BY ingestion_ts DESC, record_id DESC
"""
