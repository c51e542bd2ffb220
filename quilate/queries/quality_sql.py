"""DuckDB SQL equivalents of the queries in :mod:`quilate.queries.quality`."""

from quilate.queries.common_sql import (
    severity_level_sql,
    rounded_rate,
    state_name_sql,
    trimmed,
)
from quilate.queries.inputs_sql import GOLD_CANDIDATES, SILVER_BUILD

_VALID_RATE = rounded_rate("count(*) FILTER (is_valid)", "count(*)")
_INVALID_RATE = rounded_rate("count(invalid_reason)", "count(*)")
_LEVELS = {
    name: severity_level_sql(f"'{name}'", name)
    for name in ("duplicates_rate", "freshness_hours", "missing_rate", "valid_rate")
}
_VERDICT = state_name_sql(f"greatest({', '.join(_LEVELS.values())})")

_RUN_METRICS = rf"""
WITH silver AS ({SILVER_BUILD}),
of_silver AS (
    SELECT run_id, count(*) AS total_records, count(*) FILTER (is_valid) AS valid_count,
        count(invalid_reason) AS invalid_count,
        count(*) FILTER (invalid_reason = 'missing_phone') AS missing_phones,
        count(*) FILTER (invalid_reason = 'bad_format') AS format_errors,
        count(*) FILTER (is_valid AND nth = 2) AS duplicate_pairs,
        {_VALID_RATE} AS valid_rate, {_INVALID_RATE} AS invalid_rate,
        CASE WHEN regexp_full_match(run_id, '\d{{8}}_\d{{4}}')
            THEN to_timestamp(epoch(try_strptime(run_id, '%Y%m%d_%H%M'))) END AS run_ts
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY run_id, is_valid, customer_id, normalized_phone) AS nth
        FROM silver
    )
    GROUP BY run_id
), of_gold AS (
    SELECT run_id, count(*) AS candidates, count(*) FILTER (status = 'valid') AS trusted,
        count(DISTINCT customer_id) FILTER (
            status = 'valid' AND customer_id IN (SELECT customer_id FROM customer_master)
        ) AS covered,
        max(ingestion_ts) AS newest_ts
    FROM ({GOLD_CANDIDATES})
    GROUP BY run_id
)
SELECT of_silver.*, coalesce(candidates, 0) AS candidates, coalesce(trusted, 0) AS trusted,
    {rounded_rate("valid_count - candidates", "valid_count")} AS duplicates_rate,
    {rounded_rate("trusted", "candidates")} AS gold_valid_rate,
    {rounded_rate("customers - coalesce(covered, 0)", "customers")} AS missing_rate,
    {rounded_rate("epoch_us(run_ts) - epoch_us(newest_ts)", "3600000000")} AS freshness_hours
FROM of_silver LEFT JOIN of_gold USING (run_id),
    (SELECT count(DISTINCT customer_id) AS customers FROM customer_master)
"""

INVALID_REASON_SHARE = f"""
WITH by_source AS (
    SELECT run_id, invalid_reason, source_system, count(*) AS n
    FROM ({SILVER_BUILD}) WHERE NOT is_valid GROUP BY ALL
), by_reason AS (
    SELECT run_id, invalid_reason, sum(n)::BIGINT AS records,
        sum(sum(n)) OVER (PARTITION BY run_id) AS invalid_records,
        first(source_system ORDER BY n DESC, source_system) AS top_source
    FROM by_source GROUP BY run_id, invalid_reason
)
SELECT run_id, invalid_reason,
    row_number() OVER (PARTITION BY run_id ORDER BY records DESC, invalid_reason)::INT
        AS reason_rank,
    records, {rounded_rate("records", "invalid_records")} AS share, top_source
FROM by_reason
QUALIFY reason_rank <= 10
"""

DQ_METRICS_CALCULATE = f"""
WITH runs AS ({_RUN_METRICS}),
metrics (run_id, layer, metric_name, metric_value, source_system, notes) AS (
    SELECT run_id, 'silver', 'valid_rate', {_VALID_RATE}, source_system, NULL
    FROM ({SILVER_BUILD}) GROUP BY run_id, ROLLUP (source_system)
    UNION ALL
    SELECT run_id, 'silver', 'top_invalid_reason_' || reason_rank, records, NULL, invalid_reason
    FROM ({INVALID_REASON_SHARE}) WHERE reason_rank <= 5
    UNION ALL SELECT run_id, 'silver', 'invalid_rate', invalid_rate, NULL, NULL FROM runs
    UNION ALL SELECT run_id, 'silver', 'duplicates_rate', duplicates_rate, NULL, NULL FROM runs
    UNION ALL SELECT run_id, 'gold', 'valid_rate', gold_valid_rate, NULL, NULL FROM runs
    UNION ALL SELECT run_id, 'gold', 'missing_rate', missing_rate, NULL, NULL FROM runs
    UNION ALL SELECT run_id, 'gold', 'freshness_hours', freshness_hours, NULL, NULL FROM runs
)
SELECT run_id, run_ts, layer, metric_name, metric_value, source_system, notes
FROM metrics JOIN runs USING (run_id)
"""

PUBLICATION_GATE = f"""
SELECT run_id, valid_rate, missing_rate, duplicates_rate, freshness_hours,
    {_VERDICT} AS verdict, verdict <> 'error' AS published
FROM ({_RUN_METRICS})
"""

RUN_LINEAGE = f"""
SELECT edges.*, run_id
FROM ({PUBLICATION_GATE}), (VALUES
    ('phone_raw', 'phone_valid', 'normalize and validate'),
    ('phone_valid', 'dq_metrics_phone', 'measure quality'),
    ('phone_valid', 'phone_trusted', 'deduplicate and keep history')
) edges (upstream_table, downstream_table, transformation_applied)
WHERE published OR downstream_table <> 'phone_trusted'
"""

RELEASE_GATE = f"""
SELECT run_id, valid_rate, missing_rate, duplicate_pairs,
    if(duplicate_pairs = 0, [], ['duplicate_pairs'])
        || if(missing_rate <= 0.05, [], ['missing_rate'])
        || if(valid_rate >= 0.98, [], ['valid_rate']) AS failed_checks,
    len(failed_checks) = 0 AS passed
FROM ({_RUN_METRICS})
"""


def _metrics_at_level_sql(level: int) -> str:
    return " || ".join(
        f"if({sql} = {level}, ['{name}'], [])" for name, sql in _LEVELS.items()
    )


DQ_RUN_REPORT = f"""
SELECT run_id, total_records, valid_count, invalid_count,
    valid_rate, missing_rate, duplicates_rate, freshness_hours,
    {_metrics_at_level_sql(1)} AS warning_metrics, {_metrics_at_level_sql(2)} AS error_metrics,
    coalesce(reasons, []) AS top_invalid_reasons, {_VERDICT} AS verdict
FROM ({_RUN_METRICS})
LEFT JOIN (
    SELECT run_id,
        list(struct_pack(reason := invalid_reason, records) ORDER BY reason_rank)[:5] AS reasons
    FROM ({INVALID_REASON_SHARE}) GROUP BY run_id
) USING (run_id)
"""

VALID_RATE_BY_SOURCE = f"""
SELECT run_id, source_system, count(*) AS records,
    {_VALID_RATE} AS valid_rate, {_INVALID_RATE} AS invalid_rate,
    {rounded_rate("count(*) - count(typed)", "count(*)")} AS null_phone_rate
FROM (SELECT *, {trimmed("phone")} AS typed FROM ({SILVER_BUILD}))
GROUP BY GROUPING SETS ((run_id, source_system), (run_id), (source_system))
"""

DUPLICATE_RATES = f"""
SELECT run_id, valid_records, valid_records - pairs AS surplus_records,
    {rounded_rate("valid_records - pairs", "valid_records")} AS duplicates_rate,
    phones, multi_customer_phones,
    {rounded_rate("multi_customer_phones", "phones")} AS global_duplicates_rate
FROM (
    SELECT run_id, count(*) FILTER (is_valid) AS valid_records,
        count(DISTINCT (customer_id, normalized_phone)) FILTER (is_valid) AS pairs,
        count(DISTINCT normalized_phone) FILTER (is_valid) AS phones,
        count(DISTINCT normalized_phone) FILTER (is_valid AND holders > 1) AS multi_customer_phones
    FROM (
        SELECT *, count(DISTINCT customer_id) OVER (
            PARTITION BY run_id, is_valid, normalized_phone) AS holders
        FROM ({SILVER_BUILD})
    )
    GROUP BY run_id
)
"""

RUN_COUNTERS = f"""
WITH runs AS ({_RUN_METRICS}),
layers AS (
    SELECT run_id, 'bronze' AS layer, count(*) AS total_records FROM phone_raw GROUP BY run_id
    UNION ALL BY NAME
    SELECT run_id, 'silver' AS layer, total_records, valid_count, invalid_count,
        duplicate_pairs, missing_phones, format_errors
    FROM runs
    UNION ALL BY NAME
    SELECT run_id, 'gold' AS layer, candidates AS total_records, trusted AS valid_count,
        candidates - trusted AS suspect_count
    FROM runs
)
SELECT run_id, layer, total_records, valid_count, invalid_count, suspect_count,
    duplicate_pairs, missing_phones, format_errors,
    total_records / nullif(lag(total_records) OVER (PARTITION BY layer ORDER BY run_id), 0)
        AS volume_ratio
FROM layers
"""

SOURCE_FRESHNESS = f"""
SELECT source_system, max(ingestion_ts) AS last_ingestion_ts,
    (epoch_us(TIMESTAMP '2024-12-15 08:00:00') - epoch_us(max(ingestion_ts))) / 3600000000
        AS freshness_hours,
    {state_name_sql(_LEVELS["freshness_hours"])} AS state, freshness_hours < 12 AS on_target
FROM phone_raw
GROUP BY ROLLUP (source_system)
"""

GOLD_PUBLICATION_LAG = f"""
WITH timed AS (
    FROM ({GOLD_CANDIDATES})
    JOIN (SELECT run_id, run_ts, {_VERDICT} <> 'error' AS published FROM ({_RUN_METRICS})) USING (run_id)
), waits AS (
    SELECT own.run_id, own.source_system,
        (epoch_us(min(later.run_ts)) - epoch_us(own.ingestion_ts)) / 3600e6 AS hours
    FROM timed own LEFT JOIN (FROM timed WHERE published) later
        ON later.customer_id = own.customer_id AND later.phone_e164 = own.phone_e164
        AND later.run_ts >= own.run_ts
    GROUP BY own.run_id, own.source_system, own.record_id, own.ingestion_ts
)
SELECT run_id, source_system, count(*) AS candidates, count(*) - count(hours) AS unpublished,
    count(*) FILTER (hours < 12) AS within_target, count(*) FILTER (hours < 24) AS within_slo,
    within_slo / count(*) AS slo_share, avg(hours) AS mean_lag_hours, max(hours) AS max_lag_hours
FROM waits GROUP BY run_id, source_system
"""
