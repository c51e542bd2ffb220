"""DuckDB SQL equivalents of the queries in :mod:`quilate.queries.monitoring`."""

from quilate.queries.common_sql import severity_level_sql, state_name_sql, utc_day

_READINGS = f"""
SELECT DISTINCT ON (run_id, layer, metric_name, source_system)
    run_id, layer, metric_name, source_system, run_ts, metric_value,
    {severity_level_sql("metric_name", "metric_value")} AS level, {utc_day("run_ts")} AS metric_date
FROM (
    SELECT * REPLACE (if(isnan(metric_value), NULL, metric_value) AS metric_value)
    FROM dq_metrics_history
)
WHERE metric_name IN ('valid_rate', 'missing_rate', 'duplicates_rate', 'freshness_hours')
ORDER BY run_ts DESC, metric_value DESC NULLS LAST
"""

THRESHOLD_VERDICTS = f"""
SELECT * EXCLUDE (level, metric_date), {state_name_sql("level")} AS state,
    {state_name_sql("max(level) FILTER (source_system IS NULL) OVER (PARTITION BY run_id)")} AS run_state
FROM ({_READINGS})
"""

DQ_CHECK_ALERTS = f"""
SELECT run_id, layer, source_system, metric_name AS metric, metric_value AS current_value,
    (CASE metric_name
        WHEN 'valid_rate' THEN [0.98, 0.95]
        WHEN 'missing_rate' THEN [0.03, 0.05]
        WHEN 'duplicates_rate' THEN [0.01, 0.02]
        WHEN 'freshness_hours' THEN [24, 48]
    END)[level]::DOUBLE AS threshold,
    {state_name_sql("level")} AS severity, if(level = 2, 'chat,email', 'chat') AS channels
FROM ({_READINGS})
WHERE level > 0
    AND run_id = (SELECT run_id FROM dq_metrics_history ORDER BY run_ts DESC, run_id DESC LIMIT 1)
"""

RUN_FAILURE_ALERTS = rf"""
SELECT run_id,
    CASE
        WHEN NOT succeeded AND metric_value < 0.95 THEN 'both'
        WHEN NOT succeeded THEN 'job_failed'
        ELSE 'low_valid_rate'
    END AS cause,
    metric_value AS valid_rate,
    if(error_message = '', '', array_to_string([
        CASE WHEN regexp_matches(piece, '\+\d')
            THEN rpad('+', length(piece)::INT - 4, '*') || piece[-4:] ELSE piece END
        FOR piece IN regexp_extract_all(error_message, '\+\d{{7,}}|\+|[^+]+')
    ], '')) AS error_message
FROM job_runs
LEFT JOIN (
    FROM ({_READINGS})
    WHERE metric_name = 'valid_rate' AND layer = 'silver' AND source_system IS NULL
) USING (run_id)
WHERE NOT succeeded OR metric_value < 0.95
"""

KPI_TREND_30D = f"""
SELECT metric_date, layer, metric_name, last(metric_value ORDER BY run_ts, run_id) AS last_value,
    min(metric_value) AS min_value, max(metric_value) AS max_value, count(*) AS readings
FROM ({_READINGS})
WHERE source_system IS NULL AND metric_value IS NOT NULL
    AND metric_date BETWEEN DATE '2024-11-16' AND DATE '2024-12-15'
GROUP BY ALL
"""

DAILY_TRAFFIC_LIGHT = f"""
SELECT DISTINCT ON (metric_date, layer, source_system)
    metric_date, layer, source_system, run_id, metric_value AS valid_rate,
    ['green', 'yellow', 'red'][1 + level] AS light
FROM ({_READINGS})
WHERE metric_name = 'valid_rate' AND metric_value IS NOT NULL
ORDER BY run_ts DESC, run_id DESC
"""

VALID_RATE_VS_WEEK = f"""
WITH daily AS ({DAILY_TRAFFIC_LIGHT})
SELECT d.metric_date, d.layer, d.source_system, d.valid_rate,
    count(w.valid_rate) AS week_days, avg(w.valid_rate) AS week_mean,
    d.valid_rate / nullif(avg(w.valid_rate), 0) AS week_ratio
FROM daily d
LEFT JOIN daily w ON w.layer = d.layer AND w.source_system IS NOT DISTINCT FROM d.source_system
    AND w.metric_date BETWEEN d.metric_date - 7 AND d.metric_date - 1
GROUP BY d.metric_date, d.layer, d.source_system, d.valid_rate
"""

MONTHLY_SLO = f"""
SELECT date_trunc('month', metric_date)::DATE AS month_start, count(rate) AS runs,
    avg(rate) AS mean_valid_rate, min(rate) AS min_valid_rate,
    count(*) FILTER (rate < 0.95) AS incidents, round(avg(rate), 10) >= 0.98 AS quality_met,
    count(*) FILTER (age >= 24) AS stale_readings, max(age) < 24 AS freshness_met
FROM (
    SELECT metric_date,
        if(metric_name = 'valid_rate' AND layer = 'silver', metric_value, NULL) AS rate,
        if(metric_name = 'freshness_hours', metric_value, NULL) AS age
    FROM ({_READINGS})
    WHERE source_system IS NULL
)
WHERE coalesce(rate, age) IS NOT NULL
GROUP BY month_start
"""

RUN_HEALTH = """
SELECT run_id,
    CASE WHEN ended_ts IS NULL THEN 'unfinished' WHEN succeeded THEN 'succeeded' ELSE 'failed' END
        AS state,
    if(ended_ts >= started_ts, (epoch_us(ended_ts) - epoch_us(started_ts)) / 60000000, NULL)
        AS duration_minutes,
    duration_minutes < 15 AS on_target, last_success_ts
FROM job_runs
ASOF LEFT JOIN (
    SELECT DISTINCT ended_ts AS last_success_ts
    FROM job_runs WHERE succeeded AND ended_ts IS NOT NULL
) ON started_ts > last_success_ts
"""

LINEAGE_IMPACT = """
WITH RECURSIVE links AS (
    SELECT 'downstream' AS direction, upstream_table AS source, downstream_table AS target
    FROM lineage_logs
    UNION
    SELECT 'upstream', downstream_table, upstream_table FROM lineage_logs
), search (direction, hops, frontier, seen) AS (
    SELECT DISTINCT direction, 0, ['phone_trusted'], ['phone_trusted'] FROM links
    UNION ALL
    SELECT direction, hops + 1, list(DISTINCT target), any_value(seen) || list(DISTINCT target)
    FROM search JOIN links USING (direction)
    WHERE list_contains(frontier, source) AND NOT list_contains(seen, target)
    GROUP BY direction, hops
)
SELECT direction, unnest(frontier) AS table_name, hops FROM search WHERE hops > 0
"""

STALENESS_ALERTS = """
WITH updates AS (
    SELECT *, TIMESTAMPTZ '2024-12-15 08:00:00+00' AS checked FROM (
        SELECT 'gold' AS layer, NULL AS source_system, ended_ts AS ts FROM job_runs WHERE succeeded
        UNION SELECT 'bronze', source_system, ingestion_ts FROM phone_raw
    ) WHERE ts <= checked
), silences AS (
    SELECT layer, source_system, ts AS silent_since,
        lead(ts) OVER (PARTITION BY layer, source_system ORDER BY ts) AS resumed_ts,
        (epoch_us(coalesce(resumed_ts, checked)) - epoch_us(ts)) / 3600e6 AS silent_hours
    FROM updates QUALIFY silent_hours > 24
    UNION ALL
    SELECT 'gold', NULL, NULL, NULL, NULL WHERE NOT EXISTS (FROM updates WHERE layer = 'gold')
)
SELECT *, if(silent_hours <= 48, 'warning', 'error') AS severity,
    if(silent_hours <= 48, 'chat', 'chat,email') AS channels
FROM silences
"""

CONTRACT_LINEAGE_CHECK = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT run_id, upstream_table AS up, downstream_table AS down FROM lineage_logs
), writers AS (
    SELECT run_id, count(*) AS longest FROM edges
    GROUP BY run_id HAVING bool_or(down = 'phone_trusted')
), paths(run_id, longest, table_name, hops, bypass) AS (
    SELECT run_id, longest, 'phone_trusted', 0, true FROM writers
    UNION
    SELECT run_id, longest, up, hops + 1, bypass AND down NOT IN ('phone_raw', 'phone_valid')
    FROM paths JOIN edges USING (run_id)
    WHERE down = table_name AND up <> 'phone_trusted' AND hops < longest
), findings AS (
    SELECT run_id, table_name, min(hops) AS hops, CASE
        WHEN min(hops) IS NULL THEN 'missing'
        WHEN table_name IN ('phone_raw', 'phone_valid') THEN 'confirmed'
        ELSE if(bool_or(bypass), 'undeclared', 'indirect')
    END AS finding
    FROM (
        FROM paths WHERE hops > 0
        UNION ALL BY NAME
        SELECT run_id, unnest(['phone_raw', 'phone_valid']) AS table_name FROM writers
    )
    GROUP BY run_id, table_name
)
SELECT *, bool_and(finding IN ('confirmed', 'indirect')) OVER (PARTITION BY run_id) AS run_conforms
FROM findings
"""
