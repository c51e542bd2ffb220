"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quilate.queries import (
    balances,
    balances_sql,
    gold,
    gold_sql,
    inputs_sql,
    monitoring,
    monitoring_sql,
    pages,
    pages_sql,
    phones,
    phones_sql,
    quality,
    quality_sql,
    streaks,
    streaks_sql,
    streams,
    streams_sql,
)
from tests.support import (
    NO_BROADCAST_CONF,
    NON_UTC_CONF,
    to_multiset,
    run_sql,
    session_settings,
)

SQL_BY_QUERY = {
    balances.balance_rows_clean: balances_sql.BALANCE_ROWS_CLEAN,
    balances.balances_load: balances_sql.BALANCES_LOAD,
    balances.withdrawals_load: balances_sql.WITHDRAWALS_LOAD,
    balances.load_stats: balances_sql.LOAD_STATS,
    balances.balances_upsert: balances_sql.BALANCES_UPSERT,
    balances.withdrawal_reconciliation: balances_sql.WITHDRAWAL_RECONCILIATION,
    streaks.longest_streaks: streaks_sql.LONGEST_STREAKS,
    streaks.customer_active_range: streaks_sql.CUSTOMER_ACTIVE_RANGE,
    streaks.level_timeline: streaks_sql.LEVEL_TIMELINE,
    streaks.all_streaks: streaks_sql.ALL_STREAKS,
    streaks.streaks_backfill: streaks_sql.STREAKS_BACKFILL,
    streaks.streaks_month_close: streaks_sql.STREAKS_MONTH_CLOSE,
    streaks.level_mix_by_month: streaks_sql.LEVEL_MIX_BY_MONTH,
    streaks.level_transitions: streaks_sql.LEVEL_TRANSITIONS,
    streaks.high_debt_contact_list: streaks_sql.HIGH_DEBT_CONTACT_LIST,
    pages.html_find_files: pages_sql.HTML_FIND_FILES,
    pages.html_decode: pages_sql.HTML_DECODE,
    pages.html_output_paths: pages_sql.HTML_OUTPUT_PATHS,
    pages.asset_data_uris: pages_sql.ASSET_DATA_URIS,
    phones.trusted_phones_build: phones_sql.TRUSTED_PHONES_BUILD,
    phones.bronze_ingest: phones_sql.BRONZE_INGEST,
    phones.silver_build: inputs_sql.SILVER_BUILD,
    phones.silver_reprocess: phones_sql.SILVER_REPROCESS,
    phones.phone_country_type: phones_sql.PHONE_COUNTRY_TYPE,
    phones.shared_phones: phones_sql.SHARED_PHONES,
    phones.phone_status: phones_sql.PHONE_STATUS,
    phones.gold_candidates: inputs_sql.GOLD_CANDIDATES,
    phones.phone_history: phones_sql.PHONE_HISTORY,
    phones.primary_phones: phones_sql.PRIMARY_PHONES,
    phones.profile_country_conflicts: phones_sql.PROFILE_COUNTRY_CONFLICTS,
    phones.gold_rollback: phones_sql.GOLD_ROLLBACK,
    phones.phone_trace: phones_sql.PHONE_TRACE,
    phones.run_phone_changes: phones_sql.RUN_PHONE_CHANGES,
    phones.customers_without_phone: phones_sql.CUSTOMERS_WITHOUT_PHONE,
    phones.phone_households: phones_sql.PHONE_HOUSEHOLDS,
    gold.contract_validate: gold_sql.CONTRACT_VALIDATE,
    gold.contract_quarantine: gold_sql.CONTRACT_QUARANTINE,
    gold.contract_key_violations: gold_sql.CONTRACT_KEY_VIOLATIONS,
    gold.pii_masked_export: gold_sql.PII_MASKED_EXPORT,
    gold.phone_as_of: gold_sql.PHONE_AS_OF,
    gold.history_interval_audit: gold_sql.HISTORY_INTERVAL_AUDIT,
    gold.gold_run_kpis: gold_sql.GOLD_RUN_KPIS,
    gold.gold_merge: gold_sql.GOLD_MERGE,
    gold.gold_monthly_snapshots: gold_sql.GOLD_MONTHLY_SNAPSHOTS,
    gold.retention_apply: gold_sql.RETENTION_APPLY,
    gold.customer_phone_lookup: gold_sql.CUSTOMER_PHONE_LOOKUP,
    gold.gold_country_backfill: gold_sql.GOLD_COUNTRY_BACKFILL,
    quality.dq_metrics_calculate: quality_sql.DQ_METRICS_CALCULATE,
    quality.dq_run_report: quality_sql.DQ_RUN_REPORT,
    quality.publication_gate: quality_sql.PUBLICATION_GATE,
    quality.release_gate: quality_sql.RELEASE_GATE,
    quality.run_lineage: quality_sql.RUN_LINEAGE,
    quality.valid_rate_by_source: quality_sql.VALID_RATE_BY_SOURCE,
    quality.invalid_reason_share: quality_sql.INVALID_REASON_SHARE,
    quality.duplicate_rates: quality_sql.DUPLICATE_RATES,
    quality.run_counters: quality_sql.RUN_COUNTERS,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.gold_publication_lag: quality_sql.GOLD_PUBLICATION_LAG,
    monitoring.threshold_verdicts: monitoring_sql.THRESHOLD_VERDICTS,
    monitoring.dq_check_alerts: monitoring_sql.DQ_CHECK_ALERTS,
    monitoring.run_failure_alerts: monitoring_sql.RUN_FAILURE_ALERTS,
    monitoring.kpi_trend_30d: monitoring_sql.KPI_TREND_30D,
    monitoring.daily_traffic_light: monitoring_sql.DAILY_TRAFFIC_LIGHT,
    monitoring.valid_rate_vs_week: monitoring_sql.VALID_RATE_VS_WEEK,
    monitoring.monthly_slo: monitoring_sql.MONTHLY_SLO,
    monitoring.run_health: monitoring_sql.RUN_HEALTH,
    monitoring.lineage_impact: monitoring_sql.LINEAGE_IMPACT,
    monitoring.contract_lineage_check: monitoring_sql.CONTRACT_LINEAGE_CHECK,
    monitoring.staleness_alerts: monitoring_sql.STALENESS_ALERTS,
    streams.stream_longest_streaks: streaks_sql.LONGEST_STREAKS,
    streams.phone_stream_ingest: inputs_sql.SILVER_BUILD,
    streams.stream_trusted_phones: phones_sql.TRUSTED_PHONES_BUILD,
    streams.stream_quality_windows: streams_sql.HOURLY_QUALITY,
    streams.stream_shared_phones: streams_sql.NUMBERS_SHARED_SINCE,
    streams.stream_current_phones: streams_sql.CURRENT_PHONES,
}

_SETTINGS = {"sample_dir": {}, "awkward_dir": NO_BROADCAST_CONF | NON_UTC_CONF}


@pytest.fixture(scope="module", params=_SETTINGS)
def running(request, spark):
    """Run the selected queries on one dataset concurrently, as no single query uses all cores."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]

    def run_spark_and_duckdb(query):
        return query(spark, data_dir).toArrow(), run_sql(SQL_BY_QUERY[query], data_dir)

    with session_settings(spark, _SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        queries = [case["query"] for case in cases if case["running"] == request.param]
        yield {query: pool.submit(run_spark_and_duckdb, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(running, query):
    result, expected = running[query].result()
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    assert to_multiset(result) == to_multiset(expected)
