"""Tests for streaks against hand-computed results, and for jobs that store balances and streaks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from quilate.core.scratch import materialize
from quilate.errors import ConfigurationError
from quilate.functions.amounts import LevelScale
from quilate.operators import balances, streaks
from quilate.operators.portfolio import balance_quantiles
from quilate.plans.month_close import MonthlyStreaks
from quilate.plans.streak_jobs import StreakStore
from quilate.queries import balances_sql
from quilate.queries.balances import approx_balance_quantiles
from quilate.sources.tables import (
    RAW_BALANCES_SCHEMA,
    RAW_WITHDRAWALS_SCHEMA,
    read_table,
)
from tests.support import to_multiset, run_sql, table, collect_tuples

# Each customer's balances as (month of 2024, amount), in input order.
HISTORIES = {
    "tie": [(6, 4e5), (7, 4e5), (8, 4e5), (9, 2e6), (10, 2e6), (11, 2e6)],
    "longest": [(5, 4e6), (6, 4e6), (7, 4e6), (8, 4e6), (9, 4e5), (10, 4e5), (11, 4e5)],
    "gap": [(6, 6e6), (7, 6e6), (8, 100.0), (11, 6e6)],
    "tail": [(7, 6e6)],
    "bounds": [(8, 299_999.0), (9, 3e5), (10, 999_999.0), (11, 3e5)],
    "corrected": [(9, 4e5), (10, 6e6), (11, 4e5), (10, 4e5), (10, None)],
    "exit": [(month, 2e6) for month in range(5, 12)],
    "exit undone": [(9, 4e5), (10, 4e5), (11, 4e5)],
    "exit early": [(9, 4e5), (10, 4e5), (11, 4e5)],
    "cutoff": [(10, 6e6), (11, 6e6), (12, 6e6)],
}
WITHDRAWALS = [
    ("exit", "2024-08-31"),
    ("exit undone", "2024-09-01"),
    ("exit undone", " "),
    ("exit early", "20/09/2024"),
    ("no balance", "2024-06-01"),
]
EXPECTED_MID_DECEMBER = [
    ("tie", 3, date(2024, 11, 30), "N2"),
    ("longest", 4, date(2024, 8, 31), "N3"),
    ("gap", 3, date(2024, 10, 31), "N0"),
    ("tail", 4, date(2024, 11, 30), "N0"),
    ("bounds", 3, date(2024, 11, 30), "N1"),
    ("corrected", 3, date(2024, 11, 30), "N1"),
    ("exit", 3, date(2024, 7, 31), "N2"),
    ("exit undone", 3, date(2024, 11, 30), "N1"),
]


def create_raw_balances_df(spark, histories):
    rows = [
        (c, f"2024-{m}-15", amount)
        for c, months in histories.items()
        for m, amount in months
    ]
    return table(
        spark, RAW_BALANCES_SCHEMA, [(row_no, *row) for row_no, row in enumerate(rows)]
    )


def clean_and_deduplicate(raw_balances_df, raw_withdrawals_df):
    return (
        balances.get_latest_balances(balances.clean_balances(raw_balances_df)),
        balances.get_latest_withdrawals(balances.clean_withdrawals(raw_withdrawals_df)),
    )


@pytest.fixture
def typed_tables(spark):
    withdrawals_df = table(
        spark, RAW_WITHDRAWALS_SCHEMA, [(n, *row) for n, row in enumerate(WITHDRAWALS)]
    )
    return clean_and_deduplicate(
        create_raw_balances_df(spark, HISTORIES), withdrawals_df
    )


def test_longest_streaks_match_hand_computed_results(typed_tables):
    assert to_multiset(
        streaks.longest_streaks(*typed_tables, "2024-12-15", 3)
    ) == to_multiset(EXPECTED_MID_DECEMBER)


def test_month_is_included_when_as_of_date_is_month_end(typed_tables):
    result = collect_tuples(streaks.longest_streaks(*typed_tables, "2024-12-31", 3))
    assert ("cutoff", 3, date(2024, 12, 31), "N4") in result


def test_level_scale_and_min_streak_length_are_configurable(typed_tables):
    binary_scale = LevelScale(labels=("clear", "owing"), bounds=(1,))
    result_df = streaks.longest_streaks(*typed_tables, "2024-12-15", 7, binary_scale)
    assert collect_tuples(result_df) == [("longest", 7, date(2024, 11, 30), "owing")]


def test_mistyped_year_produces_single_gap_span(spark):
    balances_df = table(
        spark,
        balances.BALANCES_SCHEMA,
        [("a", date(1, 1, 31), 5), ("b", date(1, 1, 31), 5)],
    )
    withdrawals_df = table(spark, balances.WITHDRAWALS_SCHEMA, [("b", date.min)])
    assert streaks.level_spans(balances_df, withdrawals_df, "2024-12-31").count() == 2
    result_df = streaks.longest_streaks(balances_df, withdrawals_df, "2024-12-31", 3)
    assert collect_tuples(result_df) == [("a", 2024 * 12, date(2024, 12, 31), "N0")]


def test_load_overwrites_table_and_reports_skipped_rows(spark, tmp_path, caplog):
    store = StreakStore(spark, str(tmp_path))
    store.load_balances(create_raw_balances_df(spark, HISTORIES))
    loaded_df = store.load_balances(
        create_raw_balances_df(spark, {"a": [(1, 5.0), (13, 5.0)], " ": [(1, 5.0)]})
    )
    assert collect_tuples(loaded_df) == [("a", date(2024, 1, 31), 5)]
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_balances/version=2")
    assert to_multiset(skipped_df) == to_multiset([(1, "bad_date"), (2, "missing_id")])
    assert "2 skipped balances are listed" in caplog.text


def test_upsert_balances_is_idempotent(spark, tmp_path):
    store = StreakStore(spark, str(tmp_path))
    updates = {"a": [(2, 2.0), (3, 9.0), (4, 4.0)]}
    store.load_balances(
        create_raw_balances_df(spark, {"a": [(1, 1.0), (2, 2.0), (3, 3.0)]})
    )
    first_upsert_df = store.upsert_balances(create_raw_balances_df(spark, updates))
    outcomes = [row.outcome for row in first_upsert_df.orderBy("corte_mes").collect()]
    assert outcomes == ["kept", "unchanged", "replaced", "inserted"]
    store.upsert_balances(create_raw_balances_df(spark, updates))
    assert to_multiset(store.balances.read().select("saldo")) == to_multiset(
        [(1,), (2,), (9,), (4,)]
    )


def test_incremental_month_close_matches_full_recompute(spark, awkward_dir, tmp_path):
    balances_df, withdrawals_df = (
        read_table(spark, awkward_dir, name) for name in ("historia", "retiros")
    )
    arrival_dates_df = balances.clean_balances(balances_df).selectExpr(
        "row_no", "if(row_no % 97 = 0, '2025', coalesce(string(corte_mes), '')) AS due"
    )
    balances_df = materialize(balances_df.join(arrival_dates_df, "row_no"))
    withdrawals_df = withdrawals_df.selectExpr(
        "*", "if(row_no % 5 = 0, '2024-09', '') AS due"
    )
    monthly_streaks = MonthlyStreaks(spark, str(tmp_path))
    is_processed = lit(False)
    for as_of in ("2024-03-31", "2024-05-15", "2024-10-31", "2025-01-15"):
        has_arrived = col("due") <= as_of
        batch = balances_df.filter(has_arrived & ~is_processed), withdrawals_df.filter(
            has_arrived & ~is_processed
        )
        monthly_streaks.close(*batch, as_of, 3)
        expected_df = streaks.longest_streaks(
            *clean_and_deduplicate(
                balances_df.filter(has_arrived), withdrawals_df.filter(has_arrived)
            ),
            as_of,
            3,
        )
        assert to_multiset(monthly_streaks.read()) == to_multiset(expected_df)
        is_processed = has_arrived
    assert monthly_streaks.close(*batch, as_of, 3).isEmpty()
    with pytest.raises(ConfigurationError):
        monthly_streaks.close(*batch, "2024-12-30", 3)


def test_backfill_overwrites_only_requested_dates(spark, typed_tables, tmp_path):
    store = StreakStore(spark, str(tmp_path))
    store.backfill(*typed_tables, ["2024-07-31", "2024-08-31", "2024-12-15"], 3)
    stored_df = store.backfill(*typed_tables, ["2024-07-31", "2024-08-31"], 4)
    august_row = (date(2024, 8, 31), "longest", 4, date(2024, 8, 31), "N3")
    assert to_multiset(stored_df) == to_multiset(
        [august_row, *((date(2024, 12, 15), *row) for row in EXPECTED_MID_DECEMBER)]
    )


def assert_close_in_rank(estimates, exact_balances):
    amounts_by_month = defaultdict(list)
    for _, month, amount in sorted(exact_balances, key=lambda row: row[2]):
        amounts_by_month[month].append(amount)
    assert sorted(row[:2] for row in estimates) == sorted(
        (m, len(a)) for m, a in amounts_by_month.items()
    )
    for month, count, *quantiles in estimates:
        for fraction, value in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            amounts = amounts_by_month[month]
            ranks = range(bisect_left(amounts, value), bisect_right(amounts, value))
            assert any(
                abs(rank + 1 - fraction * count) <= 1 + count / 100 for rank in ranks
            )


def test_approx_quantiles_are_within_rank_tolerance(spark, sample_dir):
    exact_balances = collect_tuples(run_sql(balances_sql.BALANCES_LOAD, sample_dir))
    assert_close_in_rank(
        collect_tuples(approx_balance_quantiles(spark, sample_dir)), exact_balances
    )


def test_quantiles_preserve_input_values_beyond_double_precision(spark):
    rows = [(f"c{n}", date(2024, 1, 31), 2**62 + 2 * n + 1) for n in range(5)]
    rows += [("a", date(2024, 2, 29), 2**63 - 1), ("b", date(2024, 2, 29), 0)]
    assert_close_in_rank(
        collect_tuples(balance_quantiles(table(spark, balances.BALANCES_SCHEMA, rows))),
        rows,
    )
