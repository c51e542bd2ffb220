"""Debt levels over time: timelines, streaks, portfolio reports and withdrawal risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quilate.core.scratch import scratch_path
from quilate.functions.dates import month_ends
from quilate.models.withdrawal_risk import withdrawal_risk
from quilate.operators import portfolio, streaks
from quilate.plans.month_close import MonthlyStreaks
from quilate.queries.balances import create_scratch_store, load_typed_tables
from quilate.queries.inputs import AS_OF, MIN_MONTHS
from quilate.queries.phones import primary_phones
from quilate.sources.tables import read_table


def _build_level_spans(
    spark: SparkSession, data_dir: str, as_of: date | str
) -> DataFrame:
    return streaks.level_spans(*load_typed_tables(spark, data_dir), as_of)


def longest_streaks(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = AS_OF,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Return each customer's longest streak at one debt level and export the result as CSV."""
    store = create_scratch_store(spark)
    streaks_df = store.publish_streaks(
        *load_typed_tables(spark, data_dir), as_of, min_months
    )
    store.export_csv()
    return streaks_df


def streaks_workbooks_to_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = AS_OF,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Run the streak pipeline end to end, from uploaded workbooks to the CSV export."""
    workbooks_df = read_table(spark, data_dir, "workbooks")
    return (
        create_scratch_store(spark)
        .process_workbooks(workbooks_df, as_of, min_months)
        .streaks
    )


def customer_active_range(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Return each customer's range of active months and the reason it ends."""
    return streaks.active_ranges(*load_typed_tables(spark, data_dir), as_of)


def level_timeline(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Return each customer's gap-filled monthly series of debt levels."""
    return streaks.level_timeline(_build_level_spans(spark, data_dir, as_of))


def all_streaks(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = AS_OF,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Return every streak of at least ``min_months`` months at one debt level."""
    runs_df = streaks.level_runs(_build_level_spans(spark, data_dir, as_of))
    return streaks.list_streaks(runs_df, as_of, min_months)


def streaks_backfill(
    spark: SparkSession,
    data_dir: str,
    year: int = AS_OF.year,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Backfill the longest streaks as of every month end of a year, partitioned by date."""
    dates = month_ends(date(year, 1, 1), date(year, 12, 31))
    return create_scratch_store(spark).backfill(
        *load_typed_tables(spark, data_dir), dates, min_months
    )


def streaks_month_close(
    spark: SparkSession,
    data_dir: str,
    stored_as_of: date = AS_OF,
    as_of: date | str = date(2025, 1, 15),
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Snapshot the streaks at ``stored_as_of`` and return the changes from the next month close."""
    raw_dfs = [read_table(spark, data_dir, name) for name in ("historia", "retiros")]
    in_snapshot = col("loaded_on") <= stored_as_of
    monthly_streaks = MonthlyStreaks(spark, scratch_path(spark, "streaks"))
    monthly_streaks.close(
        *(df.filter(in_snapshot) for df in raw_dfs), stored_as_of, min_months
    )
    return monthly_streaks.close(
        *(df.filter(~in_snapshot) for df in raw_dfs), as_of, min_months
    )


def level_mix_by_month(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Return the monthly distribution of active customers and their debt across levels."""
    return portfolio.level_mix(level_timeline(spark, data_dir, as_of))


def level_transitions(
    spark: SparkSession, data_dir: str, as_of: date | str = AS_OF
) -> DataFrame:
    """Return month-to-month level transitions, including unchanged levels and withdrawals."""
    return portfolio.level_transitions(
        _build_level_spans(spark, data_dir, as_of), as_of
    )


def high_debt_contact_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = AS_OF,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Return the customers in an ongoing high-debt streak, with their trusted primary phone."""
    streaks_df = all_streaks(spark, data_dir, as_of, min_months)
    return portfolio.contact_list(streaks_df, primary_phones(spark, data_dir))


def withdrawal_risk_model(
    spark: SparkSession, data_dir: str, as_of: date | str = date(2024, 6, 30)
) -> DataFrame:
    """Predict each active customer's risk of withdrawing within six months."""
    return withdrawal_risk(*load_typed_tables(spark, data_dir), as_of)
