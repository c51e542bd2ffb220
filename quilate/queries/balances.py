"""Queries that read workbooks and clean and load balances and withdrawals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quilate.core.scratch import materialize, scratch_path
from quilate.operators import balances, portfolio, sheets
from quilate.plans.streak_jobs import StreakStore
from quilate.sources.tables import read_table
from quilate.sources.workbooks import scan_sheets


def load_typed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Clean and deduplicate the raw rows into typed balance and withdrawal tables."""
    raw_balances, raw_withdrawals = (
        read_table(spark, data_dir, name) for name in ("historia", "retiros")
    )
    return (
        balances.get_latest_balances(balances.clean_balances(raw_balances)),
        balances.get_latest_withdrawals(balances.clean_withdrawals(raw_withdrawals)),
    )


def create_scratch_store(spark: SparkSession) -> StreakStore:
    """Create an empty store for one query's tables and reports."""
    return StreakStore(spark, scratch_path(spark, "streaks"))


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed cells from the balance and withdrawal sheets of every readable workbook."""
    return sheets.list_cells(
        scan_sheets(read_table(spark, data_dir, "workbooks"), sheets.SHEETS)
    )


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook has both sheets with the expected headers."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return sheets.check_headers(scan_sheets(workbooks, sheets.SHEETS))


def workbook_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, skipped and negative rows per sheet of accepted workbooks, even if empty."""
    workbooks = read_table(spark, data_dir, "workbooks")
    sheet_rows = materialize(scan_sheets(workbooks, sheets.SHEETS), "sheets")
    header_checks = sheets.check_headers(sheet_rows)
    counts = balances.load_stats(
        *sheets.clean_sheets(sheet_rows, header_checks), per=["path"]
    )
    accepted = header_checks.filter("accepted").select("path", "sheet")
    return accepted.join(counts, ["path", "sheet"], "left").fillna(0)


def balance_rows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw balance row, adding a reject reason to invalid rows."""
    return balances.clean_balances(read_table(spark, data_dir, "historia"))


def balances_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed balance table and read it back."""
    return create_scratch_store(spark).load_balances(
        read_table(spark, data_dir, "historia")
    )


def withdrawals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed withdrawal table and read it back."""
    return create_scratch_store(spark).load_withdrawals(
        read_table(spark, data_dir, "retiros")
    )


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, skipped and stored for each sheet."""
    return balances.load_stats(
        balances.clean_balances(read_table(spark, data_dir, "historia")),
        balances.clean_withdrawals(read_table(spark, data_dir, "retiros")),
    )


def balances_upsert(
    spark: SparkSession, data_dir: str, delivered_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Seed the table with rows loaded before ``delivered_from``, then upsert the newer rows."""
    raw_balances = read_table(spark, data_dir, "historia")
    store = create_scratch_store(spark)
    is_new = col("loaded_on") >= delivered_from
    store.load_balances(raw_balances.filter(~is_new))
    return store.upsert_balances(raw_balances.filter(is_new))


def withdrawal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the balances still reported after each customer's withdrawal."""
    return balances.reconcile_withdrawals(*load_typed_tables(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly balance percentiles to check that the level bounds still fit the data."""
    cleaned = balance_rows_clean(spark, data_dir)
    return portfolio.balance_quantiles(balances.get_latest_balances(cleaned))
