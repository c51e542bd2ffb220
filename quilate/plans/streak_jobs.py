"""Jobs that load balances and withdrawals and publish each customer's longest streak."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from quilate.core.parallel import run_concurrently
from quilate.core.scratch import materialize
from quilate.errors import MissingInputError
from quilate.functions.amounts import STANDARD_LEVELS, LevelScale
from quilate.functions.dates import as_date
from quilate.operators import balances, sheets, streaks
from quilate.operators.balances import CUSTOMER, ROW_POSITION
from quilate.sources.partitioned import PartitionedTable
from quilate.sources.sinks import read_with_matching_schema, write_version
from quilate.sources.versioned import VersionedTable
from quilate.sources.workbooks import scan_sheets

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class CsvExport:
    """A streak export's output folder, row count and first rows by customer ID."""

    folder: str
    total: int
    preview: list[Row]


@dataclass(frozen=True)
class WorkbookReport:
    """The results of processing uploaded workbooks."""

    streaks: DataFrame
    export: CsvExport
    load_stats: list[Row]
    rejected: DataFrame


class StreakStore:
    """Stores the streak jobs' tables and reports under one root folder."""

    def __init__(
        self, spark: SparkSession, root: str, scale: LevelScale = STANDARD_LEVELS
    ) -> None:
        self._spark = spark
        self._root = root
        self._scale = scale
        self.balances = VersionedTable(
            spark, f"{root}/balances", balances.BALANCES_SCHEMA
        )
        self.withdrawals = VersionedTable(
            spark, f"{root}/withdrawals", balances.WITHDRAWALS_SCHEMA
        )
        self.streaks = VersionedTable(spark, f"{root}/streaks", streaks.STREAKS_SCHEMA)
        self.streaks_by_date = PartitionedTable(
            spark,
            f"{root}/streaks_by_date",
            f"fecha_base date, {streaks.STREAKS_SCHEMA}",
            "fecha_base",
        )

    def load_balances(self, raw_df: DataFrame) -> DataFrame:
        """Replace the balance table and write rejected rows to ``skipped_balances``."""
        return self._store_balances(balances.clean_balances(raw_df), ROW_POSITION)

    def load_withdrawals(self, raw_df: DataFrame) -> DataFrame:
        """Replace the withdrawal table and write rejected rows to ``skipped_withdrawals``."""
        return self._store_withdrawals(balances.clean_withdrawals(raw_df), ROW_POSITION)

    def upsert_balances(self, raw_df: DataFrame) -> DataFrame:
        """Upsert a raw batch into the balance table and return every balance with its outcome."""
        updates = balances.get_latest_balances(balances.clean_balances(raw_df))
        existing = self.balances.read()
        updates = materialize(updates, "delivery")
        self.balances.publish(balances.upsert_balances(existing, updates))
        return balances.upsert_outcomes(existing, updates)

    def publish_streaks(
        self,
        balances_df: DataFrame,
        withdrawals_df: DataFrame,
        as_of: date | str,
        min_months: int,
    ) -> DataFrame:
        """Replace the streak table with the longest streaks as of the given date."""
        self.streaks.publish(
            streaks.longest_streaks(
                balances_df, withdrawals_df, as_of, min_months, self._scale
            )
        )
        return self.streaks.read()

    def export_csv(self) -> str:
        """Write the streaks as CSV, sorted by customer ID across files, and return the folder."""
        return write_version(
            self.streaks.read().orderBy(CUSTOMER), f"{self._root}/csv", "csv"
        )

    def export_with_preview(self) -> CsvExport:
        """Export the streaks and return the output folder, row count and preview rows."""
        streaks_df = self.streaks.read()
        preview_df = streaks_df.orderBy(CUSTOMER).limit(PREVIEW_ROWS)
        folder, total, preview = run_concurrently(
            self._spark, self.export_csv, streaks_df.count, preview_df.collect
        )
        log.info("wrote the streaks of %d customers to %s", total, folder)
        return CsvExport(folder, total, preview)

    def backfill(
        self,
        balances_df: DataFrame,
        withdrawals_df: DataFrame,
        dates: Iterable[date | str],
        min_months: int,
    ) -> DataFrame:
        """Write one partition of streaks per as-of date and return the full table."""
        as_of_dates = [as_date(day) for day in dates]
        streaks_df = streaks.longest_streaks_by_date(
            balances_df, withdrawals_df, as_of_dates, min_months, self._scale
        )
        self.streaks_by_date.replace(streaks_df, as_of_dates)
        return self.streaks_by_date.read()

    def process_workbooks(
        self, workbooks: DataFrame, as_of: date | str, min_months: int
    ) -> WorkbookReport:
        """Validate and load ``(path, content)`` workbooks, then publish and export the streaks.

        Workbooks that are unreadable or have the wrong sheets or headers are skipped and
        reported in ``rejected_sheets``.
        """
        as_of = as_date(as_of)
        if workbooks.isEmpty():
            raise MissingInputError("there is no workbook to read")
        sheet_rows = materialize(scan_sheets(workbooks, sheets.SHEETS), "sheets")
        invalid_sheets = (
            sheets.check_headers(sheet_rows).filter("verdict <> 'ok'").drop("accepted")
        )
        rejected = self._report(invalid_sheets, "rejected_sheets")
        cleaned_balances, cleaned_withdrawals = sheets.clean_sheets(
            sheet_rows, rejected
        )
        cleaned_balances = materialize(cleaned_balances, "balances")
        balances_df, withdrawals_df, load_stats = run_concurrently(
            self._spark,
            lambda: self._store_balances(cleaned_balances, sheets.SHEET_POSITION),
            lambda: self._store_withdrawals(cleaned_withdrawals, sheets.SHEET_POSITION),
            balances.load_stats(cleaned_balances, cleaned_withdrawals).collect,
        )
        for sheet_stats in load_stats:
            log.info("loaded %s", sheet_stats.asDict())
        streaks_df = self.publish_streaks(
            balances_df, withdrawals_df, as_of, min_months
        )
        return WorkbookReport(
            streaks_df, self.export_with_preview(), load_stats, rejected
        )

    def _store_balances(
        self, cleaned: DataFrame, position_columns: Sequence[str]
    ) -> DataFrame:
        run_concurrently(
            self._spark,
            lambda: self.balances.publish(
                balances.get_latest_balances(cleaned, position_columns)
            ),
            lambda: self._report(
                balances.get_rejected_rows(cleaned, position_columns),
                "skipped_balances",
            ),
        )
        return self.balances.read()

    def _store_withdrawals(
        self, cleaned: DataFrame, position_columns: Sequence[str]
    ) -> DataFrame:
        self.withdrawals.publish(
            balances.get_latest_withdrawals(cleaned, position_columns)
        )
        self._report(
            balances.get_rejected_rows(cleaned, position_columns), "skipped_withdrawals"
        )
        return self.withdrawals.read()

    def _report(self, errors_df: DataFrame, name: str) -> DataFrame:
        """Write validation errors to storage and log the path, as there may be too many to log."""
        folder = write_version(errors_df, f"{self._root}/{name}")
        report_df = read_with_matching_schema(errors_df, folder)
        if count := report_df.count():
            log.warning("%d %s are listed in %s", count, name.replace("_", " "), folder)
        return report_df
