"""Incrementally update longest streaks as new, late and corrected monthly balances arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilate.core.scratch import materialize
from quilate.functions.amounts import STANDARD_LEVELS, LevelScale
from quilate.functions.dates import as_date
from quilate.operators.balances import (
    CUSTOMER,
    NUMBERED_BALANCES_SCHEMA,
    clean_balances,
    numbered_balances,
)
from quilate.operators.streaks import STREAKS_SCHEMA, longest_streaks
from quilate.streaming.jobs import StreamingJob
from quilate.streaming.tables import UpsertTable, make_latest_batch_resolver


class StreakStream(StreamingJob):
    """Upserts each batch's balances, then recomputes streaks for the affected customers only."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        withdrawals: DataFrame,
        as_of: date | str,
        min_months: int,
        scale: LevelScale = STANDARD_LEVELS,
    ) -> None:
        super().__init__(spark, root)
        self._withdrawals = withdrawals
        self._as_of = as_date(as_of)
        self._min_months, self._scale = min_months, scale
        self.balances = UpsertTable(
            spark,
            f"{root}/balances",
            NUMBERED_BALANCES_SCHEMA,
            numbered_balances,
            lookup_key=CUSTOMER,
        )
        self._streaks = UpsertTable(
            spark,
            f"{root}/streaks",
            STREAKS_SCHEMA,
            make_latest_batch_resolver(CUSTOMER),
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = clean_balances(batch_df).filter("reject_reason IS NULL")
        updates_df = materialize(numbered_balances(valid_df), "balances")
        self.balances.upsert(updates_df, batch_id)
        affected_customers_df = updates_df.select(CUSTOMER).distinct()
        history_df = self.balances.read(affected_customers_df)
        streaks_df = longest_streaks(
            history_df, self._withdrawals, self._as_of, self._min_months, self._scale
        )
        # Customers who no longer qualify get a tombstone (a row of nulls) for their old streak.
        self._streaks.upsert(
            affected_customers_df.join(streaks_df, CUSTOMER, "left"), batch_id
        )

    def result(self) -> DataFrame:
        return self._streaks.read().filter("racha IS NOT NULL")
