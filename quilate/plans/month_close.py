"""Monthly close job: incrementally update the stored streaks with one new delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quilate.core.scratch import is_broadcastable, materialize, materialize_if_large
from quilate.errors import ConfigurationError
from quilate.functions.amounts import STANDARD_LEVELS, LevelScale
from quilate.functions.dates import last_closed_month, month_end
from quilate.operators import balances, streaks
from quilate.operators.balances import CUSTOMER, repartition_by_customer
from quilate.sources.versioned import VersionedTable

_ATTACHMENT_SCHEMAS = {
    "balances": balances.NUMBERED_BALANCES_SCHEMA,
    "withdrawals": f"row_no bigint, {balances.WITHDRAWALS_SCHEMA}, reject_reason string",
    "runs": f"{CUSTOMER} string, nivel string, since int, until int",
    "cutoff": "month int",
}


class MonthlyStreaks:
    """A streak table with one version per monthly close.

    Each version stores its cleaned input rows and every customer's best and last run. For most
    customers, a close only extends the last run with the new months. Historical balances are
    reprocessed only for customers with a correction to a closed month or a withdrawal update.
    """

    def __init__(
        self, spark: SparkSession, path: str, scale: LevelScale = STANDARD_LEVELS
    ) -> None:
        self._spark, self._scale = spark, scale
        self._table = VersionedTable(spark, path, streaks.STREAKS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the streaks as of the latest close."""
        return self._table.read()

    def close(
        self,
        raw_balances: DataFrame,
        raw_withdrawals: DataFrame,
        as_of: date | str,
        min_months: int,
    ) -> DataFrame:
        """Process the raw rows delivered since the last close and return the changed streaks.

        Redelivered rows don't affect the result, so a close is safe to rerun.
        """
        prev_cutoff = self._closed_month()
        cutoff = last_closed_month(as_of)
        if prev_cutoff is not None and cutoff < prev_cutoff:
            raise ConfigurationError(
                f"a later month than that of {as_of} is already closed"
            )
        valid_balances = balances.clean_balances(raw_balances).filter(
            "reject_reason IS NULL"
        )
        new_balances = materialize(
            balances.numbered_balances(valid_balances), "delivery"
        )
        new_withdrawals = balances.clean_withdrawals(raw_withdrawals)
        withdrawals = balances.get_latest_withdrawals(
            self._all("withdrawals").unionByName(new_withdrawals)
        )

        if prev_cutoff is None:
            runs = streaks.level_runs(
                streaks.level_spans(new_balances, withdrawals, as_of, self._scale)
            )
        else:
            retained_runs, pending = self._still_valid(
                new_balances, new_withdrawals, prev_cutoff
            )
            runs = streaks.extend_runs(
                retained_runs, prev_cutoff, pending, withdrawals, as_of, self._scale
            )
        runs = materialize(streaks.get_best_and_last_runs(runs), "runs")

        previous = self.read()
        cutoff_df = self._spark.range(1).select(lit(cutoff).alias("month"))
        self._table.publish(
            streaks.best_streaks(runs, min_months),
            attach={
                "balances": new_balances,
                "withdrawals": new_withdrawals,
                "runs": runs,
                "cutoff": cutoff_df,
            },
        )
        return streaks.diff_streaks(previous, self.read())

    def _still_valid(
        self, new_balances: DataFrame, new_withdrawals: DataFrame, prev_cutoff: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored runs that are still valid and the balances left to process."""
        in_closed_month = col("corte_mes") <= month_end(lit(prev_cutoff))
        revised_keys = (
            new_balances.filter(in_closed_month)
            .select(CUSTOMER)
            .union(new_withdrawals.select(CUSTOMER))
        )
        revised_keys = materialize_if_large(revised_keys.distinct(), "revised")
        history = self._all("balances").unionByName(new_balances)
        to_reprocess = _join_customers(
            history.filter(in_closed_month), revised_keys, "left_semi"
        )
        retained_runs = _join_customers(self._latest("runs"), revised_keys, "left_anti")
        # Materialize so that downstream steps are sized for this subset, not the full history.
        pending = history.filter(~in_closed_month).unionByName(to_reprocess)
        return retained_runs, materialize_if_large(pending, "months")

    def _closed_month(self) -> int | None:
        cutoff_row = self._latest("cutoff").first()
        return cutoff_row.month if cutoff_row else None

    def _all(self, name: str) -> DataFrame:
        return self._table.read_attached(
            name, _ATTACHMENT_SCHEMAS[name], self._table.versions()
        )

    def _latest(self, name: str) -> DataFrame:
        return self._table.read_attached(
            name, _ATTACHMENT_SCHEMAS[name], self._table.versions()[-1:]
        )


def _join_customers(df: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    if is_broadcastable(customers):
        return df.join(customers, CUSTOMER, how)
    return repartition_by_customer(df).join(
        repartition_by_customer(customers, sized_as=df), CUSTOMER, how
    )
