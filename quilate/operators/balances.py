"""Clean and deduplicate raw balance and withdrawal rows into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    last_day,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from quilate.core.parallel import tasks_for_input
from quilate.core.rows import compute_once, latest_per_key
from quilate.functions.amounts import parse_amount
from quilate.functions.dates import parse_date
from quilate.functions.text import strip, strip_to_null

CUSTOMER = "identificacion"
BALANCES_SCHEMA = "identificacion string, corte_mes date, saldo bigint"
NUMBERED_BALANCES_SCHEMA = f"{BALANCES_SCHEMA}, row_no bigint"
WITHDRAWALS_SCHEMA = "identificacion string, fecha_retiro date"

# Columns that identify a raw row's position in the input; higher values are later rows.
ROW_POSITION = ("row_no",)

# A balance row takes about 12 bytes in Parquet, but about 100 in each sort buffer or hash table.
STORED_BYTES_PER_TASK = 4 << 20


def clean_balances(
    raw: DataFrame, order_cols: Sequence[str] = ROW_POSITION
) -> DataFrame:
    """Parse each row's ID, month and amount, setting ``reject_reason`` for the first invalid one.

    Dates are normalized to month end and negative amounts are clamped to zero. No rows are dropped.
    """
    parsed = compute_once(
        raw.withColumn("corte_mes", strip("corte_mes")),
        identificacion=strip_to_null(CUSTOMER),
        corte_mes=last_day(parse_date(col("corte_mes"))),
        saldo=parse_amount(col("saldo"), col("saldo_text")),
    )
    is_negative = col("saldo") < 0
    reject_reason = (
        when(isnull(CUSTOMER), "missing_id")
        .when(isnull("corte_mes"), "bad_date")
        .when(isnull("saldo"), "bad_amount")
    )
    return parsed.select(
        *order_cols,
        CUSTOMER,
        "corte_mes",
        when(is_negative, 0).otherwise(col("saldo")).alias("saldo"),
        coalesce(is_negative, lit(False)).alias("was_negative"),
        reject_reason.alias("reject_reason"),
    )


def clean_withdrawals(
    raw: DataFrame, order_cols: Sequence[str] = ROW_POSITION
) -> DataFrame:
    """Parse each row's ID and date. Only blank IDs are rejected; invalid dates become null."""
    stripped = raw.select(
        *order_cols,
        strip_to_null(CUSTOMER).alias(CUSTOMER),
        strip("fecha_retiro").alias("typed"),
    )
    return stripped.select(
        *order_cols,
        CUSTOMER,
        parse_date(col("typed")).alias("fecha_retiro"),
        when(isnull(CUSTOMER), "missing_id").alias("reject_reason"),
    )


def get_rejected_rows(
    cleaned: DataFrame, order_cols: Sequence[str] = ROW_POSITION
) -> DataFrame:
    """Return the input position and ``reject_reason`` of each rejected row."""
    return cleaned.filter("reject_reason IS NOT NULL").select(
        *order_cols, "reject_reason"
    )


def get_latest_balances(
    cleaned: DataFrame, order_cols: Sequence[str] = ROW_POSITION
) -> DataFrame:
    """Return the last accepted balance for each customer and month."""
    accepted = cleaned.filter("reject_reason IS NULL").withColumn(
        "row_no", _row_order(order_cols)
    )
    return numbered_balances(accepted).drop("row_no")


def numbered_balances(accepted: DataFrame) -> DataFrame:
    """Return the latest balance per customer and month, keeping ``row_no`` for later merges.

    Large inputs are deduplicated in two stages with bounded task sizes: first within each input
    split, so a hot customer or month doesn't overload one task, and then by customer. The second
    stage sorts rather than hashes, since the timeline needs the months in order anyway.
    """
    key_cols = [CUSTOMER, "corte_mes"]
    latest_aggs = [
        max_by("saldo", "row_no").alias("saldo"),
        F.max("row_no").alias("row_no"),
    ]
    if num_partitions := tasks_for_input(accepted, STORED_BYTES_PER_TASK):
        with_split = accepted.withColumn("split", spark_partition_id())
        split_key = [*key_cols, "split"]
        preaggregated = (
            with_split.repartition(num_partitions, *split_key)
            .groupBy(*split_key)
            .agg(*latest_aggs)
        )
        return latest_per_key(
            preaggregated.drop("split").repartition(num_partitions, CUSTOMER),
            key_cols,
            ["row_no"],
        )
    return accepted.groupBy(*key_cols).agg(*latest_aggs)


def repartition_by_customer(
    df: DataFrame, sized_as: DataFrame | None = None
) -> DataFrame:
    """Repartition by customer into bounded-size partitions for downstream joins and windows.

    Spark sizes shuffles by configuration and compressed bytes, regardless of in-memory size.
    When joining to a larger table, pass it as ``sized_as`` so both sides are co-partitioned.
    """
    num_partitions = tasks_for_input(
        df if sized_as is None else sized_as, STORED_BYTES_PER_TASK
    )
    return df.repartition(num_partitions, CUSTOMER) if num_partitions else df


def get_latest_withdrawals(
    cleaned: DataFrame, order_cols: Sequence[str] = ROW_POSITION
) -> DataFrame:
    """Return each customer's last accepted withdrawal; a null date overrides an earlier one."""
    last_date = max_by("fecha_retiro", _row_order(order_cols)).alias("fecha_retiro")
    return cleaned.filter("reject_reason IS NULL").groupBy(CUSTOMER).agg(last_date)


def _row_order(order_cols: Sequence[str]) -> Column:
    # Ordering by a numeric column allows a hash aggregate; a struct would force a sort.
    return col(order_cols[0]) if len(order_cols) == 1 else struct(*order_cols)


def load_stats(
    cleaned_balances: DataFrame, cleaned_withdrawals: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Count read, loaded, skipped, negative and stored rows by sheet and the ``per`` columns.

    ``loaded`` is counted before deduplication for balances and after it for withdrawals.
    """
    is_accepted = isnull("reject_reason")

    def compute_sheet_stats(
        cleaned: DataFrame, sheet: str, key_cols: Sequence[str]
    ) -> DataFrame:
        key_counts = cleaned.groupBy(*per, *key_cols).agg(
            count("*").alias("rows"),
            count_if(is_accepted).alias("accepted"),
            count_if(is_accepted & col("was_negative")).alias("negatives"),
        )
        return key_counts.groupBy(*per).agg(
            lit(sheet).alias("sheet"),
            expr("zeroifnull(sum(rows)) AS rows_read"),
            expr("zeroifnull(sum(accepted)) AS loaded"),
            expr("zeroifnull(sum(rows - accepted)) AS skipped"),
            expr("zeroifnull(sum(negatives)) AS negatives"),
            expr("count_if(accepted > 0) AS stored"),
        )

    balance_stats = compute_sheet_stats(
        cleaned_balances, "historia", [CUSTOMER, "corte_mes"]
    )
    withdrawals_with_flag = cleaned_withdrawals.withColumn("was_negative", lit(False))
    withdrawal_stats = compute_sheet_stats(withdrawals_with_flag, "retiros", [CUSTOMER])
    return balance_stats.unionByName(
        withdrawal_stats.withColumn("loaded", col("stored"))
    )


def upsert_balances(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert balances by customer and month. A small batch doesn't shuffle the existing rows."""
    return existing.join(updates, [CUSTOMER, "corte_mes"], "left_anti").unionByName(
        updates
    )


def upsert_outcomes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all balances after an upsert, each with its previous amount and ``outcome``."""
    old_balance = col("previous_saldo")
    new_balance = col("saldo")
    outcome = (
        when(old_balance.isNull(), "inserted")
        .when(new_balance.isNull(), "kept")
        .when(old_balance == new_balance, "unchanged")
        .otherwise("replaced")
    )
    key_cols = [CUSTOMER, "corte_mes"]
    joined = existing.withColumnRenamed("saldo", "previous_saldo").join(
        updates, key_cols, "full"
    )
    return joined.select(
        *key_cols,
        coalesce(new_balance, old_balance).alias("saldo"),
        old_balance,
        outcome.alias("outcome"),
    )


def reconcile_withdrawals(balances: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Summarize the balances on or after each withdrawal date, which are excluded from streaks."""
    ignored_month = expr("CASE WHEN corte_mes >= fecha_retiro THEN corte_mes END")
    per_customer = (
        withdrawals.filter("fecha_retiro IS NOT NULL")
        .join(balances, CUSTOMER, "left")
        .groupBy(CUSTOMER, "fecha_retiro")
        .agg(
            count("corte_mes").alias("months"),
            count(ignored_month).alias("ignored_months"),
            F.max(ignored_month).alias("last_ignored_month"),
            max_by("saldo", ignored_month).alias("last_ignored_saldo"),
        )
    )
    month_count = col("months")
    ignored_count = col("ignored_months")
    finding = (
        when(month_count == 0, "no_history")
        .when(ignored_count == month_count, "all_ignored")
        .when(ignored_count > 0, "some_ignored")
        .otherwise("clean")
    )
    return per_customer.withColumn("finding", finding).drop("months")
