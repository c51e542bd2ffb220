"""Debt-level streaks: runs of consecutive months that a customer spends at one level.

A customer's timeline runs from their first balance to the as-of cutoff or their withdrawal. Months
without a balance default to the lowest level. The timeline is stored as spans, one per balance and
one per gap, so a mistyped year adds one row rather than centuries of gap-filled rows. The inputs
have one row per customer and month, so the number of months bounds every per-customer window.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from quilate.core.rows import latest_per_key, union_all
from quilate.errors import ConfigurationError
from quilate.functions.amounts import STANDARD_LEVELS, LevelScale
from quilate.functions.dates import as_date, last_closed_month, month_end, month_number
from quilate.operators.balances import (
    CUSTOMER,
    repartition_by_customer,
    numbered_balances,
)

STREAKS_SCHEMA = "identificacion string, racha bigint, fecha_fin date, nivel string"

_RESULT_COLUMNS = ("racha", "fecha_fin", "nivel")


def _last_counted_month(as_of: date | str) -> Column:
    """Return the earlier of the cutoff month and the month before the withdrawal."""
    return least(lit(last_closed_month(as_of)), month_number("fecha_retiro") - 1)


def _months_spanned() -> Column:
    return expr("bigint(until - since + 1)")


def _chronological_window() -> WindowSpec:
    """Return a per-customer window ordered by start month. Steps that use it share one sort."""
    return Window.partitionBy(CUSTOMER).orderBy("since")


def _preceding_rows_window() -> WindowSpec:
    return _chronological_window().rowsBetween(Window.unboundedPreceding, -1)


def active_ranges(
    balances: DataFrame, withdrawals: DataFrame, as_of: date | str
) -> DataFrame:
    """Return each customer's first and last active month, and the reason the range ends."""
    ranges = (
        balances.groupBy(CUSTOMER)
        .agg(month_number(F.min("corte_mes")).alias("since"))
        .join(withdrawals, CUSTOMER, "left")
        .withColumn("until", _last_counted_month(as_of))
        .filter("since <= until")
    )
    has_withdrawn = col("until") < last_closed_month(as_of)
    return ranges.select(
        CUSTOMER,
        month_end("since").alias("first_month"),
        month_end("until").alias("last_month"),
        _months_spanned().alias("months"),
        when(has_withdrawn, "withdrawal").otherwise("cutoff").alias("ended_by"),
    )


def level_spans(
    balances: DataFrame,
    withdrawals: DataFrame,
    as_of: date | str,
    scale: LevelScale = STANDARD_LEVELS,
) -> DataFrame:
    """Build timelines as contiguous spans of month numbers, ``since`` to ``until`` inclusive.

    A span with a ``saldo`` is one month long. A span without one covers the gap after a balance.
    """
    # Compute before the join; afterwards Spark would re-sort balances that are already sorted.
    next_balance = lead("corte_mes").over(
        Window.partitionBy(CUSTOMER).orderBy("corte_mes")
    )
    active_balances = (
        repartition_by_customer(balances)
        .filter(col("corte_mes") <= as_date(as_of))
        .withColumn("next_balance", next_balance)
        .join(repartition_by_customer(withdrawals, sized_as=balances), CUSTOMER, "left")
        .withColumns(
            {"month": month_number("corte_mes"), "last": _last_counted_month(as_of)}
        )
        .filter("month <= last")
    )
    gap_end = least(month_number("next_balance") - 1, "last")
    spans = active_balances.withColumn("silent_until", gap_end).selectExpr(
        CUSTOMER,
        "stack(2, month, month, saldo, month + 1, silent_until) AS (since, until, saldo)",
    )
    return spans.filter("since <= until").withColumn("nivel", scale.level(col("saldo")))


def level_timeline(spans: DataFrame) -> DataFrame:
    """Explode spans to one row per customer and month; ``filled`` flags months with no balance."""
    months = spans.withColumn("month", explode(sequence("since", "until")))
    return months.select(
        CUSTOMER,
        month_end("month").alias("corte_mes"),
        "saldo",
        "nivel",
        isnull("saldo").alias("filled"),
    )


def level_runs(spans: DataFrame) -> DataFrame:
    """Merge adjacent spans at the same level into maximal runs (gaps and islands).

    Only the first span of each run is kept, and its end comes from the span before the next run.
    This needs one sort and no hash table, and leaves the runs in time order for downstream steps.
    """
    window = _chronological_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_months = when(isnull("saldo"), _months_spanned()).otherwise(0)
    annotated = spans.withColumns(
        {
            "nivel_before": lag("nivel").over(window),
            "until_before": lag("until").over(window),
            "filled_before": zeroifnull(
                F.sum(filled_months).over(_preceding_rows_window())
            ),
            "until_at_end": F.max("until").over(full_window),
            "filled_at_end": F.sum(filled_months).over(full_window),
        }
    )

    def value_at_run_end(name: str) -> Column:
        return coalesce(lead(f"{name}_before").over(window), f"{name}_at_end")

    return annotated.filter(
        "NOT (nivel_before <=> nivel AND until_before <=> since - 1)"
    ).select(
        CUSTOMER,
        "nivel",
        "since",
        value_at_run_end("until").alias("until"),
        (value_at_run_end("filled") - col("filled_before")).alias("filled_months"),
    )


def get_best_and_last_runs(runs: DataFrame) -> DataFrame:
    """Return each customer's longest and latest runs.

    No other run can become the longest when more months are loaded.
    """
    window = Window.partitionBy(CUSTOMER)
    sort_key = struct(_months_spanned(), "until")
    is_best = sort_key == F.max(sort_key).over(window)
    is_last = col("until") == F.max("until").over(window)
    flagged = runs.withColumn("deciding", is_best | is_last)
    return flagged.filter("deciding").select(CUSTOMER, "nivel", "since", "until")


def extend_runs(
    runs: DataFrame,
    closed_month: int,
    new_balances: DataFrame,
    withdrawals: DataFrame,
    as_of: date | str,
    scale: LevelScale = STANDARD_LEVELS,
) -> DataFrame:
    """Incrementally extend runs computed through ``closed_month`` to a later as-of date.

    ``new_balances`` holds the numbered balances not covered by the runs, from any number of
    pre-aggregated batches. Open timelines resume in the next month even if it has no balance.
    """
    open_runs = runs.filter(col("until") == closed_month)
    resumed = open_runs.select(CUSTOMER, month_end(col("until") + 1).alias("corte_mes"))
    monthly_balances = numbered_balances(union_all([new_balances, resumed]))
    spans = union_all([runs, level_spans(monthly_balances, withdrawals, as_of, scale)])
    return level_runs(repartition_by_customer(spans)).drop("filled_months")


def list_streaks(runs: DataFrame, as_of: date | str, min_months: int) -> DataFrame:
    """Return all runs of at least ``min_months``, numbered per customer before filtering."""
    return runs.select(
        CUSTOMER,
        row_number().over(_chronological_window()).cast("long").alias("racha_id"),
        "nivel",
        _months_spanned().alias("racha"),
        month_end("since").alias("fecha_inicio"),
        month_end("until").alias("fecha_fin"),
        "filled_months",
        (col("until") == last_closed_month(as_of)).alias("is_open"),
    ).filter(col("racha") >= min_months)


def best_streaks(
    runs: DataFrame, min_months: int, per: Iterable[str] = (CUSTOMER,)
) -> DataFrame:
    """Return the longest run of at least ``min_months`` per key, breaking ties by latest end."""
    key = list(per)
    eligible_runs = runs.select(
        *key,
        _months_spanned().alias("racha"),
        month_end("until").alias("fecha_fin"),
        "nivel",
    ).filter(col("racha") >= min_months)
    return latest_per_key(eligible_runs, key, ["racha", "fecha_fin"])


def longest_streaks(
    balances: DataFrame,
    withdrawals: DataFrame,
    as_of: date | str,
    min_months: int,
    scale: LevelScale = STANDARD_LEVELS,
) -> DataFrame:
    """Return the length, last month and level of each customer's longest streak as of a date."""
    return best_streaks(
        level_runs(level_spans(balances, withdrawals, as_of, scale)), min_months
    )


def _get_running_best_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that were their customer's longest at some point in time.

    Each is the longest from month ``leads_from``, when it becomes at least as long as every earlier
    run, through ``leads_until``, which is null for the customer's last such run.
    """
    previous_max = coalesce(
        F.max(_months_spanned()).over(_preceding_rows_window()), lit(1)
    )
    return (
        runs.withColumn("leads_from", col("since") + previous_max - 1)
        .filter("leads_from <= until")
        .withColumn("leads_until", lead("leads_from").over(_chronological_window()) - 1)
    )


def longest_streaks_by_date(
    balances: DataFrame,
    withdrawals: DataFrame,
    dates: Iterable[date | str],
    min_months: int,
    scale: LevelScale = STANDARD_LEVELS,
) -> DataFrame:
    """Compute :func:`longest_streaks` for multiple as-of dates, identified by ``fecha_base``.

    Runs are computed once, for the latest date. Each date keeps only the longest run at that time,
    truncated at its cutoff, so a task sorts one row per customer and date regardless of history
    length.
    """
    as_of_dates = sorted({as_date(day) for day in dates})
    if not as_of_dates:
        raise ConfigurationError("at least one as-of date is needed")
    runs = level_runs(level_spans(balances, withdrawals, as_of_dates[-1], scale))
    cutoffs = [
        struct(
            lit(day).alias("fecha_base"), lit(last_closed_month(day)).alias("cutoff")
        )
        for day in as_of_dates
    ]
    truncated_runs = (
        _get_running_best_runs(runs.filter(_months_spanned() >= min_months))
        .select("*", inline(array(*cutoffs)))
        .filter(
            "cutoff >= leads_from AND (leads_until IS NULL OR cutoff <= leads_until)"
        )
        .withColumn("until", least("until", "cutoff"))
    )
    return best_streaks(truncated_runs, min_months, per=("fecha_base", CUSTOMER))


def diff_streaks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customers whose streak was added, removed or updated, with old and new values."""
    renamed = {name: f"old_{name}" for name in _RESULT_COLUMNS}
    change = (
        when(isnull("old_racha"), "added")
        .when(isnull("racha"), "removed")
        .when(struct(*renamed.values()) != struct(*_RESULT_COLUMNS), "updated")
    )
    joined = old.withColumnsRenamed(renamed).join(new, CUSTOMER, "full")
    diff = joined.select(
        CUSTOMER, change.alias("change"), *renamed.values(), *_RESULT_COLUMNS
    )
    return diff.filter("change IS NOT NULL")
