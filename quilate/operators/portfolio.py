"""Portfolio reports: debt level distribution, transitions, balance quantiles and contact lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    percentile_approx,
    sequence,
    struct,
    when,
)

from quilate.core.scratch import materialize
from quilate.core.skew import skew_safe_join
from quilate.functions.dates import last_closed_month, month_end
from quilate.operators.balances import CUSTOMER

_RANK_ACCURACY = 10_000
_FIRST_INEXACT_DOUBLE = 2**53


def _share_within(*partition_cols: str) -> Column:
    return col("customers") / F.sum("customers").over(
        Window.partitionBy(*partition_cols)
    )


def level_mix(timeline: DataFrame) -> DataFrame:
    """Return the customer count, mean balance and monthly customer share per month and level."""
    distribution = timeline.groupBy("corte_mes", "nivel").agg(
        count("*").alias("customers"),
        count_if("filled").alias("filled_customers"),
        avg("saldo").alias("mean_saldo"),
    )
    return distribution.withColumn("share", _share_within("corte_mes"))


def level_transitions(spans: DataFrame, as_of: date | str) -> DataFrame:
    """Count month-to-month level transitions. A timeline that ends early moves to ``withdrawn``."""
    window = Window.partitionBy(CUSTOMER).orderBy("since")
    transitions = (
        spans.withColumn("next_nivel", lead("nivel", default="withdrawn").over(window))
        .withColumn("month", explode(sequence("since", "until")))
        .filter(col("month") < last_closed_month(as_of))
    )
    counts = transitions.groupBy(
        month_end("month").alias("corte_mes"),
        col("nivel").alias("from_nivel"),
        expr("if(month < until, nivel, next_nivel)").alias("to_nivel"),
    ).agg(count("*").alias("customers"))
    return counts.withColumn("share", _share_within("corte_mes", "from_nivel"))


def balance_quantiles(
    balances: DataFrame, percents: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate monthly balance percentiles ``p<percent>`` with mergeable sketches to avoid a sort.

    Every percentile is an actual balance from that month. The sketches store doubles, so months
    with amounts that exceed double precision need a second pass to recover the exact values.
    """
    names = [f"p{percent}" for percent in percents]
    estimates = percentile_approx("saldo", [p / 100 for p in percents], _RANK_ACCURACY)
    per_month = balances.groupBy("corte_mes").agg(
        count("*").alias("customers"),
        *(estimates[i].alias(n) for i, n in enumerate(names)),
    )
    per_month = materialize(per_month, "quantiles")
    inexact = array_max(array(*names)) >= _FIRST_INEXACT_DOUBLE
    if per_month.filter(inexact).isEmpty():
        return per_month
    joined = skew_safe_join(
        balances, per_month.filter(inexact), ["corte_mes"], "inner", [CUSTOMER]
    )
    refined = joined.groupBy(per_month.columns).agg(
        struct(*map(_refine_percentile, percents)).alias("real")
    )
    return per_month.filter(~inexact).union(
        refined.select("corte_mes", "customers", "real.*")
    )


def _refine_percentile(percent: int) -> Column:
    """Refine a rounded percentile using the balances' offsets from it; small offsets are exact."""
    rounded = col(f"p{percent}")
    offset = col("saldo") - rounded
    exact_offset = when(F.abs(offset) < _FIRST_INEXACT_DOUBLE, offset)
    estimate = percentile_approx(offset, percent / 100, _RANK_ACCURACY)
    clamped_offset = greatest(F.min(exact_offset), least(F.max(exact_offset), estimate))
    return (rounded + clamped_offset).alias(f"p{percent}")


def contact_list(
    streaks: DataFrame, primary_phones: DataFrame, levels: Sequence[str] = ("N3", "N4")
) -> DataFrame:
    """Return customers with an open streak at the given levels, and their phone number if valid."""
    phones = primary_phones.selectExpr(
        f"customer_id AS {CUSTOMER}", "phone_e164", "status"
    )
    open_streaks = streaks.filter(col("is_open") & col("nivel").isin(*levels))
    return open_streaks.join(phones, CUSTOMER, "left").selectExpr(
        CUSTOMER,
        "racha",
        "nivel",
        "CASE WHEN status = 'valid' THEN phone_e164 END AS phone_e164",
        "coalesce(status, 'missing') AS phone_status",
    )
