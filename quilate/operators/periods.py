"""Point-in-time lookups, snapshots and validity period audits on a Gold table.

A version is valid from ``valid_from`` to ``valid_to`` inclusive; a null ``valid_to`` is open-ended.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    lead,
    least,
    lit,
)

from quilate.core.scratch import materialize_if_large
from quilate.core.skew import many_to_many_left_join, skew_safe_join
from quilate.functions.dates import as_date
from quilate.operators.history import LINE_KEY
from quilate.sources.tables import column_names

SNAPSHOTS_SCHEMA = (
    "snapshot_date date, customer_id string, phone_e164 string, phone_type string, "
    "status string, valid_from date"
)


def _explode_valid_dates(dates: Column | str) -> Column:
    """Explode ``dates`` into one row per date within the version's validity period."""

    def is_valid_on(day: Column) -> Column:
        return day.between(col("valid_from"), coalesce("valid_to", day))

    return explode(F.filter(dates, is_valid_on))


def phones_as_of(gold: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the customer's phone numbers as of each lookup date, or one row of nulls if none.

    A direct join on customer would pair every lookup with every version for a hot key such as a
    catch-all customer. Instead, each version joins to a single row holding its customer's distinct
    lookup dates, so each distinct customer and date is resolved once.
    """
    join_key = ["customer_id", "lookup_date"]
    dates = lookups.groupBy("customer_id").agg(collect_set("lookup_date").alias("days"))
    versions = (
        gold.filter("phone_e164 IS NOT NULL AND valid_from IS NOT NULL")
        .groupBy("customer_id", "phone_e164", "valid_to")
        .agg(F.min("valid_from").alias("valid_from"))
    )
    matches = (
        skew_safe_join(
            versions, dates, ["customer_id"], "inner", ["phone_e164", "valid_to"]
        )
        .withColumn("lookup_date", _explode_valid_dates("days"))
        .groupBy(*join_key, "phone_e164")
        .agg(F.min("valid_from").alias("valid_from"))
    )
    matches = materialize_if_large(matches, "answers")
    joined = many_to_many_left_join(
        lookups, matches, join_key, ["lookup_id"], ["phone_e164"]
    )
    return joined.select("lookup_id", *join_key, "phone_e164", "valid_from")


def build_snapshots(gold: DataFrame, dates: Iterable[date | str]) -> DataFrame:
    """Return the rows valid on each ``snapshot_date``, without cleaning them."""
    days = lit(sorted({as_date(day) for day in dates})).cast("array<date>")
    return gold.withColumn("snapshot_date", _explode_valid_dates(days)).select(
        column_names(SNAPSHOTS_SCHEMA)
    )


def audit_periods(gold: DataFrame, as_of: date | str) -> DataFrame:
    """Find phone lines with undated or reversed versions, or overlaps or gaps up to ``as_of``.

    Uses a sweep-line algorithm: each version emits +1 on its first day and -1 on the day after its
    last. The deltas are aggregated per day before the running sum, which avoids pairwise
    comparisons and limits each window partition to one row per day.
    """
    last_day = least("valid_to", lit(as_date(as_of)))
    versions = gold.filter("customer_id IS NOT NULL").withColumns(
        {"covers": col("valid_from") <= last_day, "day_after": date_add(last_day, 1)}
    )
    events = versions.selectExpr(
        *LINE_KEY,
        "valid_from IS NULL AS undated",
        "valid_to < valid_from AS reversed",
        "stack(2, if(covers, valid_from, NULL), 1, if(covers, day_after, NULL), -1) AS (day, step)",
    )
    is_start = col("step") == 1
    daily_deltas = events.groupBy(*LINE_KEY, "day").agg(
        F.sum("step").alias("step"),
        count_if(is_start).alias("versions"),
        count_if(is_start & col("undated")).alias("undated"),
        count_if(is_start & col("reversed")).alias("reversed"),
    )
    window = Window.partitionBy(*LINE_KEY).orderBy("day")
    intervals = daily_deltas.withColumns(
        {
            "cover": F.sum("step").over(window),
            "days": date_diff(lead("day").over(window), "day"),
        }
    )
    findings = intervals.groupBy(*LINE_KEY).agg(
        *(F.sum(name).alias(name) for name in ("versions", "undated", "reversed")),
        expr("zeroifnull(sum(days) FILTER (WHERE cover > 1)) AS overlap_days"),
        expr("zeroifnull(sum(days) FILTER (WHERE cover = 0)) AS gap_days"),
    )
    return findings.filter("greatest(undated, reversed, overlap_days, gap_days) > 0")
