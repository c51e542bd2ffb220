"""SCD Type 2 phone history, with one version per customer, phone type and validity period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from quilate.core.rows import latest_per_key, union_all
from quilate.core.scratch import materialize
from quilate.core.skew import preaggregate_hot_keys, skew_safe_join
from quilate.functions.dates import utc_date
from quilate.sources.tables import GOLD_SCHEMA, column_names

LINE_KEY = ["customer_id", "phone_type"]
RECENCY_COLUMNS = ["ingestion_ts", "record_id"]

Ranking = Sequence[Column]


def default_ranking() -> Ranking:
    """Return the primary phone sort order: valid before suspect, then latest, then by number."""
    return [col("status") != "valid", desc("ingestion_ts"), asc("phone_e164")]


def build_phone_history(
    candidates: DataFrame,
    ranking: Ranking | None = None,
    hot_as: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 versions with inclusive validity dates and a primary flag.

    The latest record of each day is used, and a new version starts whenever the number or status
    changes. Deduplicating by day first bounds each customer's window by the number of days,
    regardless of record count. If given, ``hot_as`` is a materialized DataFrame used to detect hot
    customer keys, and only those keys are pre-aggregated in a separate shuffle.
    """
    dated = candidates.drop("repeated").withColumn(
        "valid_from", utc_date("ingestion_ts")
    )
    if hot_as is None:
        daily = _get_latest_per_day(dated).repartition("customer_id")
    else:
        preaggregated = preaggregate_hot_keys(
            dated, ["customer_id"], _get_latest_per_day, hot_as
        )
        daily = _get_latest_per_day(preaggregated.repartition("customer_id"))
    date_window = Window.partitionBy(*LINE_KEY).orderBy("valid_from")
    rank_window = Window.partitionBy("customer_id").orderBy(
        isnotnull("valid_to"), *(ranking or default_ranking())
    )
    tracked = struct("phone_e164", "status")
    return (
        daily.withColumn(
            "unchanged", tracked.eqNullSafe(lag(tracked).over(date_window))
        )
        .filter("NOT unchanged")
        .withColumn("valid_to", date_sub(lead("valid_from").over(date_window), 1))
        .withColumn("is_primary", row_number().over(rank_window) == 1)
        .select(column_names(GOLD_SCHEMA))
    )


def _get_latest_per_day(dated: DataFrame) -> DataFrame:
    return latest_per_key(dated, [*LINE_KEY, "valid_from"], RECENCY_COLUMNS)


def primary_phones(history: DataFrame, ranking: Ranking | None = None) -> DataFrame:
    """Return each customer's top-ranked current phone, with ``other_phones`` in rank order."""
    window = Window.partitionBy("customer_id").orderBy(*(ranking or default_ranking()))
    others = collect_list("phone_e164").over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    ranked = history.filter("valid_to IS NULL").withColumns(
        {"rank": row_number().over(window), "other_phones": others}
    )
    return ranked.filter("rank = 1").select(
        "customer_id",
        "phone_e164",
        "phone_type",
        "status",
        "source_system",
        "valid_from",
        "other_phones",
    )


def merge_changes(gold: DataFrame, candidates: DataFrame) -> DataFrame:
    """Apply an SCD Type 2 merge to a Gold table whose source records are unavailable.

    For each customer and phone type, close the current rows and insert the latest candidate,
    unless a current row has the same number and status or starts on or after the candidate's date.
    Every row gets an ``outcome``: closed, inserted or kept.
    """
    is_current = expr(
        "valid_to IS NULL AND customer_id IS NOT NULL AND phone_type IS NOT NULL"
    )
    current = gold.filter(is_current)
    current_summary = current.groupBy(*LINE_KEY).agg(
        F.max("valid_from").alias("latest_start"),
        bool_or("is_primary").alias("was_primary"),
    )
    match_columns = [*LINE_KEY, "phone_e164", "status"]
    inserts = (
        latest_per_key(candidates.drop("repeated"), LINE_KEY, RECENCY_COLUMNS)
        .withColumn("valid_from", utc_date("ingestion_ts"))
        .join(current_summary, LINE_KEY, "left")
        .filter("latest_start IS NULL OR latest_start < valid_from")
        .join(current.select(match_columns).distinct(), match_columns, "left_anti")
        .selectExpr("*", "was_primary <=> true AS is_primary", "date(NULL) AS valid_to")
        .select(column_names(GOLD_SCHEMA))
    )
    inserts = materialize(inserts, "changes")

    is_replaced = isnotnull("replaced_on")
    change_dates = inserts.select(*LINE_KEY, col("valid_from").alias("replaced_on"))
    updated = skew_safe_join(
        current, change_dates, LINE_KEY, "left", spread_by=["phone_e164"]
    ).withColumns(
        {
            "valid_to": date_sub("replaced_on", 1),
            "is_primary": when(is_replaced, False).otherwise(col("is_primary")),
            "outcome": when(is_replaced, "closed").otherwise("kept"),
        }
    )
    return union_all(
        [
            gold.filter(~is_current).withColumn("outcome", lit("kept")),
            updated.drop("replaced_on"),
            inserts.withColumn("outcome", lit("inserted")),
        ]
    )


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the versions ``added``, ``removed`` or ``updated`` between two history snapshots.

    Removed versions have their old values; added and updated versions have their new values.
    """
    join_keys = [*LINE_KEY, "valid_from"]
    before, after = (
        history.select(*join_keys, struct(*column_names(GOLD_SCHEMA)).alias(name))
        for name, history in (("old", old), ("new", new))
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("updated")
    )
    return (
        before.join(after, join_keys, "full")
        .filter("old IS DISTINCT FROM new")
        .select(coalesce("new", "old").alias("version"), change.alias("change"))
        .select("version.*", "change")
    )
