"""Data quality KPIs for the phone pipeline, computed for all runs in a few shared aggregations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from quilate.config.thresholds import Limits
from quilate.core.rows import union_all
from quilate.core.scratch import materialize
from quilate.core.skew import skew_safe_join
from quilate.functions.dates import MICROS_PER_HOUR, elapsed, run_start, utc_date
from quilate.functions.measures import KPI_DECIMALS, rate
from quilate.functions.states import classify_state
from quilate.operators.silver import valid_records
from quilate.sources.tables import METRICS_SCHEMA, column_names

MAIN_KPIS = ("valid_rate", "missing_rate", "duplicates_rate", "freshness_hours")
TOP_REASONS = 5
FRESHNESS_TARGET_HOURS = 12

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def record_counts(silver: DataFrame) -> DataFrame:
    """Count records by run, source and invalid reason. Silver KPIs use this small aggregate."""
    return silver.groupBy("run_id", "source_system", "invalid_reason").agg(
        count("*").alias("records"),
        count_if(isnull("normalized_phone")).alias("blank_phones"),
    )


def _count_records_where(condition: str) -> Column:
    return expr(f"sum(if({condition}, records, 0))")


def _count_valid() -> Column:
    return _count_records_where("invalid_reason IS NULL")


def _count_invalid() -> Column:
    return _count_records_where("invalid_reason IS NOT NULL")


def _compute_coverage(
    phones: DataFrame, customers: DataFrame, **counters: Column
) -> DataFrame:
    """Compute each run's total and valid phones, latest ingestion time and customers covered."""
    counters.update(phones=count("*"), valid_phones=expr("count_if(status = 'valid')"))
    customer_ids = customers.select("customer_id").distinct()
    per_customer = phones.groupBy("run_id", "customer_id").agg(
        *(counter.alias(name) for name, counter in counters.items()),
        F.max("ingestion_ts").alias("newest_ts"),
    )
    return (
        per_customer.join(
            customer_ids.withColumn("known", lit(True)), "customer_id", "left"
        )
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            F.max("newest_ts").alias("newest_ts"),
            expr("count_if(known AND valid_phones > 0) AS customers_with_phone"),
        )
    )


def _with_missing_rate(runs: DataFrame, customers: DataFrame) -> DataFrame:
    total_customers = customers.agg(count_distinct("customer_id")).scalar()
    missing_count = expr("total_customers - zeroifnull(customers_with_phone)")
    with_total = runs.withColumn("total_customers", total_customers)
    return with_total.withColumn("missing_rate", rate(missing_count, "total_customers"))


def candidate_counts(candidates: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each run's Gold candidates and the customers they cover."""
    return _compute_coverage(
        candidates, customers, duplicate_pairs=count_if("repeated")
    )


def run_kpis(counts: DataFrame, coverage: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute one row of KPIs per run from :func:`record_counts` and :func:`candidate_counts`."""
    totals = counts.groupBy("run_id").agg(
        F.sum("records").alias("total_records"),
        _count_valid().alias("valid_count"),
        _count_invalid().alias("invalid_count"),
    )
    runs = totals.join(coverage, "run_id", "left").withColumn(
        "run_ts", run_start("run_id")
    )
    freshness_hours = elapsed("newest_ts", "run_ts", MICROS_PER_HOUR)
    return _with_missing_rate(runs, customers).select(
        "run_id",
        "run_ts",
        "total_records",
        "valid_count",
        "invalid_count",
        zeroifnull("duplicate_pairs").alias("duplicate_pairs"),
        rate("valid_count", "total_records").alias("valid_rate"),
        rate("invalid_count", "total_records").alias("invalid_rate"),
        rate(expr("valid_count - phones"), "valid_count").alias("duplicates_rate"),
        rate("valid_phones", "phones").alias("gold_valid_rate"),
        "missing_rate",
        F.round(freshness_hours, KPI_DECIMALS).alias("freshness_hours"),
    )


def published_kpis(gold: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the valid rate and customer coverage per run for a published Gold table."""
    runs = _compute_coverage(gold.filter("run_id IS NOT NULL"), customers)
    return _with_missing_rate(runs, customers).select(
        "run_id",
        col("phones").alias("total_records"),
        col("valid_phones").alias("valid_count"),
        rate("valid_phones", "phones").alias("valid_rate"),
        "total_customers",
        "customers_with_phone",
        "missing_rate",
    )


def top_reasons(counts: DataFrame, limit: int) -> DataFrame:
    """Return each run's most frequent invalid reasons, with their share and top source."""
    top_source = min_by("source_system", struct(-col("records"), "source_system"))
    reasons = (
        counts.filter("invalid_reason IS NOT NULL")
        .groupBy("run_id", "invalid_reason")
        .agg(F.sum("records").alias("records"), top_source.alias("top_source"))
    )
    run_window = Window.partitionBy("run_id")
    rank = row_number().over(run_window.orderBy(desc("records"), "invalid_reason"))
    return reasons.select(
        "run_id",
        "invalid_reason",
        rank.alias("reason_rank"),
        "records",
        rate("records", F.sum("records").over(run_window)).alias("share"),
        "top_source",
    ).filter(col("reason_rank") <= limit)


def metric_rows(counts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Unpivot run KPIs into the long format of the metric history table."""
    overall = kpis.selectExpr(
        "run_id",
        """stack(6,
            'silver', 'valid_rate', valid_rate,
            'silver', 'invalid_rate', invalid_rate,
            'silver', 'duplicates_rate', duplicates_rate,
            'gold', 'valid_rate', gold_valid_rate,
            'gold', 'missing_rate', missing_rate,
            'gold', 'freshness_hours', freshness_hours
        ) AS (layer, metric_name, metric_value)""",
    )
    per_source = counts.groupBy("run_id", "source_system").agg(
        lit("silver").alias("layer"),
        lit("valid_rate").alias("metric_name"),
        rate(_count_valid(), F.sum("records")).alias("metric_value"),
    )
    reasons = top_reasons(counts, TOP_REASONS).selectExpr(
        "run_id",
        "'silver' AS layer",
        "'top_invalid_reason_' || reason_rank AS metric_name",
        "double(records) AS metric_value",
        "invalid_reason AS notes",
    )
    metrics = union_all([overall, per_source, reasons])
    return metrics.withColumn("run_ts", run_start("run_id")).select(
        column_names(METRICS_SCHEMA)
    )


def rates_by_source(counts: DataFrame) -> DataFrame:
    """Compute rates by run and source, with subtotals for each run and each source."""
    group_keys = ["run_id", "source_system"]
    record_count = F.sum("records")
    return counts.groupingSets(
        [group_keys, ["run_id"], ["source_system"]], *group_keys
    ).agg(
        record_count.alias("records"),
        rate(_count_valid(), record_count).alias("valid_rate"),
        rate(_count_invalid(), record_count).alias("invalid_rate"),
        rate(F.sum("blank_phones"), record_count).alias("null_phone_rate"),
    )


def duplicate_rates(silver: DataFrame) -> DataFrame:
    """Compute per-run rates of duplicate customer-number pairs and numbers shared by customers."""
    # Collapse invalid records into one row per run so runs with no valid records still appear.
    pair_counts = silver.groupBy(
        "run_id",
        expr("if(is_valid, normalized_phone, NULL) AS phone"),
        expr("if(is_valid, customer_id, NULL)"),
    ).agg(count_if("is_valid").alias("records"))
    phone_stats = pair_counts.groupBy("run_id", "phone").agg(
        F.sum("records").alias("records"), count("phone").alias("customers")
    )
    record_count = F.sum("records")
    duplicate_count = expr("sum(records - customers)")
    phone_count = count("phone")
    shared_count = expr("count_if(customers > 1)")
    return phone_stats.groupBy("run_id").agg(
        record_count.alias("valid_records"),
        duplicate_count.alias("surplus_records"),
        rate(duplicate_count, record_count).alias("duplicates_rate"),
        phone_count.alias("phones"),
        shared_count.alias("multi_customer_phones"),
        rate(shared_count, phone_count).alias("global_duplicates_rate"),
    )


def layer_counters(
    bronze: DataFrame, counts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count records by run and layer, with the ``volume_ratio`` to the previous run.

    Counters that do not apply to a layer are null. Each window partition has only one row per run.
    """
    ingested = bronze.groupBy("run_id").agg(count("*").alias("delivered"))
    silver = counts.groupBy("run_id").agg(
        _count_valid().alias("valid"),
        _count_invalid().alias("invalid"),
        _count_records_where("invalid_reason = 'missing_phone'").alias("missing"),
        _count_records_where("invalid_reason = 'bad_format'").alias("malformed"),
    )
    gold = candidates.groupBy("run_id").agg(
        expr("count_if(status = 'valid') AS trusted"),
        expr("count_if(status = 'suspect') AS suspect"),
        expr("count_if(repeated) AS repeated"),
    )
    runs = (
        ingested.join(silver, "run_id", "left").join(gold, "run_id", "left").fillna(0)
    )
    layers = runs.selectExpr(
        "run_id",
        """stack(3,
            'bronze', delivered, NULL, NULL, NULL, NULL, NULL, NULL,
            'silver', valid + invalid, valid, invalid, NULL, repeated, missing, malformed,
            'gold', trusted + suspect, trusted, NULL, suspect, NULL, NULL, NULL
        ) AS (layer, total_records, valid_count, invalid_count, suspect_count,
              duplicate_pairs, missing_phones, format_errors)""",
    )
    previous_total = F.lag("total_records").over(
        Window.partitionBy("layer").orderBy("run_id")
    )
    return layers.withColumn(
        "volume_ratio", try_divide("total_records", previous_total)
    )


def source_freshness(records: DataFrame, now: datetime, limits: Limits) -> DataFrame:
    """Compute hours since the last ingestion per source, plus an overall row with a null source."""
    latest_ts = F.max("last_ingestion_ts").alias("last_ingestion_ts")
    ingestion_times = records.withColumnRenamed("ingestion_ts", "last_ingestion_ts")
    per_source = ingestion_times.groupBy("source_system").agg(latest_ts)
    overall = per_source.agg(latest_ts)
    freshness_hours = elapsed("last_ingestion_ts", lit(now), MICROS_PER_HOUR)
    return union_all([per_source, overall]).withColumns(
        {
            "freshness_hours": freshness_hours,
            "state": classify_state(freshness_hours, limits),
            "on_target": freshness_hours < FRESHNESS_TARGET_HOURS,
        }
    )


def publication_lag(
    candidates: DataFrame, gate_results: DataFrame, limits: Limits
) -> DataFrame:
    """Compute the candidates' ingestion-to-publication lag by run and source.

    A candidate is published by the first passing run, at or after its own, that contains the same
    customer and number. Each window partition holds one such pair, with at most one row per run.
    """
    runs = gate_results.select(
        "run_id", "published", run_start("run_id").alias("run_ts")
    )
    joined = skew_safe_join(
        candidates, materialize(runs), ["run_id"], "inner", ["record_id"]
    )
    lookahead_window = Window.partitionBy("customer_id", "phone_e164").orderBy(
        desc("run_ts")
    )
    published_ts = F.min(when(col("published"), col("run_ts"))).over(lookahead_window)
    lag_expr = when(
        isnotnull("run_ts"), elapsed("ingestion_ts", published_ts, MICROS_PER_HOUR)
    )
    lag = col("lag")
    within_slo = count_if(lag < limits.warning)
    return (
        joined.withColumn("lag", lag_expr)
        .groupBy("run_id", "source_system")
        .agg(
            count("*").alias("candidates"),
            count_if(lag.isNull()).alias("unpublished"),
            count_if(lag < FRESHNESS_TARGET_HOURS).alias("within_target"),
            within_slo.alias("within_slo"),
            (within_slo / count("*")).alias("slo_share"),
            avg(lag).alias("mean_lag_hours"),
            F.max(lag).alias("max_lag_hours"),
        )
    )


def estimate_coverage(silver: DataFrame) -> DataFrame:
    """Estimate distinct customers and numbers by source and month, with all subtotals.

    HyperLogLog sketches are built once per source and month, then merged for the subtotals.
    """
    sketches = (
        valid_records(silver)
        .groupBy(
            "source_system",
            trunc(utc_date("ingestion_ts"), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
            hll_sketch_agg("phone_e164", _SKETCH_BITS).alias("phones"),
        )
    )
    agg_exprs = (
        zeroifnull(F.sum("records")).alias("records"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("phones")).alias("approx_phones"),
    )
    group_keys = ["source_system", "month_start"]
    grouped = sketches.groupingSets(
        [group_keys, ["source_system"], ["month_start"]], *group_keys
    )
    return union_all([grouped.agg(*agg_exprs), sketches.agg(*agg_exprs)])
