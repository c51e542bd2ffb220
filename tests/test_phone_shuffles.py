"""Tests that phone records are shuffled once per step. All customer data is synthetic."""

import re

from pyspark.sql.functions import col, spark_partition_id

from quilate.core import gather
from quilate.core.scratch import materialize
from quilate.operators.candidates import gold_candidates
from quilate.operators.history import build_phone_history
from quilate.operators.silver import build_silver
from quilate.queries.inputs import PhoneInputs
from quilate.sources.buckets import get_bucket_id
from tests.support import (
    to_multiset,
    create_phone_records_df,
    get_physical_plan,
    collect_tuples,
    utc,
)


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_repartition_for_write_splits_only_large_partitions(spark, monkeypatch):
    monkeypatch.setattr(gather, "ROWS_PER_TASK", 1000)
    df = spark.range(40_000).selectExpr("id", "if(id < 400, id % 20, NULL) AS day")
    repartitioned_df = gather.repartition_for_write(df, col("day"), ["id"], df)
    row_counts = to_multiset(repartitioned_df.select("day", spark_partition_id()))
    assert sum(row_counts.values()) == 40_000 and max(row_counts.values()) < 1200
    assert len(row_counts) <= 20 + repartitioned_df.rdd.getNumPartitions()
    assert gather.repartition_for_write(
        df.limit(0), col("day"), ["id"], df.limit(0)
    ).isEmpty()


def test_silver_deduplicates_and_partitions_by_date_in_one_shuffle(spark, awkward_dir):
    inputs = PhoneInputs(spark, awkward_dir)
    duplicates_df = inputs.raw.limit(1).crossJoin(
        spark.range(inputs.raw.count()).select()
    )
    skewed_df = materialize(inputs.raw.union(duplicates_df))
    assert to_multiset(
        build_silver(skewed_df, inputs.rules, by_date=True)
    ) == to_multiset(inputs.silver)
    distinct_df = materialize(inputs.raw.distinct())
    assert (
        count_shuffles(
            build_silver(distinct_df.union(distinct_df), inputs.rules, by_date=True)
        )
        == 1
    )
    assert (
        count_shuffles(build_silver(skewed_df, inputs.rules, by_date=True)) == 2
    ), "a hot record goes first"


def test_candidates_are_selected_and_bucketed_in_one_shuffle(
    spark, awkward_dir, monkeypatch
):
    inputs = PhoneInputs(spark, awkward_dir)
    monkeypatch.setattr(
        "quilate.operators.candidates.materialize_if_large", materialize
    )
    bucket_id = get_bucket_id("customer_id", 16)
    bucketed_df = gold_candidates(
        materialize(inputs.silver), inputs.rules, gather_by=bucket_id
    )
    assert count_shuffles(bucketed_df) == 1
    assert to_multiset(bucketed_df) == to_multiset(inputs.candidates)


def test_skewed_customer_phone_key_keeps_latest_record(spark, rules, as_if_large):
    records = [("a", "+573001111111", utc(2024, 1, 1 + n % 7), "r") for n in range(100)]
    silver_df = build_silver(create_phone_records_df(spark, records), rules)
    bucketed_df = gold_candidates(
        silver_df, rules, gather_by=get_bucket_id("customer_id", 16)
    )
    assert collect_tuples(bucketed_df.select("record_id", "status", "repeated")) == [
        (97, "valid", True)
    ]


def test_history_adds_second_shuffle_only_for_skewed_customers(spark, rules):
    records = [
        (customer, f"+57300111111{n % 3}", utc(2024, 1, 1 + n % 7, n % 5), f"r{n}")
        for n in range(400)
        for customer in ("catch-all", f"c{n % 40}")
    ]
    silver_df = build_silver(create_phone_records_df(spark, records), rules)
    skewed_df = materialize(gold_candidates(silver_df, rules))
    uniform_df = skewed_df.filter("customer_id <> 'catch-all'")
    assert [
        count_shuffles(build_phone_history(df, hot_as=df))
        for df in (uniform_df, skewed_df)
    ] == [1, 2]
    assert to_multiset(build_phone_history(skewed_df, hot_as=skewed_df)) == to_multiset(
        build_phone_history(skewed_df)
    )
