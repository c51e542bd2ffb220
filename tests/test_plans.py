"""Tests for the scalability of physical query plans and for query results on empty tables."""

import re

import pytest

from quilate.operators.streaks import longest_streaks
from quilate.queries import balances, gold, monitoring, pages, phones, quality
from quilate.sources.tables import SCHEMAS
from tests.support import get_physical_plan, collect_tuples, write_table


@pytest.mark.usefixtures("as_if_large")
def test_balances_are_preaggregated_before_single_shuffle_by_customer(
    spark, awkward_dir
):
    typed_tables = balances.load_typed_tables(spark, awkward_dir)
    plan = re.sub(
        r"#\d+L?",
        "",
        get_physical_plan(longest_streaks(*typed_tables, "2024-12-15", 3)),
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(shuffle_keys) == [
        "identificacion",
        "identificacion",
        "identificacion, corte_mes",
    ]
    assert (
        "HashAggregate(keys=[identificacion, corte_mes], functions=[partial_max_by"
        in plan
    )
    assert plan.count("$3-$2-$1") == 2, "each sheet's dates are parsed once"


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        gold.phone_as_of,
        gold.gold_run_kpis,
        gold.history_interval_audit,
        monitoring.run_health,
        pages.html_normalize,
        pages.img_outcomes,
        phones.customers_without_phone,
        phones.phone_history,
        quality.publication_gate,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, awkward_dir, query
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert not re.search("EvalPython|MapInArrow|CartesianProduct|Broadcast", plan)


def test_output_paths_query_prunes_content_column(spark, awkward_dir):
    assert "content" not in get_physical_plan(
        pages.html_output_paths(spark, awkward_dir)
    )


def test_metric_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(monitoring.daily_traffic_light(spark, awkward_dir))
    assert "EqualTo(metric_name,valid_rate)" in plan


def test_totals_are_returned_for_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        write_table(tmp_path / f"{name}.parquet", schema, [])
    data_dir = str(tmp_path)
    assert (
        collect_tuples(balances.load_stats(spark, data_dir).drop("sheet"))
        == [(0, 0, 0, 0, 0)] * 2
    )
    assert collect_tuples(pages.inline_summary(spark, data_dir)) == [
        (None, 0, 0, 0, 0, 0)
    ]
    assert collect_tuples(quality.approx_phone_coverage(spark, data_dir)) == [
        (None, None, 0, 0, 0)
    ]
    failed_checks_df = gold.contract_validate(spark, data_dir).filter("NOT passed")
    assert collect_tuples(failed_checks_df) == [
        ("minimum_valid_rate", "status", "warning", 0, False)
    ]
    assert phones.trusted_phones_build(spark, data_dir).isEmpty()
