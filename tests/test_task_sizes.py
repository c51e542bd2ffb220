"""Task count, rather than task size, scales with the balance history. All balances are synthetic."""

import re

import pytest

from quilate.functions.dates import month_ends
from quilate.models.withdrawal_risk import build_monthly_examples
from quilate.operators import balances, streaks
from quilate.queries import streaks as queries
from quilate.queries.balances import load_typed_tables
from tests.support import to_multiset, get_physical_plan, table, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

AS_OF = "2024-12-15"
# The planner estimates 8 bytes per spark.range row, so this row count yields 1,000 tasks.
ROWS = 1000 << 19


def generate_accepted_rows(spark, num_rows, customers):
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id AS row_no",
        f"string(id % {customers}) AS identificacion",
        "add_months(date'2024-01-31', int(id % 2) * 2) AS corte_mes",
        "id AS saldo",
    )


def get_last_shuffle_partitions(df):
    return int(
        re.search(r"Exchange hashpartitioning\(.*?, (\d+)\)", get_physical_plan(df))[1]
    )


def get_last_stage_buffering_operators(df):
    """Return the operators after the last shuffle that each buffer all of a task's rows."""
    return re.findall(
        r"\b(?:Sort|HashAggregate)\b", get_physical_plan(df).partition("Exchange")[0]
    )


def count_tasks_at_two_sizes(spark, transform):
    """Return the planned task counts of a transform over balances and withdrawals at 1x and 10x balances."""
    withdrawals_df = spark.range(3).selectExpr(
        "string(id) identificacion", "date'2024-06-01' fecha_retiro"
    )
    balance_dfs = (
        generate_accepted_rows(spark, count, count).drop("row_no")
        for count in (ROWS, 10 * ROWS)
    )
    return [
        get_last_shuffle_partitions(transform(df, withdrawals_df)) for df in balance_dfs
    ]


@pytest.fixture
def agrees_in_small_tasks(spark, awkward_dir, monkeypatch):
    def matches_baseline(query):
        expected = to_multiset(query(spark, awkward_dir))
        monkeypatch.setattr(balances, "tasks_for_input", lambda *_: 11)
        return expected and to_multiset(query(spark, awkward_dir)) == expected

    return matches_baseline


def test_risk_examples_task_count_scales_with_input(spark, agrees_in_small_tasks):
    def build_examples(*dfs):
        return build_monthly_examples(*dfs, AS_OF, 6)

    assert count_tasks_at_two_sizes(spark, build_examples) == [1000, 10_000]
    assert agrees_in_small_tasks(
        lambda *args: build_examples(*load_typed_tables(*args))
    )


def test_skewed_month_is_preaggregated_per_split(spark):
    latest_df = balances.numbered_balances(
        generate_accepted_rows(spark, 1_000_000, customers=1)
    )
    assert (
        "split"
        in re.findall(
            r"Exchange hashpartitioning\(.*?\)", get_physical_plan(latest_df)
        )[-1]
    )
    assert sorted(collect_tuples(latest_df.select("saldo"))) == [(999_998,), (999_999,)]


def test_backfill_task_count_scales_with_input(spark, agrees_in_small_tasks):
    def backfill(*dfs):
        return streaks.longest_streaks_by_date(*dfs, ["2024-06-30", AS_OF], 3)

    assert count_tasks_at_two_sizes(spark, backfill) == [1000, 10_000]
    assert agrees_in_small_tasks(queries.streaks_backfill)


def test_list_streaks_task_count_scales_with_input(spark, agrees_in_small_tasks):
    def list_all_streaks(*dfs):
        runs_df = streaks.level_runs(streaks.level_spans(*dfs, AS_OF))
        return streaks.list_streaks(runs_df, AS_OF, 3)

    assert count_tasks_at_two_sizes(spark, list_all_streaks) == [1000, 10_000]
    assert agrees_in_small_tasks(queries.all_streaks)


def test_month_close_task_count_scales_with_input(spark, agrees_in_small_tasks):
    def close_month(balances_df, withdrawals_df):
        runs_df = withdrawals_df.selectExpr(
            "identificacion", "'N0' nivel", "24280 since", "24287 until"
        )
        numbered_df = balances_df.withColumn("row_no", balances_df.saldo)
        return streaks.get_best_and_last_runs(
            streaks.extend_runs(runs_df, 24287, numbered_df, withdrawals_df, AS_OF)
        )

    assert count_tasks_at_two_sizes(spark, close_month) == [1001, 10_001]
    assert agrees_in_small_tasks(queries.streaks_month_close)


def test_longest_streaks_task_count_scales_with_input(spark, agrees_in_small_tasks):
    def get_longest_streaks(*dfs):
        return streaks.longest_streaks(*dfs, AS_OF, 3)

    assert count_tasks_at_two_sizes(spark, get_longest_streaks) == [1000, 10_000]
    assert agrees_in_small_tasks(queries.longest_streaks)


def test_backfill_sorts_one_run_per_customer_and_date(spark, monkeypatch):
    days = month_ends("2024-01-01", "2024-12-31")
    amount_by_level = {"1": 400_000, "2": 2_000_000, "3": 4_000_000}
    history = [
        ("a", day, amount_by_level[level]) for day, level in zip(days, "112231112233")
    ]
    dfs = table(spark, balances.BALANCES_SCHEMA, history), table(
        spark, balances.WITHDRAWALS_SCHEMA, []
    )
    run_counts = []
    original_best_streaks = streaks.best_streaks

    def best_streaks_spy(runs_df, *args, **kwargs):
        run_counts.append(runs_df.count())
        return original_best_streaks(runs_df, *args, **kwargs)

    monkeypatch.setattr(streaks, "best_streaks", best_streaks_spy)
    assert sorted(collect_tuples(streaks.longest_streaks_by_date(*dfs, days, 2))) == [
        *((day, "a", 2, days[1], "N1") for day in days[1:3]),
        *((day, "a", 2, days[3], "N2") for day in days[3:6]),
        (days[6], "a", 2, days[6], "N1"),
        *((day, "a", 3, days[7], "N1") for day in days[7:]),
    ]
    assert run_counts == [len(days)]


def test_runs_are_merged_and_numbered_in_one_sort(spark):
    spans_df = table(
        spark,
        "identificacion string, since int, until int, saldo bigint, nivel string",
        [
            ("a", 9, 11, None, "N0"),
            ("a", 1, 1, 5, "N0"),
            ("a", 2, 3, None, "N0"),
            ("a", 4, 4, 5, "N0"),
            ("a", 5, 5, 400_000, "N1"),
            ("a", 6, 6, 5, "N0"),
            ("a", 8, 8, 5, "N0"),
            ("b", 12, 12, 5, "N0"),
        ],
    )
    runs_df = streaks.level_runs(spans_df.repartition("identificacion"))
    assert sorted(collect_tuples(runs_df)) == [
        ("a", "N0", 1, 4, 2),
        ("a", "N0", 6, 6, 0),
        ("a", "N0", 8, 11, 3),
        ("a", "N1", 5, 5, 0),
        ("b", "N0", 12, 12, 0),
    ]
    assert get_last_stage_buffering_operators(
        streaks.list_streaks(runs_df, AS_OF, 3)
    ) == ["Sort"]


def test_longest_streaks_buffers_balances_and_spans_once_each(spark):
    latest_df = balances.numbered_balances(
        generate_accepted_rows(spark, ROWS, ROWS)
    ).drop("row_no")
    withdrawals_df = spark.range(3).selectExpr(
        "string(id) identificacion", "date'2024-06-01' fecha_retiro"
    )
    assert get_last_stage_buffering_operators(
        streaks.longest_streaks(latest_df, withdrawals_df, AS_OF, 3)
    ) == ["Sort", "Sort"]
