"""Tests for models, sketches and sampling against held-out labels or exact results."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from quilate.models.anomalies import valid_rate_anomalies
from quilate.models.line_types import predict_line_types
from quilate.models.withdrawal_risk import withdrawal_risk
from quilate.operators.balances import BALANCES_SCHEMA, WITHDRAWALS_SCHEMA
from quilate.operators.sampling import sample_records
from quilate.queries import balances_sql, inputs_sql, quality_sql
from quilate.queries.phones import phone_type_model, staging_sample
from quilate.queries.quality import approx_phone_coverage, sampled_release_gate
from quilate.queries.streaks import withdrawal_risk_model
from quilate.sources.tables import (
    METRICS_SCHEMA,
    RAW_PHONES_SCHEMA,
    SCHEMAS,
    read_table,
)
from tests.support import (
    to_multiset,
    run_sql,
    read_table_rows,
    table,
    collect_tuples,
    utc,
    write_table,
)

JUNE = date(2024, 6, 30)


def area_under_curve(scores, labels):
    positives = [scores[key] for key, label in labels.items() if label]
    negatives = [scores[key] for key, label in labels.items() if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def test_withdrawal_risk_meets_baseline_auc_without_data_leakage(spark, sample_dir):
    balances = collect_tuples(run_sql(balances_sql.BALANCES_LOAD, sample_dir))
    withdrawal_dates = {
        c: day
        for c, day in collect_tuples(run_sql(balances_sql.WITHDRAWALS_LOAD, sample_dir))
        if day
    }
    active_customers = {
        c
        for c, month, _ in balances
        if month <= JUNE < withdrawal_dates.get(c, date.max)
    }
    labels = {
        c: withdrawal_dates.get(c, date.max) <= date(2024, 12, 31)
        for c in active_customers
    }
    baseline_scores = defaultdict(
        int, {c: -amount for c, month, amount in balances if month == JUNE}
    )

    result = collect_tuples(withdrawal_risk_model(spark, sample_dir))

    risk_scores = {customer: risk for customer, _, risk in result}
    assert to_multiset(row[:2] for row in result) == to_multiset(labels.items())
    assert all(0 <= risk <= 1 for risk in risk_scores.values())
    assert (
        area_under_curve(risk_scores, labels)
        >= area_under_curve(baseline_scores, labels) - 0.05
    )

    past_balances_df = table(
        spark, BALANCES_SCHEMA, [row for row in balances if row[1] <= JUNE]
    )
    past_withdrawals_df = table(
        spark,
        WITHDRAWALS_SCHEMA,
        [row for row in withdrawal_dates.items() if row[1] <= JUNE],
    )
    point_in_time_df = withdrawal_risk(
        past_balances_df, past_withdrawals_df, JUNE
    ).drop("withdrew")
    assert dict(collect_tuples(point_in_time_df)) == pytest.approx(
        risk_scores, abs=1e-9
    )


def test_withdrawal_risk_is_zero_without_past_withdrawals(spark):
    balances_df = table(
        spark,
        BALANCES_SCHEMA,
        [("old", date(1999, 1, 31), 2**63 - 1), ("new", JUNE, 0)],
    )
    withdrawals_df = table(
        spark,
        WITHDRAWALS_SCHEMA,
        [("new", date(2024, 7, 1)), ("old", date(2025, 1, 1))],
    )
    risk_df = withdrawal_risk(balances_df, withdrawals_df, JUNE)
    assert to_multiset(risk_df) == to_multiset(
        [("old", False, 0.0), ("new", True, 0.0)]
    )


def most_common_label(labels):
    return min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))[0]


def test_line_type_accuracy_meets_prefix_majority_baseline(spark, sample_dir):
    types_by_number = defaultdict(list)
    labels_by_prefix = defaultdict(list)
    for _, number, _, line_type, *_ in read_table_rows(
        sample_dir, "phone_trusted_prior"
    ):
        if number is not None and line_type in ("mobile", "home", "work"):
            types_by_number[number].append(line_type)
    labels = {
        number: most_common_label(types) for number, types in types_by_number.items()
    }
    for number in (number for number in labels if not number.endswith("0")):
        labels_by_prefix[number[:6]].append(labels[number])
    valid_numbers_sql = f"SELECT DISTINCT normalized_phone FROM ({inputs_sql.SILVER_BUILD}) WHERE is_valid"
    numbers = collect_tuples(run_sql(valid_numbers_sql, sample_dir))
    expected = [
        (number, labels.get(number), number.endswith("0")) for (number,) in numbers
    ]

    result = collect_tuples(phone_type_model(spark, sample_dir))

    assert to_multiset(row[:3] for row in result) == to_multiset(expected)
    held_out = [
        (n, label, predicted)
        for n, label, is_held_out, predicted in result
        if is_held_out and label
    ]
    baseline_correct = sum(
        most_common_label(labels_by_prefix.get(n[:6], ["none"])) == label
        for n, label, _ in held_out
    )
    assert len(held_out) >= 50
    assert (
        sum(label == predicted for _, label, predicted in held_out) >= baseline_correct
    )


def test_line_type_model_backs_off_and_ignores_held_out_labels(spark):
    # Synthetic phone numbers.
    labelled_rows = [
        ("+576010001", "home"),
        ("+573000001", "mobile"),
        ("+573100001", "mobile"),
    ]
    labelled_rows += [("+576010010", "work"), ("+576010020", "work")]
    gold_df = table(spark, "phone_e164 string, phone_type string", labelled_rows)
    expected = {"+576010010": "home", "+576990001": "home", "+34600000001": "mobile"}
    numbers_df = table(spark, "phone_e164 string", [(number,) for number in expected])

    def predict(labelled_df):
        return dict(
            collect_tuples(
                predict_line_types(numbers_df, labelled_df)[
                    "phone_e164", "predicted_type"
                ]
            )
        )

    assert predict(gold_df) == expected
    assert predict(gold_df.filter("phone_type = 'work'")) == dict.fromkeys(
        expected, "unknown"
    )


def test_valid_rate_anomalies_are_scored_per_source(spark):
    rng = Random(3)
    baselines = {"steady": (0.997, 0.0005), "noisy": (0.96, 0.01), None: (0.98, 0.0)}
    injected_anomalies = {
        ("r5", "steady"): 0.985,
        ("r6", "noisy"): 0.8,
        ("r7", None): 0.97,
    }
    injected_anomalies["r2", "new"] = 0.1
    rates = {
        (f"r{n}", source): mean + rng.uniform(-jitter, jitter)
        for n in range(100)
        for source, (mean, jitter) in baselines.items()
    }
    rates |= injected_anomalies | {("r1", "new"): 0.99, ("r9", "noisy"): None}
    history = [
        (
            run_id,
            utc(2024, 1, 1) + timedelta(int(run_id[1:])),
            "silver",
            "valid_rate",
            value,
            source,
        )
        for (run_id, source), value in rates.items()
    ]
    scored_df = valid_rate_anomalies(table(spark, METRICS_SCHEMA, history))
    assert scored_df.filter("score IS NOT NULL").count() == len(rates) - 1
    single_source_df = valid_rate_anomalies(
        table(spark, METRICS_SCHEMA, history).filter("source_system = 'new'")
    )
    assert dict(collect_tuples(single_source_df.select("run_id", "is_anomaly"))) == {
        "r1": False,
        "r2": True,
    }
    assert to_multiset(
        scored_df.filter("is_anomaly").select("run_id", "source_system")
    ) == to_multiset(injected_anomalies)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_coverage_is_within_tolerance_of_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT source_system, date_trunc('month', ingestion_date)::DATE AS month_start,
            count(*), count(DISTINCT customer_id), count(DISTINCT normalized_phone)
        FROM ({inputs_sql.SILVER_BUILD}) WHERE is_valid
        GROUP BY CUBE (source_system, month_start)"""
    exact_counts = {
        row[:3]: row[3:] for row in collect_tuples(run_sql(exact_sql, data_dir))
    }
    estimates = collect_tuples(approx_phone_coverage(spark, data_dir))
    assert to_multiset(row[:3] for row in estimates) == to_multiset(exact_counts)
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_sampling_deterministically_keeps_all_records_for_ten_percent_of_customers(
    spark, sample_dir
):
    def get_sampling_key(record):
        return (record[1] or "").strip() or record[0]

    records = set(read_table_rows(sample_dir, "phone_raw"))
    sample = collect_tuples(staging_sample(spark, sample_dir, seed=5))
    sampled_keys = set(map(get_sampling_key, sample))
    num_keys = len(set(map(get_sampling_key, records)))
    assert to_multiset(sample) == to_multiset(
        record for record in records if get_sampling_key(record) in sampled_keys
    )
    assert abs(len(sampled_keys) - num_keys / 10) <= 1 + 1.5 * num_keys**0.5

    repartitioned_df = read_table(spark, sample_dir, "phone_raw").repartition(5)
    assert to_multiset(sample_records(repartitioned_df, 0.1, seed=5)) == to_multiset(
        sample
    )
    assert to_multiset(sample_records(repartitioned_df, 0.1, seed=6)) != to_multiset(
        sample
    )
    assert [
        sample_records(repartitioned_df, fraction, seed=5).count()
        for fraction in (0, 1)
    ] == [0, len(records)]


def get_sampled_ids(spark, customer_ids):
    records_df = table(spark, RAW_PHONES_SCHEMA, list(enumerate(customer_ids)))
    return {
        customer
        for _, customer, *_ in collect_tuples(sample_records(records_df, 0.1, seed=0))
    }


def test_sampled_release_gate_counts_only_sampled_customers(
    spark, sample_dir, tmp_path
):
    sampled_ids = get_sampled_ids(
        spark, [row[0] for row in read_table_rows(sample_dir, "customer_master")]
    )
    result_df = sampled_release_gate(spark, sample_dir)
    for records, columns in [
        (
            collect_tuples(staging_sample(spark, sample_dir)),
            ["run_id", "valid_rate", "duplicate_pairs"],
        ),
        (read_table_rows(sample_dir, "phone_raw"), ["run_id", "missing_rate"]),
    ]:
        input_tables = {
            "phone_raw": records,
            "customer_master": [(customer,) for customer in sampled_ids],
            "phone_rules": read_table_rows(sample_dir, "phone_rules"),
        }
        for name, rows in input_tables.items():
            write_table(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
        expected = run_sql(quality_sql.RELEASE_GATE, tmp_path)
        assert to_multiset(result_df.select(columns)) == to_multiset(
            expected.select(columns)
        )


def test_detects_shared_number_when_only_one_owner_is_sampled(spark, tmp_path):
    customer_ids = {f"c{n}" for n in range(50)}
    sampled_ids = get_sampled_ids(spark, sorted(customer_ids))
    owner_ids = [min(sampled_ids), *sorted(customer_ids - sampled_ids)[:3]]
    # Synthetic phone number.
    record = ("+573001111111", None, "CRM", utc(2024, 1, 1), "r")
    input_tables = {
        "phone_raw": [(n, customer, *record) for n, customer in enumerate(owner_ids)],
        "customer_master": [(customer,) for customer in owner_ids],
        "phone_rules": [],
    }
    for name, rows in input_tables.items():
        write_table(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
    result_df = sampled_release_gate(spark, str(tmp_path))
    assert collect_tuples(result_df) == [("r", 1.0, 1.0, 0, ["missing_rate"], False)]
