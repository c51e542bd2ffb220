"""The phone layers as stored tables. All customers and numbers are made up for the tests."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from quilate.config.contract import ValuesRule, load_contract
from quilate.config.thresholds import Limits
from quilate.core.scratch import materialize
from quilate.errors import ConfigurationError, ContractViolationError, MissingInputError
from quilate.operators import phone_rules, silver
from quilate.operators.alerts import failure_alerts
from quilate.operators.candidates import gold_candidates
from quilate.operators.history import build_phone_history, primary_phones
from quilate.operators.phone_rules import PhoneRules
from quilate.operators.run_health import run_health
from quilate.plans import gold_table
from quilate.plans.gold_table import GoldTable
from quilate.plans.phone_lake import PhoneLake
from quilate.plans.quality_jobs import check_release
from quilate.queries.inputs import PhoneInputs
from quilate.sources.tables import CUSTOMERS_SCHEMA, PHONE_RULES_SCHEMA
from tests.support import (
    to_multiset,
    create_phone_records_df,
    table,
    collect_tuples,
    utc,
)

ONE = "+573001111111"
TWO = "+573002222222"
HOME = "+576013333333"
RECORDS = [
    ("a", ONE, utc(2024, 1, 1), "r1"),
    ("b", TWO, utc(2024, 1, 1), "r1"),
    ("a", "300 111 1111", utc(2024, 3, 1), "r2"),
    ("a", HOME, utc(2024, 3, 1, 5), "r2"),
    ("b", "NA", utc(2024, 3, 1), "r2"),
    ("b", ONE, utc(2024, 4, 1), "r3"),
    (None, ONE, utc(2024, 4, 1), "r3"),
    ("a", "12", utc(2024, 4, 1), "r3"),
    ("a", TWO, utc(2024, 2, 1), "r4"),
]
LENIENT_LIMITS = {"valid_rate": Limits(warning=0.9, error=0.5)}


@pytest.fixture
def raw(spark):
    return create_phone_records_df(spark, RECORDS)


@pytest.fixture
def customers(spark):
    return table(spark, CUSTOMERS_SCHEMA, [("a",), ("b",)])


@pytest.fixture
def candidates(spark, raw, rules):
    return spark.createDataFrame(
        gold_candidates(silver.build_silver(raw, rules), rules).toArrow()
    )


def collect_validity_periods(gold_df):
    return to_multiset(
        gold_df.select(
            "customer_id", "phone_e164", "valid_from", "valid_to", "is_primary"
        )
    )


def runs(spark, *run_ids):
    return table(
        spark, "run_id string, verdict string", [(run_id, "ok") for run_id in run_ids]
    )


def test_build_applies_quality_gate_and_merges_late_arriving_record(
    spark, raw, rules, customers, tmp_path
):
    lake = PhoneLake(spark, str(tmp_path))

    def build_runs(*run_ids):
        verdicts_df = lake.build([raw], rules, customers, LENIENT_LIMITS, run_ids)
        return dict(collect_tuples(verdicts_df.select("run_id", "verdict")))

    assert build_runs("r1", "r2") == {"r1": "ok", "r2": "warning"}
    assert build_runs("r3") == {"r3": "error"}
    assert lake.gold.versions() == [1]
    build_runs("r2", "r4")

    assert collect_validity_periods(lake.gold.read()) == to_multiset(
        [
            ("a", ONE, date(2024, 1, 1), date(2024, 1, 31), False),
            ("a", TWO, date(2024, 2, 1), date(2024, 2, 29), False),
            ("a", ONE, date(2024, 3, 1), None, False),
            ("a", HOME, date(2024, 3, 1), None, True),
            ("b", TWO, date(2024, 1, 1), None, True),
        ]
    )
    published_verdicts = dict(collect_tuples(lake.gold.runs().drop("version")))
    assert published_verdicts == {"r1": "ok", "r2": "warning", "r4": "ok"}
    assert lake.bronze.read().count() == lake.silver.read().count() == len(RECORDS)
    assert (tmp_path / "silver/phone_valid/load=3/ingestion_date=2024-02-01").is_dir()
    metrics_df = lake.quality.metrics.read()
    key_counts = to_multiset(
        metrics_df.select("run_id", "layer", "metric_name", "source_system")
    )
    assert set(key_counts.values()) == {1} and {key[0] for key in key_counts} == {
        "r1",
        "r2",
        "r3",
        "r4",
    }
    gold_lineage_df = lake.quality.lineage.read().filter(
        "downstream_table = 'phone_trusted'"
    )
    assert to_multiset(gold_lineage_df.select("run_id")) == to_multiset(
        [("r1",), ("r2",), ("r4",)]
    )

    (report_file,) = tmp_path.glob("quality/reports/*/run_id=r3/*.json")
    report = json.loads(report_file.read_text())
    assert (report["verdict"], report["error_metrics"]) == ("error", ["valid_rate"])
    assert report["freshness_hours"] is None


def test_run_is_removed_from_gold_when_later_delivery_fails_quality_gate(
    spark, rules, customers, tmp_path
):
    invalid_records = [("b", "NA", utc(2024, 3, 1), "r2")] * 3
    raw_df = create_phone_records_df(spark, [*RECORDS[:4], *invalid_records])
    crm_df = raw_df.filter("record_id < 4")
    kyc_df = raw_df.filter("record_id >= 4").replace("CRM", "KYC")
    lake = PhoneLake(spark, str(tmp_path))
    lake.build([crm_df], rules, customers, LENIENT_LIMITS)
    assert to_multiset(lake.gold.read().select("run_id")) == {("r1",): 2, ("r2",): 1}

    lake.build([kyc_df], rules, customers, LENIENT_LIMITS)

    first_run_df = gold_candidates(
        silver.build_silver(raw_df.filter("run_id = 'r1'"), rules), rules
    )
    assert to_multiset(lake.gold.read()) == to_multiset(
        build_phone_history(first_run_df)
    )
    gold_lineage_df = lake.quality.lineage.read().filter(
        "downstream_table = 'phone_trusted'"
    )
    assert (
        collect_tuples(lake.gold.runs()["run_id",])
        == collect_tuples(gold_lineage_df["run_id",])
        == [("r1",)]
    )
    run_log_df = lake.quality.run_log.read()
    alerts_df = failure_alerts(
        run_log_df, lake.quality.metrics.read(), min_valid_rate=0.1
    )
    assert collect_tuples(alerts_df) == [
        ("r2", "job_failed", 0.4, "beyond the error threshold: valid_rate")
    ]
    assert dict(collect_tuples(run_health(run_log_df)["run_id", "state"])) == {
        "r1": "succeeded",
        "r2": "failed",
    }
    counters_df = lake.quality.counters.read().filter("processing_time_seconds > 0")
    expected_totals = {("r1", layer, 2) for layer in ("bronze", "silver", "gold")}
    expected_totals |= {("r2", "bronze", 5), ("r2", "silver", 5), ("r2", "gold", 2)}
    assert to_multiset(
        counters_df.select("run_id", "layer", "total_records")
    ) == to_multiset(expected_totals)


def test_failed_run_is_logged_with_phone_numbers_masked(
    spark, raw, rules, customers, tmp_path
):
    def raise_write_error(*_):
        raise OSError(f"made up for the test: can't store {ONE} or 300 222 2222")

    lake = PhoneLake(spark, str(tmp_path))
    lake.silver.append = raise_write_error
    with pytest.raises(OSError):
        lake.build([raw], rules, customers, LENIENT_LIMITS, ["r1"])
    message = "OSError: made up for the test: can't store +******* or *******"
    run_log_df = lake.quality.run_log.read().select(
        "run_id", "succeeded", "error_message"
    )
    assert collect_tuples(run_log_df) == [("r1", False, message)]


def test_incremental_publish_processes_only_affected_buckets(
    spark, rules, tmp_path, monkeypatch
):
    records = [(f"c{n}", f"+57300000{n:04}", utc(2024, 1, 1), "r1") for n in range(200)]
    records += [("c0", HOME, utc(2099, 1, 1), "r1"), ("c1", ONE, utc(2024, 3, 1), "r2")]
    records += [("c1", TWO, utc(2024, 2, 1), "r3")]
    validated_df = silver.validate_records(
        create_phone_records_df(spark, records), rules
    )
    candidates_df = materialize(gold_candidates(validated_df, rules))
    gold = GoldTable(spark, str(tmp_path))
    replayed_files = []
    gold.publish(candidates_df, runs(spark, "r1"))
    initial_files = set(gold.read().inputFiles())
    read_observations = gold._observations

    def spy_on_observations(*args):
        df = read_observations(*args)
        replayed_files.extend(
            file for file in df.inputFiles() if "/observations/" in file
        )
        return df

    monkeypatch.setattr(gold, "_observations", spy_on_observations)
    gold.publish(candidates_df, runs(spark, "r2"))
    assert not replayed_files, "another customer's future record makes nobody late"
    gold.publish(candidates_df, runs(spark, "r3"))
    assert len(replayed_files) == 2, "one bucket of each earlier load"
    assert (
        len(initial_files) == 16
        and len(initial_files - set(gold.read().inputFiles())) == 1
    )
    assert to_multiset(gold.read()) == to_multiset(build_phone_history(candidates_df))

    monkeypatch.setattr(
        gold_table, "bucket_count", lambda row_count: 32 if row_count > 50 else 16
    )
    gold.publish(candidates_df, runs(spark, "r3"))
    assert all("/version=4/of32=" in file for file in gold.read().inputFiles())
    assert to_multiset(gold.read()) == to_multiset(build_phone_history(candidates_df))


def test_reprocess_with_updated_rules_blocks_one_run_and_publishes_another(
    spark, rules, customers, tmp_path
):
    shared_phone_records = [
        (customer, HOME, utc(2024, 2, 1), "r2") for customer in "abcd"
    ]
    raw_df = create_phone_records_df(
        spark, [*RECORDS[:2], *shared_phone_records, ("a", ONE, utc(2023, 1, 1), "r0")]
    )
    limits = {"valid_rate": Limits(0.9, 0.6), "missing_rate": Limits(0.1, 0.5)}
    lake = PhoneLake(spark, str(tmp_path))
    lake.build([raw_df], rules, customers, limits)
    bronze_paths = set(tmp_path.glob("bronze/**/*"))
    updated_rules = rules.with_placeholders([TWO]).with_whitelisted([HOME])

    changes_df = lake.reprocess_gold(updated_rules, customers, limits)

    expected = [("a", ONE, False, "updated"), ("b", TWO, True, "removed")]
    expected += [(customer, HOME, True, "added") for customer in "abcd"]
    assert to_multiset(
        changes_df.select("customer_id", "phone_e164", "is_primary", "change")
    ) == to_multiset(expected)
    assert to_multiset(lake.gold.runs().select("run_id")) == to_multiset(
        [("r0",), ("r2",)]
    )
    assert lake.reprocess_gold(updated_rules, customers, limits).isEmpty()
    assert set(tmp_path.glob("bronze/**/*")) == bronze_paths


def test_rolled_back_run_is_excluded_and_can_be_republished(
    spark, candidates, tmp_path
):
    def build_expected_history(*run_ids):
        return to_multiset(
            build_phone_history(candidates.filter(col("run_id").isin(*run_ids)))
        )

    gold = GoldTable(spark, str(tmp_path))
    baseline_version = gold.publish(candidates, runs(spark, "r1"))
    gold.publish(candidates, runs(spark, "r4"))
    gold.restore(gold.restore(baseline_version))
    assert to_multiset(gold.read()) == build_expected_history("r1")
    gold.publish(candidates, runs(spark, "r2"))
    assert to_multiset(gold.read()) == build_expected_history("r1", "r2")
    gold.publish(candidates, runs(spark, "r4"))
    assert to_multiset(gold.read()) == build_expected_history("r1", "r2", "r4")
    gold.publish(candidates.limit(0), runs(spark, "r1"))
    assert to_multiset(gold.read()) == build_expected_history("r2", "r4")


@pytest.mark.usefixtures("as_if_large")
def test_incremental_publish_matches_full_rebuild(spark, sample_dir, tmp_path):
    candidates_df = materialize(PhoneInputs(spark, sample_dir).candidates)
    run_ids = sorted(
        run_id for (run_id,) in to_multiset(candidates_df.select("run_id").distinct())
    )
    gold = GoldTable(spark, str(tmp_path))
    for batch in (run_ids[:5], run_ids[5:-1], run_ids[-1:]):
        gold.publish(candidates_df, runs(spark, *batch))
    assert to_multiset(gold.read()) == to_multiset(build_phone_history(candidates_df))


def test_contract_violation_blocks_gold_publish(spark, candidates, tmp_path):
    contract = load_contract()
    contract.rules.append(ValuesRule("mobile_only", "phone_type", "error", ["mobile"]))
    gold = GoldTable(spark, str(tmp_path), contract)
    with pytest.raises(ContractViolationError, match="mobile_only"):
        gold.publish(candidates, runs(spark, "r2"))
    assert gold.versions() == [] and gold.runs().isEmpty()


def test_primary_phone_ranking_is_configurable(candidates):
    mobile_first = [col("phone_type") != "mobile"]
    primary_df = primary_phones(build_phone_history(candidates), mobile_first).filter(
        "customer_id = 'a'"
    )
    assert collect_tuples(primary_df.select("phone_e164", "other_phones")) == [
        (ONE, [HOME])
    ]


def test_bronze_ingest_is_idempotent_per_run_and_source(spark, tmp_path):
    lake = PhoneLake(spark, str(tmp_path))
    feed_df = table(
        spark, "record_id bigint, phone string", [(1, ""), (1, ""), (2, None)]
    )
    crm_df, kyc_df = (
        silver.add_audit_columns(feed_df, source, "007", utc(2024, 1, 1))
        for source in ("CRM", "KYC")
    )
    lake.ingest([crm_df])
    lake.ingest([crm_df, kyc_df])
    bronze_df = lake.bronze.read().select("source_system", "run_id", "phone")
    assert to_multiset(bronze_df) == to_multiset(
        [(s, "007", p) for s in ("CRM", "KYC") for p in ("", "", None)]
    )
    assert spark.read.parquet(lake.bronze.path).count() == 6
    with pytest.raises(ConfigurationError):
        lake.ingest([feed_df])


def test_reprocess_rewrites_only_changed_date_partitions(spark, raw, rules, tmp_path):
    lake = PhoneLake(spark, str(tmp_path))
    stricter_rules = rules.with_placeholders([" 12 "])
    lake.ingest([raw])
    lake.validate(raw, rules)
    files_before = set(tmp_path.rglob("ingestion_date=*/*.parquet"))

    changes_df = lake.reprocess(stricter_rules)

    assert collect_tuples(changes_df.select("old_reason", "new_reason")) == [
        ("bad_format", "placeholder")
    ]
    files_after = set(tmp_path.rglob("ingestion_date=*/*.parquet"))
    rewritten_partitions = {
        file.parent.relative_to(tmp_path) for file in files_before ^ files_after
    }
    assert rewritten_partitions == {
        Path("silver/phone_valid/load=2/ingestion_date=2024-04-01")
    }
    assert to_multiset(lake.silver.read()) == to_multiset(
        silver.build_silver(raw, stricter_rules)
    )
    assert lake.reprocess(stricter_rules).isEmpty()


def test_whitelisting_removes_number_from_review_queue_of_reprocessed_run(
    spark, rules, tmp_path
):
    shared_phone_records = [
        (customer, ONE, utc(2024, 1, 1), run_id)
        for customer in "abcd"
        for run_id in ("r1", "r2")
    ]
    validated_df = silver.validate_records(
        create_phone_records_df(spark, shared_phone_records), rules
    )
    whitelist_rules = PhoneRules(
        table(spark, PHONE_RULES_SCHEMA, [(1, "whitelist", ONE, "allowed")])
    )
    quality = PhoneLake(spark, str(tmp_path)).quality
    quality.write_review_queue(validated_df, rules)
    queue_df = quality.write_review_queue(
        validated_df.filter("run_id = 'r2'"), whitelist_rules
    )
    assert collect_tuples(queue_df) == [("r1", ONE, 4, 4, ["CRM"])]


def test_release_check_evaluates_single_run(raw, rules, customers):
    silver_df = silver.build_silver(raw, rules)
    assert check_release(silver_df, rules, customers, "r1").passed
    failed_result = check_release(silver_df, rules, customers, "r2")
    assert failed_result.failed_checks == ["missing_rate", "valid_rate"]
    with pytest.raises(MissingInputError):
        check_release(silver_df, rules, customers, "r9")


def test_joined_rules_match_inlined_rules(spark, awkward_dir, monkeypatch):
    inputs = PhoneInputs(spark, awkward_dir)
    monkeypatch.setattr(phone_rules, "INLINE_LIMIT", 2)
    joined_rules = PhoneRules(inputs.rules.table)
    silver_df = silver.build_silver(inputs.raw, joined_rules)
    assert to_multiset(silver_df) == to_multiset(inputs.silver)
    assert to_multiset(gold_candidates(silver_df, joined_rules)) == to_multiset(
        inputs.candidates
    )


def test_empty_feed_creates_no_bronze_load(spark, raw, tmp_path):
    lake = PhoneLake(spark, str(tmp_path))
    lake.ingest([raw.limit(0)])
    assert lake.bronze.deliveries().isEmpty() and lake.bronze.read().isEmpty()
