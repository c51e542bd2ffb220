"""Tests for CLI commands, their output and exit codes."""

import json

import pytest

from quilate.cli import COULD_NOT_RUN, FAILED_CHECK, PASSED, main
from quilate.plans import page_jobs
from quilate.sources.tables import RAW_PHONES_SCHEMA
from tests.support import utc, write_table
from tests.workbook_builder import build_upload_workbook

pytestmark = pytest.mark.usefixtures("spark")

SOUND_RUN = "20240615_0800"
DIRTY_RUN = "20240617_0000"


def run(command):
    return main(command.split())


def read_payloads(directory):
    texts = (file.read_text() for file in directory.rglob("*.json"))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_streaks(tmp_path, capsys):
    (tmp_path / "book.xlsx").write_bytes(
        build_upload_workbook([["ana", "2024-09-30", 1]])
    )
    command = f"streaks --min-months 3 --out {tmp_path}/out --workbooks {tmp_path}"
    assert run(f"{command}/book.xlsx --as-of 2024-12-15") == PASSED
    assert "ana\t3\t2024-11-30\tN0" in capsys.readouterr().out
    assert run(f"{command}/book.xlsx --as-of tomorrow") == COULD_NOT_RUN
    assert run(f"{command}/absent.xlsx --as-of 2024-12-15") == COULD_NOT_RUN


def test_streaks_and_close_month_report_same_customer_count(
    awkward_dir, tmp_path, capsys
):
    input_args = (
        f"--balances {awkward_dir}/historia.parquet --as-of 2024-12-15 --min-months 3"
    )
    input_args += f" --withdrawals {awkward_dir}/retiros.parquet"
    assert run(f"streaks {input_args} --out {tmp_path}/whole") == PASSED
    customer_count = capsys.readouterr().out.split()[0]
    assert run(f"close-month {input_args} --out {tmp_path}/monthly") == PASSED
    assert f"|added|{customer_count}|" in capsys.readouterr().out.replace(" ", "")


def test_inline(tmp_path, monkeypatch, capsys):
    monkeypatch.chdir(tmp_path)
    (tmp_path / "page.html").write_text("<img src=dot.gif>")
    (tmp_path / "page_ok.html").write_text("an earlier copy")
    (tmp_path / "dot.gif").write_text("dot")
    assert run("inline --paths page.html") == PASSED
    assert "wrote 1 of 1 pages" in capsys.readouterr().out
    assert (
        tmp_path / "page_ok_2.html"
    ).read_text() == '<img src="data:image/gif;base64,ZG90">'
    assert run("inline --paths absent") == COULD_NOT_RUN


def test_inline_resumes_by_default_and_embeds_any_image_under_root(
    tmp_path, monkeypatch
):
    (tmp_path / "portal").mkdir()
    (tmp_path / "portal/page.html").write_text("<img src=/dot.gif>")
    (tmp_path / "dot.gif").write_text("dot")
    command = (
        f"inline --root {tmp_path} --paths /portal/page.html --report {tmp_path}/report"
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(page_jobs, "save_report")
        run(command)

    assert run(command) == PASSED
    outputs = {path.name: path.read_text() for path in tmp_path.glob("portal/*_ok*")}
    assert outputs == {"page_ok.html": '<img src="data:image/gif;base64,ZG90">'}
    assert run(command) == PASSED and (tmp_path / "portal/page_ok_2.html").exists()


def test_phone_pipeline_and_maintenance_commands(awkward_dir, tmp_path, capsys):
    lake_arg = f"--lake {tmp_path}"
    rules_arg = f"--rules {awkward_dir}/phone_rules.parquet"
    input_args = f"{rules_arg} --customers {awkward_dir}/customer_master.parquet"
    feeds_arg = f"--feeds {awkward_dir}/phone_raw.parquet"
    assert (
        run(
            f"phones {lake_arg} {feeds_arg} {input_args} --runs {SOUND_RUN} {DIRTY_RUN}"
        )
        == FAILED_CHECK
    )
    assert run(f"metrics {lake_arg} {input_args} --run {SOUND_RUN}") == PASSED
    assert run(f"metrics {lake_arg} {input_args}") == FAILED_CHECK
    assert (
        run(f"release-check {feeds_arg} {input_args} --run {DIRTY_RUN}") == FAILED_CHECK
    )
    assert run(f"validate {lake_arg}") == PASSED
    assert (
        run(f"validate --table {awkward_dir}/phone_trusted_prior.parquet")
        == FAILED_CHECK
    )
    assert run(f"rollback {lake_arg} --version 1") == PASSED
    assert run(f"rollback {lake_arg} --version 9") == COULD_NOT_RUN
    assert run(f"review-queue {lake_arg} {rules_arg} --run {DIRTY_RUN}") == PASSED
    assert run(f"reprocess {lake_arg} {rules_arg}") == PASSED
    assert run(f"lookup {lake_arg} --ids C1 nobody") == PASSED
    watchdog_command = f"watchdog {lake_arg} --out {tmp_path} --now 2024-07-01T00:00"
    assert run(watchdog_command) == FAILED_CHECK
    staleness_alerts = read_payloads(tmp_path / "staleness_alerts")
    assert (
        run(watchdog_command) == FAILED_CHECK
        and read_payloads(tmp_path / "staleness_alerts") == staleness_alerts
    )
    never_updated_alert = {
        "layer": "gold",
        "current_value": None,
        "threshold": 48,
        "severity": "error",
    }
    assert any(
        never_updated_alert.items() <= alert.items() for alert in staleness_alerts
    )
    assert run(f"expired {lake_arg} --as-of 2024-12-15") == PASSED
    output = capsys.readouterr().out
    assert "\nC1\t+" in output and "\nnobody\tNone" in output
    assert "0 records have a new verdict" in output
    assert "phone_valid/load=1/ingestion_date=2024-06-14" in output
    assert "phone_raw/load=1/ingestion_date=2024-06-14" not in output


def test_ingest_stream(spark, awkward_dir, tmp_path):
    # Synthetic test record.
    record = (1, "a", "NA", None, "CRM", utc(2024, 1, 1), "r")
    write_table(tmp_path / "inbox/first.parquet", RAW_PHONES_SCHEMA, [record, record])
    rules_arg = f"--rules {awkward_dir}/phone_rules.parquet"
    assert (
        run(f"ingest-stream --inbox {tmp_path}/inbox {rules_arg} --out {tmp_path}")
        == PASSED
    )
    layer_paths = [f"{tmp_path}/bronze/phone_raw", f"{tmp_path}/silver/phone_valid"]
    assert [spark.read.parquet(path).count() for path in layer_paths] == [2, 1]
    metrics_command = f"metrics {rules_arg} --customers {awkward_dir}/customer_master.parquet --lake {tmp_path}"
    assert run(metrics_command) == FAILED_CHECK
    assert run(f"{metrics_command}/inbox") == COULD_NOT_RUN


def test_alerts(awkward_dir, tmp_path):
    link = "https://dashboard.example.invalid/phones"
    input_args = f"--metrics {awkward_dir}/dq_metrics_history.parquet"
    input_args += f" --job-runs {awkward_dir}/job_runs.parquet"
    assert (
        run(f"alerts {input_args} --out {tmp_path} --dashboard-link {link}") == PASSED
    )
    threshold_alerts = read_payloads(tmp_path / "threshold_alerts")
    failure_alerts = read_payloads(tmp_path / "failure_alerts")
    required_fields = {"run_id", "metric", "current_value", "threshold", "severity"}
    assert threshold_alerts and all(
        required_fields <= set(alert) for alert in threshold_alerts
    )
    assert {alert["dashboard_link"] for alert in threshold_alerts + failure_alerts} == {
        link
    }
    assert "call +********4567, +***4567 or +123456" in {
        alert["error_message"] for alert in failure_alerts
    }
