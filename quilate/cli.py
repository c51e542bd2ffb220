"""Command-line interface for running the jobs from a scheduler or CI.

The exit status is 0 on success, 1 when the data failed a check, and 2 when the job couldn't run.
"""

from __future__ import annotations

import argparse
import logging
import os
import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quilate.config.contract import load_contract
from quilate.config.thresholds import load_thresholds
from quilate.core.folders import require_path
from quilate.errors import (
    ConfigurationError,
    ContractViolationError,
    MissingInputError,
    QuilateError,
)
from quilate.functions.dates import as_date
from quilate.operators.phone_rules import PhoneRules
from quilate.operators.silver import to_bronze, validate_records
from quilate.plans import contract_jobs, gold_jobs, page_jobs, quality_jobs, retention
from quilate.plans.month_close import MonthlyStreaks
from quilate.plans.phone_lake import PhoneLake
from quilate.plans.streak_jobs import StreakStore
from quilate.session import build_session
from quilate.sources import tables
from quilate.sources.tables import read_parquet
from quilate.sources.workbooks import read_workbook_files
from quilate.streaming.jobs import read_file_stream
from quilate.streaming.phones import IngestStream, TrustedPhoneStream

log = logging.getLogger(__name__)

PASSED, FAILED_CHECK, COULD_NOT_RUN = 0, 1, 2

Arguments = argparse.Namespace


def _streaks(spark: SparkSession, args: Arguments) -> bool:
    """Find each customer's longest debt-level streak and write the result as CSV."""
    store = StreakStore(spark, args.out)
    as_of = as_date(args.as_of)
    if args.workbooks:
        workbooks = read_workbook_files(spark, args.workbooks)
        export = store.process_workbooks(workbooks, as_of, args.min_months).export
    elif args.balances and args.withdrawals:
        balances = store.load_balances(
            read_parquet(spark, args.balances, tables.RAW_BALANCES_SCHEMA)
        )
        withdrawals = read_parquet(
            spark, args.withdrawals, tables.RAW_WITHDRAWALS_SCHEMA
        )
        store.publish_streaks(
            balances, store.load_withdrawals(withdrawals), as_of, args.min_months
        )
        export = store.export_with_preview()
    else:
        raise ConfigurationError(
            "give --workbooks, or both --balances and --withdrawals"
        )
    print(f"{export.total} customers in {export.folder}; the first by id:")
    for streak in export.preview:
        print(*streak, sep="\t")
    return True


def _close_month(spark: SparkSession, args: Arguments) -> bool:
    """Incrementally update the stored streaks with rows delivered since the last monthly close."""
    changes = MonthlyStreaks(spark, args.out).close(
        read_parquet(spark, args.balances, tables.RAW_BALANCES_SCHEMA),
        read_parquet(spark, args.withdrawals, tables.RAW_WITHDRAWALS_SCHEMA),
        args.as_of,
        args.min_months,
    )
    changes.groupBy("change").count().show()
    return True


def _inline_images(spark: SparkSession, args: Arguments) -> bool:
    """Write a copy of each HTML page with its local images embedded."""
    root, base_dir = (args.root, "/") if args.root else ("/", os.getcwd())
    requested_paths, asset_paths = (
        [posixpath.normpath(posixpath.join(base_dir, path)) for path in paths]
        for paths in (args.paths, ["/"] if args.root else args.assets)
    )
    output_root = args.output_root or root
    report = page_jobs.inline_pages(
        page_jobs.read_site(spark, requested_paths, asset_paths, root),
        output_root=output_root,
        work_dir=args.work_dir
        or page_jobs.open_work_dir(spark, output_root, requested_paths),
        requests=requested_paths,
        report_path=args.report,
    )
    print(f"wrote {report.written} of {report.found} pages")
    if report.report_folder:
        print(f"the report is in {report.report_folder}")
    return True


def _phones(spark: SparkSession, args: Arguments) -> bool:
    """Process phone feeds through Bronze, Silver and Gold; fails if a run was blocked."""
    lake = PhoneLake(spark, args.lake, load_contract(args.contract))
    thresholds = load_thresholds(args.thresholds)
    gate_results = lake.build(
        _read_feeds(spark, args),
        _rules(spark, args),
        _customers(spark, args),
        thresholds,
        args.runs,
    )
    _print_rows(gate_results.orderBy("published", "run_id"))
    return gate_results.filter("NOT published").isEmpty()


def _ingest_stream(spark: SparkSession, args: Arguments) -> bool:
    """Stream incoming phone records into Bronze and Silver, and into Gold if --customers is set."""
    stream = read_file_stream(
        spark, require_path(spark, args.inbox), tables.RAW_PHONES_SCHEMA
    )
    if args.customers:
        gate_args = _customers(spark, args), load_thresholds(args.thresholds)
        contract = load_contract(args.contract)
        job = TrustedPhoneStream(
            spark, args.out, _rules(spark, args), *gate_args, contract
        )
    else:
        job = IngestStream(spark, args.out, _rules(spark, args))
    job.start(stream, args.every).awaitTermination()
    return True


def _build_review_queue(spark: SparkSession, args: Arguments) -> bool:
    """Queue widely shared phone numbers from one or all runs for manual review."""
    lake = _open_existing_lake(spark, args)
    silver = quality_jobs.filter_by_run(lake.silver.read(), args.run)
    print(
        f"{lake.quality.write_review_queue(silver, _rules(spark, args)).count()} numbers queued"
    )
    return True


def _reprocess(spark: SparkSession, args: Arguments) -> bool:
    """Reprocess Silver after a rule change, and also Gold if --customers is set."""
    lake = PhoneLake(
        spark, require_path(spark, args.lake), load_contract(args.contract)
    )
    if args.customers:
        gate_args = _customers(spark, args), load_thresholds(args.thresholds)
        print(
            f"{lake.reprocess_gold(_rules(spark, args), *gate_args).count()} Gold versions changed"
        )
    else:
        print(
            f"{lake.reprocess(_rules(spark, args)).count()} records have a new verdict"
        )
    return True


def _lookup_phones(spark: SparkSession, args: Arguments) -> bool:
    """Print all phone records for the given customers."""
    _print_rows(gold_jobs.lookup_customers(_read_gold(spark, args), args.ids))
    return True


def _rollback(spark: SparkSession, args: Arguments) -> bool:
    """Roll back Gold to an earlier version."""
    new_version = _open_existing_lake(spark, args).gold.restore(args.version)
    print(f"version {new_version} is current and equals version {args.version}")
    return True


def _list_expired_folders(spark: SparkSession, args: Arguments) -> bool:
    """List the Bronze and Silver partitions that are past their retention period."""
    lake = _open_existing_lake(spark, args)
    for layer, table in {"bronze": lake.bronze, "silver": lake.silver}.items():
        cutoff = retention.get_retention_cutoff(
            args.as_of, retention.RETENTION_MONTHS[layer]
        )
        for folder in retention.list_expired_partitions(spark, table.path, cutoff):
            print(folder)
    return True


def _write_metrics(spark: SparkSession, args: Arguments) -> bool:
    """Write KPIs and reports for one or all runs; fails after writing if a run has an error."""
    lake = _open_existing_lake(spark, args)
    thresholds = load_thresholds(args.thresholds)
    metrics = quality_jobs.measure_silver(
        lake.silver.read(), _rules(spark, args), _customers(spark, args), args.run
    )
    if metrics.kpis.isEmpty():
        raise MissingInputError(f"{args.lake} holds no run")
    lake.quality.write_reports(metrics, thresholds)
    return not lake.quality.add_metrics(metrics, thresholds).failed


def _write_alerts(spark: SparkSession, args: Arguments) -> bool:
    """Write alert payloads for the latest run's KPIs, and for failed runs if --job-runs is set."""
    store = quality_jobs.QualityStore(spark, args.out, args.dashboard_link)
    if args.metrics:
        history = read_parquet(spark, args.metrics, tables.METRICS_SCHEMA)
    elif args.lake:
        history = _open_existing_lake(spark, args).quality.metrics.read()
    else:
        raise ConfigurationError("give --metrics or --lake")
    thresholds = load_thresholds(args.thresholds)
    print(
        f"{store.write_threshold_alerts(history, thresholds).count()} threshold alerts"
    )
    if args.job_runs:
        runs = read_parquet(spark, args.job_runs, tables.JOB_RUNS_SCHEMA)
        print(
            f"{store.write_failure_alerts(runs, history, thresholds).count()} failure alerts"
        )
    return True


def _check_freshness(spark: SparkSession, args: Arguments) -> bool:
    """Write staleness alert payloads for Gold and the sources; fails if any is still stale."""
    lake = _open_existing_lake(spark, args)
    thresholds = load_thresholds(args.thresholds)
    runs = lake.quality.run_log.read()
    if args.job_runs:
        runs = read_parquet(spark, args.job_runs, tables.JOB_RUNS_SCHEMA)
    now = args.now or datetime.now(timezone.utc)
    store = quality_jobs.QualityStore(spark, args.out, args.dashboard_link)
    alerts = store.write_staleness_alerts(
        runs,
        lake.bronze.read(),
        now.replace(tzinfo=now.tzinfo or timezone.utc),
        thresholds,
    )
    unresolved_count = alerts.filter("resumed_ts IS NULL").count()
    print(f"{alerts.count()} silences, of which {unresolved_count} still last")
    return not unresolved_count


def _validate(spark: SparkSession, args: Arguments) -> bool:
    """Validate a table against its data contract; fails only on error-severity rules."""
    contract = load_contract(args.contract)
    result = contract_jobs.check_contract(_read_gold(spark, args), contract)
    result.findings.show(len(contract.rules), truncate=False)
    return result.passed


def _check_release(spark: SparkSession, args: Arguments) -> bool:
    """Pass or block a deployment based on the data quality of a staged run."""
    rules = _rules(spark, args)
    silver = validate_records(to_bronze(_read_feeds(spark, args)), rules)
    decision = quality_jobs.check_release(
        silver, rules, _customers(spark, args), args.run
    )
    print("pass" if decision.passed else f"block: {', '.join(decision.failed_checks)}")
    return decision.passed


def _open_existing_lake(spark: SparkSession, args: Arguments) -> PhoneLake:
    return PhoneLake(spark, require_path(spark, args.lake))


def _read_gold(spark: SparkSession, args: Arguments) -> DataFrame:
    if bool(args.table) == bool(args.lake):
        raise ConfigurationError("give either --table or --lake")
    if args.lake:
        return _open_existing_lake(spark, args).gold.read()
    return tables.read_with_inferred_schema(spark, args.table)


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _read_feeds(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    return [read_parquet(spark, path, tables.RAW_PHONES_SCHEMA) for path in args.feeds]


def _rules(spark: SparkSession, args: Arguments) -> PhoneRules:
    return PhoneRules(read_parquet(spark, args.rules, tables.PHONE_RULES_SCHEMA))


def _customers(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet(spark, args.customers, tables.CUSTOMERS_SCHEMA)


_OPTIONS = {
    "as-of": {"metavar": "YYYY-MM-DD", "help": "the date that the job treats as today"},
    "assets": {
        "nargs": "+",
        "default": [],
        "help": "further folders that images may come from",
    },
    "balances": {"help": "Parquet table of raw balance rows"},
    "contract": {"help": "YAML data contract, instead of the standard one"},
    "customers": {"help": "Parquet table of all customers"},
    "dashboard-link": {"help": "the link that every alert carries"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "feeds": {"nargs": "+", "help": "Parquet tables of raw phone records"},
    "ids": {"nargs": "+", "help": "customer ids"},
    "inbox": {"help": "folder where the files arrive"},
    "job-runs": {"help": "Parquet table of the scheduler's runs"},
    "lake": {"help": "folder that holds Bronze, Silver, Gold and the quality outputs"},
    "metrics": {"help": "Parquet table of the metric history"},
    "min-months": {"type": int, "help": "the shortest run that counts as a streak"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time of the check, in UTC by default",
    },
    "out": {"help": "folder for the job's tables and reports"},
    "output-root": {"help": "where the copies go, instead of beside their originals"},
    "paths": {"nargs": "+", "help": "HTML files, and folders to search at any depth"},
    "report": {"help": "folder for the JSON report of successes and failures"},
    "root": {
        "help": "folder or URI that the paths lie under; any image in it may be embedded"
    },
    "rules": {
        "help": "Parquet table of placeholder, whitelist, country and type rules"
    },
    "run": {"help": "a run id"},
    "runs": {"nargs": "+", "help": "the run ids to process, instead of all"},
    "table": {"help": "Parquet table in the shape of Gold"},
    "thresholds": {"help": "JSON thresholds, instead of the standard ones"},
    "version": {"type": int, "help": "a version of Gold"},
    "withdrawals": {"help": "Parquet table of raw withdrawal rows"},
    "work-dir": {
        "help": "folder for this batch's state, instead of one in the shared folder"
    },
    "workbooks": {
        "nargs": "+",
        "help": "XLSX files, and folders to search at any depth",
    },
}

# Command name -> (handler, required arguments, optional arguments).
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], bool], str, str]] = {
    "streaks": (_streaks, "as-of min-months out", "workbooks balances withdrawals"),
    "close-month": (_close_month, "balances withdrawals as-of min-months out", ""),
    "inline": (_inline_images, "paths", "report assets root output-root work-dir"),
    "phones": (_phones, "lake feeds rules customers", "runs thresholds contract"),
    "ingest-stream": (
        _ingest_stream,
        "inbox rules out",
        "every customers thresholds contract",
    ),
    "review-queue": (_build_review_queue, "lake rules", "run"),
    "reprocess": (_reprocess, "lake rules", "customers thresholds contract"),
    "lookup": (_lookup_phones, "ids", "table lake"),
    "rollback": (_rollback, "lake version", ""),
    "expired": (_list_expired_folders, "lake as-of", ""),
    "metrics": (_write_metrics, "lake rules customers", "run thresholds"),
    "alerts": (_write_alerts, "out", "metrics lake job-runs thresholds dashboard-link"),
    "watchdog": (
        _check_freshness,
        "lake out",
        "now job-runs thresholds dashboard-link",
    ),
    "validate": (_validate, "", "table lake contract"),
    "release-check": (_check_release, "feeds rules customers run", ""),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quilate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--verbose", action="store_true", help="also show Spark's warnings"
        )
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quilate").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN" if args.verbose else "ERROR")
    try:
        return PASSED if args.job(spark, args) else FAILED_CHECK
    except QuilateError as error:
        log.error("%s", error)
        return (
            FAILED_CHECK if isinstance(error, ContractViolationError) else COULD_NOT_RUN
        )
