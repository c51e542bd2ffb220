"""Streaming results match batch results regardless of input order, batching and restarts."""

from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from quilate.config.thresholds import load_thresholds
from quilate.operators.balances import WITHDRAWALS_SCHEMA
from quilate.operators.images import inline_images
from quilate.operators.pages import find_pages
from quilate.plans.phone_lake import PhoneLake
from quilate.queries import (
    inputs_sql,
    phones_sql,
    quality_sql,
    streaks_sql,
    streams_sql,
)
from quilate.queries.balances import load_typed_tables
from quilate.queries.pages import img_outcomes
from quilate.sources.tables import RAW_BALANCES_SCHEMA, SCHEMAS, read_table
from quilate.streaming import jobs, phones, tables
from quilate.streaming.jobs import read_file_stream
from quilate.streaming.pages import InliningStream, PathBucketedTable
from quilate.streaming.streaks import StreakStream
from tests.support import (
    to_multiset,
    run_sql,
    read_table_rows,
    table,
    collect_tuples,
    write_table,
)


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path):
    """Stream a table in random order, with one crash and restart between a batch's write and commit."""

    def run(table_name, job_class, *job_args):
        rows = read_table_rows(awkward_dir, table_name)
        Random(7).shuffle(rows)
        job_dir = f"{tmp_path}/job"
        input_dir = f"{tmp_path}/inbox"
        for part in (0, 1):
            write_table(
                f"{input_dir}/{part}.parquet", SCHEMAS[table_name], rows[part::3]
            )
        stream_df = read_file_stream(
            spark, input_dir, SCHEMAS[table_name], files_per_batch=1
        )

        failing_job = job_class(spark, job_dir, *job_args)
        handle_batch = failing_job.handle_batch

        def handle_and_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("a crash that is made up for the test")

        failing_job.handle_batch = handle_and_crash
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            failing_job.drain(stream_df)
        write_table(f"{input_dir}/2.parquet", SCHEMAS[table_name], rows[2::3])
        restarted_job = job_class(spark, job_dir, *job_args)
        restarted_job.drain(stream_df)
        return restarted_job

    return run


def test_streak_stream_matches_batch(spark, awkward_dir, run_roughly):
    _, withdrawals_df = load_typed_tables(spark, awkward_dir)
    job = run_roughly("historia", StreakStream, withdrawals_df, "2024-12-15", 3)
    assert to_multiset(job.result()) == to_multiset(
        run_sql(streaks_sql.LONGEST_STREAKS, awkward_dir)
    )


def test_inlining_stream_matches_batch(spark, awkward_dir, run_roughly):
    files_df = read_table(spark, awkward_dir, "site_files")
    job = run_roughly("site_files", InliningStream, files_df)
    assert to_multiset(job.result()) == to_multiset(
        inline_images(find_pages(files_df), files_df).drop("outcomes")
    )
    assert to_multiset(job.outcomes()) == to_multiset(img_outcomes(spark, awkward_dir))


def test_ingest_stream_matches_batch(spark, awkward_dir, rules, run_roughly):
    job = run_roughly("phone_raw", phones.IngestStream, rules)
    assert to_multiset(job.result()) == to_multiset(
        run_sql(inputs_sql.SILVER_BUILD, awkward_dir)
    )
    assert to_multiset(job.lake.bronze.read()) == to_multiset(
        run_sql(phones_sql.BRONZE_INGEST, awkward_dir)
    )


def test_trusted_phone_stream_writes_gold_readable_by_batch_jobs(
    spark, awkward_dir, rules, run_roughly
):
    customers_df = read_table(spark, awkward_dir, "customer_master")
    job = run_roughly(
        "phone_raw", phones.TrustedPhoneStream, rules, customers_df, load_thresholds()
    )
    lake = PhoneLake(spark, job.root)
    assert to_multiset(lake.gold.read()) == to_multiset(
        run_sql(phones_sql.TRUSTED_PHONES_BUILD, awkward_dir)
    )
    published_runs_sql = (
        f"SELECT run_id, verdict FROM ({quality_sql.PUBLICATION_GATE}) WHERE published"
    )
    for stored_df, sql in [
        (lake.gold.runs().drop("version"), published_runs_sql),
        (lake.quality.lineage.read(), quality_sql.RUN_LINEAGE),
        (lake.quality.metrics.read(), quality_sql.DQ_METRICS_CALCULATE),
    ]:
        assert to_multiset(stored_df) == to_multiset(run_sql(sql, awkward_dir))


def test_hourly_quality_stream_matches_batch(spark, awkward_dir, rules, run_roughly):
    thresholds = load_thresholds()["valid_rate"]
    job = run_roughly("phone_raw", phones.HourlyQualityStream, rules, thresholds)
    assert to_multiset(job.result()) == to_multiset(
        run_sql(streams_sql.HOURLY_QUALITY, awkward_dir)
    )


def test_shared_number_stream_matches_batch(spark, awkward_dir, rules, run_roughly):
    job = run_roughly("phone_raw", phones.SharedNumberStream, rules)
    assert to_multiset(job.result()) == to_multiset(
        run_sql(streams_sql.NUMBERS_SHARED_SINCE, awkward_dir)
    )


def test_current_phone_stream_matches_batch(spark, awkward_dir, rules, run_roughly):
    job = run_roughly("phone_raw", phones.CurrentPhoneStream, rules)
    assert to_multiset(job.result()) == to_multiset(
        run_sql(streams_sql.CURRENT_PHONES, awkward_dir)
    )


def test_correction_removes_streak_but_stale_row_does_not(spark, tmp_path):
    job = StreakStream(
        spark, str(tmp_path), table(spark, WITHDRAWALS_SCHEMA, []), "2024-03-31", 3
    )
    batches = [
        [(month + 10, "a", f"2024-{month}-1", 4e5) for month in (1, 2, 3)],
        [(1, "a", "2024-2-1", 9e6)],
        [(99, "a", "2024-2-1", 9e6)],
    ]
    streak = [("a", 3, date(2024, 3, 31), "N1")]
    for batch_id, (rows, expected) in enumerate(zip(batches, [streak, streak, []])):
        job.handle_batch(table(spark, RAW_BALANCES_SCHEMA, rows), batch_id)
        assert collect_tuples(job.result()) == expected


def test_compaction_preserves_rows_and_reduces_files_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    schema = "key int, value int"
    upsert_table = tables.UpsertTable(
        spark, str(tmp_path), schema, tables.make_latest_batch_resolver("key")
    )
    for batch_id in range(13):
        upsert_table.upsert(table(spark, schema, [(batch_id % 7, batch_id)]), batch_id)
    assert to_multiset(upsert_table.read()) == to_multiset(
        (n % 7, n) for n in range(6, 13)
    )
    assert to_multiset(upsert_table.read(before=8)) == to_multiset(
        (n % 7, n) for n in range(1, 8)
    )
    partition_dirs = {file.split("/")[-2] for file in upsert_table.read().inputFiles()}
    assert partition_dirs == {"batch=8", "batch=11", "batch=12"}


def test_single_key_lookup_prunes_state_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    resolver = tables.make_latest_batch_resolver("path")
    paths_df = spark.range(900).selectExpr("string(id) path")
    state = tables.UpsertTable(
        spark, str(tmp_path), "path string, value int", resolver, "path"
    )
    for batch_id in range(3):
        state.upsert(paths_df.selectExpr("*", f"{batch_id} AS value"), batch_id)
    key_df = table(spark, "path string", [("7",)])
    static_table = PathBucketedTable(paths_df)

    assert collect_tuples(state.read(key_df)) == [("7", 2)]
    assert (
        16 * len(state.read(key_df).inputFiles())
        == len(state.read().inputFiles())
        == 32
    )
    assert len(static_table.near(key_df, "path").inputFiles()) == 1
    assert ("7",) in collect_tuples(static_table.near(key_df, "path"))


def test_replay_streams_directory_without_copying_files(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(jobs, "scratch_path")
    spark.range(60, numPartitions=6).write.parquet(f"{tmp_path}/table")
    batch_sizes = []
    stream_df = jobs.replay(spark, f"{tmp_path}/table", "id long")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert batch_sizes == [20, 20, 20]


def test_deduplicates_redelivered_records_with_null_timestamp(spark, tmp_path):
    def make_batch(*record_ids):
        return table(
            spark, "record_id long, ingestion_ts timestamp", [(n,) for n in record_ids]
        )

    deduplicator = tables.RecordDeduplicator(spark, str(tmp_path))
    assert to_multiset(
        deduplicator.first_deliveries(make_batch(1, 1, 2), 0)
    ) == to_multiset(make_batch(1, 2))
    assert to_multiset(
        deduplicator.first_deliveries(make_batch(2, 3), 1)
    ) == to_multiset(make_batch(3))
