"""Streaming jobs, each backfilled by replaying a stored table in micro-batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilate.config.thresholds import load_thresholds
from quilate.core.scratch import materialize, scratch_path
from quilate.operators.balances import clean_withdrawals, get_latest_withdrawals
from quilate.queries.inputs import AS_OF, MIN_MONTHS, PhoneInputs
from quilate.sources.tables import SCHEMAS, read_table
from quilate.streaming import phones
from quilate.streaming.jobs import replay
from quilate.streaming.pages import InliningStream
from quilate.streaming.streaks import StreakStream


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name])


def stream_longest_streaks(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = AS_OF,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Return each customer's longest streak, updated incrementally from the balance stream."""
    cleaned_df = clean_withdrawals(read_table(spark, data_dir, "retiros"))
    withdrawals_df = materialize(get_latest_withdrawals(cleaned_df), "withdrawals")
    job = StreakStream(
        spark, scratch_path(spark, "stream"), withdrawals_df, as_of, min_months
    )
    return job.drain(_replay_table(spark, data_dir, "historia"))


def stream_inline_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page with its images inlined, processing each page once on arrival."""
    files_df = read_table(spark, data_dir, "site_files")
    job = InliningStream(spark, scratch_path(spark, "stream"), files_df)
    return job.drain(_replay_table(spark, data_dir, "site_files"))


def phone_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the phone records through Bronze and return the Silver table."""
    inputs = PhoneInputs(spark, data_dir)
    job = phones.IngestStream(spark, scratch_path(spark, "stream"), inputs.rules)
    return job.drain(_replay_table(spark, data_dir, "phone_raw"))


def stream_trusted_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the phone records through Bronze, Silver and the quality gate, and return Gold."""
    inputs = PhoneInputs(spark, data_dir)
    root = scratch_path(spark, "stream")
    job = phones.TrustedPhoneStream(
        spark, root, inputs.rules, inputs.customers, load_thresholds()
    )
    return job.drain(_replay_table(spark, data_dir, "phone_raw"))


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rate of the streamed phone records per source and hourly window."""
    inputs = PhoneInputs(spark, data_dir)
    thresholds = load_thresholds()["valid_rate"]
    job = phones.HourlyQualityStream(
        spark, scratch_path(spark, "stream"), inputs.rules, thresholds
    )
    return job.drain(_replay_table(spark, data_dir, "phone_raw"))


def stream_shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone numbers shared by four or more customers, and when each reached four."""
    inputs = PhoneInputs(spark, data_dir)
    job = phones.SharedNumberStream(spark, scratch_path(spark, "stream"), inputs.rules)
    return job.drain(_replay_table(spark, data_dir, "phone_raw"))


def stream_current_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest number per customer and phone type, upserted from the stream."""
    inputs = PhoneInputs(spark, data_dir)
    job = phones.CurrentPhoneStream(spark, scratch_path(spark, "stream"), inputs.rules)
    return job.drain(_replay_table(spark, data_dir, "phone_raw"))
