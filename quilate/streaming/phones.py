"""Streaming jobs for raw phone records: ingestion, quality metrics, shared and current numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number

from quilate.config.contract import DataContract
from quilate.config.thresholds import Limits, Thresholds
from quilate.core.parallel import run_concurrently
from quilate.core.rows import latest_per_key
from quilate.core.scratch import materialize
from quilate.functions.dates import utc_hour
from quilate.functions.measures import rate
from quilate.functions.states import classify_state
from quilate.operators.candidates import filter_over_customer_limit, with_phone_type
from quilate.operators.history import LINE_KEY, RECENCY_COLUMNS
from quilate.operators.phone_rules import PhoneRules
from quilate.operators.silver import to_bronze, valid_records, validate_records
from quilate.plans.phone_lake import PhoneLake
from quilate.sources.tables import column_names
from quilate.streaming.jobs import StreamingJob
from quilate.streaming.tables import (
    RecordDeduplicator,
    UpsertTable,
    make_latest_batch_resolver,
)

_HOURLY_QUALITY_SCHEMA = (
    "window_start timestamp, source_system string, records bigint, valid_records bigint, "
    "valid_rate double, state string"
)
_HOLDERS_SCHEMA = "phone_e164 string, customer_id string, since timestamp"
_REVIEW_SCHEMA = "phone_e164 string, customers bigint, shared_since timestamp"
_CURRENT_PHONES_SCHEMA = (
    "customer_id string, phone_type string, phone_e164 string, record_id bigint, "
    "source_system string, ingestion_ts timestamp, run_id string"
)


class IngestStream(StreamingJob):
    """Appends all raw rows to Bronze, and deduplicated, validated records to Silver.

    The job's root directory is a :class:`PhoneLake`, which batch jobs also read and append to.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: PhoneRules,
        contract: DataContract | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._rules = rules
        self._seen = RecordDeduplicator(spark, f"{root}/seen")
        self.lake = PhoneLake(spark, root, contract)

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_bronze() -> None:
            self.lake.bronze.append_batch(to_bronze([batch_df]), batch_id)

        def write_silver() -> None:
            new_df = self._seen.first_deliveries(batch_df, batch_id)
            self.lake.silver.append_batch(
                validate_records(new_df, self._rules), batch_id
            )

        run_concurrently(self.spark, write_bronze, write_silver)

    def result(self) -> DataFrame:
        return self.lake.silver.read()


class TrustedPhoneStream(IngestStream):
    """Promotes each batch to Gold, evaluating the affected runs on all their records so far."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: PhoneRules,
        customers: DataFrame,
        thresholds: Thresholds,
        contract: DataContract | None = None,
    ) -> None:
        super().__init__(spark, root, rules, contract)
        self._customers = customers
        self._thresholds = thresholds

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().handle_batch(batch_df, batch_id)
        self.lake.promote(self._rules, self._customers, self._thresholds, runs=batch_df)

    def result(self) -> DataFrame:
        return self.lake.gold.read()


class HourlyQualityStream(StreamingJob):
    """Tracks the hourly valid rate per source; late records update the window they belong to."""

    _KEY = ("window_start", "source_system")

    def __init__(
        self, spark: SparkSession, root: str, rules: PhoneRules, limits: Limits
    ) -> None:
        super().__init__(spark, root)
        self._rules = rules
        self._limits = limits
        self._seen = RecordDeduplicator(spark, f"{root}/seen")
        self._hours = UpsertTable(
            spark,
            f"{root}/hours",
            _HOURLY_QUALITY_SCHEMA,
            make_latest_batch_resolver(*self._KEY),
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = validate_records(
            self._seen.first_deliveries(batch_df, batch_id), self._rules
        )
        batch_counts_df = new_df.groupBy(
            utc_hour("ingestion_ts").alias("window_start"), "source_system"
        ).agg(count("*").alias("records"), count_if("is_valid").alias("valid_records"))
        previous_df = self._hours.read(
            batch_counts_df.select(*self._KEY), before=batch_id
        )
        total_count = F.sum("records")
        valid_count = F.sum("valid_records")
        hourly_df = (
            batch_counts_df.unionByName(previous_df.select(batch_counts_df.columns))
            .groupBy(*self._KEY)
            .agg(
                total_count.alias("records"),
                valid_count.alias("valid_records"),
                rate(valid_count, total_count).alias("valid_rate"),
            )
        )
        classified_df = hourly_df.withColumn(
            "state", classify_state(col("valid_rate"), self._limits)
        )
        self._hours.upsert(classified_df, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


def _deduplicate_holders(holders: DataFrame) -> DataFrame:
    return holders.groupBy("phone_e164", "customer_id").agg(
        F.min("since").alias("since")
    )


class SharedNumberStream(StreamingJob):
    """Flags a phone number for review as soon as its customer count exceeds the limit."""

    def __init__(self, spark: SparkSession, root: str, rules: PhoneRules) -> None:
        super().__init__(spark, root)
        self._rules = rules
        self.holders = UpsertTable(
            spark,
            f"{root}/holders",
            _HOLDERS_SCHEMA,
            _deduplicate_holders,
            "phone_e164",
        )
        self._review = UpsertTable(
            spark,
            f"{root}/review",
            _REVIEW_SCHEMA,
            make_latest_batch_resolver("phone_e164"),
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = valid_records(validate_records(batch_df, self._rules))
        updates_df = materialize(
            _deduplicate_holders(valid_df.withColumnRenamed("ingestion_ts", "since"))
        )
        self.holders.upsert(updates_df, batch_id)
        holders_df = materialize(
            self.holders.read(updates_df.select("phone_e164").distinct()), "holders"
        )
        counts_df = holders_df.groupBy("phone_e164").agg(
            count("since").alias("customers")
        )
        # Spark applies the rank limit before the shuffle, so each task sends few rows per number.
        holder_rank = row_number().over(
            Window.partitionBy("phone_e164").orderBy("since")
        )
        first_over_limit_df = holders_df.select(
            "phone_e164", col("since").alias("shared_since"), holder_rank.alias("place")
        ).filter(col("place") == self._rules.max_customers + 1)
        flagged_df = filter_over_customer_limit(counts_df, self._rules).join(
            first_over_limit_df, "phone_e164"
        )
        self._review.upsert(flagged_df, batch_id)

    def result(self) -> DataFrame:
        return self._review.read()


class CurrentPhoneStream(StreamingJob):
    """Maintains the latest number per customer and phone type, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str, rules: PhoneRules) -> None:
        super().__init__(spark, root)
        self._rules = rules
        self._phones = UpsertTable(
            spark, f"{root}/current", _CURRENT_PHONES_SCHEMA, _get_latest_phones
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        phones_df = with_phone_type(
            valid_records(validate_records(batch_df, self._rules)), self._rules
        )
        self._phones.upsert(
            _get_latest_phones(phones_df.select(column_names(_CURRENT_PHONES_SCHEMA))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._phones.read()


def _get_latest_phones(phones: DataFrame) -> DataFrame:
    return latest_per_key(phones, LINE_KEY, RECENCY_COLUMNS)
