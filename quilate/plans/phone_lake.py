"""Phone pipeline: load raw feeds through Bronze and Silver into a quality-gated Gold table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quilate.config.contract import DataContract
from quilate.config.thresholds import Thresholds
from quilate.core.parallel import run_concurrently
from quilate.core.scratch import is_broadcastable, materialize, materialize_with_metric
from quilate.operators import kpis
from quilate.operators.candidates import gold_candidates
from quilate.operators.gates import lineage_edges, publication_gate, run_outcomes
from quilate.operators.history import Ranking, diff_versions
from quilate.operators.phone_rules import PhoneRules
from quilate.operators.silver import (
    BRONZE_SCHEMA,
    SILVER_SCHEMA,
    build_silver,
    drop_redeliveries,
    to_bronze,
    validate_records,
)
from quilate.plans.gold_table import GoldTable, Observations
from quilate.plans.quality_jobs import MeasuredRuns, QualityStore
from quilate.sources.deliveries import DATE_COLUMN, DELIVERY_KEY, DeliveryTable

log = logging.getLogger(__name__)


class PhoneLake:
    """The Bronze, Silver and Gold layers and their data quality outputs under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        contract: DataContract | None = None,
        ranking: Ranking | None = None,
    ) -> None:
        self._spark = spark
        self.bronze = DeliveryTable(spark, f"{root}/bronze/phone_raw", BRONZE_SCHEMA)
        self.silver = DeliveryTable(spark, f"{root}/silver/phone_valid", SILVER_SCHEMA)
        self.gold = GoldTable(spark, f"{root}/gold/phone_trusted", contract, ranking)
        self.quality = QualityStore(spark, f"{root}/quality")

    def ingest(self, feeds: Iterable[DataFrame]) -> None:
        """Append the feeds' rows to Bronze unchanged, skipping deliveries already loaded."""
        self.bronze.append(to_bronze(feeds))

    def validate(self, raw: DataFrame, rules: PhoneRules) -> None:
        """Append both valid and invalid records to Silver, skipping deliveries already loaded."""
        repartition_early = _should_repartition_early(raw, rules)
        self.silver.append(
            build_silver(raw, rules, repartition_early), raw, repartition_early
        )

    def build(
        self,
        feeds: Iterable[DataFrame],
        rules: PhoneRules,
        customers: DataFrame,
        thresholds: Thresholds,
        run_ids: Sequence[str] | None = None,
    ) -> DataFrame:
        """Process the feeds' runs, or just ``run_ids``, through all layers and return the verdicts.

        A run with an error stays in Bronze and Silver and adds nothing to Gold. A run with a
        warning is published and flagged in ``gold.runs()``. Every step skips or overwrites the
        output of earlier attempts, so the job can be rerun or restarted at any point.
        """
        raw = to_bronze(feeds)
        if run_ids is not None:
            raw = raw.filter(col("run_id").isin(*run_ids))
        incoming_deliveries = materialize(
            raw.select(DELIVERY_KEY).distinct(), "deliveries"
        )
        runs = incoming_deliveries.select("run_id")
        with self._logging_failure(runs) as started_at:
            existing_records = self.bronze.read(runs)
            records = existing_records.unionByName(
                self.bronze.append(raw, incoming_deliveries)
            )
            deliveries = self.bronze.deliveries().join(runs, "run_id", "left_semi")
            repartition_early = _should_repartition_early(records, rules)
            self.silver.append(
                build_silver(records, rules, repartition_early),
                deliveries,
                repartition_early,
            )
            return self._promote(
                records, runs, rules, customers, thresholds, started_at
            )

    def promote(
        self,
        rules: PhoneRules,
        customers: DataFrame,
        thresholds: Thresholds,
        runs: DataFrame | None = None,
    ) -> DataFrame:
        """Publish stored runs (all by default) through the quality gate and return the verdicts.

        Each run is evaluated on all its records so far, from both batch and streaming ingestion. A
        previously published run that now has an error is retracted from Gold.
        """
        runs = (self.silver.deliveries() if runs is None else runs).select("run_id")
        runs = materialize(runs.distinct(), "runs")
        with self._logging_failure(runs) as started_at:
            records = self.bronze.read(runs)
            return self._promote(
                records, runs, rules, customers, thresholds, started_at
            )

    def reprocess_gold(
        self, rules: PhoneRules, customers: DataFrame, thresholds: Thresholds
    ) -> DataFrame:
        """Reprocess every run from Bronze with new rules and return the changed Gold rows."""
        previous_gold = self.gold.read()
        self.reprocess(rules)
        self.promote(rules, customers, thresholds)
        return diff_versions(previous_gold, self.gold.read())

    def reprocess(self, rules: PhoneRules) -> DataFrame:
        """Revalidate Bronze with new rules and return the records whose ``invalid_reason`` changed.

        Only the Silver date partitions whose results differ are rewritten.
        """
        bronze = self.bronze.read()
        result_col = struct("normalized_phone", "invalid_reason")
        previous_results = self.silver.read().select(
            "record_id", result_col.alias("old")
        )
        revalidated = validate_records(bronze, rules).select(
            "record_id",
            "run_id",
            "customer_id",
            DATE_COLUMN,
            "normalized_phone",
            "invalid_reason",
        )
        joined = drop_redeliveries(revalidated).join(previous_results, "record_id")
        diff = materialize(joined.filter(col("old") != result_col), "reprocessed")
        affected_dates = [
            row[DATE_COLUMN] for row in diff.select(DATE_COLUMN).distinct().collect()
        ]
        if affected_dates:
            records = bronze.filter(col(DATE_COLUMN).isin(affected_dates))
            repartition_early = _should_repartition_early(records, rules)
            self.silver.revise_dates(
                build_silver(records, rules, repartition_early), repartition_early
            )
        log.info("revised %d days of Silver", len(affected_dates))
        changed = diff.filter("old.invalid_reason IS DISTINCT FROM invalid_reason")
        return changed.selectExpr(
            "record_id",
            "run_id",
            "customer_id",
            "normalized_phone",
            "old.invalid_reason AS old_reason",
            "invalid_reason AS new_reason",
        )

    def _promote(
        self,
        bronze: DataFrame,
        runs: DataFrame,
        rules: PhoneRules,
        customers: DataFrame,
        thresholds: Thresholds,
        started_at: datetime,
    ) -> DataFrame:
        silver = self.silver.read(runs)
        total_expr = F.sum("records")
        counts, row_count = materialize_with_metric(
            kpis.record_counts(silver), total_expr, "counts"
        )
        observations = self._store_candidates(silver, rules, row_count or 0)
        coverage = kpis.candidate_counts(observations.rows, customers)
        metrics = MeasuredRuns(
            counts, materialize(kpis.run_kpis(counts, coverage, customers))
        )
        gate = publication_gate(metrics.kpis, thresholds)
        counters = kpis.layer_counters(bronze, counts, observations.rows).drop(
            "volume_ratio"
        )
        counters, *_ = run_concurrently(
            self._spark,
            partial(materialize, counters, "counters"),
            partial(self.quality.add_metrics, metrics, thresholds),
            partial(self.quality.write_reports, metrics, thresholds),
            partial(self._publish, observations, gate),
        )
        outcomes = run_outcomes(metrics.kpis, thresholds)
        run_concurrently(
            self._spark,
            partial(self.quality.lineage.replace, lineage_edges(gate)),
            partial(self.quality.log_runs, outcomes, started_at, counters),
        )
        return gate

    def _store_candidates(
        self, silver: DataFrame, rules: PhoneRules, row_count: int
    ) -> Observations:
        repartition_early = _should_repartition_early(silver, rules)
        bucket = self.gold.bucket(row_count) if repartition_early else None
        return self.gold.store(
            gold_candidates(silver, rules, gather_by=bucket),
            row_count,
            repartition_early,
        )

    def _publish(self, observations: Observations, gate: DataFrame) -> None:
        previously_published = self.gold.runs().join(gate, "run_id", "left_semi")
        if gate.filter("published").isEmpty() and previously_published.isEmpty():
            log.warning("no run passed the gate; Gold stays as it is")
        else:
            log.info(
                "published version %d of Gold", self.gold.publish(observations, gate)
            )

    @contextmanager
    def _logging_failure(self, runs: DataFrame) -> Iterator[datetime]:
        """Yield the start time. If the block raises, log the runs as failed and re-raise."""
        started_at = datetime.now(timezone.utc)
        try:
            yield started_at
        except Exception as error:
            message = lit(f"{type(error).__name__}: {error}")
            failed = runs.filter("run_id IS NOT NULL").distinct()
            outcomes = failed.withColumns(
                {"succeeded": lit(False), "error_message": message}
            )
            self.quality.log_runs(outcomes, started_at)
            raise


def _should_repartition_early(records: DataFrame, rules: PhoneRules) -> bool:
    """Return whether the deduplication shuffle should also partition the records for writing.

    For small inputs, counting rows costs more than a second shuffle. Rules that are joined rather
    than inlined would discard the partitioning.
    """
    return rules.inlined and not is_broadcastable(records)
