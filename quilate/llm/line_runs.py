"""Incremental line hash counts, stored as LSM-style levels of sorted runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quilate.core.folders import ReadOnlyPath, NumberedFolders
from quilate.core.rows import union_all
from quilate.errors import ConfigurationError
from quilate.sources.tables import empty_table

_ENTRIES_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"


class LineFrequencyIndex:
    """Track each line's document frequency and the highest ``doc_id`` containing it (``keeper``).

    Each batch adds one run to level 0, and every ``fanout`` runs in a level are compacted into one
    run in the next, so a batch reads a logarithmic number of runs. A run is a Parquet directory,
    bucketed and sorted by hash so that joins and compactions can read it without a shuffle. Choose
    ``buckets`` for the final index size, at roughly ten million distinct lines per bucket.

    Counts are exact up to ``min_docs``. Runs are written atomically. The owner of the directory is
    responsible for deleting superseded runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int,
        buckets: int,
        fanout: int = 4,
    ) -> None:
        if min_docs < 1 or buckets < 1 or fanout < 2:
            raise ConfigurationError(
                "min_docs and buckets must be positive, and fanout above 1"
            )
        layout = f"docs{min_docs}-buckets{buckets}-fanout{fanout}"
        if set(ReadOnlyPath(spark, path).child_names()) - {layout}:
            raise ConfigurationError(
                f"{path} holds other things than runs of the layout {layout}"
            )
        self._spark = spark
        self._path = f"{ReadOnlyPath(spark, path)}/{layout}"
        self._min_docs = min_docs
        self._buckets = buckets
        self._fanout = fanout

    def add(self, lines: DataFrame, batch: int) -> None:
        """Index a batch of ``(doc_id, line_hash)`` rows, which must cover complete, new documents.

        Batches are numbered from 1, and adding is idempotent per batch number. An anti-join against
        the existing runs skips lines that are already frequent with a higher ``keeper``.
        """
        next_batch = self._level(0).next_number()
        if not 1 <= batch <= next_batch:
            raise ConfigurationError(
                f"batch {batch} can't be added; the next one is {next_batch}"
            )
        if batch == next_batch:
            line_doc_pairs = lines.select("line_hash", "doc_id").distinct()
            entries = line_doc_pairs.groupBy("line_hash").agg(
                F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
            )
            frequent = self.entries().filter(col("n_docs") >= self._min_docs)
            new_entries = entries.repartition(self._buckets, "line_hash").join(
                frequent.selectExpr(
                    "line_hash AS known", "keeper AS known_keeper"
                ).hint("merge"),
                expr("line_hash = known AND keeper <= known_keeper"),
                "left_anti",
            )
            self._write(new_entries, 0, batch)
        self._compact()

    def live_runs(self) -> list[tuple[int, int]]:
        """Return ``(level, run_id)`` for each run not yet superseded by compaction."""
        runs = []
        for level in count():
            run_ids = self._level(level).numbers()
            if not run_ids:
                return runs
            n_compacted = self._fanout * len(self._level(level + 1).numbers())
            runs += [(level, run_id) for run_id in run_ids[n_compacted:]]

    def entries(self) -> DataFrame:
        """Return ``(line_hash, n_docs, keeper)`` from live runs; hashes may repeat across runs."""
        runs = [self._read(*run) for run in self.live_runs()]
        return union_all(runs) if runs else empty_table(self._spark, _ENTRIES_SCHEMA)

    def frequent(self) -> DataFrame:
        """Return ``(line_hash, keeper)`` for lines found in at least ``min_docs`` documents."""
        return (
            _merge_entries(self.entries())
            .filter(col("n_docs") >= self._min_docs)
            .drop("n_docs")
        )

    def _compact(self) -> None:
        for level in count():
            full_groups = len(self._level(level).numbers()) // self._fanout
            if not full_groups:
                return
            for run_id in range(self._level(level + 1).next_number(), full_groups + 1):
                last_input_id = run_id * self._fanout
                runs = (
                    self._read(level, last_input_id - offset)
                    for offset in range(self._fanout)
                )
                self._write(_merge_entries(union_all(runs)), level + 1, run_id)

    def _level(self, level: int) -> NumberedFolders:
        return NumberedFolders(self._spark, f"{self._path}/level={level}", "run")

    def _write(self, entries: DataFrame, level: int, run_id: int) -> None:
        with self._level(level).adding(
            run_id
        ) as staging_path, self._passing_table() as name:
            writer = entries.write.bucketBy(self._buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(name, "parquet", path=staging_path)

    def _read(self, level: int, run_id: int) -> DataFrame:
        folder = (
            self._level(level).folder(run_id).replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._passing_table() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_ENTRIES_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{folder}'"
            )
            # Spark 4.1 plans a union of bucketed scans per bucket, but only executes it that way
            # for rows, not columnar batches. This always-true filter forces row-based output.
            return self._spark.table(name).filter("n_docs > 0")

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only reads bucketing metadata from its catalog. Dropping an external table leaves its
        files in place.
        """
        name = f"quilate_line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    )
