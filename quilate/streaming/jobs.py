"""Shared streaming components: the file source, table replay and the base job class."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quilate.core.scratch import scratch_path, scratch_scope
from quilate.sources.tables import read_parquet


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay(spark: SparkSession, path: str, schema: str, batches: int = 3) -> DataFrame:
    """Replay a table as a stream of micro-batches, in storage order, to backfill a job.

    Existing files are streamed directly. If the table has fewer files than ``batches``, it is first
    split into smaller files in a scratch directory.
    """
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) < batches:
        num_files = batches * spark.sparkContext.defaultParallelism
        path = scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            path
        )
        df = read_parquet(spark, path, schema)
    return read_file_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / batches)
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that process each micro-batch idempotently."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._handle_and_clean_up)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _handle_and_clean_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.handle_batch(batch_df, batch_id)

    @abstractmethod
    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""
