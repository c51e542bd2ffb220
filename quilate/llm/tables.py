"""Corpus table readers, and helpers for joining results back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from quilate.core.folders import require_path
from quilate.core.parallel import repartition_if_few_files


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, including any extra columns it was stored with."""
    return spark.read.parquet(require_path(spark, f"{data_dir}/{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return repartition_if_few_files(read_corpus_table(spark, data_dir, "documents"))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each document in a ``doc`` struct and left join ``results`` on ``row_key``.

    The struct prevents name collisions between document columns and result columns.
    """
    return docs.select(struct("*").alias("doc"), row_key()).join(
        results, "row_key", "left"
    )


def flatten_doc(df: DataFrame, column: str) -> DataFrame:
    """Flatten the ``doc`` struct and add ``column``, replacing any field with the same name."""
    return df.select(col("doc").withField(column, col(column)).alias("doc")).select(
        "doc.*"
    )
